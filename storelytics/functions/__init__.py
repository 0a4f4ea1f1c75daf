"""Column-expression helpers shared by the operators."""

from storelytics.functions.columns import (
    attach_one_row,
    broadcast_if_small,
    counted_status,
    days_ago,
    div_half_up,
    matches_ci_ai,
    months_ago,
    ts_lit,
)
from storelytics.functions.text import normalize_search_term

__all__ = [
    "attach_one_row",
    "broadcast_if_small",
    "counted_status",
    "days_ago",
    "div_half_up",
    "matches_ci_ai",
    "months_ago",
    "normalize_search_term",
    "ts_lit",
]
