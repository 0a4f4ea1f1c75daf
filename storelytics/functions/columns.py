"""Scalar helpers that stay inside Spark's generated code."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(value)))


def days_ago(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus a whole number of days, as a timestamp_ntz literal."""
    return ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")


def months_ago(as_of: str | dt.datetime, months: int) -> Column:
    """``as_of`` minus calendar months; the time of day is kept and a day past
    the end of the shorter month is clamped to its last day."""
    return ts_lit(as_of) - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def matches_ci_ai(col: Column | str, value: str) -> Column:
    """Equality that ignores case and accents (Unicode collation ``UNICODE_CI_AI``).

    Used for names a person types, such as a username or a category name."""
    return F.collate(F.col(col) if isinstance(col, str) else col, "UNICODE_CI_AI") == F.lit(value)


def counted_status(status: Column | str = "status") -> Column:
    """An order counts when its status is present and not exactly 'cancelled'."""
    c = F.col(status) if isinstance(status, str) else status
    return c.isNotNull() & (c != F.lit("cancelled"))


def div_half_up(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """``num / den`` for integer columns, rounded half away from zero to ``scale``
    decimals. Computed exactly in integer arithmetic, so no double or decimal
    division rounds twice. NULL when ``den`` is 0 or either side is NULL."""
    n = num.cast("long")
    d = den.cast("long")
    abs_q = _exact_div(F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -abs_q).otherwise(abs_q)
    value = signed.cast("decimal(30,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def _exact_div(a: Column, b: Column) -> Column:
    """Integral quotient of non-negative ``a`` by positive ``b``.

    ``a - a mod b`` is a multiple of ``b``, so the decimal division is exact."""
    rem = F.pmod(a, b)
    return ((a - rem).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once,
    before the main stage, and inlines the value, so ``df`` is neither
    shuffled nor joined. ``one_row`` must hold exactly one row, as a global
    aggregate always does."""
    for name in one_row.columns:
        df = df.withColumn(name, one_row.select(name).scalar())
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows at most
    ``max_rows`` rows, else ``df`` unchanged so Spark shuffle-joins it.

    Used for the selective side of a lookup (one user's orders, one product's
    viewers): Spark estimates such a side from its whole source table and
    would shuffle the big side of the join. The check counts at most
    ``max_rows + 1`` rows. Nothing is cached: a later call sees the tables as
    they are then."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
