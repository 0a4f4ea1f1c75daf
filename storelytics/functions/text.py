"""Text normalisation for search terms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _normalize_one(value):
    if value is None:
        return None
    text = " ".join(unicodedata.normalize("NFKC", value).lower().split())
    return text or None


@pandas_udf(StringType())
def _normalize_batch(terms: pd.Series) -> pd.Series:
    return terms.map(_normalize_one, na_action="ignore")


def normalize_search_term(term: Column | str) -> Column:
    """Search-term key: Unicode NFKC form, lower case, trimmed, inner runs of
    white space collapsed to one space; an empty result is NULL.

    Spark has no built-in NFKC function, so this is an Arrow-batched pandas UDF.
    Callers apply it to distinct raw terms after a partial aggregation, not to
    every event, so the Python work grows with the vocabulary, not the stream."""
    return _normalize_batch(F.col(term) if isinstance(term, str) else term)


def normalize_term_py(value: str | None) -> str | None:
    """The same normalisation for a single Python string (used by tests)."""
    return _normalize_one(value)
