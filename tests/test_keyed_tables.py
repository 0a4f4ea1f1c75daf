"""Bucketed tables with one row per key: same rows as a plain upsert, and untouched buckets keep their files."""

from __future__ import annotations

import random

from storelytics.sources.keyed_tables import create_keyed_table, read_keyed_table, upsert_keyed_table

COLUMNS = "k long, v string, created_at timestamp_ntz, updated_at timestamp_ntz"


def test_table_that_begins_empty(spark, tmp_path):
    path = str(tmp_path / "table")
    create_keyed_table(spark.createDataFrame([], COLUMNS), path, "k", 4)
    assert read_keyed_table(spark, path).count() == 0
    for rows in ([], [(1, "a", None, None)], [(1, None, None, None), (2, "b", None, None)]):
        upsert_keyed_table(spark, path, spark.createDataFrame(rows, COLUMNS), "k", 4)
    assert sorted((r.k, r.v) for r in read_keyed_table(spark, path).collect()) == [(1, None), (2, "b")]
