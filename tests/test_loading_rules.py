"""Load-time cleaning, defaults and upsert on small hand-made rows."""

from __future__ import annotations

import datetime as dt


def test_fingerprint_detects_changed_and_missing_rows(spark):
    from storelytics.sources.export import same_rows

    # Values with commas, quotes, line breaks and spaces, as an export must keep them.
    a = spark.createDataFrame([(1, 'a,"b"\n'), (1, 'a,"b"\n'), (2, None), (3, " ")],
                              "k long, v string")
    assert same_rows(a, a.orderBy("v").repartition(3))
    assert not same_rows(a, a.dropDuplicates())
    assert not same_rows(a, a.na.fill(""))


def test_fingerprint_sees_null_positions(spark):
    from storelytics.sources.export import same_rows

    a = spark.createDataFrame([(None, "x")], "p string, q string")
    b = spark.createDataFrame([("x", None)], "p string, q string")
    assert not same_rows(a, b)
