"""Tables with one row per key whose changes rewrite only the buckets they fall into.

Rows are spread over buckets by a hash of their key. A load writes the buckets that it
changes to new folders, ``bucket=B/load=N``, and leaves all other files alone;
readers take each bucket's newest load. Folders of older loads stay until the
table's owner removes them, so running readers are never disturbed. One load runs at
a time."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.functions.columns import DEFAULT_AS_OF
from storelytics.runtime import materialize
from storelytics.sources.loading import upsert_by_key


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _newest_loads(spark: SparkSession, path: str) -> dict[int, int]:
    """The newest load of each bucket, from the names of the table's folders."""
    newest: dict[int, int] = {}
    for file in spark.read.parquet(path).inputFiles():
        bucket, load = map(int, re.search(r"/bucket=(\d+)/load=(\d+)/[^/]*$", file).groups())
        newest[bucket] = max(load, newest.get(bucket, 0))
    return newest


def _read(spark: SparkSession, path: str, loads: dict[int, int]) -> DataFrame:
    folders = [f"{path}/bucket={bucket}/load={load}" for bucket, load in sorted(loads.items())]
    return spark.read.parquet(*folders)


def create_keyed_table(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``rows``, one per key, as a new table. A bucket should hold what a task
    can sort in memory, for example 200 MB."""
    # This load has no rows; it holds the schema of a table that is still empty.
    rows.limit(0).write.mode("errorifexists").parquet(f"{path}/bucket=0/load=0")
    (rows.withColumn("load", F.lit(1)).withColumn("bucket", _bucket(key, buckets)).repartition(buckets, "bucket")
     .write.partitionBy("bucket", "load").mode("append").parquet(path))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, _newest_loads(spark, path))


def upsert_keyed_table(spark: SparkSession, path: str, changes: DataFrame, key: str, buckets: int,
                       as_of: str = DEFAULT_AS_OF) -> list[int]:
    """Insert or update rows by ``key`` as ``upsert_by_key`` does, and return the
    buckets written. ``buckets`` is the number that the table was created with.

    Only buckets with changed keys are read, and only those in which a row really
    becomes different are written, so the same changes again write nothing."""
    loads = _newest_loads(spark, path)
    changes = materialize(changes, "changes")

    def numbers(rows: DataFrame) -> list[int]:
        return sorted(r.bucket for r in rows.select(_bucket(key, buckets)).distinct().collect())

    asked = {b: loads[b] for b in numbers(changes) if b in loads}
    stored = _read(spark, path, asked) if asked else changes.limit(0)
    named = stored.join(changes.select(key), key, "left_semi").select(*stored.columns)
    different = materialize(upsert_by_key(named, changes, key, as_of).subtract(named), "different-rows")
    written = numbers(different)
    kept = {b: loads[b] for b in written if b in loads}
    rows = different
    if kept:
        rows = rows.unionByName(_read(spark, path, kept).join(different.select(key), key, "left_anti"))
    if written:
        (rows.withColumn("load", F.lit(max(loads.values()) + 1)).withColumn("bucket", _bucket(key, buckets))
         .repartition(len(written), "bucket").write.partitionBy("bucket", "load").mode("append").parquet(path))
    return written
