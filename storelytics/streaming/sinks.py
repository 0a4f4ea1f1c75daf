"""Result tables of streaming jobs, appended to batch by batch.

Each row carries the ``batch_id`` of the micro-batch that wrote it. A batch that is
repeated after a failure appends the same rows once more, whole or in part, and
readers keep one row for every key from the newest batch that wrote the key. So
nothing has to be deleted, and a table is the same however often a batch ran.

``compact`` is an ordinary job that writes such a table anew without outdated rows.
To go on from there, stop the stream and start it with the new folder and its old
checkpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty table at ``path``, unless there is one."""
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    empty.write.mode("ignore").parquet(path)


def append_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a micro-batch's rows."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.partitionBy(*partition_by).mode("append").parquet(path))


def newest(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key, the row that the newest batch with that key wrote, with its batch_id."""
    others = [c for c in table.columns if c not in keys]
    return (table.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in others]))


def newest_sets(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For every key, NULL included, all different rows that the newest batch with
    that key wrote, for results that replace a whole set of rows."""
    last = (table.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
            .agg(F.max("batch_id").alias("_batch_id")))
    same = F.col("batch_id") == F.col("_batch_id")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return table.join(last, same, "left_semi").distinct()


def every_batch(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for every key and batch, for increments that are summed up."""
    return table.dropDuplicates([*keys, "batch_id"])


def compact(spark: SparkSession, path: str, new_path: str, keys: Sequence[str], keep=newest) -> None:
    """Write the rows that ``keep`` leaves of the table at ``path`` to ``new_path``."""
    keep(spark.read.parquet(path), keys).write.mode("errorifexists").parquet(new_path)
