"""Exact deduplication of texts that keeps very frequent texts out of the shuffle.

Most texts occur once or a few times, but a single one may make up a large share
of a corpus. A Misra-Gries summary per task finds the digests that may be
frequent; their true winners are then computed (one small aggregation) and
broadcast, so rows holding them are decided where they are read. Only the
digests of the remaining texts are shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelytics.runtime import materialize


@F.arrow_udf(StringType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of each text with A-Z in lower case; NULL counts as empty."""
    return pa.array([hashlib.sha256((t or b"").lower()).hexdigest()
                     for t in text.cast(pa.binary()).to_pylist()], pa.string())


def frequent_values(rows: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """Values of a text column that may hold a large share of its rows.

    Every value with at least ``2 / (counters + 1)`` of the rows is found, and
    at most ``counters + 1`` values are returned: each task keeps ``counters``
    Misra-Gries counters, whose sum over tasks is at most the number of rows
    and misses at most ``1 / (counters + 1)`` of them for any value."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"value": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for batch in batches:
            counts = pc.value_counts(batch.column(0))
            fresh = pa.table({"value": counts.field(0), "n": counts.field(1)})
            kept = (pa.concat_tables([kept, fresh]).group_by("value").aggregate([("n", "sum")])
                    .rename_columns(["value", "n"]))
            if len(kept) > counters:
                next_largest = sorted(kept["n"].to_pylist(), reverse=True)[counters]
                kept = kept.set_column(1, "n", pc.subtract(kept["n"], next_largest))
                kept = kept.filter(pc.greater(kept["n"], 0))
        yield from kept.combine_chunks().to_batches()

    values = rows.select(F.col(column).cast("string").alias("value"))
    total = rows.agg(F.count("*").alias("total"))
    return (values.mapInArrow(summarize, "value string, n long")
            .groupBy("value").agg(F.sum("n").alias("n"))
            .where(F.col("n") * F.lit(counters + 1) >= total.select("total").scalar())
            .select(F.col("value").alias(column)))


def copy_groups(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the row that stays of its group
    of equal texts.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256. Texts are equal when they are the same after lower-casing A-Z;
    a NULL text equals an empty one. A NULL doc_id is smaller than any other
    and is kept only if its whole group has none. Rows that repeat the winning
    doc_id are all marked kept; ``drop_copies`` returns one of them."""
    rows = materialize(docs.select("doc_id", text_digest("text").alias("text_sha256")),
                       "text-digests")
    heavy = frequent_values(rows, "text_sha256", counters)
    winners = (rows.join(F.broadcast(heavy), "text_sha256").groupBy("text_sha256")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    marked = rows.join(F.broadcast(materialize(winners, "frequent-texts")), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rest = (marked.where(F.col("group_size").isNull())
            .withColumn("keep_id", F.max("doc_id").over(same))
            .withColumn("group_size", F.count("*").over(same)))
    return (marked.where(F.col("group_size").isNotNull()).unionByName(rest)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were.

    Decisions are made per doc_id, see ``copy_groups``; where rows repeat both
    doc_id and text, one of them stays."""
    groups = materialize(copy_groups(docs, counters), "copy-groups")
    dropped = groups.where("NOT kept").select("doc_id", "text_sha256").distinct()
    repeated = (groups.where("kept AND group_size > 1").groupBy("doc_id", "text_sha256").count()
                .where("count > 1").select("doc_id", "text_sha256"))
    columns = [docs[c] for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("row"), docs["doc_id"].alias("doc_id"),
                        text_digest(docs["text"]).alias("text_sha256"))

    def same(other: DataFrame):
        return (keyed["doc_id"].eqNullSafe(other["doc_id"])
                & (keyed["text_sha256"] == other["text_sha256"]))

    if repeated.isEmpty():
        return keyed.join(dropped, same(dropped), "left_anti").select("row.*")
    once = (keyed.join(repeated, same(repeated), "left_semi")
            .dropDuplicates(["doc_id", "text_sha256"]))
    gone = dropped.unionByName(repeated)
    return keyed.join(gone, same(gone), "left_anti").unionByName(once).select("row.*")
