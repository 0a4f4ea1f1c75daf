"""Documents whose sets of word shingles are nearly equal, joined exactly.

The sets are the rows of a sparse matrix, the shingles its columns; the overlap
of two documents is an entry of the matrix times its transpose. The product is
taken in blocks of columns, and pairs leave as soon as their sizes rule them out:

1. Two sets of similarity ``t`` share at least ``t`` times the larger size, so the
   first ``size - t * size + 1`` shingles of both, in any order common to all,
   have one in common. Only this block of columns is multiplied for all
   documents. Very frequent shingles come last in the order.
2. Every set carries the parity of its shingles in 1,024 bits. Two sets differ in
   at least as many shingles as their parities in bits, so a pair whose parities
   differ more than its sizes allow is left out. Large sets have 16,384 more bits,
   which are compared once their pairs are known.
3. For the pairs that remain the overlap is counted over all columns.

Documents with equal sets are one row of the matrix. In a large group of near
copies not all pairs are formed: each set is first compared with the most
typical one of its column, and only sets that are then still in different
components are compared with each other."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm.textspans import shingle_sets
from storelytics.operators.components import connected_components
from storelytics.runtime import materialize

_PARITY_LONGS = 16
#: Sets of so many shingles also carry their parities in so many longs.
_LARGE, _LARGE_LONGS = 1000, 256
_FILTER_BITS = 26


def frequent_shingles(docs: DataFrame, words: int, share: float = 2e-4,
                      most: int = 1 << 17) -> np.ndarray:
    """Shingles found in a large share of documents, the rarest first.

    A shingle is counted where at least ``share`` of a batch of documents, and
    three of them, have it. At most ``most`` are returned, 8 bytes each. They only
    order the columns: which pairs are found does not depend on them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), words) if len(s)]
            if not sets:
                continue
            found = np.concatenate(sets)
            found.sort()
            edges = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1], [True])))
            n = np.diff(edges)
            often = n >= max(3, share * batch.num_rows)
            yield pa.record_batch([found[edges[:-1]][often].view(np.int64), n[often]],
                                  names=["shingle", "n"])

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(most).toArrow())
    return rows["shingle"].to_numpy()[::-1].view(np.uint64)


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (doc_id, text) is in.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity`` (a decimal, taken exactly);
    a group is what links connect. Returns doc_id, n_shingles (size of the set)
    and component_id (the smallest doc_id of the group). A shorter text has its
    whole sequence of words as its only shingle. A text without words, or NULL,
    has no shingles and no links. A NULL doc_id is larger than any other; rows
    that repeat a doc_id are judged by their own texts."""
    spark = docs.sparkSession
    limit = Fraction(similarity)
    last = frequent_shingles(docs, words)
    sets = materialize(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                       .mapInArrow(_first_block(words, limit, last),
                                   "doc_id long, text_key long, n_shingles long, set_key long, "
                                   "parity array<long>, large_parity array<long>, "
                                   "first array<long>"), "shingle-sets")
    some = sets.where("n_shingles > 0")
    columns = some.select("set_key", F.explode("first").alias("shingle"))
    shared = (columns.groupBy("shingle").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
              .where("low < high").select("shingle"))
    columns = materialize(columns.join(shared, "shingle").distinct(), "shared-columns")
    # The more of a set's first block others share, the more typical it is.
    weights = columns.groupBy("set_key").agg(F.count("*").alias("weight"))
    sizes = materialize(
        some.join(weights, "set_key").groupBy("set_key", "weight")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"),
             F.first("parity").alias("parity"), F.first("large_parity").alias("large_parity")),
        "set-sizes")

    # Each set against the most typical one of its columns.
    weighted = columns.join(sizes.select("set_key", "weight"), "set_key")
    typical = weighted.groupBy("shingle").agg(F.max(F.struct("weight", "set_key")).alias("top"))
    stars = (weighted.join(typical, "shingle")
             .select(F.col("set_key").alias("a"), F.col("top.set_key").alias("b"))
             .where("a != b").distinct())
    side = [sizes.select(F.col("set_key").alias(x), F.col("size").alias(f"size_{x}"),
                         F.col("parity").alias(f"parity_{x}")) for x in "ab"]
    stars = (stars.join(side[0], "a").join(side[1], "b").where(_may_link(limit)).select("a", "b"))
    links = _linked(spark, docs, words, limit, sizes, stars)
    groups = materialize(connected_components(links, "a", "b"), "near-groups")

    # Sets of one column that are still apart, unless the column holds just two.
    placed = (columns
              .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    apart = (placed.groupBy("shingle")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.count("*").alias("n")).where("low < high AND n > 2").select("shingle"))
    placed = materialize(placed.join(apart, "shingle").join(
        sizes.select("set_key", "size", "parity"), "set_key"), "columns-apart")
    left, right = (placed.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in
                                              ("set_key", "component", "size", "parity")))
                   for x in "ab")
    pairs = (left.join(right, "shingle")
             .where((F.col("component_a") < F.col("component_b")) & _may_link(limit))
             .select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).distinct())
    more = _linked(spark, docs, words, limit, sizes, pairs)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    grouped = (sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("component", F.when(F.col("n_shingles") > 0,
                                               F.coalesce("component", "set_key"))))
    grouped = materialize(grouped.select("doc_id", "n_shingles", "component"), "grouped-sets")
    first = (grouped.where("component IS NOT NULL").groupBy("component")
             .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1"))
    return (grouped.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest doc_id. Rows with a NULL doc_id stay; rows that repeat a doc_id stay
    or go together."""
    gone = (near_duplicate_groups(docs, words, similarity).where("component_id != doc_id")
            .select("doc_id").distinct())
    return docs.join(materialize(gone, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def _first_block(words: int, limit: Fraction, last: np.ndarray):
    """A function for ``mapInArrow``: each document's set as its size, a 64-bit key,
    its parities and the shingles that one of every similar set must share."""
    order = np.argsort(last)
    ordered = last[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, parities, large, firsts = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                n = len(s)
                sizes.append(n)
                keys.append(int(np.bitwise_xor.reduce(s * s * np.uint64(2) + s) if n else 0))
                parities.append(_parity(s, _PARITY_LONGS))
                large.append(_parity(s, _LARGE_LONGS) if n >= _LARGE else np.empty(0, np.int64))
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, s), len(ordered) - 1)
                    rank = np.where(ordered[at] == s, order[at] + 1, 0)
                    s = s[np.argsort(rank, kind="stable")]
                firsts.append(s[:n - _at_least(limit * n) + 1 if n else 0].view(np.int64))
            yield pa.record_batch(
                [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.array(np.array(keys, np.uint64).view(np.int64)), _lists(parities), _lists(large),
                 _lists(firsts)],
                names=["doc_id", "text_key", "n_shingles", "set_key", "parity", "large_parity", "first"])

    return rows


def _parity(shingles: np.ndarray, longs: int) -> np.ndarray:
    """The parity of the number of shingles that fall on each of ``64 * longs`` bits."""
    bits = np.bincount((shingles & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _at_least(value: Fraction) -> int:
    return -(-value.numerator // value.denominator)


def _may_link(limit: Fraction) -> Column:
    """Whether sizes and parities of the sets a and b allow the similarity."""
    apart = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k]))
                 for k in range(_PARITY_LONGS)), F.lit(0))
    return ((F.least("size_a", "size_b") * limit.denominator
             >= F.greatest("size_a", "size_b") * limit.numerator) & _near_enough(apart, limit))


def _near_enough(apart: Column, limit: Fraction) -> Column:
    """Similar sets differ in at most ``(1 - t) / (1 + t)`` of the sum of their sizes."""
    num, den = limit.numerator, limit.denominator
    return apart * (den + num) <= (F.col("size_a") + F.col("size_b")) * (den - num)


def _linked(spark: SparkSession, docs: DataFrame, words: int, limit: Fraction, sizes: DataFrame,
            pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by the overlap of their whole sets.

    The sets are built again from the texts that are needed. A bitmap of fixed
    size picks them while reading; a join then drops the few it lets through."""
    side = [sizes.select(F.col("set_key").alias(x), F.col("size").alias(f"size_{x}"),
                         F.col("large_parity").alias(f"large_{x}")) for x in "ab"]
    apart = F.aggregate(F.zip_with("large_a", "large_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
    pairs = materialize(pairs.join(side[0], "a").join(side[1], "b").where(_near_enough(apart, limit))
                        .select("a", "b"), "set-pairs")
    needed = (pairs.select(F.col("a").alias("set_key"))
              .unionByName(pairs.select(F.col("b").alias("set_key"))).distinct()
              .join(sizes, "set_key").select("set_key", "text_key"))
    needed = materialize(needed, "sets-needed")
    slot = F.col("text_key").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
    words_set = (needed.groupBy(F.shiftright(slot, 6).alias("at"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(text_key & 63 AS int))")).alias("bits"))
                 .toArrow())
    bitmap[words_set["at"].to_numpy()] = words_set["bits"].to_numpy().view(np.uint64)
    bitmap = spark.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            at = keys & ((1 << _FILTER_BITS) - 1)
            hit = np.flatnonzero(bitmap.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1))
            hit = np.array([i for i in hit if keys[i] not in seen and not seen.add(keys[i])], np.int64)
            if len(hit):
                found = [s.view(np.int64) for s in shingle_sets(batch.column(1).take(pa.array(hit)), words)]
                yield pa.record_batch([pa.array(keys[hit]), _lists(found)], names=["text_key", "all"])

    whole = (docs.select(F.xxhash64("text").alias("text_key"), "text")
             .mapInArrow(build, "text_key long, all array<long>")
             .join(needed, "text_key").groupBy("set_key").agg(F.first("all").alias("all")))
    whole = materialize(whole, "whole-sets")
    both = F.size(F.array_intersect("all_a", "all_b"))
    union = F.size("all_a") + F.size("all_b") - both
    return materialize(
        pairs.join(whole.select(F.col("set_key").alias("a"), F.col("all").alias("all_a")), "a")
        .join(whole.select(F.col("set_key").alias("b"), F.col("all").alias("all_b")), "b")
        .where(both * limit.denominator >= union * limit.numerator).select("a", "b"), "set-links")
