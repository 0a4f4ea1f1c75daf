"""Ranked search for the documents that best match given texts.

A document's score depends on its length only through one whole number, its
normaliser m. The index keeps documents of equal m together (a stratum) and lists
in each stratum which documents hold a term how often (tf). What a term adds to a
score is then computed once for each tf of a stratum, not for each document, and
the largest such values bound the scores of the whole stratum: strata are visited
from the highest bound down, and skipped for every searched text that already has
enough documents above the bound."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storelytics.llm.terms import LETTERS_AND_DIGITS, term_frequencies
from storelytics.runtime import materialize

#: Characters of searched texts whose terms are indexed, and searched, together.
_INDEXED_TEXT = 1 << 25
_SEARCHED_TEXT = 1 << 16

_STRATA = ("m long, docs array<long>, terms array<int>, tfs array<int>, holders array<int>, "
           "places array<int>")


@dataclass
class Index:
    """An index of the documents that hold any of ``terms``.

    ``strata`` has one row for some documents of equal ``m``: their ids, and for
    every term and tf (both in order) how many of them hold the term so often
    and which places in ``docs`` these have. ``documents`` is the number of all
    documents with a term, whether indexed or not, and ``holders`` how many
    documents hold each of ``terms``."""

    strata: DataFrame
    terms: pa.Array
    documents: int
    holders: np.ndarray


def build_index(docs: DataFrame, terms: pa.Array) -> Index:
    """Index ``docs`` (doc_id, text) for searches for any of ``terms``.

    Every text is read whole and once, and counts for the statistics."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found, codes, counts in term_frequencies(batch.column(1), LETTERS_AND_DIGITS):
                if not len(rows):
                    continue
                own, first = np.unique(rows, return_index=True)
                codes = pc.fill_null(pc.index_in(found, terms), -1).to_numpy()[codes]
                kept = codes >= 0
                bounds = np.concatenate(([0], np.cumsum(kept)))[np.append(first, len(rows))].astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(own)), pa.array(np.add.reduceat(counts, first)),
                    pa.ListArray.from_arrays(bounds, codes[kept].astype(np.int32)),
                    pa.ListArray.from_arrays(bounds, counts[kept].astype(np.int32))],
                    names=["doc_id", "n", "terms", "tfs"])

    counted = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, tfs array<int>"), "document-terms")
    documents, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"25 + CAST(75 * n AS DECIMAL(20, 0)) * {documents} DIV {max(1, tokens)}")
    strata = materialize(
        counted.where(F.size("terms") > 0).select(m.alias("m"), "doc_id", "terms", "tfs")
        .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")
        .mapInArrow(_build_strata, _STRATA), "search-strata")
    holders = np.zeros(len(terms), np.int64)
    for term, n in (strata.select(F.explode(F.arrays_zip("terms", "holders")).alias("run"))
                    .groupBy("run.terms").agg(F.sum("run.holders")).collect()):  # at most one row per searched term
        holders[term] = n
    return Index(strata, terms, documents, holders)


def _build_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strata of documents that come in the order of m."""
    for batch in batches:
        if not len(batch):
            continue
        m = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], m[1:] != m[:-1])))
        bounds = np.append(starts, len(m)).astype(np.int32)
        row = batch.column(2).value_parent_indices().to_numpy()
        term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
        stratum = np.searchsorted(starts, row, "right") - 1
        order = np.lexsort((row, tf, term, stratum))
        row, term, tf, stratum = (a[order] for a in (row, term, tf, stratum))
        new = np.concatenate(([True], (np.diff(stratum) != 0) | (np.diff(term) != 0) | (np.diff(tf) != 0)))
        runs = np.flatnonzero(new)
        run_bounds = np.searchsorted(stratum[runs], np.arange(len(starts) + 1)).astype(np.int32)
        place_bounds = np.searchsorted(stratum, np.arange(len(starts) + 1)).astype(np.int32)
        lists = [(bounds, batch.column(1)), (run_bounds, term[runs]), (run_bounds, tf[runs]),
                 (run_bounds, np.diff(np.append(runs, len(row)))), (place_bounds, row - starts[stratum])]
        yield pa.record_batch([pa.array(m[starts]), *[
            pa.ListArray.from_arrays(b, values if k == 0 else pa.array(values.astype(np.int32)))
            for k, (b, values) in enumerate(lists)]],
            names=["m", "docs", "terms", "tfs", "holders", "places"])


def best_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each text of
    ``items`` (item_id, text) best.

    Terms are runs of letters (A-Z in lower case), digits and characters beyond
    ASCII. With N documents that have terms, L terms in all of them and n in a
    document, m is 25 + 75 * n * N div L. A term that df documents hold weighs
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))), and a document that holds it
    tf times gets that weight times 10**9 * tf div (1000 * tf + 8 * m), for
    every time that the item holds it.

    Returns item_id, rank (from 1), doc_id and score, without scores of 0; equal
    scores are ranked by doc_id, NULL first. NULL and empty texts match nothing.
    Items that repeat both item_id and text are searched once, and ones that
    share an item_id only are searched each for themselves. Other columns are ignored."""
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    kind = StructType([StructField("item", LongType()), items.schema["item_id"]])
    found = []
    for some in _batches(items, _INDEXED_TEXT):
        index = build_index(docs, _terms_of(some))
        for few in _split(some, _SEARCHED_TEXT):
            names = docs.sparkSession.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(few)], kind)
            found.append(search(index, [text for _, text in few], k).join(F.broadcast(names), "item"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", "doc_id", "score")


def _batches(items: DataFrame, size: int) -> Iterator[list[tuple]]:
    """The searched texts in parts of about ``size`` characters, for the driver's memory."""
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // size
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if rows:
            yield [tuple(r) for r in rows]


def _split(items: list[tuple], size: int) -> Iterator[list[tuple]]:
    ends = np.cumsum([len(text) for _, text in items]) // size
    for part in np.unique(ends):
        yield [items[i] for i in np.flatnonzero(ends == part)]


def _terms_of(items: list[tuple]) -> pa.Array:
    texts = pa.array([text for _, text in items], pa.string())
    return pa.concat_arrays([t for _, t, _, _ in term_frequencies(texts, LETTERS_AND_DIGITS)]).unique()


def search(index: Index, texts: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``texts``: item (the text's place),
    rank, doc_id, score."""
    # Row t, column i: weight of term t times its occurrences in text i.
    parts = list(term_frequencies(pa.array(texts, pa.string()), LETTERS_AND_DIGITS))
    codes = [pc.index_in(terms, index.terms).to_numpy()[c] for _, terms, c, _ in parts]
    used = np.unique(np.concatenate(codes)).astype(np.int64)
    weights = np.zeros((len(used), len(texts)), np.int64)
    for (rows, _, _, counts), code in zip(parts, codes, strict=True):
        weights[np.searchsorted(used, code), rows] = counts
    weights *= np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * int(df) + 1)))
                         for df in index.holders[used]], np.int64)[:, None]
    if weights.sum(0).max(initial=0) < 2**53 // 10**6:  # every score is then exact as a double
        weights = weights.astype(np.float64)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(texts), k)
        for batch in batches:
            _visit_strata(batch, used, weights, best)
        yield pa.record_batch([best.items, pa.array(best.docs, pa.int64()), best.scores], names=["item", "doc_id", "score"])

    ranks = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (index.strata.mapInArrow(visit, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k))


class _Best:
    """The best documents so far for each searched text, and the score that a
    document needs to be among them."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.items = self.scores = np.zeros(0, np.int64)
        self.docs = np.zeros(0, object)

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        items, scores = np.append(self.items, items), np.append(self.scores, scores)
        docs = np.append(self.docs, docs)
        known = np.array([-1 << 63 if d is None else d for d in docs], np.int64)
        order = np.lexsort((known, -scores, items))
        items, scores, docs = items[order], scores[order], docs[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        last = place == self.k - 1
        self.least[items[last]] = np.maximum(self.least[items[last]], scores[last])
        kept = place < self.k
        self.items, self.scores, self.docs = items[kept], scores[kept], docs[kept]


def _visit_strata(batch: pa.RecordBatch, used: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Score the documents of a batch of strata that can be among the best."""
    term, tf, holders = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3, 4))
    stratum = batch.column(2).value_parent_indices().to_numpy()
    m = batch.column(0).to_numpy()[stratum]
    impact = 10**9 * tf // (1000 * tf + 8 * m)
    column = np.searchsorted(used, term)
    searched = used[np.minimum(column, len(used) - 1)] == term if len(used) else np.zeros(len(term), bool)
    runs = np.searchsorted(stratum, np.arange(len(batch) + 1))
    places = batch.column(5).flatten().to_numpy()
    place_ends = np.append(0, np.cumsum(holders))
    bounds = np.zeros((len(batch), weights.shape[1]), weights.dtype)
    for first in range(0, len(batch), 256):
        a, b = runs[first], runs[min(first + 256, len(batch))]
        own = np.flatnonzero(searched[a:b]) + a
        largest = np.zeros((min(256, len(batch) - first), len(used)), weights.dtype)
        largest[stratum[own] - first, column[own]] = impact[own]  # the last run of a term has its largest tf
        bounds[first:first + 256] = largest @ weights
    for s in np.argsort(-bounds.max(1, initial=0), kind="stable"):
        live = np.flatnonzero(bounds[s] >= best.least)
        if not len(live):
            continue
        docs = batch.column(1)[int(s)].values
        own = np.flatnonzero(searched[runs[s]:runs[s + 1]]) + runs[s]
        here, local = np.unique(column[own], return_inverse=True)
        impacts = np.zeros((len(docs), len(here)), weights.dtype)
        at = np.repeat(place_ends[own], holders[own]) + _within(holders[own])
        impacts[places[at], np.repeat(local, holders[own])] = np.repeat(impact[own], holders[own])
        scores = (impacts @ weights[np.ix_(here, live)]).astype(np.int64)
        if len(docs) > best.k:
            least = np.partition(scores, len(docs) - best.k, 0)[len(docs) - best.k]
            best.least[live] = np.maximum(best.least[live], least)
        doc, item = np.nonzero(scores >= best.least[live])
        if len(doc):
            best.add(live[item], np.array(docs.to_pylist(), object)[doc], scores[doc, item])


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``sizes`` in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
