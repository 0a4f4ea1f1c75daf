"""Removing passages that documents repeat, by content-defined chunking.

A gear rolling hash looks at the last bytes before every word end. A word end
whose hash is the smallest among its neighbours is a boundary, so the same passage
has the same boundaries wherever it stands, and text inserted before it moves none
of them. A chunk goes from one boundary to the first one at least ``chunk_words``
words on; equal chunks in different documents have equal digests. Scripts without
spaces have no word ends: there, the hash itself picks about every eighth character
as the end of a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.llm.textspans import BLOCK, row_blocks, text_bytes, word_spans
from storelytics.runtime import materialize

#: Bytes that the rolling hash depends on.
_GEAR_BYTES = 24
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
#: Every run of so many word ends has a boundary.
_NEIGHBOURS = 8
#: Words of more bytes are cut where the hash says so.
_LONG_WORD = 64
#: A digest with more than one in so many chunks is looked up without a shuffle.
_FREQUENT = 1000


def gear_hashes(data: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """The rolling hash ``h = 2 h + gear[byte]`` at each of ``ends``, over the last
    ``_GEAR_BYTES`` bytes (fewer at the beginning of the text at ``start``)."""
    h = np.zeros(len(ends), np.uint32)
    for back in range(_GEAR_BYTES):
        at = ends - 1 - back
        h += np.where(at >= start, _GEAR[data[np.maximum(at, start)]], 0).astype(np.uint32) << np.uint32(back)
    return h & np.uint32((1 << _GEAR_BYTES) - 1)


def boundaries(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest of some ``_NEIGHBOURS`` in a row."""
    if len(hashes) < _NEIGHBOURS:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, _NEIGHBOURS)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def unit_ends(data: np.ndarray, start: int, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ends of a text's words, and places within its long ones."""
    places = [ends]
    for end, size in zip(ends[sizes > _LONG_WORD].tolist(), sizes[sizes > _LONG_WORD].tolist(), strict=True):
        for a in range(end - size + 1, end, BLOCK):
            at = np.arange(a, min(a + BLOCK, end))
            at = at[data[at] & 0xC0 != 0x80]  # between two characters
            places.append(at[gear_hashes(data, at, start) >> np.uint32(_GEAR_BYTES - 3) == 0])
    return np.sort(np.concatenate(places)) if len(places) > 1 else ends


def text_hash(docs: DataFrame) -> Column:
    """What tells rows of one doc_id apart: a hash of the text, or 0 if no doc_id
    of ``docs`` repeats, which keeps the many chunks small."""
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text")


def chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    """doc_id, text_hash, digest, and the bytes from ``begin`` to ``end``, of each chunk of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            rows, digests, begins, stops = [], [], [], []
            for i, j in row_blocks(offsets):
                starts, ends, _ = word_spans(data, offsets[i:j + 1])
                first = np.searchsorted(ends, offsets[i:j + 1], "right")
                for r in range(i, j):
                    start, own = int(offsets[r]), slice(first[r - i], first[r - i + 1])
                    units = unit_ends(data, start, ends[own], ends[own] - starts[own])
                    marks = boundaries(gear_hashes(data, units, start))
                    after = np.searchsorted(marks, marks + chunk_words)
                    marks, after = marks[after < len(marks)], marks[after[after < len(marks)]]
                    a, b = units[marks], units[after]
                    text = data[start:int(offsets[r + 1])].tobytes()
                    digests += [xxhash.xxh3_128_digest(text[x - start:y - start])
                                for x, y in zip(a.tolist(), b.tolist(), strict=True)]
                    rows += [r] * len(a)
                    begins.append(a - start)
                    stops.append(b - start)
            yield pa.record_batch(
                [*(batch.column(c).take(pa.array(rows, pa.int64())).cast(pa.int64()) for c in (0, 1)),
                 pa.array(digests, pa.binary()),
                 *(pa.array(np.concatenate(x) if x else [], pa.int32()) for x in (begins, stops))],
                names=["doc_id", "text_hash", "digest", "begin", "end"])

    return (docs.where("doc_id IS NOT NULL").select("doc_id", text_hash(docs).alias("text_hash"), "text")
            .mapInArrow(cut, "doc_id long, text_hash long, digest binary, begin int, end int"))


def repeated_passages(docs: DataFrame, chunk_words: int = 28) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that a document with a smaller doc_id has too.

    Returns doc_id, text_hash (see the function of that name), begin and end (bytes
    of the UTF-8 text), and first_doc_id, the smallest doc_id that has the
    passage's first chunk and keeps it. Chunks that overlap are one passage. Every
    repeated passage of 50 words or more is found, up to the words before its
    first and behind its last boundary; shared text of fewer than ``chunk_words``
    words is not. Repeats within one document do not count. Empty and NULL texts
    have no passages, and rows with a NULL doc_id take no part. Rows that repeat a
    doc_id count as one document, but each text has its own passages."""
    found = materialize(chunks(docs, chunk_words), "text-chunks")
    shared = materialize(found.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n")).where("n > 1"), "shared-chunks")
    many = F.col("n") > found.count() / _FREQUENT  # so there are fewer than _FREQUENT such digests
    frequent = F.broadcast(shared.where(many))
    repeats = found.join(frequent, "digest").unionByName(
        found.join(frequent, "digest", "left_anti").join(shared.where(~many), "digest"))
    repeats = repeats.where("doc_id != first_doc_id").drop("digest", "n").distinct()
    text = ["doc_id", "text_hash"]
    in_order = Window.partitionBy(*text).orderBy("begin", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("new", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*text, "passage")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                 F.min(F.struct("begin", "first_doc_id"))["first_doc_id"].alias("first_doc_id"))
            .select(*text, "begin", "end", "first_doc_id"))


def drop_repeated_passages(docs: DataFrame, chunk_words: int = 28) -> DataFrame:
    """``docs`` whose texts lack the passages that an earlier document has too.

    All other columns and rows stay as they are."""
    spans = (repeated_passages(docs, chunk_words).groupBy(F.col("doc_id").alias("_doc_id"), "text_hash")
             .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")))

    @F.arrow_udf("string")
    def without(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, cut in zip(text.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
            kept, start = [], 0
            for span in cut or []:
                kept.append(t[start:span["begin"]])
                start = span["end"]
            out.append(t and b"".join([*kept, t[start:]]))
        return pa.array(out, pa.binary()).cast(pa.string())

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), text_hash(docs).alias("_hash"))
    joined = rows.join(spans, (F.col("_id") == F.col("_doc_id")) & (F.col("_hash") == F.col("text_hash")), "left")
    return joined.select(F.col("row").withField("text", F.when(
        F.col("spans").isNull(), F.col("row.text")).otherwise(without("row.text", "spans"))).alias("row")
    ).select("row.*")
