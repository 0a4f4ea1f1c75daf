"""Removing lines that many documents repeat.

The lines found in several documents are indexed by a sharded minimal perfect
hash: each shard holds the seeds of its hash and, at the place of each line, a
fingerprint, the number of documents and the last document that has the line.
Documents look their lines up in these arrays where they are read, so no text is
shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelytics.llm import perfect_hash
from storelytics.runtime import materialize

_SPACE = b" \t\n\v\f\r"
#: Bytes of arrays that documents look up in one pass.
_PASS_BYTES = 64 << 20
_SHARD_KEYS = 1 << 16
_NO_DOC = -(1 << 63)


def line_key(line: bytes, min_chars: int) -> int | None:
    """The 64-bit key of a line, or None if it is too short to count.

    White space at both ends and the case of A-Z do not matter."""
    line = line.strip(_SPACE)
    if len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_64_intdigest(line.lower())


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Key, number of documents and largest doc_id of every line that at least
    ``min_docs`` rows of ``docs`` hold."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                     for text in batch.column(1).cast(pa.binary()).to_pylist()]
            counts = [len(k) for k in found]
            flat = np.fromiter((k for s in found for k in s), np.uint64, sum(counts))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), counts)))
            yield pa.record_batch([pa.array(flat.view(np.int64)), ids.cast(pa.int64())],
                                  names=["key", "doc_id"])

    return (docs.select("doc_id", "text").mapInArrow(keys, "key long, doc_id long")
            .groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("n_docs") >= min_docs))


def line_index(lines: DataFrame) -> DataFrame:
    """Shards of a perfect hash over ``lines``: shard, size, and the arrays seeds,
    fingerprint, n_docs and last_doc as bytes."""
    shards = max(1, -(-lines.count() // _SHARD_KEYS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = table["key"].to_numpy().view(np.uint64)
        seeds = perfect_hash.build(keys)
        at = np.argsort(perfect_hash.places(keys, seeds, len(keys)))
        arrays = [seeds, keys[at], table["n_docs"].to_numpy()[at].astype(np.int64),
                  table["last_doc"].fill_null(_NO_DOC).to_numpy()[at]]
        yield pa.record_batch([table["shard"][:1].combine_chunks(), pa.array([len(keys)]),
                               *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                              names=["shard", "size", "seeds", "fingerprint", "n_docs", "last_doc"])

    return (lines.withColumn("shard", F.pmod(F.shiftright("key", 8), F.lit(shards)))
            .groupBy("shard").applyInArrow(
                lambda table: pa.Table.from_batches(build(iter(table.to_batches()))),
                "shard long, size long, seeds binary, fingerprint binary, n_docs binary, last_doc binary")
            .withColumn("shards", F.lit(shards)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text without its repeated lines, n_lines (before) and n_dropped.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold goes from all of them but the one with the largest doc_id,
    which keeps all its occurrences. Lines end at ``\\n``; an empty or NULL text
    is one empty line. A NULL doc_id is smaller than any other. Rows that repeat
    a doc_id count as several documents and keep or lose a line together.

    The index is looked up in passes of bounded size, each over the text that
    the previous ones left; one pass is enough for about three million lines."""
    spark = docs.sparkSession
    index = materialize(line_index(materialize(repeated_lines(docs, min_chars, min_docs),
                                               "repeated-lines")), "line-index")
    sizes = sorted(index.select("shard", F.expr("size * 28")).collect())
    passes: list[list[int]] = [[]]
    room = _PASS_BYTES
    for shard, size in sizes:
        if size > room and passes[-1]:
            passes.append([])
            room = _PASS_BYTES
        passes[-1].append(shard)
        room -= size
    out = docs.select("doc_id", "text", F.lit(None).cast("long").alias("n_lines"),
                      F.lit(0).cast("long").alias("n_dropped"))
    for n, shards in enumerate(passes, 1):
        rows = (index.where(F.col("shard").between(shards[0], shards[-1])).toArrow().to_pylist()
                if shards else [])
        out = out.mapInArrow(_drop_lines(spark.sparkContext.broadcast(rows), min_chars), out.schema)
        if n % 4 == 0 and n < len(passes):
            out = materialize(out, "lines-dropped")
    return out


def _drop_lines(shards, min_chars: int):
    """A function for ``mapInArrow`` that drops the lines indexed in ``shards``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = {s["shard"]: (np.frombuffer(s["seeds"], np.uint32), np.frombuffer(s["fingerprint"], np.uint64),
                               np.frombuffer(s["last_doc"], np.int64)) for s in shards.value}
        count = shards.value[0]["shards"] if arrays else 1
        for batch in batches:
            ids = batch.column(0).cast(pa.int64()).fill_null(_NO_DOC).to_numpy()
            texts = [(t or b"").split(b"\n") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            found = [(d, k, key) for d, lines in enumerate(texts) for k, line in enumerate(lines)
                     if (key := line_key(line, min_chars)) is not None]
            doc, line, keys = (np.array(x, t) for x, t in zip(
                zip(*found, strict=True) if found else ((), (), ()),
                (np.int64, np.int64, np.uint64), strict=True))
            shard = (keys.view(np.int64) >> 8) % count
            drop = np.zeros(len(keys), bool)
            for s in np.unique(shard):
                if int(s) in arrays:
                    seeds, fingerprint, last_doc = arrays[int(s)]
                    at = np.flatnonzero(shard == s)
                    place = perfect_hash.places(keys[at], seeds, len(fingerprint))
                    drop[at] = (fingerprint[place] == keys[at]) & (last_doc[place] != ids[doc[at]])
            gone = np.bincount(doc[drop], minlength=len(texts))
            lines_before = [n if n is not None else len(t)
                            for n, t in zip(batch.column(2).to_pylist(), texts, strict=True)]
            for d, k in zip(doc[drop][::-1].tolist(), line[drop][::-1].tolist(), strict=True):
                del texts[d][k]
            yield pa.record_batch(
                [batch.column(0), pa.array([b"\n".join(t) for t in texts], pa.binary()).cast(batch.column(1).type),
                 pa.array(lines_before, pa.int64()),
                 pa.array(batch.column(3).to_numpy() + gone, pa.int64())], names=batch.schema.names)

    return rows


@F.arrow_udf(StringType())
def sha256(text: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of each text."""
    return pa.array([hashlib.sha256(t or b"").hexdigest() for t in text.cast(pa.binary()).to_pylist()])
