"""Packing tokenized documents into training sequences with little padding.

A document's tokens fill whole sequences first; what is left of it is one piece
shorter than a sequence, or, for one document in sixteen, a few pieces whose
lengths are powers of two and which fill the gaps between the others. The
histogram of the pieces, at most one row per length, is solved as a
cutting-stock problem, and its patterns are dealt to the pieces by their rank
among pieces of equal length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.llm import cutting_stock
from storelytics.runtime import materialize

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
_RANK_PARTS = 64
#: One document in so many ends in pieces of powers of two.
_FINELY_CUT = 16


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str):
    """A byte-level BPE tokenizer file as a tiktoken encoding.

    Both libraries give the same ids; this one is several times faster. Only
    files with the vocabulary, merges in the order of their ids and the split
    pattern of the first such tokenizers are accepted."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): n for token, n in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(
        os.path.basename(path), mergeable_ranks=ranks, special_tokens=special,
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function that gives the ids of a text by a tokenizer file.

    The faster library gives up on long runs of white space; such texts are
    encoded by the library that the file was made for."""
    from tokenizers import Tokenizer

    encoding = load_tokenizer(path)
    patient = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(patient().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """The pieces of each document: whole sequences, then the rest.

    A document is the ids of its text followed by id 0. Special tokens that a
    text spells out get their own id. ``tokenizer`` is the path of a tokenizer
    file that every executor can read."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(0)).astype("<u4")
                for start, length in _cuts(len(ids), size, zlib.crc32(ids) % _FINELY_CUT == 0):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids)))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def _cuts(tokens: int, size: int, finely: bool) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of a document."""
    start = 0
    while start < tokens:
        length = min(size, tokens - start)
        if finely and length < size:
            length = 1 << length.bit_length() - 1
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (its place there). The pieces of a sequence follow
    each other without gaps from 0. A NULL or empty text is the single id 0.
    Rows that repeat a doc_id are packed like any others."""
    pieces = materialize(token_pieces(docs, tokenizer, size), "token-pieces")
    short = pieces.where(F.col("length") < size)
    counts = np.zeros(size, np.int64)
    for length, n in short.groupBy("length").count().collect():  # fewer than `size` rows
        counts[length] = n
    slots, packed = _slots(cutting_stock.solve(counts, size))
    slots = pieces.sparkSession.createDataFrame(
        slots, "piece_length long, first_rank long, ranks long, first_sequence long, offset long")

    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(_RANK_PARTS))
    short = short.withColumn("part", part)
    before = (short.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part"))
                          - F.col("count"))
              .select(F.col("length").alias("l"), F.col("part").alias("p"), "before"))
    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "ids_crc32")
    ranked = (short.withColumn("rank", F.row_number().over(in_part) - 1)
              .join(F.broadcast(before), (F.col("length") == F.col("l")) & (F.col("part") == F.col("p")))
              .withColumn("rank", F.col("rank") + F.col("before")))
    # Both broadcast tables are bounded: a few rows for each length below `size`.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("piece_length"))
                         & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("first_rank") + F.col("ranks")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return (placed.select(*columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
                          .alias("sequence_id"), "offset")
            .unionByName(pieces.where(F.col("length") == size).select(
                *columns, (F.monotonically_increasing_id() + F.lit(packed)).alias("sequence_id"),
                F.lit(0).cast("long").alias("offset"))))


def _slots(patterns: list[cutting_stock.Pattern]) -> tuple[list[tuple[int, ...]], int]:
    """Which ranks of each length go to which sequences and where; number of sequences.

    A slot is one position of one pattern: its pieces have consecutive ranks
    and go to consecutive sequences, all at the same offset."""
    used: dict[int, int] = {}
    slots, sequences = [], 0
    for items, times in patterns:
        offset = 0
        for length in items:
            slots.append((length, used.get(length, 0), times, sequences, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequences += times
    return slots, sequences
