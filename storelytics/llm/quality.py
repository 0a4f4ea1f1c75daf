"""A quality classifier: boosted trees over statistics of each whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.llm.boosting import BoostedTrees, fit_trees
from storelytics.llm.textspans import row_blocks, text_bytes, word_spans

#: Groups of bytes whose share of a text is a statistic.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n\r",
    "stop": b".",
    "comma": b",;:",
    "exclaim": b"!?",
    "pipe": b"|/\\",
    "symbol": b"#$%&*+=@^_~",
    "bracket": b"<>()[]{}\"'`",
    "hyphen": b"-",
    "other": bytes(range(128, 256)),
}
STATISTICS = [*BYTE_GROUPS, "bytes", "words", "word_length", "distinct_words", "same_as_last",
              "same_two_ago", "most_common_word", "words_per_line", "words_ending_in_letter",
              "words_starting_upper", "one_letter_words"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all zero for an empty or NULL one."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), len(STATISTICS)))
    at = {name: k for k, name in enumerate(STATISTICS)}
    group = np.zeros(256, np.int64)
    for k, members in enumerate(BYTE_GROUPS.values()):
        group[list(members)] = k + 1
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    upper = np.zeros(256, bool)
    upper[65:91] = True
    for i, j in row_blocks(offsets):
        starts, ends, words = word_spans(data, offsets[i:j + 1])
        first = np.searchsorted(starts, offsets[i:j + 1])
        last_letter, first_upper = letter[data[ends - 1]], upper[data[starts]]
        short = ends - starts == 1
        for r in range(i, j):
            a, b = first[r - i], first[r - i + 1]
            size, n = int(offsets[r + 1] - offsets[r]), int(b - a)
            if n == 0:
                continue
            row, w = out[r], words[a:b]
            counts = np.bincount(group[data[offsets[r]:offsets[r + 1]]], minlength=len(BYTE_GROUPS) + 1)
            row[:len(BYTE_GROUPS)] = counts[1:] / size
            ordered = np.sort(w)
            edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
            row[at["bytes"]], row[at["words"]] = np.log1p(size), np.log1p(n)
            row[at["word_length"]] = (ends[a:b] - starts[a:b]).mean()
            row[at["distinct_words"]] = (len(edges) - 1) / n
            row[at["same_as_last"]] = (w[1:] == w[:-1]).sum() / n
            row[at["same_two_ago"]] = (w[2:] == w[:-2]).sum() / n
            row[at["most_common_word"]] = np.diff(edges).max() / n
            row[at["words_per_line"]] = np.log(n / (1 + counts[1 + at["newline"]]))
            row[at["words_ending_in_letter"]] = last_letter[a:b].mean()
            row[at["words_starting_upper"]] = first_upper[a:b].mean()
            row[at["one_letter_words"]] = short[a:b].mean()
    return out


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from: those whose
    CRC-32 of the decimal doc_id is divisible by 5 (never a NULL doc_id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """A model of ``labels.quality`` (0 or 1) fitted to documents that are not held out.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    ids: the only sample here, and its statistics (a few MB) all that reaches the
    driver. Rows with a NULL label or doc_id are left out."""
    @F.arrow_udf("array<double>")
    def statistics(text: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(text)), pa.list_(pa.float64()))

    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
              .where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(max_rows)
            .select("doc_id", "quality", statistics("text").alias("x")).toArrow().sort_by("doc_id"))
    x = np.array(rows["x"].to_pylist(), float).reshape(len(rows), len(STATISTICS))
    return fit_trees(x, np.array(rows["quality"].to_pylist(), float))


def quality_score(model: BoostedTrees, text: str = "text") -> Column:
    """The model's probability that a text is of good quality (label 1)."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(column)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if the score reaches ``threshold``)
    for every row of ``docs``; empty and NULL texts get a score too."""
    model = train_quality(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``, unchanged."""
    score = quality_score(train_quality(docs, labels))
    return (docs.select(F.struct("*").alias("row"), score.alias("score"))
            .where(F.col("score") >= threshold).select("row.*"))
