"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.llm import (
    divergence,
    exact_dedup,
    jaccard,
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    substring_dedup,
    token_files,
    url_filter,
    warc,
)
from storelytics.runtime import run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.copy_groups(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, base_dir, "documents"),
                                 _table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return (mixing.mix_sources(_table(spark, base_dir, "documents"))
            .select("row.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken",
                    "row.source", "mix.copies"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard.near_duplicate_groups(_table(spark, base_dir, "documents"), 3, "0.9")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1,024."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), packing.default_tokenizer())


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many documents repeat, as a digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", line_dedup.sha256("text").alias("kept_sha256"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    path = run_dir(spark, "page-archives")
    warc.write_archives(_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the address rules allow or block."""
    return url_filter.judge_pages(_table(spark, base_dir, "pages"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that an earlier document has too."""
    return substring_dedup.repeated_passages(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"))


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids written to Arrow files and found there again."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, token_files.default_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
