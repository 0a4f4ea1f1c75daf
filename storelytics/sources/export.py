"""Files that the store exchanges: headed CSV for relational tables, JSON for documents.

The CSV options are chosen so reading an export back with the table's schema
gives the same rows: fields are double-quoted when needed with quotes doubled,
white space is kept, NULL is an empty unquoted field while an empty string is
a quoted "", records may span lines, and times keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.sources.model import schema

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_table_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header row per part file."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed read of a CSV export with the table's declared schema."""
    return spark.read.schema(schema(table)).options(**CSV_READ_OPTIONS).csv(path)


def write_documents_json(df: DataFrame, path: str) -> None:
    """JSON Lines with nested arrays and structs kept."""
    df.write.mode("errorifexists").json(path)


def read_documents_json(spark: SparkSession, path: str, table: str = "product_catalog") -> DataFrame:
    """Read JSON Lines documents with the declared envelope schema."""
    return spark.read.schema(schema(table)).json(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files of another system, every column as text and empty fields NULL.

    Line ends may be LF or CRLF and never become part of a value; line breaks,
    carriage returns, quotes and spaces inside quoted values stay. A quoted value
    may span lines, so each file is read by one task: large exports should come as
    several files, each with its header."""
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if not k.endswith("Format")}
    return spark.read.options(**options).csv(path)


def read_json_arrays(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Files that hold a JSON array of objects each, with the table's declared schema.

    One task reads each file, and its array must fit in that task's memory."""
    return spark.read.schema(schema(table)).json(path, multiLine=True, mode="FAILFAST")


def fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, h1, h2) that does not depend on row order: the row count
    and the sums of two differently seeded 64-bit hashes of every row. Equal
    multisets give equal fingerprints; different ones collide with negligible
    probability. One map-side global aggregate, no shuffle of the rows."""
    # Spark's row hash skips NULLs, so each column also contributes a null
    # marker; otherwise (NULL, x) and (x, NULL) would hash alike.
    cols = [F.col(c) for c in df.columns] + [F.isnull(c) for c in df.columns]
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.xxhash64(F.lit(17), *cols).cast("decimal(38,0)")).alias("h1"),
                  F.sum(F.xxhash64(F.lit(71), *cols).cast("decimal(38,0)")).alias("h2"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two DataFrames hold the same multiset of rows (by fingerprint)."""
    fa, fb = fingerprint(a).first(), fingerprint(b).first()
    return tuple(fa) == tuple(fb)
