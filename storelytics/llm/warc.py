"""Writing pages as WARC archives and reading archives back.

Reading trusts no marker on its own: a payload may contain the line that begins
a record. Tasks emit, for every place that looks like a record, where the record
would end; pointer jumping from the start of each file then keeps the places that
a chain of whole records reaches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.runtime import materialize

MAGIC = b"WARC/1.1\r\n"
_END = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8; NULL is an empty one. Of records with
    equal payloads of at least ``min_bytes`` bytes, the one with the largest
    page_id holds it (type ``response``); the others are of type ``revisit`` and
    refer to it. A NULL page_id is smaller than any other, and rows that repeat
    the largest one all hold the payload. Control characters in a url are
    written as spaces."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    held = materialize(rows.where(F.octet_length("html") >= min_bytes)
                       .groupBy(digest.alias("payload"))
                       .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                       .where("n > 1").select("payload", "holder"), "repeated-payloads")
    revisits = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    def identifier(page_id):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    def header(name, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC.decode()),
        header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        header("WARC-Record-ID", identifier(F.col("page_id"))),
        header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisits, header("WARC-Refers-To", identifier(F.col("holder")))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisits, 0).otherwise(F.octet_length("html")).cast("string")),
        F.lit("\r\n"), F.when(revisits, "").otherwise(F.col("html")))
    # Records end in two line breaks, which the text writer puts behind each row.
    (rows.withColumn("payload", digest).join(held, "payload", "left").select(record.alias("value"))
     .write.option("lineSep", _END).option("maxRecordsPerFile", 2000).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: file, position, page_id, url, record_type,
    refers_to, payload_digest and payload_bytes of its full payload.

    A revisit has the digest and size of the payload it refers to. Archives are
    not compressed and below 2 GB each; a file whose records do not follow each
    other up to its end raises an error. Payloads are checked against their
    digests."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = list(_candidates(name, content.as_buffer()))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("position", pa.int64()), ("successor", pa.int64()),
                        ("file_bytes", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("intact", pa.bool_())])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .where("length > 0"))
    found = materialize(
        files.select("path", "content")
        .mapInArrow(candidates, "file string, position long, successor long, file_bytes long, "
                    "page_id long, url string, record_type string, refers_to long, "
                    "payload_digest string, payload_bytes long, intact boolean"), "warc-candidates")
    records = found.join(reachable(found), ["file", "position"], "left_semi")
    ends = records.groupBy("file").agg(F.max("successor").alias("end"))
    broken = (files.select(F.col("path").alias("file"), "length").join(ends, "file", "left")
              .where("end IS NULL OR end != length"))
    damaged = records.where("NOT intact")
    if not broken.isEmpty() or not damaged.isEmpty():
        raise ValueError(f"damaged archives under {path}")
    full = (records.where("record_type = 'response'").groupBy("page_id")
            .agg(F.max("payload_bytes").alias("full_bytes"))
            .withColumnRenamed("page_id", "refers_to"))
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to", "left")
    columns = ["file", "position", "page_id", "url", "record_type", "refers_to", "payload_digest"]
    return (records.where("record_type != 'revisit'").select(*columns, "payload_bytes")
            .unionByName(revisits.select(*columns, F.col("full_bytes").alias("payload_bytes"))))


def reachable(found: DataFrame) -> DataFrame:
    """Places (file, position) that a chain of ``successor`` links from 0 reaches.

    In each round the reached places and those one jump behind them are reached,
    and every jump then spans twice as many records, so the rounds grow with the
    logarithm of the records in a file."""
    jumps = found.select("file", "position", "successor")
    reached = found.where("position = 0").select("file", "position")
    known = reached.count()
    while True:
        ahead = (reached.join(jumps, ["file", "position"])
                 .select("file", F.col("successor").alias("position"))
                 .join(found.select("file", "position"), ["file", "position"], "left_semi"))
        reached = materialize(reached.unionByName(ahead).distinct(), "warc-reached")
        now = reached.count()
        if now == known:
            return reached
        known = now
        onward = jumps.select("file", F.col("position").alias("successor"),
                              F.col("successor").alias("next"))
        jumps = materialize(jumps.join(onward, ["file", "successor"])
                            .select("file", "position", F.col("next").alias("successor")), "warc-jumps")


def _candidates(name: str, content: pa.Buffer) -> Iterator[dict]:
    """Every place in a file that begins like a record and could be a whole one."""
    data = memoryview(content)
    whole = content.to_pybytes()
    position = whole.find(MAGIC)
    while position >= 0:
        body = whole.find(_END.encode(), position)
        head = whole[position + len(MAGIC):body].decode(errors="replace") if body >= 0 else ""
        fields = dict(line.split(": ", 1) for line in head.split("\r\n") if ": " in line)
        length = fields.get("Content-Length", "")
        if length.isascii() and length.isdigit():
            start = body + 4
            end = start + int(length)
            if whole[end:end + 4] == _END.encode():
                digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                revisit = fields.get("WARC-Type") == "revisit"
                yield {
                    "file": name, "position": position, "successor": end + 4, "file_bytes": len(whole),
                    "page_id": _page_id(fields.get("WARC-Record-ID")), "url": fields.get("WARC-Target-URI"),
                    "record_type": fields.get("WARC-Type"), "refers_to": _page_id(fields.get("WARC-Refers-To")),
                    "payload_digest": digest, "payload_bytes": int(length),
                    "intact": revisit or hashlib.sha1(data[start:end]).hexdigest() == digest,
                }
        position = whole.find(MAGIC, position + 1)


def _page_id(identifier: str | None) -> int | None:
    text = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text.removeprefix("-").isdigit() and text.isascii() else None
