"""Web archives (WARC 1.1) without repeated payloads.

A payload that several pages share is stored once, as a response record; the
other pages become revisit records that refer to it.  Only headers are compared:
they are shuffled by payload digest, and the payload itself is met once more when
the response is written.  Files are compressed as a whole, so one task reads one
file as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_MAX_ID = 2 ** 63 - 1


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32: 40 hex digits, five at a time, give 4 letters each."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(*parts: Column) -> Column:
    """The same UUID for the same page, payload and copy, also when a task is repeated."""
    text = F.concat_ws("\x1f", *[F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts])
    return F.regexp_replace(F.substring(F.sha1(text), 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """One record per page, with a payload only where the page is the first to have it.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id (then url) is the response; the others revisit it.  Smaller
    payloads are always responses.  A null payload is an empty one; pages without
    an id come last.  Repeated rows give a record each.
    """
    page = F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)).alias("rank"),
                    F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(page.alias("page"), html.alias("html"), F.octet_length(html).alias("size"),
                        payload_digest(html).alias("digest"))
    alone = F.when(F.col("size") < min_bytes, F.col("page")).alias("alone")
    stored = (rows.groupBy("digest", alone)
              .agg(F.min("page").alias("page"), F.first("html").alias("html"), F.count("*").alias("rows"))
              .withColumn("copy", F.explode(F.sequence(
                  F.lit(1), F.when(F.col("alone").isNull(), 1).otherwise(F.col("rows").cast("int")))))
              .select("digest", "page", "copy", "html"))
    headers = rows.where(F.col("size") >= min_bytes).groupBy("digest", "page").agg(F.count("*").alias("rows"))
    first = headers.groupBy("digest").agg(F.min("page").alias("first"))
    revisits = (headers.join(first, "digest")
                .withColumn("from", F.when(F.col("page").eqNullSafe(F.col("first")), 2).otherwise(1))
                .where(F.col("from") <= F.col("rows"))
                .withColumn("copy", F.explode(F.sequence("from", F.col("rows").cast("int"))))
                .select("digest", "page", "copy", F.lit(None).cast("string").alias("html"), "first"))
    records = stored.withColumn("first", F.lit(None).cast(revisits.schema["first"].dataType)).unionByName(revisits)

    def identity(page: str, copy) -> Column:
        return _record_id(F.col(f"{page}.page_id"), F.col(f"{page}.url"), F.col("digest"), copy)

    return records.select(
        identity("page", F.col("copy")).alias("record_id"), F.col("page.page_id"), F.col("page.url"), "digest", "html",
        F.when(F.col("html").isNull(), identity("first", F.lit(1))).alias("refers_to"),
        F.col("first.url").alias("refers_to_url"))


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write the records of :func:`resolve_revisits` as ``.gz`` archives below ``folder``.

    ``date`` (such as ``2024-05-01T00:00:00Z``) is the capture date of all records.
    White space and control characters in a URL are escaped.
    """
    revisit = F.col("html").isNull()
    body = F.concat(F.lit(_HTTP), F.coalesce("html", F.lit("")))

    def uri(column: str) -> Column:
        return F.regexp_replace(column, r"[\x00-\x20\x7F]+", "%20")

    head = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.coalesce(uri("url"), F.lit("about:blank"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "refers_to", F.lit(">"))),
        _header("WARC-Refers-To-Target-URI", uri("refers_to_url")),
        _header("X-Page-ID", F.col("page_id")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(body)))
    (records.select(F.concat(head, F.lit("\r\n"), body).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _parse(record: bytes):
    """Headers and body once the record is complete, else None.  A record ends with an empty line."""
    head, found, body = record.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)\r?$", head)
    if not found or not length or len(body) < int(length[1]) + 4:
        return None
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, body[:int(length[1])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of compressed archives: identity, type, target, digest, reference and payload.

    Records are told apart by their declared length, so a payload may itself hold
    the text of an archive.  Revisit records have a null payload.  An archive that
    ends inside a record makes the job fail.
    """
    fragments = (spark.read.option("lineSep", VERSION).text(folder)
                 .select(F.col("value").cast("binary").alias("value")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            rows = []
            for fragment in batch.column("value"):
                piece = fragment.as_py()
                if pending is None:
                    if not piece:  # before the first record of a file
                        continue
                    pending = piece
                else:
                    pending += VERSION.encode() + piece
                parsed = _parse(pending)
                if parsed:
                    pending = None
                    fields, body = parsed
                    kind = fields.get("warc-type")
                    payload = None if kind == "revisit" else body.partition(b"\r\n\r\n")[2]
                    page = fields.get("x-page-id")
                    rows.append((fields.get("warc-record-id", "")[10:-1], kind, fields.get("warc-target-uri"),
                                 int(page) if page else None, fields.get("warc-payload-digest", "").partition(":")[2],
                                 fields["warc-refers-to"][10:-1] if "warc-refers-to" in fields else None, payload))
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[k], t) for k, t in enumerate([pa.string(), pa.string(), pa.string(), pa.int64(),
                                                                pa.string(), pa.string(), pa.binary()])],
                ["record_id", "record_type", "url", "page_id", "digest", "refers_to", "payload"])
        if pending is not None:
            raise ValueError("an archive ends inside a record")

    return fragments.mapInArrow(records, "record_id string, record_type string, url string, page_id long, "
                                         "digest string, refers_to string, payload binary")


def resolve_reading(records: DataFrame) -> DataFrame:
    """Page, payload size and digest of every record; a revisit takes them from its response."""
    measured = records.select("record_id", "record_type", "page_id", "url", "refers_to",
                              F.octet_length("payload").cast("long").alias("payload_bytes"),
                              payload_digest(F.col("payload")).alias("payload_digest"))
    responses = measured.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"),
                                 F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    revisits = (measured.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(originals, "refers_to", "left"))
    return (responses.select("page_id", "url", "payload_bytes", "payload_digest", "record_type",
                             F.lit(None).cast("long").alias("refers_to"))
            .union(revisits.select("page_id", "url", "bytes", "digest", "record_type", "original")))
