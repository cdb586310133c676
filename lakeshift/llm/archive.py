"""Content-addressed web archive in WARC files.

Payload bytes are stored once: of records with equal payloads one is a
``response`` with the bytes, the others are ``revisit`` records that name it and
have headers only.  Spark's text writer makes the files, so they can lie in any
store that Spark reaches.  Reading goes by each record's stated length and
verifies every payload against its digest; joins then give every record its
payload back.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import broadcast_narrow

#: Smaller payloads are stored as often as they occur: a reference would save nothing.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = ("record_id string, page_id long, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, header string, payload binary")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages`` (page_id long, url, html) below ``path``.

    The payload is the html in UTF-8, empty if missing.  Of equal payloads of
    ``REVISIT_BYTES`` or more, the row with the largest ``page_id`` is the response
    (each row, if several have it), and rows without an id are never revisits.
    Line breaks and spaces in an address are percent-encoded.  ``captured`` is the
    records' date.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    repeated = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null"))
    rows = rows.join(broadcast_narrow(repeated.select("digest", "first_id"), 100), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False))
    address = F.coalesce("url", F.lit(""))
    for character, code in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A")):
        address = F.replace(address, F.lit(character), F.lit(code))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))), line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", address), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Page-ID", F.col("page_id")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)),
                                 line("WARC-Refers-To", _record_id(F.col("first_id"), F.col("digest")))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"),
        http, F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n"))
    # A record ends with two line breaks; the writer adds the second.
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Header text, header fields and payload of each WARC record in ``stream``."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = []
        while (text := stream.readline()) not in (b"\r\n", b""):
            lines.append(text)
        fields = dict(x.decode("utf-8").rstrip("\r\n").split(": ", 1) for x in lines)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{fields['WARC-Record-ID']} is cut short")
        yield (version + b"".join(lines)).decode("utf-8"), fields, block.partition(b"\r\n\r\n")[2]


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for header, fields, payload in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = kind == "response"
                if response and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't have its digest")
                page_id = fields.get("X-Page-ID")
                rows.append((fields["WARC-Record-ID"], page_id and int(page_id), kind, fields.get("WARC-Refers-To"),
                             digest, len(payload) if response else None, header,
                             payload if response and with_payload else None))
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archive at ``path``, payloads verified.

    Columns ``record_id, page_id, record_type, refers_to, payload_digest,
    payload_bytes, header, payload``; ``header`` is the exact text of the record's
    header.  Revisits have no payload or size of their own.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], _RECORD).schema)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda batches: _read(batches, with_payload, schema), _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with every revisit's missing values filled in, and ``refers_to`` as the response's page id."""
    filled = [c for c in ("payload_bytes", "payload") if c in records.columns]
    # Responses that repeat a record id come from repeated rows: any of them will do.
    responses = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("of"))
                 .agg(F.first("page_id").alias("first_id"), *[F.first(c).alias(f"first_{c}") for c in filled]))
    joined = records.join(responses, F.col("refers_to") == F.col("of"), "left")
    return (joined.withColumns({c: F.coalesce(c, f"first_{c}") for c in filled} | {"refers_to": F.col("first_id")})
            .select(records.columns))
