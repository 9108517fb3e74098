"""Web archives: pages written as WARC records and read back piece by piece.

A payload above the size of a segment is written as a response and continuation records, each with its
segment number, so no record is ever built or read whole. Reading gives a table of chunks: one row per
record identifier and chunk number, with the digest of the payload so far. Its last row has the
digest of the whole. Archives are read and written by Spark, in any store that it reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.tables import read, stored
from tickerscope.workspace import run_folder

#: Bytes of payload in one record, and in one chunk of the table that is read back.
SEGMENT = 1 << 20
#: Payloads of fewer bytes are kept each time they occur.
LEAST_REVISIT = 1000
CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk long, is_last boolean, "
          "payload_bytes long, payload_sha1 string, data binary")


def header(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that aren't null, each ended; line breaks in a value become spaces."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(CRLF)),
                                 F.lit("")) for name, value in fields])


def with_original(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, sha1`` and ``original``: the largest page_id with an equal payload.

    ``original`` is null for small payloads and for those that occur once.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = (own.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("sha1")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1"))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    return own.join(stored(repeated.drop("pages"), "warc/repeated"), "sha1", "left")


def records(pages: DataFrame, at: datetime, segment: int = SEGMENT) -> DataFrame:
    """One row of bytes per WARC record of ``pages`` (``page_id, url, html``).

    Of equal payloads of :data:`LEAST_REVISIT` bytes or more only that of the largest page_id is written,
    as a response; the other pages revisit it. A null html is an empty payload.
    """
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    size = F.octet_length("payload")
    parts = F.when(revisit, 1).otherwise(F.greatest(F.ceil(size / segment), F.lit(1))).cast("int")
    each = (with_original(pages).withColumn("revisit", revisit).withColumn("parts", parts)
            .withColumn("part", F.explode(F.sequence(F.lit(1), "parts"))))
    first, many = F.col("part") == 1, F.col("parts") > 1
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    header(("Content-Length", size)), F.lit(CRLF))
    block = F.concat(F.when(first, F.encode(http, "UTF-8")).otherwise(F.encode(F.lit(""), "UTF-8")),
                     F.when(F.col("revisit"), F.encode(F.lit(""), "UTF-8"))
                     .otherwise(F.substring("payload", (F.col("part") - 1) * segment + 1, F.lit(segment))))
    each = each.withColumn("block", block)
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    record_id = F.when(first, name(F.col("page_id"))).otherwise(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "part", F.lit(">")))
    head = F.concat(F.lit(f"WARC/1.1{CRLF}"), header(
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(f"{at:%Y-%m-%dT%H:%M:%SZ}")),
        ("WARC-Target-URI", F.when(first, F.col("url"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "sha1"))),
        ("WARC-Profile", F.when(first & F.col("revisit"), F.lit(SAME_PAYLOAD))),
        ("WARC-Refers-To", F.when(first & F.col("revisit"), name(F.col("original")))),
        ("WARC-Segment-Number", F.when(many, F.col("part"))),
        ("WARC-Segment-Origin-ID", F.when(~first, name(F.col("page_id")))),
        ("WARC-Segment-Total-Length", F.when(many & (F.col("part") == F.col("parts")), size + F.octet_length(http))),
        ("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.octet_length("block"))), F.lit(CRLF))
    return each.select(F.concat(F.encode(head, "UTF-8"), "block").alias("record"))


def write_archives(pages: DataFrame, folder: str, segment: int = SEGMENT) -> None:
    """Write ``pages`` to gzipped WARC files in ``folder``, one for each task."""
    rows = records(pages, datetime.now(timezone.utc), segment)
    # The writer ends each row with one line break; a record ends with two.
    text = F.concat("record", F.encode(F.lit(CRLF), "UTF-8")).cast("string")
    rows.select(text).write.option("lineSep", CRLF).option("compression", "gzip").text(folder)


class Reader:
    """Turns the lines of an archive, in order, into rows of the chunk table."""

    def __init__(self, chunk: int, with_data: bool):
        self.chunk, self.with_data = chunk, with_data
        self.rows: list[tuple] = []
        self.restart()

    def restart(self) -> None:
        """Forget a record that the last file broke off."""
        self.fields: dict[str, str] | None = None
        self.inside, self.http, self.left = False, False, 0
        self.origin = None

    def line(self, line: bytes) -> None:
        if self.inside:
            self.block(line)
        elif self.fields is None:
            self.fields = {} if line.startswith(b"WARC/") else None
        elif line:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.fields[name.strip().lower()] = value.strip()
        else:
            self.begin()

    def begin(self) -> None:
        """The header is complete: start a payload, or go on with the one that this record continues."""
        fields = self.fields
        self.left, self.inside = int(fields.get("content-length", 0)), True
        if self.origin is None or fields.get("warc-segment-origin-id") != self.origin["warc-record-id"]:
            self.end_payload()
            self.origin, self.declared = fields, None
            self.sha1, self.size, self.number, self.held = hashlib.sha1(), 0, 0, bytearray()
            self.unsent = 0
            self.http = fields.get("content-type", "").startswith("application/http")
        if self.left == 0:
            self.end_record()

    def block(self, line: bytes) -> None:
        """A line of a record's block, without the line break that may belong to it."""
        piece = line[:self.left] if len(line) >= self.left else (line + b"\r\n")[:self.left]
        self.left -= len(piece)
        if not self.http:
            self.payload(piece)
        elif not line:
            self.http = False
        elif line.lower().startswith(b"content-length:"):
            self.declared = int(line.split(b":")[1])
        if self.left == 0:
            self.end_record()

    def payload(self, piece: bytes) -> None:
        for at in range(0, len(piece), self.chunk):
            part = piece[at:at + self.chunk]
            if self.unsent and self.unsent + len(part) > self.chunk:
                self.send(False)
            self.sha1.update(part)
            self.size += len(part)
            self.unsent += len(part)
            if self.with_data:
                self.held += part

    def send(self, last: bool) -> None:
        fields, revisit = self.origin, self.origin.get("warc-type") == "revisit"
        size = self.declared if revisit and self.declared is not None else self.size
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else self.sha1.hexdigest()
        self.rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                          fields.get("warc-refers-to"), self.number, last, size, digest, bytes(self.held) if self.with_data else None))
        self.number, self.unsent, self.held = self.number + 1, 0, bytearray()

    def end_record(self) -> None:
        segmented = "warc-segment-number" in self.fields and "warc-segment-total-length" not in self.fields
        self.inside, self.http, self.fields = False, False, None
        if not segmented:
            self.end_payload()

    def end_payload(self) -> None:
        if self.origin is not None:
            self.send(True)
            self.origin = None


def read_archives(spark: SparkSession, folder: str, chunk: int = SEGMENT, with_data: bool = True) -> DataFrame:
    """The gzipped WARC files in ``folder`` as a table of chunks of at most ``chunk`` bytes of payload.

    ``payload_bytes`` and ``payload_sha1`` cover the payload up to and including the chunk; a revisit has one
    row without data, with the size and digest that it declares. An HTTP header isn't part of the payload.
    Segments of a payload follow each other in one file. A payload that its file breaks off has no last row.
    ``with_data`` off leaves out the bytes. Memory holds a few chunks and one run of payload without a line break (CRLF).
    """
    lines = (spark.read.option("lineSep", CRLF).option("pathGlobFilter", "*.gz").text(folder)
             .select(F.col("value").cast("binary").alias("line"), F.xxhash64("_metadata.file_path").alias("file")))
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[f.split()[1]] for f in CHUNKS.split(", ")]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, file = Reader(chunk, with_data), None
        for batch in batches:
            for own, line in zip(batch["file"].to_pylist(), batch["line"]):
                if own != file:
                    reader.restart()
                    file = own
                reader.line(line.as_py())
                if len(reader.rows) * (chunk if with_data else 1) > 16 * SEGMENT:
                    yield table(reader)
            yield table(reader)

    def table(reader: Reader) -> pa.RecordBatch:
        rows, reader.rows = reader.rows, []
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return lines.mapInArrow(chunks, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive tells it: size and digest of the payload, and the page that it repeats."""
    archives = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read(spark, folder, "pages"), archives)
    page = lambda uri: F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, archives, with_data=False).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
