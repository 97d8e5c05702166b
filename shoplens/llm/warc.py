"""Web archives in which a repeated payload is stored once.

``write_archive`` shuffles only the headers of the pages (payload digest, size, id), finds the original of
every digest, and writes one record a page: a ``response`` with its payload, or a ``revisit`` that refers to
the original. ``read_archive`` reads the records back in splits of any size.

Records are told apart by the line that opens them, after an empty one. A payload that holds such a line itself,
or begins with it, is stored with chunked transfer encoding, cut inside the line. Null pages are empty ones. Rows with the same id and the same
payload can't be told apart and are all responses, and so is a page without an id.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import staged, staging_path
from shoplens.llm.words import bounded

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(batches):
    for batch in bounded(batches, "payload"):
        payloads = [p or b"" for p in batch.column("payload").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("content"), pa.array([len(p) for p in payloads], pa.int64()), pa.array(map(digest, payloads), pa.string())],
            ["page_id", "content", "bytes", "digest"],
        )


def record(page_id: int | None, url: bytes | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One record, without the two empty lines that end it."""
    name = lambda i: f"<urn:x-page:{'none' if i is None else i}>"
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    if END + VERSION in END + payload:  # the HTTP header ends in END
        http.append("Transfer-Encoding: chunked")
    http_head = "\r\n".join(http).encode() + END
    body = b"" if refers_to is not None else chunked(payload) if len(http) > 2 else payload
    head = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {quote_from_bytes(url or b'about:blank', safe=bytes(range(33, 127)))}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_head) + len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return VERSION + "\r\n".join(head).encode() + END + http_head + body


def chunked(payload: bytes) -> bytes:
    """HTTP chunks that each end inside an opening line, so that none is left whole."""
    parts = payload.replace(VERSION, VERSION[:4] + b"\0cut\0" + VERSION[4:]).split(b"\0cut\0") if b"\0cut\0" not in payload else [payload[i : i + 8] for i in range(0, len(payload), 8)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts if p) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (line := body.index(b"\r\n", at)) and (size := int(body[at:line], 16)):
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
    return b"".join(parts)


def parse(piece: bytes) -> tuple[int | None, int, str, str, int | None, bytes]:
    """Page id, payload bytes, payload digest, type, original's page id and payload of a record."""
    head, _, block = piece.removeprefix(VERSION).partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    block = block[: int(fields["Content-Length"])]
    http, _, body = block.partition(END)
    payload = unchunked(body) if b"Transfer-Encoding: chunked" in http else body
    page = lambda text: int(m[1]) if (m := re.search(r":(-?\d+)>$", text)) else None
    stored = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest(payload) != stored:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page(fields["WARC-Record-ID"]), len(payload), stored, fields["WARC-Type"], page(fields.get("WARC-Refers-To", "")), payload


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archive files under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is the original. If that row is
    repeated, every copy of it is stored as an original. Originals with revisits are written before their revisits look
    them up, so that Spark can split the join of a payload that very many pages share.
    """
    payload, content = F.col("html").cast("binary"), F.xxhash64("html")
    heads = pages.select("page_id", content.alias("content"), payload.alias("payload"))
    heads = staged(heads.mapInArrow(_headers, "page_id long, content long, bytes long, digest string"), "warc-headers")
    firsts = heads.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    firsts = staged(firsts.where("last > refers_to").drop("last"), "warc-originals")
    again = heads.where(F.col("bytes") >= least_bytes).join(firsts, "digest").where("page_id > refers_to")
    revisits = staged(again.select("page_id", "content", "refers_to").distinct(), "warc-revisits")

    written = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches):
        for batch in bounded(batches, "payload"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")))
            made = [record(page, url, html or b"", refers_to, written) for page, url, html, refers_to in rows]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    known = pages.select("page_id", F.col("url").cast("binary").alias("url"), payload.alias("payload"), content.alias("content"))
    known = known.join(revisits, ["page_id", "content"], "left").select("page_id", "url", "payload", "refers_to")
    lines = known.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", END.decode()).text(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record under ``path``; with ``payloads``, a revisit's own payload is empty."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][: 6 if payloads else 5]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def rows(batches):
        for batch in bounded(batches, "value"):
            columns = list(zip(*map(parse, batch.column("value").to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(columns, kinds, names)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    pieces = spark.read.option("lineSep", (END + VERSION).decode()).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value")).mapInArrow(rows, schema)


def with_original_sizes(records: DataFrame) -> DataFrame:
    """``records`` in which a revisit has the payload size of the response that it refers to."""
    originals = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_digest"), F.col("payload_bytes").alias("full"))
    revisits = records.where("record_type = 'revisit'").join(originals.distinct(), ["refers_to", "payload_digest"])
    revisits = revisits.select(*[F.col("full").alias(c) if c == "payload_bytes" else c for c in records.columns])
    return records.where("record_type = 'response'").unionByName(revisits)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and report the records read back."""
    path = staging_path(spark, "warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return with_original_sizes(staged(read_archive(spark, path), "warc-records"))
