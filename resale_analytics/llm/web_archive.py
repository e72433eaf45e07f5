"""WARC archives: write captures as transactions, read them back, and assemble each capture into one row.

A capture is three records: the request, the response (or a revisit of an
earlier response with the same payload), and metadata. The request and the
metadata name the response in WARC-Concurrent-To, which is how ``transactions``
joins them again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.shared import written

CRLF = "\r\n"
VERSION = "WARC/1.1"
#: Payload characters that one archive file holds at most, unless a single capture has more.
FILE_CHARS = 32 << 20

RECORDS = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
           "payload_digest string, http_length long, length long, block_digest string, payload string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, of the payload in UTF-8: four digits for each five hex digits."""
    sha1 = F.sha1(payload.cast("binary"))
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record as text; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF))
    return F.concat(F.lit(VERSION + CRLF), F.concat_ws("", *lines), size, F.lit(CRLF), block)


def capture_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                    least_bytes: int = 0) -> DataFrame:
    """Column ``value``: the three records of each page's capture, as text.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest key is written as response and the others as revisits
    that refer to it. A null payload counts as empty and a null URL is left out.

    Record ids hold the row's number and end in its key, so each row is a
    capture of its own, also where keys repeat or are null (the largest). The
    rows are read twice and must come in the same order, as a stored table's do.
    WARC-Date is the time of this call.
    """
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(url).alias("url"),
                        payload.alias("payload"), payload_digest(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    firsts = written(pages.sparkSession, rows.where(F.col("bytes") >= least_bytes)
                     .groupBy(F.col("digest").alias("of")).agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "repeated_payloads")
    rows = rows.join(firsts, (F.col("digest") == F.col("of")) & (F.col("bytes") >= least_bytes), "left")

    again = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    digest = F.concat(F.lit("sha1:"), "digest")
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    name = lambda kind, of="": F.concat(F.lit(f"<urn:capture:{kind}:"), text(f"{of}row"), F.lit(":"), text(f"{of}id"), F.lit(">"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                      F.col("bytes").cast("string"), F.lit(CRLF + CRLF))
    main = _record([
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", name("response")), ("WARC-Date", now),
        ("WARC-Target-URI", _one_line("url")), ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", F.when(again, name("response", "first."))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.concat(answer, F.when(again, "").otherwise(F.col("payload"))))
    request = _record([
        ("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("request")), ("WARC-Date", now), ("WARC-Concurrent-To", name("response")),
        ("WARC-Target-URI", _one_line("url")), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(_one_line("url"), F.lit("/")), F.lit(f" HTTP/1.1{CRLF}{CRLF}")))
    metadata = _record([
        ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("metadata")), ("WARC-Date", now), ("WARC-Concurrent-To", name("response")),
        ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-key: "), text("id"), F.lit(CRLF)))
    return rows.select(F.concat_ws(CRLF + CRLF, request, main, metadata).alias("value"))


def _one_line(column: str) -> Column:
    return F.regexp_replace(column, r"[\r\n]+", " ")


def write_archives(pages: DataFrame, path: str, file_rows: int | None = None, **names: str | int) -> None:
    """Write the captures of ``pages`` as uncompressed WARC files in the folder ``path``.

    ``file_rows`` limits the captures in a file; by default it follows from
    their mean size, so that a file fits in a reader's memory.
    """
    if file_rows is None:
        html = str(names.get("html", "html"))
        mean = pages.select(F.avg(F.coalesce(F.octet_length(html), F.lit(0)))).first()[0] or 1
        file_rows = max(1, int(FILE_CHARS / (mean + 1000)))
    (capture_records(pages, **names).write.option("lineSep", CRLF + CRLF)
     .option("maxRecordsPerFile", file_rows).text(path))


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their declared lengths; payload is what follows the HTTP headers."""
    at, end = 0, len(content)
    while at < end:
        head = content.find(b"\r\n\r\n", at)
        if head < 0 or not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        headers = _fields(content[at:head])
        start, size = head + 4, int(headers["content-length"])
        block = content[start:start + size]
        if len(block) < size:
            raise ValueError(f"the record at byte {at} is cut short")
        http, payload = {}, block
        if headers.get("content-type", "").startswith("application/http"):
            split = block.find(b"\r\n\r\n")
            http, payload = _fields(block[:split]), block[split + 4:]
        declared = http.get("content-length")
        yield (headers["warc-type"], headers["warc-record-id"], headers.get("warc-concurrent-to"),
               headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-payload-digest"),
               int(declared) if declared else None, len(payload),
               base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload)
        at = start + size + 4


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(CRLF)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files in ``path``; without ``payloads``, only responses lose their text.

    Length and digest are taken from the bytes read, not from the headers.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64() if c.endswith(" long") else pa.string() for c in RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for *fields, payload in parse_records(content.as_buffer().to_pybytes()):
                    shown = payloads or fields[0] not in ("response", "revisit")
                    rows.append((*fields, payload.decode("utf-8", "replace") if shown else None))
                    size += len(payload) if shown else 0
                    if len(rows) >= 5000 or size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, and the structs response, request and metadata.

    Records meet under the id that WARC-Concurrent-To names; a response or
    revisit stands under its own. A missing part is null. Of records that
    repeat a part of one capture, that with the largest record id stays.
    """
    part = F.struct("record_id", *[c for c in records.columns if c not in ("record_id", "concurrent_to")])
    own = F.col("type").isin("response", "revisit")
    pick = lambda when: F.max(F.when(when, part))
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(pick(own).alias("response"), pick(F.col("type") == "request").alias("request"),
                 pick(F.col("type") == "metadata").alias("metadata")))
