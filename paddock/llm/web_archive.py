"""Web archives (WARC) with revisits, segmented records and chunked payloads.

Writing: one record per page. Pages with equal payloads keep the payload once;
the others are ``revisit`` records that refer to it. Payloads travel as HTTP
responses with chunked transfer framing, and a record longer than a segment is
cut into ``continuation`` records. Spark's text writer stores the records: what
it writes between rows is the blank lines that close a WARC record, so each
output file is a valid gzipped archive on whatever store the path names.

Reading: continuation records are grouped by the record they continue, put in
segment order and checked against the total length before the chunked framing is
taken off. Whole records take no part in that grouping.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Bounds the size of an archive file, which is read as a whole.
RECORDS_PER_FILE = 1_000
#: Payloads below this size are always stored.
REVISIT_BYTES = 1_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PARSED = ("record_id string, record_type string, url string, refers_to string, payload_digest string, origin_id string, "
          "segment int, total_bytes bigint, body binary")


def record(kind: str, record_id: str, date: str, body: bytes, **fields: str | int | None) -> bytes:
    """One record without the blank lines that close it; fields are header names with underscores."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{name.replace('_', '-')}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write every page to archives under ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload (rows that share that id all do). A NULL
    payload is empty; a NULL id or address is left blank.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = "urn:page:{}:{}".format
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                out = []
                for page, url, payload, digest, holder in zip(*(c.to_pylist() for c in part.columns)):
                    own = name("" if page is None else page, digest)
                    about = {"WARC_Target_URI": url, "WARC_Payload_Digest": f"sha1:{digest}"}
                    if holder is not None and holder != page:
                        out.append(record("revisit", own, date, b"", **about, WARC_Refers_To=f"<{name(holder, digest)}>",
                                          WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
                        continue
                    body = HTTP + chunked(payload)
                    pieces = [body[i:i + SEGMENT_BYTES] for i in range(0, len(body), SEGMENT_BYTES)]
                    about["Content_Type"] = "application/http;msgtype=response"
                    out.append(record("response", own, date, pieces[0], **about, WARC_Segment_Number=1 if len(pieces) > 1 else None))
                    out += [record("continuation", f"{own}:{i}", date, piece, WARC_Segment_Origin_ID=f"<{own}>", WARC_Segment_Number=i,
                                   WARC_Segment_Total_Length=len(body) if i == len(pieces) else None)
                            for i, piece in enumerate(pieces[1:], 2)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    records = rows.join(equal, "digest", "left").select("id", "url", "payload", "digest", "holder").mapInArrow(write, "value binary")
    records.select(F.col("value").cast("string")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE) \
        .option("compression", "gzip").text(path)


def parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, in the order of ``PARSED``; a record type this reader doesn't know is passed on."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.index(END.encode(), at) + len(END)
        lines = data[at:start].decode().split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}
        at = start + int(head["content-length"])
        link = lambda field: head[field].strip("<>") if field in head else None
        yield (link("warc-record-id"), head["warc-type"], head.get("warc-target-uri"), link("warc-refers-to"),
               head.get("warc-payload-digest", "").removeprefix("sha1:") or None, link("warc-segment-origin-id"),
               int(head.get("warc-segment-number", 0)), int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None,
               data[start:at])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archives: one row per response or revisit.

    Columns: record_id, record_type, url, refers_to (the record id a revisit
    names), payload_digest (as the record states it), ``payload`` (binary, without HTTP
    headers and framing) and ``complete``. A response whose segments are
    missing or don't add up to the stated length has a NULL payload and isn't complete; a
    revisit has none either.
    """
    from pyspark.sql.types import _parse_datatype_string

    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = list(to_arrow_schema(_parse_datatype_string(PARSED)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                data = value.as_py()
                records = list(parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], k.type) for i, k in enumerate(kinds)],
                                                 names=[k.name for k in kinds])

    records = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(read, PARSED)
    whole = records.where("segment = 0").withColumn("segments", F.array("body")).withColumn("complete", F.lit(True))
    first = records.where("segment = 1").drop("origin_id", "total_bytes")
    rest = records.where("segment > 1").dropDuplicates(["origin_id", "segment"]).groupBy("origin_id") \
        .agg(F.sort_array(F.collect_list(F.struct("segment", "body"))).alias("rest"), F.max("segment").alias("n"),
             F.sum(F.octet_length("body")).alias("bytes"), F.max("total_bytes").alias("total_bytes"))
    added_up = (F.col("n") == F.size("rest") + 1) & (F.col("bytes") + F.octet_length("body") == F.col("total_bytes"))
    joined = first.join(rest, first.record_id == rest.origin_id, "left") \
        .withColumn("segments", F.concat(F.array("body"), F.transform("rest", lambda s: s.body))) \
        .withColumn("complete", F.coalesce(added_up, F.lit(False)))
    columns = ["record_id", "record_type", "url", "refers_to", "payload_digest", "complete"]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                payloads = []
                for kind, complete, segments in zip(*(part.column(i).to_pylist() for i in (1, 5, 6))):
                    if kind == "revisit" or not complete:
                        payloads.append(None)
                        continue
                    head, _, body = b"".join(segments).partition(END.encode())
                    payloads.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
                yield pa.RecordBatch.from_arrays([*part.columns[:6], pa.array(payloads, pa.binary())], names=[*columns, "payload"])

    return whole.select(*columns, "segments").unionByName(joined.select(*columns, "segments")).mapInArrow(
        decode, "record_id string, record_type string, url string, refers_to string, payload_digest string, complete boolean, payload binary")
