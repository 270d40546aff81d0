"""WARC archives of web pages: write with revisit records and segments, read back whole."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.session import stored

#: Records with longer blocks are cut into a first segment and continuation records.
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 15
#: Archives hold at most about so many compressed bytes, and are written in so many parts.
ARCHIVE_BYTES = 1 << 26
PARTS_PER_ARCHIVE = 16
_END = b"\r\n\r\n"
#: The blank lines after each record, as a gzip member of their own.
_BLANK_LINES = gzip.compress(_END, mtime=0)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = ("record_id string, record_type string, page_id string, url string, refers_to string, payload_digest string, "
           "origin_id string, segment int, total_length long, block binary")


def payload_digest(payload: Column | str) -> Column:
    """SHA-1 of a binary column in base32, 32 upper-case characters."""
    # 40 hexadecimal digits are eight groups of 20 bits, and so eight groups of four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        head = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]+", head):
            return None
        at, size = line + 2, int(head, 16)
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            return None
        parts.append(body[at:at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, its transfer framing decoded."""
    head, _, body = block.partition(_END)
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields if pd.notna(v)]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", written_at: datetime | None = None,
                   segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` as archives in ``folder``, each record compressed by itself.

    An archive is closed at about ``archive_bytes``, however long its records are.

    Of rows with equal payloads, that with the largest id becomes a ``response`` record and
    the others ``revisit`` records that refer to it. Blocks over ``segment_bytes`` are cut into
    a first segment and ``continuation`` records. A NULL payload is an empty one; a NULL id or
    URL leaves its field out. Repeated rows get a record each. Other columns are ignored.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest("payload"))
    # Copies of a payload collapse before the shuffle, however many there are.
    responses = rows.groupBy("digest").agg(F.max(F.struct("id", "url", "payload")).alias("of")).select("digest", "of.*")
    chosen = rows.groupBy("digest").agg(F.max(F.struct("id", "url")).alias("of"))
    places = rows.groupBy("digest", "id", "url").agg(F.count("*").alias("n")).join(chosen, "digest")
    others = F.col("n") - F.struct("id", "url").eqNullSafe(F.col("of")).cast("long")
    revisits = places.select("digest", "id", "url", F.explode(F.array_repeat(F.lit(None).cast("binary"),
                                                                             others.cast("int"))).alias("payload"))
    rows = responses.withColumn("revisit", F.lit(False)).unionByName(revisits.withColumn("revisit", F.lit(True)))

    def records(row) -> Iterator[bytes]:
        name = f"<urn:sha1:{row.digest}>"
        fields = [("WARC-Date", date), ("WARC-Target-URI", row.url), ("Page-ID", row.id),
                  ("WARC-Payload-Digest", f"sha1:{row.digest}")]
        if row.revisit:
            yield _record([
                ("WARC-Type", "revisit"), ("WARC-Record-ID", f"<urn:revisit:{row.digest}:{row.id}>"),
                ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                ("WARC-Refers-To", name), *fields], b"")
            return
        block = _HTTP + chunked(row.payload)
        last = -(-len(block) // segment_bytes)
        yield _record([("WARC-Type", "response"), ("WARC-Record-ID", name), *fields,
                       ("Content-Type", "application/http;msgtype=response"),
                       ("WARC-Segment-Number", 1 if last > 1 else None)], block[:segment_bytes])
        for i in range(2, last + 1):
            yield _record([
                ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:sha1:{row.digest}:{i}>"),
                ("WARC-Date", date), ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", i),
                ("WARC-Segment-Total-Length", len(block) if i == last else None)],
                block[(i - 1) * segment_bytes:i * segment_bytes])

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compressed records, joined to parts of about equal size, so that a number of parts bounds an archive."""
        members, size = [], 0
        for record in (r for batch in batches for row in batch.itertuples() for r in records(row)):
            members.append(gzip.compress(record, 6, mtime=0))
            size += len(members[-1]) + len(_BLANK_LINES)
            if size >= archive_bytes // PARTS_PER_ARCHIVE:
                yield pd.DataFrame({"value": [_BLANK_LINES.join(members)]})
                members, size = [], 0
        if members:
            yield pd.DataFrame({"value": [_BLANK_LINES.join(members)]})

    packed = rows.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", "revisit").mapInPandas(
        parts, "value binary").select(F.col("value").cast("string"))
    # The text writer passes bytes on as they are and ends each row with the separator, here in single-byte letters.
    packed.write.option("encoding", "ISO-8859-1").option("lineSep", _BLANK_LINES.decode("ISO-8859-1")).option(
        "maxRecordsPerFile", PARTS_PER_ARCHIVE).text(folder)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive, plain or gzip with any number of members, by their stated lengths.

    The archive is unpacked as it is read, so only one record is held at a time. One that breaks off
    gives the records before the break.
    """
    file = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parsed(stream)
    except EOFError:
        return


def _parsed(stream: io.BufferedIOBase) -> dict:
    """The record whose first line has just been read."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode("utf-8", "replace"), "")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "page_id": fields.get("page-id"), "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin_id": (fields.get("warc-segment-origin-id") or fields.get("warc-record-id")) if number else None,
            "segment": int(number) if number else None, "total_length": int(total) if total else None,
            "block": stream.read(int(fields.get("content-length", 0)))}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of all archives in ``folder``, segments put together.

    Returns ``record_id, record_type, page_id, url, refers_to, payload_digest, payload``.
    Continuation records are grouped by their origin record and ordered by segment number. The
    payload is NULL for revisits, for records with a missing segment or a length other than the
    stated total, and where the chunked framing is broken.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                out, size = [], 0
                for record in parse_archive(content):
                    if record["record_type"] == "response" and record["segment"] is None:
                        record["block"] = http_payload(record["block"])
                    out.append(record)
                    size += len(record["block"] or b"")
                    if size > 1 << 24:
                        yield frame(out)
                        out, size = [], 0
                yield frame(out)

    columns = [c.split()[0] for c in _RECORD.split(", ")]

    def frame(records: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(records, columns=columns).astype({"segment": "Int32", "total_length": "Int64"})

    @F.pandas_udf("binary")
    def joined(blocks: pd.Series, totals: pd.Series) -> pd.Series:
        whole = [b"".join(parts) for parts in blocks]
        return pd.Series([http_payload(b) if len(b) == total else None for b, total in zip(whole, totals)], dtype=object)

    kept = ["record_id", "record_type", "page_id", "url", "refers_to", "payload_digest"]
    records = spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, _RECORD)
    whole = records.where("segment IS NULL").select(
        *kept, F.when(F.col("record_type") == "response", F.col("block")).alias("payload"))
    groups = records.where("segment IS NOT NULL").groupBy("origin_id").agg(
        F.max(F.when(F.col("segment") == 1, F.struct(*kept))).alias("first"),
        F.max("total_length").alias("total"), F.max("segment").alias("last"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    groups = groups.where(F.col("first").isNotNull()).withColumn(
        "total", F.when(F.size("parts") == F.col("last"), F.col("total")))
    return whole.unionByName(groups.select("first.*", joined(F.col("parts.block"), F.col("total")).alias("payload")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` hold of each page, without the payloads themselves.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Length and
    digest are those of the payload as read back, for revisits that of the response they refer to.
    """
    records = stored(read_archives(spark, folder).select(
        "record_id", "record_type", F.col("page_id").cast("long").alias("page_id"), "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"), payload_digest("payload").alias("payload_digest")),
        "warc-records")
    responses = records.where("record_type = 'response'")
    first = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("response_id"),
                             "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        first, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select(*columns, F.col("response_id").alias("refers_to")))
