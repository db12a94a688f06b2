"""WARC archives of web pages: segmented writing, and reassembly of the segments on reading."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stage, work_dir

#: The line that opens every record. Archives are read in parts that begin behind it.
VERSION = "WARC/1.1\r\n"
#: Bytes of content per record; a longer one continues in further records.
SEGMENT = 32 << 10
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
_HTTP = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARTS = "record_id string, record_type string, url string, refers_to string, digest string, " \
         "origin string, segment int, total bigint, block binary, whole boolean"


def encode_chunks(payload: bytes, size: int = SEGMENT) -> bytes:
    """Chunked transfer framing. A chunk also ends within each "WARC/" of the payload, so that a version
    line in it is never taken for the start of a record."""
    cuts = {0, len(payload), *range(0, len(payload), size), *(x.start() + 2 for x in re.finditer(b"WARC/", payload))}
    cuts = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return b"".join(parts) + b"0\r\n\r\n"


def decode_chunks(data: bytes) -> bytes | None:
    """The content of chunked transfer framing, or None if it is malformed or cut short."""
    parts, at = [], 0
    while True:
        end = data.find(b"\r\n", at)
        size = re.match(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", data[at:end + 2] if end >= 0 else b"")
        if not size:
            return None
        size, start = int(size[1], 16), end + 2
        if size == 0:
            return b"".join(parts)
        if data[start + size:start + size + 2] != b"\r\n":
            return None
        parts.append(data[start:start + size])
        at = start + size + 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the last line break, which the text writer adds."""
    head = "".join(f"{key}: {value}\r\n" for key, value in [*fields, ("Content-Length", len(block))])
    return VERSION.encode() + head.encode() + b"\r\n" + block + b"\r\n"


def _page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 100):
            out = []
            for row in batch.slice(at, 100).to_pylist():
                page = "" if row["page_id"] is None else row["page_id"]
                name = f"<urn:page:{page}:{uuid.uuid4().hex}>"
                fields = [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", "".join((row["url"] or "").split())),
                          ("WARC-Payload-Digest", f"sha1:{row['digest']}")]
                if row["refers_to"] is not None:
                    fields.append(("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"))
                    out.append(_record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *fields], b""))
                    continue
                block = _HTTP + encode_chunks(row["payload"] or b"")
                starts = range(0, len(block), SEGMENT)
                for number, start in enumerate(starts, 1):
                    own = [("WARC-Type", "response"), ("WARC-Record-ID", name), *fields]
                    if number > 1:
                        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:{number}>"),
                               ("WARC-Segment-Origin-ID", name)]
                    if len(starts) > 1:
                        own.append(("WARC-Segment-Number", number))
                        if number == len(starts):
                            own.append(("WARC-Segment-Total-Length", len(block)))
                    out.append(_record(own, block[start:start + SEGMENT]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def write_archive(pages: DataFrame, path: str) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at least 1000 bytes, the page with
    the greatest id is a response and the others revisit it, without a payload of their own. Blocks of more
    than 32 KiB are divided into segments. Rows that repeat an id get a record each; a page without id is
    always a response. The files come from Spark's text writer, so any store that Spark writes to will do.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    first = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(first.where("copies > 1").select("digest", "first"), "digest", "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    rows = rows.select("page_id", "url", "digest", refers.alias("refers_to"),
                       F.when(refers.isNull(), F.col("payload")).alias("payload"))
    records = rows.mapInArrow(_page_records, "record binary")
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\r\n").option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _PARTS.split(", ")]
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = []
            for data in batch.column(0).slice(at, 200).to_pylist():
                head, _, rest = data.partition(b"\r\n\r\n")
                fields = dict(re.findall(r"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*?)[ \t]*\r?$", head.decode("utf-8", "replace")))
                fields = {key.lower(): value for key, value in fields.items()}

                def number(key: str, fields: dict[str, str] = fields) -> int | None:
                    return int(fields[key]) if fields.get(key, "").isascii() and fields.get(key, "").isdigit() else None

                length = number("content-length")
                name = fields.get("warc-record-id")
                segment = number("warc-segment-number")
                rows.append((name, fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                             fields.get("warc-payload-digest"), fields.get("warc-segment-origin-id", name), segment,
                             number("warc-segment-total-length"), rest[:length],
                             length is not None and len(rest) >= length))
            kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), kinds, strict=True)], names=names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, block and whole, by the payload and whether all of it was there."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part, payloads, whole = batch.slice(at, 200), [], []
            for block, complete in zip(part["block"].to_pylist(), part["whole"].to_pylist(), strict=True):
                head, _, body = (block or b"").partition(b"\r\n\r\n")
                if not head.startswith(b"HTTP/"):
                    body = block or b""
                elif re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head):
                    body = decode_chunks(body)
                payloads.append(body)
                whole.append(bool(complete) and body is not None)
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(payloads, pa.binary()), pa.array(whole)],
                                             names=[*part.schema.names[:-2], "payload", "whole"])


def read_archive(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """The records of WARC files: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``digest``,
    ``payload`` and ``whole``.

    Continuation records are grouped by the record they continue and joined in the order of their segment
    numbers; a group holds one payload. Chunked transfer framing is decoded. ``whole`` is false if a length
    does not match, a segment is missing or repeated, or the framing is broken; the payload is then what could
    be joined, or null. Records of other kinds come through with their blocks as payload.
    """
    text = spark.read.option("lineSep", version).text(path).where("value <> ''")
    parts = text.select(F.col("value").cast("binary")).mapInArrow(_parse, _PARTS)
    single = parts.where("segment is null").select("record_id", "record_type", "url", "refers_to", "digest", "block", "whole")
    first = F.col("segment") == 1
    joined = parts.where("segment is not null").groupBy("origin").agg(
        *[F.max(F.when(first, F.col(name))).alias(name) for name in ("record_type", "url", "refers_to", "digest")],
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total").alias("total"), F.min("whole").alias("whole"))
    block = F.array_join(F.transform("parts", lambda x: F.hex(x["block"])), "")
    in_order = F.transform("parts", lambda x: x["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    joined = joined.select(F.col("origin").alias("record_id"), "record_type", "url", "refers_to", "digest",
                           F.unhex(block).alias("block"), (F.col("whole") & in_order).alias("whole"), "total")
    joined = joined.withColumn("whole", F.coalesce(F.col("whole") & (F.octet_length("block") == F.col("total")), F.lit(False)))
    return single.unionByName(joined.drop("total")).mapInArrow(
        _payloads, "record_id string, record_type string, url string, refers_to string, digest string, "
                   "payload binary, whole boolean")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of ``data_dir`` and list what the archives hold: per page the size and digest of its
    payload, and whether it is a response or revisits another page's."""
    path = f"{work_dir(spark, 'archive')}/warc"
    write_archive(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), path)
    page = r"^<urn:page:(-?[0-9]*)"
    records = read_archive(spark, path).select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{page}', 1) as bigint)").alias("page_id"), "record_type", "whole",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{page}', 1) as bigint)").alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    records = stage(spark, records, "records")  # the archives are read once
    visits = records.where("record_type = 'revisit'")
    origins = (records.where("record_type = 'response'")
               .join(visits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
               .groupBy(F.col("page_id").alias("refers_to")).agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("of")))
    visits = visits.join(origins, "refers_to", "left").select(
        "page_id", "of.payload_bytes", "of.payload_digest", "record_type", "refers_to", "whole")
    return records.where("record_type = 'response'").select(visits.columns).unionByName(visits)
