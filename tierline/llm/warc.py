"""Web archives in WARC 1.1 format, compressed record by record with a shared dictionary.

A Zstandard dictionary is trained on a bounded sample of the records. Each archive starts
with it in a skippable frame, followed by one frame per record, so any record can be read
on its own and small pages still compress well. A page whose payload another record already
holds becomes a revisit record, which refers to that one instead of repeating the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard as zstd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import files
from tierline.llm.common import utf8, written
from tierline.session import new_work_dir

#: Frame type that the WARC-in-Zstandard convention sets aside for the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Size of the dictionary, records it is trained on at most, and bytes taken of each.
DICTIONARY_BYTES, SAMPLE_RECORDS, SAMPLE_BYTES = 112_640, 1_500, 16_384
#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 1_000_000_000

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(source: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, each response with its payload and that payload's digest."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstd.ZstdCompressionDict(source.read(size))
    stream = io.BufferedReader(zstd.ZstdDecompressor(dict_data=dictionary).stream_reader(
        source, read_across_frames=True), 1 << 18)
    while stream.readline():
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        revisit = head["WARC-Type"] == "revisit"
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield {"page_id": _number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
               "payload_bytes": length, "payload_digest": digest, "record_type": head["WARC-Type"],
               "refers_to": _number(head.get("WARC-Refers-To")), "payload": None if revisit else payload}


def _dictionary(pages: DataFrame, date: str) -> bytes:
    """Train on records of up to SAMPLE_RECORDS pages, spread evenly over the table."""
    ids = pages.select("_id").distinct().orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_RECORDS)
    sample = (pages.join(F.broadcast(ids), "_id", "left_semi").select("_id", "_url", F.substring("_payload", 1, SAMPLE_BYTES))
              .limit(SAMPLE_RECORDS).collect())
    records = [build_record(i, url, bytes(payload), None, False, date) for i, url, payload in sample]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstd.ZstdError:  # too few records to train on; their own text serves as dictionary
        return b"".join(records)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def write_archives(pages: DataFrame, folder: str | None = None, *, page_id: str = "page_id", url: str = "url",
                   html: str = "html", least: int = 1000, date: datetime | None = None) -> DataFrame:
    """Write one record per row to archives under ``folder``; returns their ``path`` and ``records``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the greatest id
    holds the payload and the others refer to it. Repeated rows with that same id all hold
    it. Null html is an empty payload, a null url is left out, and a row without an id may
    refer to others but is not referred to. An empty table writes no archive.
    """
    spark = pages.sparkSession
    folder = files.as_uri(folder or new_work_dir(spark, "archives"))
    day = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("_id"), F.col(url).alias("_url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("_payload"))
    rows = rows.withColumn("_digest", F.when(F.length("_payload") >= least, F.sha1("_payload")))
    held = (rows.where(F.col("_digest").isNotNull()).groupBy("_digest")
            .agg(F.max("_id").alias("_holder"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    dictionary = _dictionary(rows, day)
    to_write = rows.join(held, "_digest", "left").select("_id", "_url", "_payload", "_holder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary))
        out, path, n = None, "", 0
        for batch in batches:
            for i, link, payload, holder in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = files.create(folder, ".warc.zst")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                revisit = holder is not None and i != holder
                out.write(compressor.compress(build_record(i, link, payload, holder, revisit, day)))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"path": path, "records": n}])
                    out, n = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": n}])

    return written(to_write.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Every record of the archives at ``path``: ids, type, payload length, digest and payload."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with files.open_file(path) as source:
                    for record in read_records(source):
                        size += len(record["payload"] or b"")
                        held.append(record if payloads else record | {"payload": None})
                        if size > 16_000_000 or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)
