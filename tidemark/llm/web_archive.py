"""Zstandard-compressed WARC archives: writer and reader.

An archive starts with a skippable frame that holds the compression dictionary; every record
is a Zstandard frame of its own. Archives are written by Spark's text writer, so they can go
to any file system Spark writes to: each frame is a "line", and the line separator is an
empty skippable frame, which readers pass over.

A page whose payload of at least ``MIN_REVISIT`` bytes occurs on several pages is stored
once, as a ``response`` under the largest page id; the others are ``revisit`` records that
name it, with the HTTP header but without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.session import new_run_folder

MIN_REVISIT = 1000
# Payload bytes per archive, and pages and bytes from which an archive's dictionary is trained.
ARCHIVE_BYTES = 32 << 20
SAMPLE_PAGES = 200
DICTIONARY_BYTES = 32 << 10

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGICS = {bytes([0x50 + i]) + b"\x2a\x4d\x18" for i in range(16)}
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, error string"
)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One WARC record. A revisit (``refers_to`` set) holds only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def trained_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for records like the samples; with too few to train on, their first bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1")


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    packer = None
    for batch in batches:
        for at in range(0, len(batch), SAMPLE_PAGES):
            rows = batch.slice(at, SAMPLE_PAGES).to_pylist()
            records = [
                record_bytes(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date) for r in rows
            ]
            frames = []
            if packer is None:
                words = trained_dictionary(records)
                packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
                frames.append(DICTIONARY_MAGIC + struct.pack("<I", len(words.as_bytes())) + words.as_bytes())
            frames += [packer.compress(r) for r in records]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page (``page_id, url, html``) as a WARC record into archives under ``path``.

    Fails if ``path`` exists. A NULL html is an empty payload, a NULL url or id is left out.
    Repeated rows are records each; of repeated ids with one payload, all hold what that id holds.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    known = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    long_ones = known.filter((F.length("payload") >= MIN_REVISIT) & F.col("page_id").isNotNull())
    holders = long_ones.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_first"))
    revisits = (
        long_ones.select("page_id", "digest")
        .join(holders.filter("_first < refers_to").drop("_first"), "digest")
        .filter("page_id < refers_to").distinct()
    )
    archives = 1 + (known.agg(F.sum(F.length("payload"))).first()[0] or 0) // ARCHIVE_BYTES
    records = known.repartition(archives, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    frames = records.mapInArrow(lambda it: _frames(it, date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=EMPTY_FRAME)


def archive_frames(content: bytes) -> Iterator[bytes]:
    """The decoded records of an archive, one per frame."""
    unpacker, at, view = zstandard.ZstdDecompressor(), 0, memoryview(content)
    while at < len(content):
        if bytes(view[at : at + 4]) in SKIPPABLE_MAGICS:
            (size,) = struct.unpack("<I", view[at + 4 : at + 8])
            if at == 0 and view[:4] == DICTIONARY_MAGIC:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts, step = unpacker.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a frame")
            parts.append(frame.decompress(view[at : at + step]))
            at += min(step, len(content) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parsed_record(record: bytes) -> dict:
    """The fields of one record; ``error`` says what is wrong with it, or is None."""
    out = dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "error"))
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if not version.startswith("WARC/1.") or missing:
        return out | {"error": "not a WARC record" if not missing else f"without {', '.join(missing)}"}
    page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").rpartition(":")[2]).isdigit() else None
    out |= {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to")}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": "the block does not have the stated length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((x.split(b":")[1].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), b"")
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if not stated.isdigit() or kind != "sha1" or len(digest) != 32:
        return out | {"error": "without the payload's length or digest"}
    out |= {"payload_bytes": int(stated), "payload_digest": base64.b32decode(digest).hex()}
    if fields["warc-type"] == "revisit":
        return out
    if len(payload) != int(stated) or hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        return out | {"payload": payload, "error": "the payload differs from its length or digest"}
    return out | {"payload": payload}


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows: list[dict] = []
            try:
                for record in archive_frames(content.as_py()):
                    rows.append(parsed_record(record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            except (ValueError, struct.error, zstandard.ZstdError) as e:
                rows.append({"error": f"unreadable from here on: {e}"})
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` (bare hex
    SHA-1), ``payload`` (NULL for revisits) and ``error``: what the validation of headers,
    lengths and digests found, NULL for a sound record. A frame that cannot be decoded gives
    one row with an error and ends its archive; the other archives are read on.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip((c.split()[0] for c in RECORDS.split(", ")), types, strict=True)))
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(lambda it: _read(it, schema), RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and return what the archives hold for each page."""
    path = new_run_folder(spark, "web-archive")
    write_archives(read_corpus(spark, source_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error"
    )
