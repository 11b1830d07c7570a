"""Zstandard web archives: one frame per record, the dictionary in front.

An archive file starts with a skippable frame that holds the compression
dictionary; every record follows as a frame of its own, so a reader needs no
more memory than one record.  Pages whose payload another page already has are
written as revisit records that name it instead of repeating the payload.

The reader loads the dictionary, decodes frame by frame, and checks each
record's version line, its length and its payload digest.

Edge cases: a NULL page text is an empty payload; equal payloads are stored with the
largest id; rows repeated with that id are all responses; an empty table makes no files.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.session import checkpoint_dir, ship_package
from billwise.sinks.files import filesystem_for

DICTIONARY_FRAME = 0x184D2A5D
# Pages the dictionary is trained on, and its size: it only affects compression.
DICTIONARY_PAGES, DICTIONARY_BYTES = 1000, 64 << 10
ARCHIVE_BYTES = 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; too few or too short ones serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One archive record; with ``refers_to`` a revisit, which has the page's HTTP header but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", "".join(uri.split())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; raises ValueError if its form, length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record of {size} bytes has {len(rest) - 4}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError("payload differs from its length or digest")
    return {"record_id": fields["warc-record-id"][1:-1], "record_type": fields["warc-type"],
            "uri": fields["warc-target-uri"], "payload_bytes": length, "payload_digest": digest,
            "refers_to": fields["warc-refers-to"][1:-1] if "warc-refers-to" in fields else None,
            "payload": payload if fields["warc-type"] == "response" else None}


def read_archive(stream: io.RawIOBase, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decoded records of one archive, one after another."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary frame")
    content = stream.read(size)
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)) if content \
        else zstandard.ZstdDecompressor()
    data = stream.read(chunk)
    while data:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", uri: str = "url", text: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the pages under ``folder``, which all executors share; returns path and records of each archive."""
    spark = pages.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("rank"),
                        F.coalesce(F.col(uri), F.lit("")).alias("uri"),
                        F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("payload"))
    dictionary = train_dictionary([bytes(r[0]) for r in rows.select("payload").limit(DICTIONARY_PAGES).collect()])
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = rows.groupBy("digest").agg(F.max("rank").alias("holder"))
    records = rows.join(holders, "digest").select(
        "id", "uri", "payload", F.when(F.col("rank") != F.col("holder"), F.col("holder").cast("string")).alias("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem_for(folder)
        files.create_dir(root, recursive=True)
        encoder = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary \
            else zstandard.ZstdCompressor(3)
        attempt, number, out, size, count, name = TaskContext.get().taskAttemptId(), 0, None, 0, 0, ""

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": name, "records": count}])

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{root.rstrip('/')}/pages-{attempt:06d}-{number:04d}.warc.zst", 0
                    out = files.open_output_stream(name)
                    size = out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                holder = row["holder"]
                record = make_record(f"urn:page:{row['id']}", row["uri"], row["payload"], payload_digest(row["payload"]),
                                     f"urn:page:{holder}" if holder is not None else None, date)
                size += out.write(encoder.compress(record))
                count += 1
                if size >= ARCHIVE_BYTES:
                    yield done()
                    out, number = None, number + 1
        if out is not None:
            yield done()

    # Kept, so that reading the list again does not write the archives again.
    return records.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed in ``path``: its ids, type, address, payload length, digest and payload."""
    ship_package(archives.sparkSession)
    kinds = {"record_id": pa.string(), "record_type": pa.string(), "uri": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary()}
    schema = pa.schema([(k, v) for k, v in kinds.items() if payloads or k != "payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = filesystem_for(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with files.open_input_stream(path) as stream:
                    for data in read_archive(stream):
                        rows.append({k: v for k, v in parse_record(data).items() if payloads or k != "payload"})
                        size += len(data) if payloads else 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ("record_id string, record_type string, uri string, payload_bytes long, payload_digest string, "
           "refers_to string" + ", payload binary" * payloads)
    return archives.select("path").mapInArrow(read, ddl)
