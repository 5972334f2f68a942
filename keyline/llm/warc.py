"""WARC archives as seekable Zstandard bundles, with equal payloads stored once.

A bundle is a series of independent Zstandard frames, each holding a few records, followed by
a seek table: a skippable frame that lists the sizes of all frames. Any Zstandard reader can
unpack the file as a whole. With the index of record id to frame and offset, one record costs
one frame to read.

Each task writes its rows to a file of its own in the shared folder and only then reports the
index. A task that is run again writes a new file; files that no index names are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.storage import stored

# The seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id string, bundle string, frame_start long, frame_length long, record_offset long"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP head but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if refers_to else payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", "".join(uri.splitlines())),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record at ``start``."""
    head_end = data.index(b"\r\n\r\n", start)
    lines = data[start:head_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    block_end = head_end + 4 + int(fields["Content-Length"])
    return fields, data[head_end + 4:block_end], block_end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame with (compressed, plain) sizes of all frames."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body) + len(footer)) + body + footer


def read_seek_table(read_at, size: int) -> list[tuple[int, int]]:
    """Start and compressed length of each frame; ``read_at(start, length)`` reads the file."""
    count, _, magic = struct.unpack("<IBI", read_at(size - 9, 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    sizes = struct.unpack(f"<{2 * count}I", read_at(size - 9 - 8 * count, 8 * count))[::2]
    starts, position = [], 0
    for length in sizes:
        starts.append((position, length))
        position += length
    return starts


def open_folder(folder: str):
    """File system and path of a folder's URI; both sides of a cluster reach it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_bundles(records: DataFrame, folder: str, *, frame_bytes: int = 1 << 20, level: int = 3) -> DataFrame:
    """Write ``record_id, uri, payload, digest, refers_to`` rows; return the index of records.

    One bundle per partition that has rows. Memory holds one frame and the Arrow batch.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, path = open_folder(folder)
        name, out, position, frames = f"{uuid.uuid4().hex}.warc.zst", None, 0, []
        packer = zstandard.ZstdCompressor(level=level, write_content_size=True)
        waiting, size, index = [], 0, []

        def flush():
            nonlocal position, waiting, size
            packed = packer.compress(b"".join(r for _, r in waiting))
            out.write(packed)
            offset = 0
            for record_id, record in waiting:
                index.append((record_id, name, position, len(packed), offset))
                offset += len(record)
            frames.append((len(packed), size))
            position, waiting, size = position + len(packed), [], 0

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "digest", "refers_to"))):
                record_id, uri, payload, digest, refers_to = (v.as_py() for v in row)
                if out is None:
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                record = record_bytes(record_id, uri or "", payload, digest, refers_to, date)
                waiting.append((record_id, record))
                size += len(record)
                if size >= frame_bytes:
                    flush()
        if out is not None:
            if waiting:
                flush()
            out.write(seek_table(frames))
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i > 1 else pa.string()) for i, c in enumerate(zip(*index))],
                ["record_id", "bundle", "frame_start", "frame_length", "record_offset"])

    return stored(records.select("record_id", "uri", "payload", "digest", "refers_to")
                  .mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, folder: str, *, task_bytes: int = 16 << 20) -> DataFrame:
    """``record_id, record_type, payload_bytes, payload_digest, refers_to, uri, payload`` of indexed records.

    Reads whole frames by their place in the index, each once, about ``task_bytes`` packed bytes in
    a task. Revisits have no payload.
    """
    place = ["bundle", "frame_start", "frame_length"]
    # The index is tiny beside the frames it names, so its own size says nothing about the work.
    packed = index.select(*place).distinct().agg(F.sum("frame_length")).first()[0] or 0
    frames = (index.repartition(1 + packed // task_bytes, *place).groupBy(*place)
              .agg(F.sort_array(F.collect_list("record_offset")).alias("offsets")))

    def read(batches):
        import zstandard

        files, path = open_folder(folder)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for frame in batch.to_pylist():
                with files.open_input_file(f"{path}/{frame['bundle']}") as source:
                    data = unpacker.decompress(source.read_at(frame["frame_length"], frame["frame_start"]))
                found = []
                for offset in frame["offsets"]:
                    fields, block, _ = parse_record(data, offset)
                    head, _, payload = block.partition(b"\r\n\r\n")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    kind = fields["WARC-Type"]
                    found.append((fields["WARC-Record-ID"][1:-1], kind, length,
                                  fields["WARC-Payload-Digest"][5:], fields.get("WARC-Refers-To", "")[1:-1] or None,
                                  fields["WARC-Target-URI"], payload if kind == "response" else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (
                        pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()))],
                    ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "uri", "payload"])

    return frames.mapInArrow(read, "record_id string, record_type string, payload_bytes long, "
                                   "payload_digest string, refers_to string, uri string, payload binary")


def archive_pages(pages: DataFrame, folder: str, *, id_column: str = "page_id", uri_column: str = "url",
                  text_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive every page below ``folder`` and return the index of its records.

    The record id is ``urn:page:<id>``. Of pages with equal payloads of at least ``least_bytes``
    the one with the smallest id is stored, the others revisit it. Null texts are empty
    payloads. Rows that share an id keep a record each, and so do rows without an id, which are
    named ``urn:page:null`` and never revisit or get revisited.
    """
    payload = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_column).alias("_page"), F.col(uri_column).alias("uri"), payload.alias("payload"))
    digests = stored(pages.filter("_page IS NOT NULL").select(
        F.col("_page").alias("_id"), F.sha1("payload").alias("_sha1"),
        F.octet_length("payload").alias("_bytes")), "digests")
    # Only payloads that occur more than once need a join with the pages.
    first = (digests.filter(F.col("_bytes") >= least_bytes).groupBy("_sha1")
             .agg(F.min("_id").alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1"))
    revisits = digests.join(first, "_sha1").filter("_id > _first").select("_id", "_sha1", "_first").distinct()
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    def digest(batches):
        for batch in batches:
            values = [payload_digest(p.as_py()) for p in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())],
                                             [*batch.schema.names, "digest"])

    same = (F.col("_page") == F.col("_id")) & (F.sha1("payload") == F.col("_sha1"))
    records = (pages.join(revisits, same, "left")
               .select(F.coalesce(name("_page"), F.lit("urn:page:null")).alias("record_id"), "uri",
                       name("_first").alias("refers_to"), "payload")
               .mapInArrow(digest, "record_id string, uri string, refers_to string, payload binary, digest string"))
    return write_bundles(records, folder)
