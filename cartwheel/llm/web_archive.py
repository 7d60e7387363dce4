"""WARC archives with a two-level capture index.

Captures are sorted by their URL key, the host written backwards and then the
path, so that the pages of a site lie together.  Every task writes one archive
and its index: the sorted keys in compressed blocks and, at the end of the file,
a sparse directory with the first key of each block.  A lookup searches the last
keys of the files, the directory of one file and one block, and then reads only
the bytes of the record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import stored
from cartwheel.session import broadcast_if_small, fresh_dir

#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 500
#: Groups of equal pages up to this number are sent to every task (about 60 MB); beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: ``com,example,www)/path?query``; empty for null."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One capture: a response with its payload, or a revisit that refers to the response with the same one."""
    block = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What a record says about its capture; the payload of a response is measured, not taken from the header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": len(payload) if response else int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


@dataclass(frozen=True)
class CaptureIndex:
    """The index files of an archive, in key order: last key, archive path and index path of each."""

    files: list[tuple[tuple[str, int], str, str]]


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> CaptureIndex:
    """Write a record per row of ``pages`` (``page_id, url, html``) below ``folder``, with its index.

    Of pages with equal payloads the one with the largest ``page_id`` is the
    response and the others revisit it.  Null pages have an empty payload; rows
    without ``page_id`` are left out.  A task that is run again writes new
    files; only those of its successful attempt are in the index.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), url_key(F.col("url")).alias("key")
    )
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    equal = pages.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("copies"))
    equal = broadcast_if_small(stored(equal.where("copies > 1").drop("copies"), "equal-pages"), BROADCAST_ROWS)
    pages = pages.join(equal, "digest", "left").select(
        "page_id", "url", "html", "key", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}"
        captures, directory, block, at, index_at = None, [], [], 0, 0
        index = None

        def close_block() -> None:
            nonlocal index_at
            packed = zlib.compress(json.dumps(block).encode())
            directory.append([*block[0][:2], index_at, len(packed)])
            index.write(packed)
            index_at += len(packed)
            block.clear()

        for batch in batches:
            for page_id, url, html, key, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if captures is None:
                    captures, index = store.open_output_stream(f"{name}.warc.gz", compression=None), store.open_output_stream(f"{name}.cdx")
                packed = gzip.compress(warc_record(page_id, url, html.encode(), refers_to, date), 6, mtime=0)
                captures.write(packed)
                block.append([key, page_id, at, len(packed)])
                last = key, page_id
                at += len(packed)
                if len(block) == BLOCK_CAPTURES:
                    close_block()
        if captures is None:
            return
        if block:
            close_block()
        packed = zlib.compress(json.dumps(directory).encode())
        index.write(packed + len(packed).to_bytes(8, "big"))
        captures.close(), index.close()
        yield pa.record_batch({"key": [last[0]], "page_id": [last[1]], "archive": [f"{name}.warc.gz"], "index": [f"{name}.cdx"]})

    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pages.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    files = stored(dealt.mapInArrow(write, "key string, page_id long, archive string, index string"), "archive-files")
    rows = files.collect()  # one row per task that wrote
    # Spark orders strings by their bytes, as Python orders their code points.
    return CaptureIndex(sorted(((row["key"], row["page_id"]), row["archive"], row["index"]) for row in rows))


class ArchiveReader:
    """Finds and reads single records; keeps the last index file and block open for the next lookup."""

    def __init__(self, store: fs.FileSystem, index: CaptureIndex) -> None:
        self.store, self.files = store, index.files
        self.ends = [end for end, _, _ in index.files]
        self.file = self.place = None

    def read(self, key: str, page_id: int) -> bytes | None:
        """The record of a capture, or None if there is none."""
        file = bisect_left(self.ends, (key, page_id))
        if file == len(self.files):
            return None
        if file != self.file:
            self._open(file)
        place = bisect_right(self.firsts, (key, page_id)) - 1
        if place < 0:
            return None
        if place != self.place:
            self.index.seek(self.directory[place][2])
            self.block = json.loads(zlib.decompress(self.index.read(self.directory[place][3])))
            self.keys, self.place = [(x[0], x[1]) for x in self.block], place
        spot = bisect_left(self.keys, (key, page_id))
        if spot == len(self.keys) or self.keys[spot] != (key, page_id):
            return None
        self.archive.seek(self.block[spot][2])
        return gzip.decompress(self.archive.read(self.block[spot][3]))

    def _open(self, file: int) -> None:
        _, archive, index = self.files[file]
        self.archive, self.index = self.store.open_input_file(archive), self.store.open_input_file(index)
        size = self.index.size()
        self.index.seek(size - 8)
        length = int.from_bytes(self.index.read(8), "big")
        self.index.seek(size - 8 - length)
        self.directory = json.loads(zlib.decompress(self.index.read(length)))
        self.firsts, self.file, self.place = [(x[0], x[1]) for x in self.directory], file, None


def read_captures(wanted: DataFrame, folder: str, index: CaptureIndex) -> DataFrame:
    """Look up captures by ``page_id`` and ``url`` and read their records.

    Returns ``page_id, payload_bytes, payload_digest, record_type`` and
    ``refers_to`` for each capture found; rows that are not in the archive have
    no result.  Lookups are sorted like the index, so neighbours share a block.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(fs.FileSystem.from_uri(folder)[0], index)
        for batch in batches:
            records = (reader.read(key, page) for key, page in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist()))
            found = [parse_record(record) for record in records if record is not None]
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    keys = wanted.where("page_id is not null").select(url_key(F.col("url")).alias("key"), "page_id")
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    return dealt.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for an archive below the session's shared work folder."""
    return fresh_dir(pages.sparkSession, "web-archive")
