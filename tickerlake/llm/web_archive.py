"""Web archives (WARC) with a two-level capture index.

Captures are written in the order of their keys, URLs with the host's labels
reversed, so that a site's pages lie together. Beside each archive lies an
index of compressed blocks of keys and positions, and one directory holds the
first and last key of every block. A look-up reads the directory, then one
block, searches it, and reads just the byte ranges that it names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import saved
from tickerlake.session import job_folder
from tickerlake.sources.tables import read_table

#: Captures in one block of the index, at most.
BLOCK = 256
#: Bytes of an archive that are read at once, unless one record is longer.
RANGE = 8 << 20
_DIRECTORY = "first_key string, last_key string, file string, start long, length long, captures int"
_CAPTURE = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def capture_key(url: Column) -> Column:
    """``https://www.example.com/a?b`` becomes ``com,example,www)/a?b``; null becomes an empty key."""
    parts = r"(?s)\A(?:.*?://)?([^/?#]*)(.*)\z"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(""))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str | None, original: int, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of the whole payload and leaves out the payload."""
    revisit = original != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:  # a line break in a URL would end the field
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """A row of ``_CAPTURE`` from a record; damaged payloads raise an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, original = (int(fields[x][10:-1]) if x in fields else None for x in ("WARC-Record-ID", "WARC-Refers-To"))
    if original is None and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {page} is damaged")
    kept = payload if original is None else None
    return page, fields.get("WARC-Target-URI"), fields["WARC-Type"], original, size, digest, kept


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (``id``, a long; ``url``; ``html``) to archives with an index under ``path``.

    Of pages with equal payloads the one with the largest id is stored, the
    others become revisits of it. Null payloads count as empty. Rows without an
    id are left out; rows that repeat an id are all written. Each task writes
    files of its own name, which only count once the directory lists them, so
    failed and repeated attempts do no harm.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.where("id is not null").select(
        F.col("id").cast("long").alias("id"), "url", body.alias("payload"), capture_key(F.col("url")).alias("key")
    )
    captures = captures.withColumn("sha", F.sha1("payload"))
    stored = captures.groupBy("sha").agg(F.max("id").alias("original"))
    revisits = captures.select("id", "sha").join(stored, "sha").where("id <> original").distinct()
    # Most pages are no revisits, so this table is often small enough to be sent to the pages.
    placed = captures.join(saved(revisits, "revisits"), ["id", "sha"], "left").withColumn("original", F.coalesce("original", "id"))
    placed = placed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        fs.create_dir(folder)
        name, offset, place, block = uuid.uuid4().hex, 0, 0, []
        names = ["first_key", "last_key", "file", "start", "length", "captures"]
        archive = index = None

        def close_block() -> pa.RecordBatch:
            nonlocal place
            packed = zlib.compress(json.dumps(block).encode(), 1)
            index.write(packed)
            row = [block[0][0], block[-1][0], name, place, len(packed), len(block)]
            place += len(packed)
            block.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.string()] * 3 + [pa.int64()] * 2 + [pa.int32()], strict=True)], names
            )

        for batch in batches:
            if archive is None:
                archive, index = (fs.open_output_stream(f"{folder}/{name}.{x}", compression=None) for x in ("warc.gz", "cdx.z"))
            for key, page, url, original, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = gzip.compress(_record(page, url, original, payload, date), 1, mtime=0)
                archive.write(member)
                block.append((key, offset, len(member)))
                offset += len(member)
                if len(block) == BLOCK:
                    yield close_block()
        if block:
            yield close_block()
        if archive is not None:
            archive.close()
            index.close()

    rows = placed.select("key", "id", "url", "original", "payload").mapInArrow(written, _DIRECTORY)
    rows.write.parquet(f"{path}/directory")


def read_archive(spark: SparkSession, path: str, url: str | None = None) -> DataFrame:
    """The captures under ``path``, or only those of ``url``: id, url, record_type, refers_to, payload and its size and digest."""
    directory = spark.read.schema(_DIRECTORY).parquet(f"{path}/directory")
    key = None
    if url is not None:
        key = spark.range(1).select(capture_key(F.lit(url))).first()[0]
        directory = directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    blocks = directory.count()

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(path)
        schema = pa.schema(
            [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for block in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{folder}/{block['file']}.cdx.z") as index:
                entries = json.loads(zlib.decompress(index.read_at(block["length"], block["start"])))
            if key is not None:
                keys = [e[0] for e in entries]
                entries = entries[bisect_left(keys, key) : bisect_right(keys, key)]
            with fs.open_input_file(f"{folder}/{block['file']}.warc.gz") as archive:
                while entries:
                    start, n = entries[0][1], 1
                    while n < len(entries) and entries[n][1] + entries[n][2] - start <= RANGE:
                        n += 1
                    data = archive.read_at(entries[n - 1][1] + entries[n - 1][2] - start, start)
                    rows = [_parse(gzip.decompress(data[at - start : at - start + size])) for _, at, size in entries[:n]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    entries = entries[n:]

    return directory.repartition(max(1, blocks // 4)).mapInArrow(captures, _CAPTURE)


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe every capture as read back from the archives."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", "html")
    path = job_folder(spark, "page-archive")
    write_archive(pages, path)
    described = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archive(spark, path).select(F.col("id").alias("page_id"), *described)
