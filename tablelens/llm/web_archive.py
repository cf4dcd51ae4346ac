"""Pages as WARC files with a two-level capture index.

Spark's text writer puts the records into the files, with the blank lines that end a record as its
separator, so archives live in any store that Spark writes to. Files are compressed as a whole and
hold few enough records to be unpacked by one task; offsets count unpacked bytes. A capture index then sorts all
records by their address with the host reversed (``net,example)/path``) and packs the sorted lines
into compressed blocks. A sparse directory, a small table beside them, keeps each block's first and last key. A lookup
searches it for its keys, reads only the blocks found and cuts the records out of their files.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import job_dir
from tablelens.sources.store import write_and_read

END = "\r\n\r\n"

#: Records per file, which bounds the bytes that a reading task holds, and lines per index block.
FILE_RECORDS, BLOCK_LINES = 500, 3_000

#: A Parquet setting that lets a reader skip to a single index block.
ONE_BLOCK_GROUPS = {"parquet.block.row.count.limit": "1"}

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1_000


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to ``path``.

    NULL payloads count as empty. Of equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id becomes a response and the others become revisits that refer to it. Control
    characters and spaces in an address are written as ``%20``; a NULL address is empty. Rows that repeat
    the largest id are all responses. Other columns are not looked at.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    stored = (rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest", "bytes")
              .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # Once written, the repeated payloads have a known size: if they are few, the pages are not shuffled.
    stored = write_and_read(stored, f"{job_dir(pages.sparkSession, 'web_archive')}/repeated")
    rows = rows.join(stored, ["digest", "bytes"], "left")
    again = F.col("id") != F.col("stored")
    revisit = F.coalesce(again, F.lit(False))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), "url", F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: <urn:page:"), "stored", F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def sort_key(url: str) -> str:
    """The address with its host reversed, so that a site's pages stand together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The header lines that start at ``at``, and where the block after them starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines), end + 4


def _records(data: bytes) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and headers of every record of a file."""
    at = 0
    while at < len(data):
        headers, block = _headers(data, at)
        end = block + int(headers["Content-Length"]) + len(END)
        yield at, end - at, headers
        at = end


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(F.col("path").alias("file"), "content")


def build_index(spark: SparkSession, archive: str, path: str) -> None:
    """Index every record of the files in ``archive``, and write the blocks and their directory below ``path``."""
    line = pa.schema([("key", pa.string()), ("file", pa.string()), ("at", pa.int64()), ("length", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [(sort_key(h["WARC-Target-URI"]), file, at, n) for at, n, h in _records(gzip.decompress(data.as_py()))]
                yield pa.RecordBatch.from_pylist([dict(zip(line.names, x, strict=True)) for x in found], schema=line)

    block = pa.schema([("first", pa.string()), ("last", pa.string()), ("lines", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_LINES):
                some = batch.slice(at, BLOCK_LINES)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, some.schema) as out:
                    out.write_batch(some)
                keys = some.column(0)
                yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()]), pa.array([keys[-1].as_py()]),
                                                  pa.array([zlib.compress(sink.getvalue())], pa.binary())], schema=block)

    lines = _files(spark, archive).mapInArrow(scan, "key string, file string, at long, length long")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = lines.repartitionByRange(tasks, "key", "file", "at").sortWithinPartitions("key", "file", "at").mapInArrow(
        pack, "first string, last string, lines binary").withColumn("block", F.monotonically_increasing_id())
    blocks.write.options(**ONE_BLOCK_GROUPS).parquet(f"{path}/blocks")
    spark.read.parquet(f"{path}/blocks").select("first", "last", "block").write.parquet(f"{path}/directory")


def _blocks_of(spark: SparkSession, index: str, wanted: list[str]) -> list[int]:
    """The blocks that may hold one of the sorted keys ``wanted``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # blocks in the order of their keys
            first, last, block = (c.to_pylist() for c in batch.columns)
            found = {i for key in wanted for i in range(bisect_left(last, key), bisect_right(first, key))}
            yield pa.RecordBatch.from_arrays([pa.array([block[i] for i in sorted(found)], pa.int64())], names=["block"])

    directory = spark.read.schema("first string, last string, block long").parquet(f"{index}/directory")
    return [r["block"] for r in directory.mapInArrow(search, "block long").distinct().collect()]


def read_captures(spark: SparkSession, archive: str, index: str, urls: Sequence[str] | None = None) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)`` of indexed records.

    Returns all captures of ``urls``, or of every address. With ``urls``, only the files that hold their
    captures are read. The payload's size and digest are computed from a response; a revisit has no
    payload and names those of the record that it refers to.
    """
    asked = None if urls is None else {re.sub(r"[\x00-\x20\x7F]", "%20", u) for u in urls}
    wanted = None if asked is None else sorted(map(sort_key, asked))
    blocks = spark.read.schema("lines binary, block long").parquet(f"{index}/blocks")
    if wanted is not None:
        blocks = blocks.filter(F.col("block").isin(_blocks_of(spark, index, wanted)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in batch.column(0):
                found = pa.ipc.open_stream(zlib.decompress(lines.as_py())).read_all()
                if wanted is not None:
                    found = found.filter(pa.compute.is_in(found["key"], pa.array(wanted)))
                yield from found.select(["file", "at", "length"]).to_batches()

    ranges = blocks.mapInArrow(look_up, "file string, at long, length long")
    ranges = ranges.groupBy("file").agg(F.collect_list(F.struct("at", "length")).alias("ranges"))  # FILE_RECORDS at most
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def page(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(*batch.columns, strict=True):
                data, out = gzip.decompress(data.as_py()), []
                for place in places.as_py():
                    record = data[place["at"] : place["at"] + place["length"] - len(END)]
                    headers, at = _headers(record, 0)
                    http, at = _headers(record, at)
                    stored = headers["WARC-Type"] == "response"
                    payload = record[at:] if stored else None
                    out.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                len(payload) if stored else int(http["Content-Length"]),
                                hashlib.sha1(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                headers["WARC-Type"], page(headers.get("WARC-Refers-To")), payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), kind, strict=True)], schema=kind)

    files = _files(spark, archive)
    if wanted is not None:
        named = [r["file"] for r in ranges.select("file").collect()]  # no more than the captures asked for
        files = _files(spark, named) if named else files.limit(0)
    found = files.join(ranges, "file").select("content", "ranges").mapInArrow(
        cut, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
    return found if asked is None else found.filter(F.col("url").isin(*asked))  # addresses may share a key
