"""Token ids of a corpus as files: one long id array with Elias-Fano coded document boundaries.

A file row is a segment: the ids of consecutive documents end to end, two bytes each if the
vocabulary allows it, the documents' ids, and the boundaries between them. Segments are numbered by
task and place, in ascending order of the document id. Spark writes and reads the rows as Parquet,
so they live in any store that Spark reaches, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.elias_fano import EliasFano
from tablelens.llm.tokens import encoder

#: Ids after which a segment ends.
SEGMENT_IDS = 1_000_000

_SEGMENT = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()),
    ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()), ("ids", pa.binary())])
_SEGMENT_DDL = ("part int, seq int, n_ids long, doc_ids array<long>, width int, low_bits int, low binary, high binary, "
                "samples binary, ids binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text (NULL as empty), append ``end_id`` and write the segments to ``path``.

    Rows that repeat an id are written one after another, rows without an id first.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, seq, size = TaskContext.get().partitionId(), 0, 0
        names: list[int] = []
        found: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            bounds = EliasFano.encode(np.concatenate([[0], np.cumsum([len(x) for x in found])]))
            ids = np.concatenate(found).astype(f"<u{width}").tobytes()
            row = [part, seq, size, names, width, bounds.low_bits, bounds.low, bounds.high, bounds.samples, ids]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT, strict=True)], schema=_SEGMENT)

        for batch in batches:
            texts = batch.column(1)
            for at in range(0, len(texts), 500):
                for name, ids in zip(batch.column(0).slice(at, 500).to_pylist(), encode(texts.slice(at, 500).to_pylist()), strict=True):
                    names.append(name)
                    found.append(np.append(ids, np.uint32(end_id)))
                    size += len(found[-1])
                    if size >= SEGMENT_IDS:
                        yield segment()
                        names, found, size, seq = [], [], 0, seq + 1
        if found:
            yield segment()

    rows.mapInArrow(run, _SEGMENT_DDL).write.parquet(path)


def segment_ids(ids: bytes, width: int) -> np.ndarray:
    return np.frombuffer(ids, f"<u{width}").astype("<u4")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files, and its ``ids`` if asked for.

    ``start`` counts the ids of all documents before it. The checksum is over unsigned 32-bit
    little-endian ids.
    """
    segments = spark.read.schema(_SEGMENT_DDL).parquet(path)
    kind = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()),
                      ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), *([("ids", pa.list_(pa.int32()))] if with_ids else [])])
    ddl = "part int, seq int, doc_id long, at long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.to_pylist():
                n = len(s["doc_ids"])
                bounds = EliasFano(n + 1, s["low_bits"], s["low"], s["high"], s["samples"]).decode()
                ids = segment_ids(s["ids"], s["width"])
                own = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                columns = [[s["part"]] * n, [s["seq"]] * n, s["doc_ids"], bounds[:-1], np.diff(bounds),
                           [zlib.crc32(x) for x in own], *([own] if with_ids else [])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)

    docs = segments.select(*_SEGMENT.names).mapInArrow(run, ddl)
    earlier = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.select("part", "seq", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(  # one row per writing task
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    before = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
    return docs.join(before.select("part", "seq", (F.col("base") + F.col("inside")).alias("first")), ["part", "seq"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
