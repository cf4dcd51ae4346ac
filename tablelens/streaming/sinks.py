"""Idempotent micro-batch sinks: one folder per batch id, readers resolve the newest version of each key.

A micro-batch that is replayed after a failure writes the same rows to the same
``batch=<id>`` folder with overwrite, so the sink ends up unchanged. Readers take, for every
key, the rows of the greatest batch id that wrote it.

Every so many batches, a snapshot stores the newest row of every key next to the batches. Readers
start from the newest finished snapshot, so what they read does not grow with the age of the stream.
Nothing is deleted: batch folders older than a snapshot may be archived by whoever runs the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators.latest import latest_per_key

BATCH = "batch"

#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 100

#: State stores that keep many keys on disk; stateful processors need them.
STATE_PROVIDER = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` as a stream; ``files_per_batch`` limits how many a batch takes."""
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def read_batches(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Every batch folder under ``root`` with its ``batch`` id, optionally only up to ``upto``."""
    df = spark.read.schema(_with_batch(schema)).option("basePath", root).parquet(root)
    return df if upto is None else df.filter(F.col(BATCH) <= upto)


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}-snapshots/upto={batch_id}"


def newest_snapshot(spark: SparkSession, root: str) -> int | None:
    """The last batch that a finished snapshot of ``root`` covers."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}-snapshots/upto=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().removeprefix("upto=")) for f in found), default=None)


def _newest_rows(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The newest row of every key with its batch id, from the newest snapshot and the batches after it."""
    rows, covered = read_batches(spark, root, schema, upto), newest_snapshot(spark, root)
    if covered is not None:
        stored = spark.read.schema(_with_batch(schema)).parquet(snapshot_path(root, covered))
        rows = stored.unionByName(rows.filter(F.col(BATCH) > covered))
    return latest_per_key(rows, keys, [BATCH])


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """One row per key: the version written by the greatest batch id (NULL keys are keys too)."""
    return _newest_rows(spark, root, schema, keys).drop(BATCH)


def upsert_sink(root: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function that stores each batch's updated rows under its batch id.

    A replayed batch finds its snapshot finished, or writes it again with the same rows.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, root, batch_id)
        spark = batch_df.sparkSession
        if (batch_id + 1) % snapshot_every == 0 and (newest_snapshot(spark, root) or -1) < batch_id:
            rows = _newest_rows(spark, root, batch_df.schema, keys, upto=batch_id)
            rows.write.mode("overwrite").parquet(snapshot_path(root, batch_id))

    return sink
