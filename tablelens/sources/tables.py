"""Parquet tables stored one per name under a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from ``folder``; an explicit schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A short hash of the paths, sizes and modification times of the tables' files, however deep.

    Used to key saved artefacts (fitted models) to the exact inputs they were built from.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        found, files = p.getFileSystem(conf).listFiles(p, True), []
        while found.hasNext():
            f = found.next()
            files.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()};")
        h.update("".join(sorted(files)).encode())
    return h.hexdigest()[:16]
