"""Writing a result table and reading it back, so callers get the stored rows and a short lineage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def clustered(df: DataFrame, partition_by: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Group rows by their folder columns before a partitioned write, so a folder gets one or a
    few files instead of one per task.

    With ``tiebreak`` columns (raw tables), rows are range-partitioned on the folder columns
    then the tiebreak, so a very large folder value (a hot day or video) spreads over several
    tasks. Without (aggregated reports, bounded by their distinct values), a hash partitioning
    on the folder columns avoids the sampling pass that range partitioning needs.
    """
    if tiebreak:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(n, *partition_by, *tiebreak)
    return df.repartition(*partition_by)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error",
                   tiebreak: Sequence[str] = (), cluster: bool = True, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned into folders) and return the stored table.

    The stored table is read with ``df``'s own schema, so partition columns keep their type
    (no inference from folder names) and the column order is unchanged. Without ``cluster``, rows
    are written by the tasks that read them: right for wide rows that lie in folder order already.
    ``options`` are passed to the Parquet writer.
    """
    if partition_by:
        df_w = clustered(df, partition_by, tiebreak) if cluster else df
        w = df_w.write.mode(mode).partitionBy(*partition_by)
    else:
        w = df.write.mode(mode)
    w.options(**(options or {})).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
