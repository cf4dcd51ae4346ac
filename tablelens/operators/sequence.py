"""Ordered sequences inside groups (frames of a video) without putting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(df: DataFrame, group: Sequence[str], time: str, tie: str, bucket_width: int,
                   name: str = "next_time") -> DataFrame:
    """Add the ``time`` of the next row in ``(time, tie)`` order within each group.

    Rows are first cut into time buckets of ``bucket_width``, so a long group (one video
    holding a large share of all frames) is spread over many window partitions. The next row
    of a bucket's last row is the first row of the following non-empty bucket, found on a
    table with one row per bucket.
    """
    g = list(group)
    b = df.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_width)))
    inner = Window.partitionBy(*g, "_bucket").orderBy(time, tie)
    b = b.withColumn("_next", F.lead(time).over(inner))
    firsts = b.groupBy(*g, "_bucket").agg(F.min(time).alias("_first"))
    across = Window.partitionBy(*g).orderBy("_bucket")
    firsts = firsts.select(*g, "_bucket", F.lead("_first").over(across).alias("_after"))
    out = b.join(firsts, [*g, "_bucket"], "inner")
    return out.withColumn(name, F.coalesce("_next", "_after")).drop("_bucket", "_next", "_after")


def resample(frames: DataFrame, group: Sequence[str], time: str, tie: str, every: int,
             bucket_width: int = 60_000) -> DataFrame:
    """One row per tick ``k`` (tick time ``every * k``, from 0 up to the group's last time).

    Each tick takes the latest row at or before it (ties: greatest ``tie``); ticks before the
    first row give nothing. A row covers the ticks from its own time up to (not including) the
    next row's time, or up to its own time when it is the last row.
    """
    g = list(group)
    seq = with_next_time(frames, g, time, tie, bucket_width, "_next_time")
    first = F.greatest(F.lit(0), F.ceil(F.col(time) / F.lit(every))).cast("long")
    last = F.when(
        F.col("_next_time").isNull(), F.floor(F.col(time) / F.lit(every))
    ).otherwise(F.ceil(F.col("_next_time") / F.lit(every)) - 1).cast("long")
    spans = seq.withColumn("_lo", first).withColumn("_hi", last).filter(F.col("_lo") <= F.col("_hi"))
    return spans.withColumn("sample_no", F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi", "_next_time")
