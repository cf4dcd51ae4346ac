"""Keep the latest version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (later columns break ties).

    An aggregate with ``max_by`` over a struct is combined before the shuffle, unlike a
    ``row_number`` window: a key with many versions costs one row per task.
    NULL keys form their own group.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    packed = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
