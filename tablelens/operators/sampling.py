"""Repeatable row splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def unit_hash(key: str, seed: int):
    """A number in [0, 1) from a 64-bit hash of ``seed`` and ``key``: the same key always gets the same number."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def hash_split(df: DataFrame, key: str, train_weight: float = 0.7, seed: int = 42, side: str = "side") -> DataFrame:
    """Add ``side`` = ``train`` or ``test`` from a hash of seed and ``key`` only.

    Every row of one key lands on the same side, the same seed gives the same split, and no
    shuffle or sort is needed (unlike ``randomSplit``, which depends on partitioning).
    """
    return df.withColumn(side, F.when(unit_hash(key, seed) < F.lit(train_weight), "train").otherwise("test"))
