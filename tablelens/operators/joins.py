"""Label-aligned arithmetic between two keyed tables (the pandas ``Series + Series`` idiom)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_into(left: DataFrame, right: DataFrame, key: str, left_col: str, right_col: str) -> DataFrame:
    """Keep the left labels and add the right value where the label matches.

    A label missing on the right gives NULL, not the left value. Keys match NULL-safely, so a
    NULL label on both sides is one label.
    """
    r = right.select(F.col(key).alias("_rk"), F.col(right_col).alias("_rv"))
    j = left.join(r, left[key].eqNullSafe(r["_rk"]), "left")
    return j.select(
        left[key].alias(key),
        F.col(left_col).alias(left_col),
        F.col("_rv").alias(right_col),
        (F.col(left_col) + F.col("_rv")).alias("total"),
    )


def add_aligned(left: DataFrame, right: DataFrame, key: str, left_col: str, right_col: str) -> DataFrame:
    """Add over the union of labels (full outer join); a side lacking the label gives NULL."""
    lt = left.select(F.col(key).alias("_lk"), F.col(left_col).alias("_lv"))
    rt = right.select(F.col(key).alias("_rk"), F.col(right_col).alias("_rv"))
    j = lt.join(rt, lt["_lk"].eqNullSafe(rt["_rk"]), "full_outer")
    # a label is present on a side when that side's key matched; the key itself may be NULL
    return j.select(
        F.coalesce(F.col("_lk"), F.col("_rk")).alias(key),
        F.col("_lv").alias(left_col),
        F.col("_rv").alias(right_col),
        (F.col("_lv") + F.col("_rv")).alias("total"),
    )


def merge(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Equi-join on the named keys where NULL keys match each other, keeping one copy of each key.

    ``how`` is any Spark join type; for ``full_outer`` the key comes from whichever side has it.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in on], *[c for c in right.columns if c not in on])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in on]
    j = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return j
    keys = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) if how in ("full_outer", "outer", "full", "right")
            else left[k].alias(k) for k in on]
    rest = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
    return j.select(*keys, *rest)
