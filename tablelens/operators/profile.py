"""Column profiling in one scan.

A wide table is turned into ``(feature, value)`` pairs with ``unpivot`` and counted with one
``groupBy``. Spark aggregates partially on the map side, so a hot value costs one row per task
in the shuffle, not one row per occurrence. Every per-column statistic below is a second, small
aggregation over that profile, never another scan of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """``(ids..., feature, value)`` with every column in ``cols`` cast to text."""
    cols = list(cols)
    casted = df.select(*[F.col(i) for i in ids], *[F.col(c).cast("string").alias(c) for c in cols])
    return casted.unpivot(list(ids), cols, "feature", "value")


def profile_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., feature, value, n)``: row count of every value of every column, NULL included."""
    return long_values(df, cols, by).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def column_positions(spark: SparkSession, cols: Sequence[str]) -> DataFrame:
    """``(feature, position)`` for a list of column names (schema metadata, one row per column)."""
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType())])
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], schema)


def column_summary(profile: DataFrame) -> DataFrame:
    """Per feature: levels (distinct non-NULL values), top count (NULL counted), missing and total rows."""
    return profile.groupBy("feature").agg(
        F.count("value").alias("n_levels"),
        F.max("n").alias("top_n"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_missing"),
        F.sum("n").alias("n_rows"),
    )


def screen_features(
    profile: DataFrame,
    max_missing: float = 0.0,
    max_share: float = 0.8,
    max_levels: int = 100,
) -> DataFrame:
    """Keep or drop each column, with the first reason that applies.

    ``missing`` when the missing rate is above ``max_missing``; ``dominant`` when the most
    frequent value (NULL counted) holds a share strictly above ``max_share``;
    ``too_many_levels`` when there are more than ``max_levels`` distinct non-NULL values.
    """
    s = column_summary(profile)
    top_share = F.try_divide(F.col("top_n").cast("double"), F.col("n_rows"))
    missing_rate = F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows"))
    s = s.select("feature", "n_levels", top_share.alias("top_share"), missing_rate.alias("missing_rate"))
    reason = (
        F.when(F.col("missing_rate") > F.lit(max_missing), F.lit("missing"))
        .when(F.col("top_share") > F.lit(max_share), F.lit("dominant"))
        .when(F.col("n_levels") > F.lit(max_levels), F.lit("too_many_levels"))
    )
    return s.withColumn("reason", reason).withColumn("keep", F.col("reason").isNull()).select(
        "feature", "n_levels", "top_share", "missing_rate", "keep", "reason"
    )


def value_shares(profile: DataFrame, group: Sequence[str] = ("feature",)) -> DataFrame:
    """Add ``share``: each count divided by the total of its group (its column, or label and column).

    The totals are a small aggregate joined back on the group keys; adaptive execution
    broadcasts them when they are small.
    """
    keys = list(group)
    renamed = {g: f"_k{i}" for i, g in enumerate(keys)}
    totals = profile.groupBy(*keys).agg(F.sum("n").alias("_total"))
    totals = totals.select(*[F.col(g).alias(renamed[g]) for g in keys], "_total")
    cond = [F.col(g).eqNullSafe(F.col(renamed[g])) for g in keys]
    joined = profile.join(totals, cond, "inner")
    return joined.select(
        *profile.columns, F.try_divide(F.col("n").cast("double"), F.col("_total")).alias("share")
    )


def collapse_tail(profile: DataFrame, features: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Fold values whose share is not strictly above ``threshold`` into one tail row per column.

    ``profile`` has ``(feature, value, n, share)``; ``features`` lists every column so that a
    column without rare values still gets its tail row with ``n = 0``. The tail row has a
    NULL value and ``is_tail`` true, so it never collides with a real value called ``other``.
    """
    head = profile.filter(F.col("share") > F.lit(threshold)).select(
        "feature", "value", F.lit(False).alias("is_tail"), "n", "share"
    )
    rare = profile.filter(~(F.col("share") > F.lit(threshold)) | F.col("share").isNull())
    zero = features.select("feature", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("share"))
    tail = (
        rare.select("feature", "n", "share")
        .unionByName(zero)
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("share").alias("share"))
        .select("feature", F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_tail"), "n", "share")
    )
    return head.unionByName(tail)


def exact_levels(profile: DataFrame) -> DataFrame:
    return profile.groupBy("feature").agg(F.count("value").alias("exact_levels"))


def approx_levels(df: DataFrame, cols: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(feature, approx_levels)``: distinct non-NULL values per column from mergeable HLL sketches.

    One aggregation over the table with one sketch per column; sketches merge across tasks,
    so no value crosses the shuffle. Small columns are counted exactly: the sketch keeps its
    items in a list or set until it fills. Sketches skip the empty string, so every value is
    sketched with a character before it.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k)).alias(c) for c in cols]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(cols), "feature", "approx_levels")
