"""Descriptive statistics and distributions of numeric columns.

Every operator first reduces the column to counts per distinct value (map-side combined), so the
work after the scan grows with the number of distinct values, not rows. Only fixed-size scalars
(a minimum, a maximum) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators.profile import long_values
from tablelens.operators.rows import with_group_index

QUARTILES = (0.25, 0.5, 0.75)

#: Ranges into which a column's values are cut to find a rank.
RANGES = 100


def exact_quantiles(long: DataFrame, probs: Sequence[float]) -> DataFrame:
    """``(feature, quantiles)`` of rows ``(feature, value)`` without NULLs, interpolated at ``p * (count - 1)``.

    An estimate cuts each feature's values into ``RANGES`` ranges of about equally many rows. Exact counts per range tell
    in which one a wanted rank lies, and only these ranges are sorted. So no task holds all values of a feature.
    """
    cuts = long.groupBy("feature").agg(
        F.percentile_approx("value", F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), 100 * RANGES).alias("cuts"),
        F.count(F.lit(1)).alias("n"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c")).join(F.broadcast(cuts), "feature")  # one row per column
    counts = counts.select("feature", "value", "c", "n", F.size(F.filter("cuts", lambda x: x <= F.col("value"))).alias("range"))
    earlier = lambda *keys: Window.partitionBy("feature", *keys).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda window: F.coalesce(F.sum("c").over(window), F.lit(0))
    ranges = counts.groupBy("feature", "n", "range").agg(F.sum("c").alias("c"))
    ranges = ranges.select("feature", "n", "range", "c", before(earlier().orderBy("range")).alias("start"))
    spots = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("at")) for i, p in enumerate(probs)])
    held = ranges.select("feature", "range", "start", "c", F.explode(spots).alias("spot")).select(
        "*", F.explode(F.array(F.floor("spot.at"), F.ceil("spot.at"))).alias("rank")).filter("start <= rank and rank < start + c")
    held = held.select("feature", "range", "start", "spot", "rank").distinct()  # at most two rows per column and quantile
    inside = counts.join(F.broadcast(held.select("feature", "range").distinct()), ["feature", "range"])
    inside = inside.select("feature", "range", "value", "c", before(earlier("range").orderBy("value")).alias("inner"))
    found = inside.join(F.broadcast(held), ["feature", "range"]).filter("start + inner <= rank and rank < start + inner + c")
    weight = F.when(F.col("rank") == F.col("spot.at"), F.lit(1.0)).otherwise(1 - F.abs(F.col("spot.at") - F.col("rank")))
    each = found.groupBy("feature", "spot.i").agg(F.sum(weight * F.col("value")).alias("q"))
    return each.groupBy("feature").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda x: x["q"]).alias("quantiles"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles and max; quartiles as in :func:`exact_quantiles`."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "feature", "value")
    agg = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return agg.join(exact_quantiles(long.filter("value is not null"), QUARTILES), "feature", "left").select(
        "feature", "count", "mean", "std", "min",
        *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max",
    )


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """``(p, value, exact_value)``: sketch quantiles (rank error about 1/accuracy) beside exact ones.

    ``percentile_approx`` returns actual column values from a mergeable summary.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    values = df.select(F.lit(col).alias("feature"), F.col(col).cast("double").alias("value"))
    estimate = values.groupBy("feature").agg(F.percentile_approx("value", arr, accuracy).alias("_a"))
    agg = estimate.join(exact_quantiles(values.filter("value is not null"), probs), "feature", "left")
    zipped = agg.select(F.posexplode(F.arrays_zip(arr.alias("p"), F.col("_a"), F.col("quantiles"))).alias("_i", "_z"))
    return zipped.select(F.col("_z.p").alias("p"), F.col("_z._a").alias("value"), F.col("_z.quantiles").alias("exact_value"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """``(bin, lo, hi, n)``: equal-width bins from min to max; the last bin is closed; empty bins kept.

    When min equals max there is a single bin holding every value; no values, no bins.
    """
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    nb = 1 if hi == lo else bins
    span = F.lit(hi) - F.lit(lo)
    if nb == 1:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(nb) / span), F.lit(nb - 1))
    counts = v.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(nb).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + F.col("bin") * span / F.lit(nb)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * span / F.lit(nb)).alias("hi"),
    )
    return edges.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def kde(df: DataFrame, col: str, points: int = 200, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on a grid, per group of ``by``: ``(by..., point, x, density)``.

    Bandwidth h = s * n^(-1/5) (Scott), s the sample deviation. The grid has ``points`` equally
    spaced points from min - 3h to max + 3h, both included. Values are first counted per
    distinct value; each task then adds up the kernels of its values at every grid point, so that it returns
    one row per point and run of values, however many values there are.
    """
    g = list(by) or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    vals = src.select(*g, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = vals.groupBy(*g, "v").agg(F.count(F.lit(1)).alias("c"))
    first = counts.groupBy(*g).agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean"),
        F.min("v").alias("mn"),
        F.max("v").alias("mx"),
    )
    # without groups the statistics are one row: broadcasting it is bounded
    with_mean = counts.join(first if by else F.broadcast(first), g, "inner")
    stats = with_mean.groupBy(*g, "n", "mean", "mn", "mx").agg(
        F.sum(F.col("c") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))).alias("ss")
    )
    sd = F.sqrt(F.try_divide(F.col("ss"), F.col("n") - 1))
    stats = stats.select(*g, "n", "mn", "mx", (sd * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    stats = stats.select(
        *g, "n", "h", (F.col("mn") - 3 * F.col("h")).alias("lo"), (F.col("mx") + 3 * F.col("h")).alias("hi")
    )
    joined = counts.join(stats if by else F.broadcast(stats), g, "inner").select(*g, "v", "c", "h", "lo", "hi")
    at = np.arange(points)

    def kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, rows in pdf.groupby(g):
                h, lo, hi = (float(rows[c].iloc[0]) for c in ("h", "lo", "hi"))
                x, total = lo + at * (hi - lo) / (points - 1), np.zeros(points)
                with np.errstate(all="ignore"):  # a constant column has h = 0 and no density
                    for v, c in zip(rows["v"], rows["c"]):
                        total += c * np.exp(-0.5 * ((x - v) / h) ** 2)
                yield pd.DataFrame(dict(zip(g, key)) | {"point": at, "k": total})

    kind = T.StructType([*[joined.schema[c] for c in g], T.StructField("point", T.IntegerType()), T.StructField("k", T.DoubleType())])
    sums = joined.mapInPandas(kernels, kind).groupBy(*g, "point").agg(F.sum("k").alias("k")).join(stats if by else F.broadcast(stats), g)
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    out = sums.select(*g, "point", x.alias("x"), F.try_divide(F.col("k"), norm).alias("density"))
    return out if by else out.drop("_all")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """``(row, col, n)`` for combinations with both values present."""
    return (
        df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """``(feature, value, n)`` for several columns as text; NULLs skipped unless ``dropna`` is false."""
    long = long_values(df, cols)
    if dropna:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature, value, code, n)``: zero-based position among sorted distinct values; NULL is -1.

    Sorting is by code point (``"10"`` before ``"2"``). Positions come from a range-partitioned
    index over the distinct values, so a column with very many levels is spread over tasks.
    """
    counts = value_counts(df, cols, dropna=False)
    seen = with_group_index(counts.filter(F.col("value").isNotNull()), ["feature"], ["value"], "_i")
    coded = seen.select("feature", "value", F.col("_i").cast("int").alias("code"), "n")
    missing = counts.filter(F.col("value").isNull()).select("feature", "value", F.lit(-1).alias("code"), "n")
    return coded.unionByName(missing)
