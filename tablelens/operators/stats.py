"""Correlation matrices and chi-square independence tests.

Rank correlations and chi-square tests work on counts of distinct values, not on rows, so a value
that most rows share costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.operators.profile import profile_values
from tablelens.operators.rows import with_running_sum
from tablelens.session import materialize


def _matrix(df: DataFrame, cols: Sequence[str], r: dict[tuple[str, str], float | None]) -> DataFrame:
    rows = [(a, b, r[a, b]) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "col_i string, col_j string, r double")


def pearson_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_i, col_j, r)`` for every ordered pair over rows where no column is NULL.

    ``r`` is NULL when a column is constant over the rows used.
    """
    complete = df.select(*cols).dropna(how="any")
    spread = complete.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    if not any(spread):
        return _matrix(df, cols, {(a, b): None for a in cols for b in cols})
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(complete).select("_v")
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    return _matrix(df, cols, {(a, b): float(m[i][j]) if spread[a] and spread[b] else None
                              for i, a in enumerate(cols) for j, b in enumerate(cols)})


def rank_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Like :func:`pearson_correlations`, of each column's ranks; tied values share their mean rank.

    Equal rows are counted first. Each distinct value is ranked once, from the number of rows with
    a smaller one, and ranks are taken from their known mean, so only sums of products remain.
    """
    rows = materialize(df.select(*cols).dropna(how="any").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
    total = rows.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    values = rows.unpivot(["_n"], list(cols), "_feature", "_value").groupBy("_feature", "_value").agg(F.sum("_n").alias("_n"))
    ranks = with_running_sum(values, ["_feature"], ["_value"], "_n", "_below").select(
        "_feature", "_value", (F.col("_below") + F.col("_n") / 2 - total / 2).alias("_rank"))
    for i, c in enumerate(cols):
        own = ranks.filter(F.col("_feature") == c).select(F.col("_value").alias(c), F.col("_rank").alias(f"_r{i}"))
        rows = rows.join(own, c)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    sums = rows.agg(*[F.sum(F.col("_n") * F.col(f"_r{i}") * F.col(f"_r{j}")).alias(f"s{i}_{j}") for i, j in pairs]).first()
    r = {}
    for i, j in pairs:
        scale = math.sqrt(sums[f"s{i}_{i}"] or 0.0) * math.sqrt(sums[f"s{j}_{j}"] or 0.0)
        r[cols[i], cols[j]] = r[cols[j], cols[i]] = (1.0 if i == j else sums[f"s{i}_{j}"] / scale) if scale else None
    return _matrix(df, cols, r)


@F.pandas_udf(DoubleType())
def _upper_tail(statistic: pd.Series) -> pd.Series:
    """Probability that a chi-square variable with one degree of freedom is larger."""
    return statistic.map(lambda x: math.erfc(math.sqrt(x / 2)))


def chi_square_levels(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``(feature, level, statistic, degrees_of_freedom, p_value)`` for every non-NULL value of every column.

    Pearson's test of whether having the value is independent of the boolean ``label``. Rows with a
    NULL label are left out, but their values are still tested. Where the value is in all rows or in
    none, or the label never varies, there are no degrees of freedom and the p-value is 1.
    """
    yes, no = df.agg(F.count_if(label), F.count_if(~F.col(label))).first()
    seen = profile_values(df, cols, [label]).filter(F.col("value").isNotNull())
    of = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("n"))), F.lit(0)).cast("double")
    counts = seen.groupBy("feature", F.col("value").alias("level")).agg(of(F.col(label)).alias("a"), of(~F.col(label)).alias("b"))
    having = F.col("a") + F.col("b")
    spread = having * (yes + no - having) * float(yes) * float(no)
    apart = F.col("a") * (no - F.col("b")) - F.col("b") * (yes - F.col("a"))
    tested = counts.select("feature", "level", F.when(spread > 0, (yes + no) * apart * apart / spread).otherwise(F.lit(0.0)).alias("statistic"),
                           (spread > 0).cast("int").alias("degrees_of_freedom"))
    return tested.withColumn("p_value", _upper_tail("statistic"))


def cramers_v(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(feature_a, feature_b, v)`` for every two text columns: how strongly they are associated, from 0 to 1.

    NULL is a value of its own. ``v`` is NULL if one of the columns never varies. Tasks count the pairs of values of their
    rows for all columns at once, so that only counts are shuffled.
    """
    names = sorted(cols)
    kind = "feature_a string, feature_b string, value_a string, value_b string, n long"

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            codes, levels = zip(*(pd.factorize(pdf[c]) for c in names), strict=True)
            for i, a in enumerate(names):
                for k, b in enumerate(names[i:], i):  # a column with itself gives its own counts
                    both, n = np.unique(codes[i] * np.int64(len(levels[k])) + codes[k], return_counts=True)
                    at = np.divmod(both, len(levels[k]))
                    yield pd.DataFrame({"feature_a": a, "feature_b": b, "value_a": levels[i][at[0]], "value_b": levels[k][at[1]], "n": n})

    values = df.select(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in names])
    counts = materialize(values.mapInPandas(pairs, kind).groupBy("feature_a", "feature_b", "value_a", "value_b").agg(F.sum("n").alias("n")))
    own = counts.filter("feature_a = feature_b")
    side = lambda x: own.select(F.col("feature_a").alias(f"feature_{x}"), F.col("value_a").alias(f"value_{x}"), F.col("n").alias(f"n_{x}"))
    sizes = own.groupBy(F.col("feature_a").alias("feature")).agg(F.count(F.lit(1)).alias("levels"))
    spread = counts.filter("feature_a != feature_b").join(side("a"), ["feature_a", "value_a"]).join(side("b"), ["feature_b", "value_b"])
    spread = spread.groupBy("feature_a", "feature_b").agg((F.sum(F.col("n") * F.col("n") / F.col("n_a") / F.col("n_b")) - 1).alias("apart"))
    for x in "ab":
        spread = spread.join(F.broadcast(sizes.select(F.col("feature").alias(f"feature_{x}"), F.col("levels").alias(f"levels_{x}"))), f"feature_{x}")
    share = F.try_divide(F.greatest("apart", F.lit(0.0)), F.least("levels_a", "levels_b") - 1)
    return spread.select("feature_a", "feature_b", F.least(F.sqrt(share), F.when(share.isNotNull(), F.lit(1.0))).alias("v"))
