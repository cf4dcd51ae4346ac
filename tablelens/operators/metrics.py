"""Classification quality from one confusion aggregate, and ROC area from score counts.

All metrics come from a single ``groupBy(label, prediction)``: the table is scanned once and
only the confusion counts (classes squared rows) are processed afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.rows import with_running_sum


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence | None = None) -> DataFrame:
    """``(metric, value)`` rows: accuracy, test_error and support-weighted precision, recall and F1.

    A class never predicted has precision 0; F1 is 0 when precision and recall are both 0.
    The weighted recall always equals the accuracy.
    """
    conf = confusion(df, label, prediction)
    spark = df.sparkSession
    if classes is not None:
        cls = spark.createDataFrame([(c,) for c in classes], "c " + _sql_type(df, label))
    else:
        cls = conf.select(F.col("y").alias("c")).union(conf.select(F.col("p").alias("c"))).distinct()
    act = conf.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("act"))
    pred = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("pred"))
    tp = conf.filter(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("n").alias("tp"))
    per = (
        cls.join(act, "c", "left").join(pred, "c", "left").join(tp, "c", "left")
        .fillna(0, ["act", "pred", "tp"])
    )
    pr = F.when(F.col("pred") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("pred"))
    rc = F.when(F.col("act") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("act"))
    per = per.withColumn("pr", pr).withColumn("rc", rc)
    f1 = F.when(F.col("pr") + F.col("rc") == 0, F.lit(0.0)).otherwise(
        2 * F.col("pr") * F.col("rc") / (F.col("pr") + F.col("rc"))
    )
    tot = per.agg(
        F.sum("act").alias("total"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("act") * F.col("pr")).alias("wp"),
        F.sum(F.col("act") * F.col("rc")).alias("wr"),
        F.sum(F.col("act") * f1).alias("wf"),
    )
    acc = F.try_divide(F.col("correct").cast("double"), F.col("total"))
    wide = tot.select(
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("test_error"),
        F.try_divide(F.col("wp"), F.col("total")).alias("weighted_precision"),
        F.try_divide(F.col("wr"), F.col("total")).alias("weighted_recall"),
        F.try_divide(F.col("wf"), F.col("total")).alias("weighted_f1"),
    )
    names = ["accuracy", "test_error", "weighted_precision", "weighted_recall", "weighted_f1"]
    return wide.unpivot([], names, "metric", "value")


def _sql_type(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def roc_auc(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., auc, gini, n_pos, n_neg)``: probability that a positive outscores a negative.

    Ties count one half (the Mann-Whitney statistic). Rows are first counted per distinct
    score; the negatives below each score are a running sum over the group's distinct scores.
    ``label`` is 1 for positives and 0 for negatives; NULL scores must be removed first.
    """
    g = list(group) or ["_all"]
    src = df if group else df.withColumn("_all", F.lit(0))
    counts = src.groupBy(*g, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"),
    )
    c = with_running_sum(counts, g, [score], "neg", "neg_below")
    agg = c.groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("u") / (F.col("n_pos") * F.col("n_neg")))
    out = agg.select(*g, auc.alias("auc"), (2 * auc - 1).alias("gini"),
                     F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))
    return out if group else out.drop("_all")
