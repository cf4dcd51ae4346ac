"""Modelling jobs on device reports: encodings, statistical screens, tree ensembles and scoring.

The model inputs come from the manifest list ``model_inputs``. Missing values are the level
``"-1"``; every input is a category indexed by descending frequency with one extra slot for
levels never seen when fitting. Rows are split 70/30 by a hash of the device id, so a device
never sits on both sides and the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import tablelens
from tablelens.functions.dates import utc_date
from tablelens.functions.text import to_number
from tablelens.operators import features as FE
from tablelens.operators import models as M
from tablelens.operators.levels import encode, fit_levels
from tablelens.operators.metrics import classification_report, roc_auc
from tablelens.operators.sampling import hash_split
from tablelens.operators.stats import chi_square_levels, cramers_v, pearson_correlations, rank_correlations
from tablelens.plans.telemetry import ID, LABEL, NUMERIC_CENSUS, labelled, manifest, manifest_features, telemetry
from tablelens.session import job_dir, path_exists, stable_dir
from tablelens.sources.csv import write_csv
from tablelens.sources.manifest import resolve_list
from tablelens.sources.store import write_and_read
from tablelens.sources.tables import fingerprint, read_table

# Categorical columns whose frequency indexing is reported.
INDEXED = ("os_suite", "sku_edition", "census_os_branch", "smart_screen", "wdft_is_gamer")
ONE_HOT = ("os_suite", "sku_edition")
SEED = 42
TRAIN_SHARE = 0.7


def model_inputs(spark: SparkSession, folder: str, columns: list[str]) -> list[str]:
    return resolve_list(manifest(spark, folder), "model_inputs", columns)


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per device and report time.

    Rows are dealt by these two first, so that they are sorted once, where they are compared, and not also before they are shuffled.
    """
    return reports.repartition(ID, "report_ts").dropDuplicates([ID, "report_ts"])


def training_rows(spark: SparkSession, folder: str, split: bool = True) -> DataFrame:
    """Distinct labelled reports with a double ``label``, a number that tells them apart and, if ``split``, their side.

    That number comes from all columns. It is found before rows are compared, which then carry no more than what is read of them.
    """
    tel = labelled(telemetry(spark, folder)).withColumn(M.LABEL, F.col(LABEL).cast("double"))
    with_side = hash_split(tel, ID, TRAIN_SHARE, SEED) if split else tel
    rows = distinct_reports(with_side.select(*tel.columns, F.xxhash64(*with_side.columns).alias(M.KEY)))
    return hash_split(rows, ID, TRAIN_SHARE, SEED) if split else rows


# --------------------------------------------------------------------------- encodings


def index_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of each level of five categorical columns; NULL and unseen get the extra index."""
    return FE.frequency_index(telemetry(spark, folder), INDEXED)


INDEX_STRINGS_SQL = """
WITH long AS (
  SELECT * FROM (SELECT os_suite, sku_edition, census_os_branch, smart_screen, wdft_is_gamer FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), c AS (SELECT feature, value, count(*) AS n FROM long GROUP BY ALL),
seen AS (SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1)::DOUBLE AS index, n
         FROM c WHERE value IS NOT NULL),
f AS (SELECT unnest(['os_suite', 'sku_edition', 'census_os_branch', 'smart_screen', 'wdft_is_gamer']) AS feature)
SELECT * FROM seen
UNION ALL
SELECT f.feature, NULL, (SELECT count(*) FROM seen s WHERE s.feature = f.feature)::DOUBLE,
       coalesce((SELECT n FROM c WHERE c.feature = f.feature AND c.value IS NULL), 0)
FROM f
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vectors of two indexed columns: rows per hot slot, summed from the vectors themselves."""
    tel = telemetry(spark, folder)
    cols = list(ONE_HOT)
    idx = StringIndexer(inputCols=cols, outputCols=[FE.index_col(c) for c in cols],
                        stringOrderType="frequencyDesc", handleInvalid="keep").fit(tel)
    indexed = idx.transform(tel)
    enc = OneHotEncoder(inputCols=[FE.index_col(c) for c in cols], outputCols=[FE.vector_col(c) for c in cols],
                        dropLast=False).fit(indexed)
    vectors = enc.transform(indexed)
    sums = vectors.select(*[Summarizer.sum(F.col(FE.vector_col(c))).alias(c) for c in cols])
    out = None
    for c in cols:
        arr = sums.select(F.posexplode(vector_to_array(F.col(c))).alias("hot_slot", "n"),
                          F.size(vector_to_array(F.col(c))).alias("vector_size"))
        part = arr.filter(F.col("n") > 0).select(
            F.lit(c).alias("feature"), F.col("hot_slot").cast("int"), F.col("vector_size").cast("int"),
            F.col("n").cast("long"),
        )
        out = part if out is None else out.unionByName(part)
    return out


ONE_HOT_ENCODE_SQL = """
WITH long AS (
  SELECT * FROM (SELECT os_suite, sku_edition FROM telemetry) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), c AS (SELECT feature, value, count(*) AS n FROM long GROUP BY ALL),
lv AS (SELECT feature, count(value) AS levels FROM c GROUP BY feature),
slots AS (SELECT c.feature, CASE WHEN value IS NULL THEN levels
                 ELSE row_number() OVER (PARTITION BY c.feature, value IS NULL ORDER BY n DESC, value) - 1 END AS hot_slot,
                 levels + 1 AS vector_size, n
          FROM c JOIN lv USING (feature))
SELECT feature, hot_slot::INTEGER AS hot_slot, vector_size::INTEGER AS vector_size, n FROM slots
"""


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Slot layout of the assembled model-input vector: per column its order, offset and size."""
    tel = telemetry(spark, folder)
    cols = model_inputs(spark, folder, tel.columns)
    levels = fit_levels(tel, cols, f"{job_dir(spark, 'assemble_features')}/levels")
    rows = [(d["feature"], d["order"], d["offset"], d["size"]) for d in levels.layout(spark)]
    return spark.createDataFrame(rows, "feature string, order int, offset int, size int")


def fit_feature_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Levels counted and stored once on labelled reports, and applied unchanged to unlabelled reports."""
    out, keys = job_dir(spark, "fit_feature_encoders"), [ID, "report_ts"]
    tel = labelled(telemetry(spark, folder))
    cols = model_inputs(spark, folder, tel.columns)
    tel = write_and_read(distinct_reports(tel.select(*keys, *cols)), f"{out}/reports")
    levels = fit_levels(tel, cols, f"{out}/levels")
    slots = spark.createDataFrame([(d["feature"], d["size"], d["offset"] + d["size"] - 1) for d in levels.layout(spark)],
                                  "feature string, size int, unseen int")

    def summary(reports: DataFrame, source: str) -> DataFrame:
        used = encode(reports, keys, levels, f"{out}/{source}").select(F.explode(F.unwrap_udt(FE.FEATURES)["indices"]).alias("slot"))
        used = used.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
        rows = used.join(F.broadcast(slots), F.col("slot").between(F.col("unseen") - F.col("size") + 1, F.col("unseen")))
        return rows.groupBy("feature", F.lit(source).alias("source"), "size").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("slot") == F.col("unseen"), F.col("n")).otherwise(0)).alias("unseen_rows"))

    unlabelled = distinct_reports(read_table(spark, folder, "unlabelled_devices").select(*keys, *cols))
    return summary(tel, "train").unionByName(summary(unlabelled, "score"))


def chi_square_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence between the label and every one-hot slot of the model inputs."""
    tel = telemetry(spark, folder)
    cols = model_inputs(spark, folder, tel.columns)
    label = F.when(F.col(LABEL) == "1", True).when(F.col(LABEL) == "0", False)
    filled = tel.select(*[F.coalesce(c, F.lit(FE.MISSING_LEVEL)).alias(c) for c in cols], label.alias("_detected"))
    return chi_square_levels(filled, cols, "_detected")


def column_association(spark: SparkSession, folder: str) -> DataFrame:
    """How much every two model inputs tell of each other (Cramer's V), to find columns that say the same."""
    tel = telemetry(spark, folder)
    return cramers_v(tel, model_inputs(spark, folder, tel.columns))


# --------------------------------------------------------------------------- models


def _model_path(spark: SparkSession, folder: str, kind: str) -> str:
    fp = fingerprint(spark, folder, ["telemetry", "feature_manifest"])
    return stable_dir(spark, f"models/{kind}-{tablelens.__version__}-{fp}")


def _fit(spark: SparkSession, folder: str, kind: str) -> tuple[PipelineModel, list[str], str]:
    rows = training_rows(spark, folder)
    cols = model_inputs(spark, folder, rows.columns)
    classifier = M.forest(seed=SEED) if kind == "forest" else M.boosted(seed=SEED)
    model = M.fit_classifier(rows.filter(F.col("side") == "train"), cols, classifier)
    path = _model_path(spark, folder, kind)
    model.write().overwrite().save(path)
    importances = spark.createDataFrame(list(model.importances.items()), "feature string, importance double")
    write_and_read(importances, f"{path}/importances")
    return model, cols, path


def saved_model(spark: SparkSession, folder: str, kind: str = "forest") -> tuple[PipelineModel, list[str]]:
    """The classifier saved for these exact inputs, trained and saved first if there is none."""
    path = _model_path(spark, folder, kind)
    tel_cols = telemetry(spark, folder).columns
    cols = model_inputs(spark, folder, tel_cols)
    if path_exists(spark, f"{path}/importances/_SUCCESS"):
        return PipelineModel.load(path), cols
    model, cols, _ = _fit(spark, folder, kind)
    return model, cols


def holdout_predictions(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    test = training_rows(spark, folder).filter(F.col("side") == "test")
    return M.positive_probability(model.transform(test)).select(ID, "report_ts", M.LABEL, "prediction", "targets")


def _train_report(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    model, cols, _ = _fit(spark, folder, kind)
    rows = training_rows(spark, folder)
    out = job_dir(spark, f"train_{kind}")
    preds = holdout_predictions(spark, folder, model)
    preds.write.parquet(f"{out}/holdout_predictions")
    stored = spark.read.parquet(f"{out}/holdout_predictions")
    report = classification_report(stored, M.LABEL, "prediction", classes=[0.0, 1.0])
    sizes = rows.groupBy("side").agg(F.count(F.lit(1)).cast("double").alias("value"))
    counts = sizes.select(F.concat(F.lit("n_"), F.col("side")).alias("metric"), "value")
    return report.unionByName(counts)


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (20 trees, depth 5, Gini) on the model inputs; held-out quality per metric."""
    return _train_report(spark, folder, "forest")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 5, step 0.1, logistic loss); held-out quality per metric."""
    return _train_report(spark, folder, "boosted")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each model input in the saved forest, summed over its one-hot slots, with rank."""
    saved_model(spark, folder, "forest")
    df = spark.read.parquet(f"{_model_path(spark, folder, 'forest')}/importances")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def holdout_auc_gini(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area and Gini of the saved forest's class-1 probability on the held-out reports."""
    model, _ = saved_model(spark, folder, "forest")
    out = job_dir(spark, "holdout_auc_gini")
    holdout_predictions(spark, folder, model).write.parquet(f"{out}/holdout_predictions")
    stored = spark.read.parquet(f"{out}/holdout_predictions")
    return roc_auc(stored.withColumn("_y", F.col(M.LABEL).cast("int")), "_y", "targets")


def score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct unlabelled report scored by the saved forest; writes ``(machine_identifier, targets)`` CSV."""
    model, _ = saved_model(spark, folder, "forest")
    unl = distinct_reports(read_table(spark, folder, "unlabelled_devices"))
    scored = M.positive_probability(model.transform(unl)).select(
        ID, "report_ts", "targets", (F.col("targets") > 0.5).cast("int").alias("prediction")
    )
    out = job_dir(spark, "score_export")
    scored.write.parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    write_csv(stored.select(ID, "targets"), f"{out}/export")
    return stored


def prediction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct unlabelled report with the saved boosted trees' class; writes ``(machine_identifier, prediction)`` CSV."""
    model, _ = saved_model(spark, folder, "boosted")
    reports = distinct_reports(read_table(spark, folder, "unlabelled_devices"))
    found = model.transform(reports).select(ID, "report_ts", F.col("prediction").cast("int").alias("prediction"))
    out = job_dir(spark, "prediction_export")
    stored = write_and_read(found, f"{out}/predictions")
    write_csv(stored.select(ID, "prediction"), f"{out}/export")
    return stored


def detection_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct unlabelled report scored by the more accurate of a forest and boosted trees.

    Both learn from the same reports. Writes the held-out predictions of both, the kept model with
    its encoders and a ``(machine_identifier, targets)`` CSV. Equally accurate models leave the forest.
    """
    out, rows = job_dir(spark, "detection_submission"), training_rows(spark, folder)
    cols = manifest_features(spark, folder, rows.columns)
    rows = write_and_read(rows.select(ID, "report_ts", M.LABEL, "side", *cols), f"{out}/reports")
    models = M.fit_classifiers(rows.filter("side = 'train'"), cols, {"forest": M.forest(seed=SEED), "boosted": M.boosted(seed=SEED)})
    right = {}
    for name, model in models.items():
        found = model.transform(rows.filter("side = 'test'")).select(ID, "report_ts", M.LABEL, "prediction")
        stored = write_and_read(found, f"{out}/holdout_predictions/{name}")
        right[name] = stored.filter(F.col(M.LABEL) == F.col("prediction")).count()
    kept = max(right, key=right.get)
    models[kept].write().save(f"{out}/model")
    reports = distinct_reports(read_table(spark, folder, "unlabelled_devices"))
    scored = M.positive_probability(models[kept].transform(reports)).select(ID, "report_ts", F.lit(kept).alias("model"), "targets")
    stored = write_and_read(scored, f"{out}/scores")
    write_csv(stored.select(ID, "targets"), f"{out}/export")
    return stored


def weekly_model_quality(spark: SparkSession, folder: str, until: str = "2026-02-02") -> DataFrame:
    """A forest trained on the reports before ``until``, measured on each later week, to see how fast it ages.

    Devices that it was trained on are not tested. Writes the model with its encoders and every tested report's prediction.
    """
    out, rows = job_dir(spark, "weekly_model_quality"), training_rows(spark, folder, split=False)
    cols, start = model_inputs(spark, folder, rows.columns), F.to_timestamp(F.lit(f"{until} 00:00:00+00:00"))
    earlier = rows.filter(F.col("report_ts") < start)
    model = M.fit_classifier(earlier, cols, M.forest(seed=SEED))
    model.write().save(f"{out}/model")
    tested = rows.filter(F.col("report_ts") >= start).join(earlier.select(ID).distinct(), ID, "left_anti")
    week = F.next_day(F.date_sub(utc_date("report_ts"), 7), "Mon")
    found = M.positive_probability(model.transform(tested)).select(ID, "report_ts", week.alias("week"), M.LABEL, "prediction", "targets")
    found = write_and_read(found, f"{out}/predictions")
    rates = found.groupBy("week").agg(F.count(F.lit(1)).alias("reports"), F.avg(M.LABEL).alias("detection_rate"),
                                      F.avg((F.col("prediction") == F.col(M.LABEL)).cast("double")).alias("accuracy"))
    return rates.join(roc_auc(found, M.LABEL, "targets", group=["week"]).select("week", "auc"), "week")


# --------------------------------------------------------------------------- statistics


def _numeric_census(spark: SparkSession, folder: str) -> DataFrame:
    tel = telemetry(spark, folder)
    return tel.select(LABEL, *[to_number(c).alias(c) for c in NUMERIC_CENSUS])


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric hardware columns (complete rows only)."""
    return pearson_correlations(_numeric_census(spark, folder), NUMERIC_CENSUS)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rank correlation (average ranks for ties) of every pair of numeric hardware columns."""
    return rank_correlations(_numeric_census(spark, folder), NUMERIC_CENSUS)


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area and Gini of each numeric hardware column used alone as a detection score."""
    num = _numeric_census(spark, folder).filter(F.col(LABEL).isin("0", "1"))
    long = num.withColumn("_y", F.col(LABEL).cast("int")).unpivot(["_y"], list(NUMERIC_CENSUS), "feature", "value")
    return roc_auc(long.filter(F.col("value").isNotNull()), "_y", "value", group=["feature"])


def _sql_numbers() -> str:
    from tablelens.plans.telemetry import _sql_to_number

    return ", ".join(_sql_to_number(c) for c in NUMERIC_CENSUS)


_COMPLETE_SQL = f"""
num AS (SELECT {_sql_numbers()} FROM telemetry),
complete AS (SELECT * FROM num WHERE COLUMNS(*) IS NOT NULL)"""


def _pairs_sql(source: str) -> str:
    parts = []
    for a in NUMERIC_CENSUS:
        for b in NUMERIC_CENSUS:
            parts.append(
                f"SELECT '{a}' AS col_i, '{b}' AS col_j, CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 "
                f"THEN NULL ELSE corr({a}, {b}) END AS r FROM {source}"
            )
    return "\nUNION ALL\n".join(parts)


PEARSON_MATRIX_SQL = f"WITH {_COMPLETE_SQL}\n{_pairs_sql('complete')}"

_RANKS = ",\n".join(
    f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0) AS {c}" for c in NUMERIC_CENSUS
)

SPEARMAN_MATRIX_SQL = f"WITH {_COMPLETE_SQL},\nranks AS (SELECT {_RANKS} FROM complete)\n{_pairs_sql('ranks')}"

FEATURE_AUC_SQL = f"""
WITH num AS (SELECT has_detections::INTEGER AS y, {_sql_numbers()} FROM telemetry WHERE has_detections IN ('0', '1')),
long AS (SELECT * FROM num UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_CENSUS)}))),
c AS (SELECT feature, value, sum(y) AS pos, sum(1 - y) AS neg FROM long WHERE value IS NOT NULL GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT feature, sum(pos * (below + 0.5 * neg)) AS u, sum(pos) AS n_pos, sum(neg) AS n_neg FROM w GROUP BY feature)
SELECT feature, CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * u / (n_pos * n_neg) - 1 END AS gini,
       n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg
FROM a
"""
