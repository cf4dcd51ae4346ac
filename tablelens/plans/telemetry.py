"""Jobs over the device report tables: profiling, screening, cleaning-free selections.

``telemetry`` holds one row per device report, every attribute a string as read from the source
CSV, plus ``has_detections`` (the label) and two timestamps. ``unlabelled_devices`` has the same
columns without the label. ``feature_manifest`` names the column lists that drive the jobs.

Each job is ``job(spark, folder) -> DataFrame`` where ``folder`` holds ``<table>.parquet`` files.
Jobs that must leave a table behind write it under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.text import to_number
from tablelens.operators import profile as P
from tablelens.operators.metrics import classification_report
from tablelens.operators.rows import with_row_index
from tablelens.operators.sampling import hash_split
from tablelens.session import job_dir
from tablelens.sources.manifest import resolve_list, write_manifest
from tablelens.sources.store import write_and_read
from tablelens.sources.tables import read_table

ID = "machine_identifier"
LABEL = "has_detections"
TIMES = ("report_ts", "received_at")

# Hardware census columns that hold numbers as text.
NUMERIC_CENSUS = (
    "census_total_physical_ram",
    "census_processor_core_count",
    "census_primary_disk_total_capacity",
    "census_internal_primary_diagonal_display_size_in_inches",
    "census_internal_primary_display_resolution_horizontal",
)


def telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_manifest")


def attribute_columns(df: DataFrame, keep_label: bool = False) -> list[str]:
    drop = {ID, *TIMES} if keep_label else {ID, LABEL, *TIMES}
    return [c for c in df.columns if c not in drop]


def labelled(df: DataFrame) -> DataFrame:
    """Reports whose label is exactly ``"0"`` or ``"1"``."""
    return df.filter(F.col(LABEL).isin("0", "1"))


# --------------------------------------------------------------------------- screening


def feature_screen(spark: SparkSession, folder: str, max_missing: float = 0.0, max_share: float = 0.8,
                   max_levels: int = 100) -> DataFrame:
    """Keep or drop every attribute column, with the reason; writes the table and a kept-column manifest.

    One scan: unpivot to ``(feature, value)``, count, then a per-column aggregate.
    """
    tel = telemetry(spark, folder)
    cols = attribute_columns(tel)
    screen = P.screen_features(P.profile_values(tel, cols), max_missing, max_share, max_levels)
    out = job_dir(spark, "feature_screen")
    stored = write_and_read(screen, f"{out}/screening")
    positions = P.column_positions(spark, cols)
    kept = (
        stored.filter("keep")
        .join(F.broadcast(positions), "feature")
        .select(
            F.lit("kept").alias("list_name"),
            (F.row_number().over(Window.orderBy("position")) - 1).cast("int").alias("position"),
            "feature",
        )
    )
    write_manifest(kept, f"{out}/manifest")
    return stored


FEATURE_SCREEN_SQL = """
WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (machine_identifier, has_detections, report_ts, received_at) FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), counts AS (
  SELECT feature, value, count(*) AS n FROM long GROUP BY ALL
), s AS (
  SELECT feature, count(value) AS n_levels, max(n)::DOUBLE / sum(n) AS top_share,
         coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::DOUBLE / sum(n) AS missing_rate
  FROM counts GROUP BY feature
), r AS (
  SELECT *, CASE WHEN missing_rate > 0.0 THEN 'missing' WHEN top_share > 0.8 THEN 'dominant'
                 WHEN n_levels > 100 THEN 'too_many_levels' END AS reason
  FROM s
)
SELECT feature, n_levels, top_share, missing_rate, reason IS NULL AS keep, reason FROM r
"""


def value_share_report(spark: SparkSession, folder: str, threshold: float = 0.02) -> DataFrame:
    """Each value's share of rows per column, rare values folded into one tail row per column.

    Written partitioned by feature.
    """
    tel = telemetry(spark, folder)
    cols = [c for c in tel.columns if c not in (ID, *TIMES)]
    shares = P.value_shares(P.profile_values(tel, cols))
    report = P.collapse_tail(shares, P.column_positions(spark, cols), threshold)
    path = f"{job_dir(spark, 'value_share_report')}/report"
    return write_and_read(report, path, partition_by=["feature"])


VALUE_SHARE_REPORT_SQL = """
WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (machine_identifier, report_ts, received_at) FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), c AS (SELECT feature, value, count(*) AS n FROM long GROUP BY ALL),
s AS (SELECT *, n / (SELECT count(*) FROM telemetry) AS share FROM c),
f AS (SELECT DISTINCT feature FROM c)
SELECT feature, value, false AS is_tail, n, share FROM s WHERE share > 0.02
UNION ALL
SELECT f.feature, NULL, true, coalesce(sum(s.n), 0)::BIGINT, coalesce(sum(s.share), 0.0)
FROM f LEFT JOIN s ON s.feature = f.feature AND NOT s.share > 0.02 GROUP BY f.feature
"""


def label_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of every attribute within each label class (NULL label included), with shares.

    One report per label, written partitioned by label and feature.
    """
    tel = telemetry(spark, folder)
    cols = attribute_columns(tel)
    prof = P.profile_values(tel.withColumnRenamed(LABEL, "label"), cols, by=["label"])
    report = P.value_shares(prof, group=("label", "feature")).select("label", "feature", "value", "n", "share")
    path = f"{job_dir(spark, 'label_profile_report')}/report"
    # A folder can't tell an empty label from a missing one, so its name is kept apart from the label.
    named = report.withColumn("label_folder", F.coalesce(F.concat(F.lit("label-"), "label"), F.lit("none")))
    return write_and_read(named, path, partition_by=["label_folder", "feature"], tiebreak=["value"]).drop("label_folder")


LABEL_PROFILE_REPORT_SQL = """
WITH long AS (
  SELECT * FROM (SELECT * EXCLUDE (machine_identifier, report_ts, received_at) RENAME (has_detections AS label)
                 FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
), c AS (SELECT label, feature, value, count(*) AS n FROM long GROUP BY ALL)
SELECT label, feature, value, n, n / sum(n) OVER (PARTITION BY label, feature) AS share FROM c
"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values in the unlabelled reports differ from those in the labelled ones."""
    tables = {"old": telemetry(spark, folder), "new": read_table(spark, folder, "unlabelled_devices")}
    cols = attribute_columns(tables["new"])
    both = None
    for name, table in tables.items():
        own = P.value_shares(P.profile_values(table, cols)).select(
            "feature", "value", *[(F.col("share") if k == name else F.lit(0.0)).alias(k) for k in tables])
        both = own if both is None else both.unionByName(own)
    values = both.groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return values.groupBy("feature").agg((F.sum(F.abs(F.col("old") - F.col("new"))) / 2).alias("drift"),
                                         F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0.0)).alias("unseen_share"))


FEATURE_DRIFT_SQL = """
WITH old AS (SELECT feature, value, count(*) / (SELECT count(*) FROM telemetry) AS share FROM (
  SELECT * FROM (SELECT * EXCLUDE (machine_identifier, report_ts, received_at, has_detections) FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))) GROUP BY ALL),
new AS (SELECT feature, value, count(*) / (SELECT count(*) FROM unlabelled_devices) AS share FROM (
  SELECT * FROM (SELECT * EXCLUDE (machine_identifier, report_ts, received_at) FROM unlabelled_devices)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))) GROUP BY ALL)
SELECT coalesce(old.feature, new.feature) AS feature, sum(abs(coalesce(old.share, 0) - coalesce(new.share, 0))) / 2 AS drift,
       sum(CASE WHEN old.share IS NULL THEN new.share ELSE 0 END) AS unseen_share
FROM old FULL JOIN new ON old.feature = new.feature AND old.value IS NOT DISTINCT FROM new.value GROUP BY ALL
"""


def approx_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap distinct-level estimate of every column (HLL sketches), beside the exact count."""
    tel = telemetry(spark, folder)
    cols = [c for c in tel.columns if c not in TIMES]
    approx = P.approx_levels(tel, cols)
    exact = P.exact_levels(P.profile_values(tel, cols))
    return approx.join(exact, "feature").select(
        "feature", F.col("approx_levels").cast("long"), F.col("exact_levels").cast("long")
    )




def detection_rate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per value of each model input column: rows and share of them with detections."""
    tel = labelled(telemetry(spark, folder))
    cols = resolve_list(manifest(spark, folder), "model_inputs", tel.columns)
    long = P.long_values(tel.withColumn("_y", F.col(LABEL).cast("double")), cols, ids=["_y"])
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("detection_rate")
    )


# --------------------------------------------------------------------------- simple reports


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the device report table."""
    tel = telemetry(spark, folder)
    return tel.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(tel.columns)).alias("n_columns"))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE telemetry))::INTEGER AS n_columns FROM telemetry
"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (product, platform, processor) combinations with their row counts; NULL is a value."""
    return telemetry(spark, folder).groupBy("product_name", "platform", "processor").agg(
        F.count(F.lit(1)).alias("n")
    )


DISTINCT_VALUES_SQL = """
SELECT product_name, platform, processor, count(*) AS n FROM telemetry GROUP BY ALL
"""


def value_counts(spark: SparkSession, folder: str, column: str = "smart_screen") -> DataFrame:
    """Frequency table of one column, NULL included, ranked by count (ties: value, NULL last)."""
    counts = telemetry(spark, folder).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_row_index(counts, [F.col("n").desc(), F.col(column).asc_nulls_last()], "_idx")
    return ranked.select(column, "n", (F.col("_idx") + 1).cast("int").alias("rank"))


VALUE_COUNTS_SQL = """
SELECT smart_screen, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, smart_screen ASC NULLS LAST))::INTEGER AS rank
FROM telemetry GROUP BY smart_screen
"""

# The allowed segment of device reports: AND across columns of OR across the listed values.
SEGMENT = {
    "product_name": ["guardian_std"],
    "is_beta": ["0"],
    "rtp_state_bitfield": ["7", "8"],
    "platform": ["desk10"],
    "processor": ["x64", "x86"],
}


def filter_segment(df: DataFrame, allowed: dict[str, list[str]]) -> DataFrame:
    cond = F.lit(True)
    for c, values in allowed.items():
        cond = cond & F.col(c).isin(*values)
    return df.filter(cond)


def segment_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Reports inside the allowed segment; pushed down to the Parquet scan as ``In`` filters."""
    return filter_segment(telemetry(spark, folder), SEGMENT).select(ID, "report_ts", LABEL)


SEGMENT_FILTER_SQL = """
SELECT machine_identifier, report_ts, has_detections FROM telemetry
WHERE product_name IN ('guardian_std') AND is_beta IN ('0') AND rtp_state_bitfield IN ('7', '8')
  AND platform IN ('desk10') AND processor IN ('x64', 'x86')
"""

MAJORITY_COLUMNS = ("product_name", "engine_version", "app_version", "is_beta", "rtp_state_bitfield")


def majority_segment(spark: SparkSession, folder: str, top_k: int = 3) -> DataFrame:
    """Reports holding, in each segment column, one of that column's ``top_k`` most frequent values.

    The top values come from one profile aggregate; at most ``top_k`` per column reach the
    driver, and the row filter is a set of ``In`` predicates pushed down to the Parquet scan.
    """
    tel = telemetry(spark, folder)
    prof = P.profile_values(tel, MAJORITY_COLUMNS).filter(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value").asc())
    top = prof.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_k).select("feature", "value")
    allowed: dict[str, list[str]] = {c: [] for c in MAJORITY_COLUMNS}
    for r in top.collect():
        allowed[r["feature"]].append(r["value"])
    return filter_segment(tel, allowed).select(ID, "report_ts", LABEL)


MAJORITY_SEGMENT_SQL = """
WITH long AS (
  SELECT * FROM (SELECT product_name, engine_version, app_version, is_beta, rtp_state_bitfield FROM telemetry)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), top AS (
  SELECT feature, value FROM (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value ASC) AS r
    FROM long WHERE value IS NOT NULL GROUP BY feature, value
  ) WHERE r <= 3
)
SELECT machine_identifier, report_ts, has_detections FROM telemetry t
WHERE product_name IN (SELECT value FROM top WHERE feature = 'product_name')
  AND engine_version IN (SELECT value FROM top WHERE feature = 'engine_version')
  AND app_version IN (SELECT value FROM top WHERE feature = 'app_version')
  AND is_beta IN (SELECT value FROM top WHERE feature = 'is_beta')
  AND rtp_state_bitfield IN (SELECT value FROM top WHERE feature = 'rtp_state_bitfield')
"""


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every column with its stored type and role (id, label, time, categorical or numeric)."""
    tel = telemetry(spark, folder)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    cols = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(tel.schema.fields)], schema
    )
    strings = (
        manifest(spark, folder)
        .filter(F.col("list_name") == "string_features")
        .select(F.lower(F.trim("feature")).alias("_name"))
        .distinct()
    )
    joined = cols.join(strings, F.lower("feature") == F.col("_name"), "left")
    role = (
        F.when(F.col("feature") == ID, "id")
        .when(F.col("feature") == LABEL, "label")
        .when(F.col("data_type").startswith("timestamp"), "time")
        .when(F.col("_name").isNotNull(), "categorical")
        .otherwise("numeric")
    )
    return joined.select("position", "feature", F.regexp_replace("data_type", "_ntz$", "").alias("data_type"),
                         role.alias("role"))


COLUMN_ROLES_SQL = """
WITH d AS (SELECT (row_number() OVER () - 1)::INTEGER AS position, column_name AS feature, column_type
           FROM (DESCRIBE telemetry)),
s AS (SELECT DISTINCT lower(trim(feature)) AS name FROM feature_manifest WHERE list_name = 'string_features')
SELECT position, feature,
       CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE 'string' END AS data_type,
       CASE WHEN feature = 'machine_identifier' THEN 'id' WHEN feature = 'has_detections' THEN 'label'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'time' WHEN s.name IS NOT NULL THEN 'categorical'
            ELSE 'numeric' END AS role
FROM d LEFT JOIN s ON lower(d.feature) = s.name
"""


def manifest_features(spark: SparkSession, folder: str, columns: list[str]) -> list[str]:
    """No-missing candidates minus the dominant and high-cardinality lists, without id and label."""
    man = manifest(spark, folder)
    removed = {c for name in ("dominant", "high_cardinality") for c in resolve_list(man, name, columns)}
    return [c for c in resolve_list(man, "no_missing", columns) if c not in removed and c not in (ID, LABEL)]


def select_manifest_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model columns: no-missing candidates minus dominant and high-cardinality lists.

    Keeps the id first and the label last; writes telemetry projected onto these columns.
    """
    tel = telemetry(spark, folder)
    chosen = [ID, *manifest_features(spark, folder, tel.columns), LABEL]
    tel.select(*chosen).write.parquet(f"{job_dir(spark, 'select_manifest_features')}/selected")
    schema = "position int, feature string"
    return spark.createDataFrame(list(enumerate(chosen)), schema)


def cast_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric-looking census text to doubles; junk such as ``unknown`` becomes NULL instead of failing."""
    tel = telemetry(spark, folder)
    return tel.select(ID, "report_ts", *[to_number(c).alias(c) for c in NUMERIC_CENSUS])


def _sql_to_number(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
    )


CAST_NUMERIC_COLUMNS_SQL = (
    "SELECT machine_identifier, report_ts, "
    + ", ".join(_sql_to_number(c) for c in NUMERIC_CENSUS)
    + " FROM telemetry"
)


def append_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and unlabelled reports stacked by column name; the label is NULL for the latter."""
    tel = telemetry(spark, folder).withColumn("source", F.lit("telemetry"))
    unl = read_table(spark, folder, "unlabelled_devices").withColumn("source", F.lit("unlabelled_devices"))
    both = tel.unionByName(unl, allowMissingColumns=True)
    return both.select(ID, "report_ts", LABEL, "source")


APPEND_DEVICES_SQL = """
SELECT machine_identifier, report_ts, has_detections, 'telemetry' AS source FROM telemetry
UNION ALL
SELECT machine_identifier, report_ts, NULL::VARCHAR AS has_detections, 'unlabelled_devices' AS source
FROM unlabelled_devices
"""


def split_train_test(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each report on the train or test side by a hash of seed and device id (about 70/30)."""
    tel = telemetry(spark, folder)
    return hash_split(tel, ID, 0.7, seed).select(ID, "report_ts", "side")


def index_label(spark: SparkSession, folder: str, positive: str = "1", negative: str = "0") -> DataFrame:
    """The label as a class index with the caller's positive class at 1.0; other values get NULL."""
    idx = F.when(F.col(LABEL) == positive, 1.0).when(F.col(LABEL) == negative, 0.0)
    return telemetry(spark, folder).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).select(
        LABEL, idx.cast("double").alias("label_index"), "n"
    )


INDEX_LABEL_SQL = """
SELECT has_detections,
       CASE WHEN has_detections = '1' THEN 1.0 WHEN has_detections = '0' THEN 0.0 END::DOUBLE AS label_index,
       count(*) AS n
FROM telemetry GROUP BY has_detections
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of a one-column rule against the label."""
    tel = labelled(telemetry(spark, folder))
    scored = tel.select(
        F.col(LABEL).cast("int").alias("label"),
        F.when(F.col("av_products_installed") == "1", 1).otherwise(0).alias("prediction"),
    )
    return classification_report(scored, "label", "prediction", classes=[0, 1])


CLASSIFICATION_METRICS_SQL = """
WITH s AS (
  SELECT has_detections::INT AS y, CASE WHEN av_products_installed = '1' THEN 1 ELSE 0 END AS p
  FROM telemetry WHERE has_detections IN ('0', '1')
), c AS (
  SELECT k AS cls,
         count(*) FILTER (WHERE y = k AND p = k) AS tp,
         count(*) FILTER (WHERE p = k) AS pred,
         count(*) FILTER (WHERE y = k) AS act
  FROM s, (VALUES (0), (1)) v(k) GROUP BY k
), m AS (
  SELECT cls, act,
         CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS pr,
         CASE WHEN act = 0 THEN 0.0 ELSE tp / act END AS rc
  FROM c
), t AS (SELECT sum(act) AS total, sum(tp) AS correct FROM c)
SELECT 'accuracy' AS metric, correct / total AS value FROM t
UNION ALL SELECT 'test_error', 1 - correct / total FROM t
UNION ALL SELECT 'weighted_precision', sum(act * pr) / (SELECT total FROM t) FROM m
UNION ALL SELECT 'weighted_recall', sum(act * rc) / (SELECT total FROM t) FROM m
UNION ALL SELECT 'weighted_f1', sum(act * CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END)
                 / (SELECT total FROM t) FROM m
"""
