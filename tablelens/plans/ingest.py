"""Loading device reports: validation with a quarantine, lossless CSV exchange, manifest files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.dates import MICROS_PER_DAY, utc_date
from tablelens.plans.telemetry import ID, LABEL
from tablelens.session import job_dir
from tablelens.sources.csv import infer_types, read_csv, with_types, write_csv
from tablelens.sources.manifest import read_manifest, write_manifest
from tablelens.sources.store import write_and_read
from tablelens.sources.tables import read_table

# Device report attributes in stored order; all are text as read from the source CSV.
TELEMETRY_ATTRIBUTES = """
machine_identifier product_name engine_version app_version av_sig_version is_beta rtp_state_bitfield
is_sxs_passive_mode av_products_installed av_product_states_identifier country_identifier city_identifier
organization_identifier geo_name_identifier locale_english_name_identifier platform processor os_ver os_build
os_suite os_platform_sub_release os_build_lab sku_edition smart_screen census_mdc2_form_factor
census_processor_core_count census_primary_disk_total_capacity census_primary_disk_type_name
census_system_volume_total_capacity census_total_physical_ram census_chassis_type_name
census_internal_primary_diagonal_display_size_in_inches census_internal_primary_display_resolution_horizontal
census_internal_primary_display_resolution_vertical census_power_platform_role_name census_os_version
census_os_branch census_os_build_number census_os_build_revision census_os_edition census_os_sku_name
census_os_install_type_name census_os_wu_auto_update_options_name census_activation_channel
census_is_secure_boot_enabled census_is_touch_enabled wdft_is_gamer wdft_region_identifier
""".split()

TELEMETRY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TELEMETRY_ATTRIBUTES]
    + [
        T.StructField("report_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(LABEL, T.StringType()),
    ]
)

HEX_ID = r"^[0-9a-fA-F]{32}\z"
LATE_MICROS = MICROS_PER_DAY


def validation_reason(df: DataFrame):
    """The first failed rule of a report, or NULL when it is valid."""
    mid = F.trim(F.col(ID))
    label = F.trim(F.col(LABEL))
    return (
        F.when(mid.isNull() | ~mid.rlike(HEX_ID), F.lit("bad_identifier"))
        .when(label.isNull() | ~label.isin("0", "1"), F.lit("bad_label"))
        .when(F.col("report_ts").isNull(), F.lit("missing_report_ts"))
    )


def distinct_by_time(reports: DataFrame) -> DataFrame:
    """One row per device and report time, with each task holding a range of times.

    One shuffle finds repeats and brings the rows of a day together; a large day spreads over several tasks.
    Copies are numbered and all but the first left out: ``dropDuplicates`` would aggregate every column of these wide rows.
    """
    parts = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = Window.partitionBy(ID, "report_ts").orderBy("report_ts")
    numbered = reports.repartitionByRange(parts, "report_ts", ID).withColumn("_copy", F.row_number().over(copies))
    return numbered.filter("_copy = 1").drop("_copy")


def telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw reports, quarantine bad rows with a reason, collapse repeats, store clean rows by day.

    Reports equal in id and report time are exact copies, so de-duplication keys on those two
    columns. Clean rows keep every attribute as it was, with the id trimmed and lower-cased, the
    label as an integer and a flag for reports that arrived more than a day late; they are
    written partitioned by the UTC report date.
    """
    raw = read_table(spark, folder, "telemetry", schema=TELEMETRY_SCHEMA)
    # computed once, then written twice (quarantine, clean rows)
    checked = distinct_by_time(raw).withColumn("_reason", validation_reason(raw))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    out = job_dir(spark, "telemetry_ingest")
    checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.parquet(
        f"{out}/quarantine"
    )
    late = (F.unix_micros("received_at") - F.unix_micros("report_ts")) > F.lit(LATE_MICROS)
    clean = checked.filter(F.col("_reason").isNull()).drop("_reason").select(
        *[F.lower(F.trim(F.col(ID))).alias(ID) if c == ID else F.col(c) for c in raw.columns],
        F.trim(F.col(LABEL)).cast("int").alias("label"),
        late.alias("is_late"),
        utc_date("report_ts").alias("report_date"),
    )
    clean.write.partitionBy("report_date").parquet(f"{out}/clean")
    checked.unpersist()
    stored = spark.read.schema(clean.schema).parquet(f"{out}/clean")
    return stored.select(ID, "report_ts", "received_at", "label", "is_late")


TELEMETRY_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM telemetry),
v AS (SELECT * FROM d WHERE regexp_full_match(trim(machine_identifier), '[0-9a-fA-F]{32}')
                        AND trim(has_detections) IN ('0', '1') AND report_ts IS NOT NULL)
SELECT lower(trim(machine_identifier)) AS machine_identifier, report_ts, received_at,
       trim(has_detections)::INTEGER AS label,
       (epoch_us(received_at) - epoch_us(report_ts)) > 86400000000 AS is_late
FROM v
"""


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Device reports exported as headered CSV and read back with their schema, losing nothing."""
    tel = read_table(spark, folder, "telemetry", schema=TELEMETRY_SCHEMA)
    path = f"{job_dir(spark, 'csv_round_trip')}/reports"
    write_csv(tel, path)
    back = read_csv(spark, path, schema=TELEMETRY_SCHEMA)
    return back.select(ID, "report_ts", "received_at", LABEL)


CSV_ROUND_TRIP_SQL = "SELECT machine_identifier, report_ts, received_at, has_detections FROM telemetry"


def manifest_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each manifest list stored as one headered file of ``(position, feature)`` and read back."""
    man = read_table(spark, folder, "feature_manifest")
    path = f"{job_dir(spark, 'manifest_round_trip')}/manifests"
    write_manifest(man, path)
    return read_manifest(spark, path)


MANIFEST_ROUND_TRIP_SQL = "SELECT list_name, position, feature FROM feature_manifest"


def late_report_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC report day: distinct reports, those that arrived more than a day late, and their share.

    Shows how much of each day's data is still arriving after the day is over.
    """
    tel = read_table(spark, folder, "telemetry").dropDuplicates([ID, "report_ts"])
    late = (F.unix_micros("received_at") - F.unix_micros("report_ts")) > F.lit(LATE_MICROS)
    per_day = tel.groupBy(utc_date("report_ts").alias("report_date")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(late).alias("n_late")
    )
    return per_day.withColumn("late_share", F.col("n_late") / F.col("n_reports"))


LATE_REPORT_SHARE_SQL = """
SELECT CAST(timezone('UTC', report_ts) AS DATE) AS report_date, count(*) AS n_reports,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(report_ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(report_ts) > 86400000000) / count(*) AS late_share
FROM (SELECT DISTINCT machine_identifier, report_ts, received_at FROM telemetry)
GROUP BY 1
"""


def telemetry_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type of every column of the reports, found from their CSV form; stores the reports with these types."""
    out = job_dir(spark, "telemetry_infer_types")
    write_csv(read_table(spark, folder, "telemetry"), f"{out}/csv")
    texts = read_csv(spark, f"{out}/csv")
    types = write_and_read(infer_types(texts), f"{out}/types")
    kinds = {r.feature: r.data_type for r in types.collect()}  # one row per column
    with_types(texts, kinds).write.parquet(f"{out}/reports")
    return types


TELEMETRY_INFER_TYPES_SQL = f"""
WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM telemetry),
v AS (SELECT feature, nullif(trim(value), '') AS v FROM texts UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
fit AS (
  SELECT feature, count(v) AS n_values,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) FILTER (v IS NOT NULL) AS is_int,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) AS is_bigint,
    bool_and(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_double,
    bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) AS is_date,
    bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}.*')) AS is_timestamp,
    bool_and(lower(v) IN ('true', 'false')) AS is_boolean
  FROM v GROUP BY feature
)
SELECT (list_position({TELEMETRY_SCHEMA.fieldNames()}, feature) - 1)::INTEGER AS position, feature,
  CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' WHEN is_date THEN 'date'
       WHEN is_timestamp THEN 'timestamp' WHEN is_boolean THEN 'boolean' ELSE 'string' END AS data_type, n_values
FROM fit
"""
