"""Streaming jobs over device reports arriving in ``received_at`` order.

Both jobs drop resent reports with streaming de-duplication on ``(machine_identifier,
report_ts)`` (rows equal there are exact copies) and keep grouped state in the checkpoint, so
counts and per-device rows do not depend on batch boundaries. No watermark is set: reports
arriving weeks late still count. State therefore grows with the distinct reports, and is kept on disk.
Reports are cut down to the columns in use before they are compared, as a stream would shuffle them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablelens.functions.dates import utc_date
from tablelens.plans.telemetry import ID, LABEL
from tablelens.session import settings
from tablelens.streaming.sinks import SNAPSHOT_EVERY, STATE_PROVIDER, file_stream, read_latest, upsert_sink

DEVICE_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.StringType()),
        T.StructField("report_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(LABEL, T.StringType()),
        T.StructField("n_reports", T.LongType()),
    ]
)

COUNT_KEYS = ["country_identifier", "report_date", LABEL]
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("country_identifier", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField(LABEL, T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def latest_per_device(reports: DataFrame) -> DataFrame:
    """Streaming state: per device, the report with the greatest ``report_ts`` and the distinct report count."""
    distinct = reports.select(ID, "report_ts", "received_at", LABEL).dropDuplicates([ID, "report_ts"])
    winner = F.max_by(F.struct("report_ts", "received_at", LABEL), F.col("report_ts"))
    agg = distinct.groupBy(ID).agg(winner.alias("_w"), F.count(F.lit(1)).alias("n_reports"))
    return agg.select(ID, "_w.report_ts", "_w.received_at", f"_w.{LABEL}", "n_reports")


def start_latest_upsert(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Merge each batch of reports into the per-device table at ``table``; resumable from ``checkpoint``."""
    q = latest_per_device(file_stream(spark, source, schema, files_per_batch)).writeStream.outputMode("update")
    q = q.foreachBatch(upsert_sink(table, [ID], snapshot_every)).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    with settings(spark, STATE_PROVIDER):
        return q.start()


def read_device_table(spark: SparkSession, table: str) -> DataFrame:
    """The current per-device table: each device's row from the newest batch that changed it."""
    return read_latest(spark, table, DEVICE_SCHEMA, [ID])


def daily_counts(reports: DataFrame) -> DataFrame:
    """Streaming state: distinct reports per country, UTC report day and label."""
    distinct = reports.select(ID, "report_ts", "country_identifier", LABEL).dropDuplicates([ID, "report_ts"])
    keyed = distinct.select("country_identifier", utc_date("report_ts").alias("report_date"), LABEL)
    return keyed.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def start_stream_counts(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Count reports as they arrive into ``table``; resumable from ``checkpoint`` without double counting."""
    q = daily_counts(file_stream(spark, source, schema, files_per_batch)).writeStream.outputMode("update")
    q = q.foreachBatch(upsert_sink(table, COUNT_KEYS, snapshot_every)).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    with settings(spark, STATE_PROVIDER):
        return q.start()


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, COUNT_SCHEMA, COUNT_KEYS)
