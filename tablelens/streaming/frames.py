"""Scoring video frames as they arrive: final boxes in source pixels, with class names.

Suppression never looks beyond one frame, so each micro-batch is final: its candidates are stored
once the detector has seen the pixels, and boxes and counts follow from them. A repeated frame
gives the same rows again, which readers take once. Every write overwrites its batch folder, so a
replay after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablelens.operators import boxes as B
from tablelens.operators.pixels import score_frames
from tablelens.streaming.detections import COUNT_SCHEMA
from tablelens.streaming.sinks import batch_path, file_stream, read_latest, write_batch

BOX_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("video_id", "frame_no")]
    + [T.StructField(c, T.IntegerType()) for c in ("class_id", "cell", "x1", "y1", "x2", "y2")]
    + [T.StructField("conf", T.DoubleType()), T.StructField("name", T.StringType())]
)


def start_score_stream(spark: SparkSession, source: str, schema: T.StructType, names: DataFrame,
                       load_detector: Callable[[], Callable], root: str, checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True, conf: float = 0.4, iou: float = 0.5, size: int = 640) -> StreamingQuery:
    """Score frame files under ``source`` into ``root``; resumable from ``checkpoint``.

    Frames that cannot be decoded give no boxes. Boxes of equal confidence are visited by cell.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        write_batch(score_frames(batch, load_detector, size), f"{root}/candidates", batch_id)
        found = own.read.parquet(batch_path(f"{root}/candidates", batch_id)).filter(F.col("conf") > conf)
        kept = B.suppress_overlaps(found.withColumn("box_id", F.col("cell")), iou)
        write_batch(kept, f"{root}/kept", batch_id)
        kept = own.read.parquet(batch_path(f"{root}/kept", batch_id))
        named = B.with_class_name(B.rescale_boxes(kept, B.letterbox_geometry(batch, size)), names)
        write_batch(named.withColumnRenamed("box_id", "cell").select(*BOX_SCHEMA.names), f"{root}/boxes", batch_id)
        write_batch(B.count_per_frame_class(kept, names).select(*COUNT_SCHEMA.names), f"{root}/counts", batch_id)

    writer = file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every kept box once."""
    return read_latest(spark, f"{root}/boxes", BOX_SCHEMA, ["video_id", "frame_no", "class_id", "cell"])


def read_box_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes per frame and class."""
    return read_latest(spark, f"{root}/counts", COUNT_SCHEMA, ["video_id", "frame_no", "class_id"])
