"""Streaming detection: candidate boxes arrive in ``emitted_at`` order; frames and classes are static.

The stream keeps the confident boxes of every frame as state. A batch adds its new boxes to their frames and hands on all
boxes of just these frames, whose final detections and class counts are then found anew. A late box
thus re-runs suppression for its frame exactly as if it had arrived on time, and a frame's newest
result supersedes the older ones. What a batch reads doesn't grow with the history of its videos. Every write
overwrites its batch folder, so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tablelens.operators import boxes as B
from tablelens.session import settings
from tablelens.streaming.sinks import BATCH, STATE_PROVIDER, batch_path, file_stream, read_batches, write_batch

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("box_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

FRAME_KEY_SCHEMA = T.StructType([T.StructField("video_id", T.LongType()), T.StructField("frame_no", T.LongType())])

FINAL_SCHEMA = T.StructType(
    [
        T.StructField("box_id", T.LongType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("x1", T.IntegerType()),
        T.StructField("y1", T.IntegerType()),
        T.StructField("x2", T.IntegerType()),
        T.StructField("y2", T.IntegerType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.LongType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def final_detections(kept: DataFrame, geometry: DataFrame, names: DataFrame) -> DataFrame:
    """Kept boxes to labelled source-pixel detections, as in the batch job."""
    named = B.with_class_name(B.rescale_boxes(kept, geometry), names)
    return named.select("box_id", "video_id", "frame_no", "class_id", "x1", "y1", "x2", "y2", "conf",
                        B.caption().alias("label"))


BOX_SCHEMA = T.StructType([f for f in DETECTION_SCHEMA if f.name in B.BOX_COLUMNS])


class FrameBoxes(StatefulProcessor):
    """Remembers the boxes of each frame, resent ones once, and returns them all whenever new ones arrive."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.boxes = handle.getListState("boxes", BOX_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = [tuple(r) for r in self.boxes.get()]
        ids = {r[BOX_SCHEMA.names.index("box_id")] for r in known}
        arrived = pd.concat(rows)[BOX_SCHEMA.names].drop_duplicates("box_id")
        new = list(arrived[~arrived["box_id"].isin(ids)].itertuples(index=False, name=None))
        if new:
            self.boxes.appendList(new)
            yield pd.DataFrame(known + new, columns=BOX_SCHEMA.names)

    def close(self) -> None:
        pass


def _batch_processor(root: str, geometry: DataFrame, names: DataFrame, iou: float = 0.5):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{root}/boxes", batch_id)  # the state moves on once
        boxes = spark.read.schema(BOX_SCHEMA).parquet(batch_path(f"{root}/boxes", batch_id))
        write_batch(boxes.select("video_id", "frame_no").distinct(), f"{root}/touched", batch_id)
        write_batch(B.suppress_overlaps(boxes, iou), f"{root}/kept", batch_id)
        kept = spark.read.parquet(batch_path(f"{root}/kept", batch_id))
        write_batch(final_detections(kept, geometry, names), f"{root}/final", batch_id)
        counts = B.count_per_frame_class(kept, names).select(*COUNT_SCHEMA.fieldNames())
        write_batch(counts, f"{root}/counts", batch_id)

    return process


def start_detect_stream(spark: SparkSession, source: str, frames: DataFrame, names: DataFrame, root: str,
                        checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                        conf: float = 0.4) -> StreamingQuery:
    """Process candidate box files under ``source`` into ``root``; resumable from ``checkpoint``.

    A batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    geometry = B.letterbox_geometry(frames, 640)
    arriving = file_stream(spark, source, DETECTION_SCHEMA, files_per_batch).filter(F.col("conf") > conf)
    boxes = arriving.select(BOX_SCHEMA.names).groupBy(*B.FRAME_KEY).transformWithStateInPandas(
        FrameBoxes(), BOX_SCHEMA, outputMode="Update", timeMode="None")
    q = boxes.writeStream.outputMode("update").foreachBatch(_batch_processor(root, geometry, names)).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    with settings(spark, STATE_PROVIDER):
        return q.start()


def _newest(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    touched = read_batches(spark, f"{root}/touched", FRAME_KEY_SCHEMA)
    newest = touched.groupBy("video_id", "frame_no").agg(F.max(BATCH).alias(BATCH))
    rows = read_batches(spark, f"{root}/{kind}", schema)
    return rows.join(newest, ["video_id", "frame_no", BATCH], "left_semi").drop(BATCH)


def read_final_detections(spark: SparkSession, root: str) -> DataFrame:
    """Current detections: for every frame, the rows of its newest recomputation."""
    return _newest(spark, root, "final", FINAL_SCHEMA).select(*FINAL_SCHEMA.fieldNames())


def read_frame_counts(spark: SparkSession, root: str) -> DataFrame:
    return _newest(spark, root, "counts", COUNT_SCHEMA).select(*COUNT_SCHEMA.fieldNames())
