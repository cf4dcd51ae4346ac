"""Detector boxes: confidence filter, greedy suppression, letterbox geometry, rescaling, labels.

Boxes are shuffled by frame; pixels never are. Suppression folds each frame-class's boxes in
confidence order with Spark's ``aggregate`` higher-order function, so it runs in the JVM and
stays exact: a suppressed box never suppresses another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.geometry import iou, letterbox_columns
from tablelens.session import discard, job_dir
from tablelens.sources.store import write_and_read

BOX_COLUMNS = ("box_id", "video_id", "frame_no", "x1", "y1", "x2", "y2", "conf", "class_id")
FRAME_KEY = ("video_id", "frame_no")

#: Boxes of one frame and class that a task folds one by one, and tiles per side into which a frame with more is cut.
CROWD, TILES = 2_000, 12


def distinct_boxes(boxes: DataFrame) -> DataFrame:
    """One row per ``box_id`` (a resent box is an exact copy)."""
    return boxes.dropDuplicates(["box_id"])


def filter_boxes(boxes: DataFrame, conf: float = 0.4, classes: Sequence[int] | None = None) -> DataFrame:
    """Boxes with confidence strictly above ``conf`` (NULL fails), optionally of chosen classes.

    The filter runs before de-duplication, so fewer rows reach the shuffle.
    """
    out = boxes.filter(F.col("conf") > F.lit(conf))
    if classes is not None:
        out = out.filter(F.col("class_id").isin(list(classes)))
    return distinct_boxes(out).select(*BOX_COLUMNS)


def suppress_overlaps(boxes: DataFrame, iou_threshold: float = 0.5, agnostic: bool = False) -> DataFrame:
    """Greedy non-maximum suppression per frame and class (per frame when ``agnostic``).

    Boxes are visited by confidence descending, then ``box_id``; a box is kept unless its IoU
    with an already kept box exceeds the threshold. Groups of up to ``CROWD`` boxes are folded one by one. If there are larger
    ones, these are spread over tiles of their frame (:func:`_suppress_crowds`), which takes a threshold of 0.5 or more.
    """
    group = [*FRAME_KEY] if agnostic else [*FRAME_KEY, "class_id"]
    crowds = boxes.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select(*group)
    if iou_threshold < 0.5 or crowds.isEmpty():
        return _suppress_in_turn(boxes, group, iou_threshold)
    crowded = boxes.join(crowds, group, "left_semi")
    return _suppress_in_turn(boxes.join(crowds, group, "left_anti"), group, iou_threshold).unionByName(
        _suppress_crowds(crowded, group, iou_threshold))


def _suppress_in_turn(boxes: DataFrame, group: list[str], iou_threshold: float) -> DataFrame:
    item = F.struct(
        (-F.col("conf")).alias("k"), "box_id", "x1", "y1", "x2", "y2", "conf", "class_id"
    )
    grouped = boxes.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("bs"))
    empty = F.slice(F.col("bs"), 1, 0)
    kept = F.aggregate(
        F.col("bs"),
        empty,
        lambda acc, b: F.when(F.exists(acc, lambda k: iou(k, b) > F.lit(iou_threshold)), acc).otherwise(
            F.concat(acc, F.array(b))
        ),
    )
    rows = grouped.select(*FRAME_KEY, F.explode(kept).alias("b"))
    return rows.select(
        F.col("b.box_id").alias("box_id"), *FRAME_KEY,
        *[F.col(f"b.{c}").alias(c) for c in ("x1", "y1", "x2", "y2", "conf", "class_id")],
    )


def _decide(boxes: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Decide the boxes at home in one tile as far as the boxes that touch it allow.

    A box is dropped if a better kept one overlaps it, and kept if no better one does that may be kept yet.
    """
    boxes = boxes.sort_values(["conf", "box_id"], ascending=[False, True])
    x1, y1, x2, y2 = (boxes[c].to_numpy() for c in ("x1", "y1", "x2", "y2"))
    area = np.maximum(0, x2 - x1) * np.maximum(0, y2 - y1)
    home, kept = boxes["home"].to_numpy(), boxes["kept"].to_numpy(dtype=object)
    doubtful = np.zeros(len(boxes), dtype=bool)
    for i in range(len(boxes)):
        if kept[i] is None and home[i] and not doubtful[i]:
            kept[i] = True
        if kept[i] is False:
            continue
        inner = np.maximum(0, np.minimum(x2[i], x2[i + 1 :]) - np.maximum(x1[i], x1[i + 1 :])) * np.maximum(
            0, np.minimum(y2[i], y2[i + 1 :]) - np.maximum(y1[i], y1[i + 1 :]))
        outer = area[i] + area[i + 1 :] - inner
        over = i + 1 + np.flatnonzero((outer > 0) & (inner / np.where(outer > 0, outer, 1) > threshold))
        if kept[i]:
            kept[over] = False
        else:
            doubtful[over] = True
    return boxes.assign(kept=kept)[home]


def _suppress_crowds(boxes: DataFrame, group: list[str], threshold: float) -> DataFrame:
    """Suppression of very many boxes in one frame, in rounds over ``TILES`` x ``TILES`` tiles of it.

    A box is at home where its centre lies. What overlaps it by half or more covers its centre, and so
    touches the same tile. Each round decides all boxes whose better neighbours are decided; the best open one always is.
    """
    work = job_dir(boxes.sparkSession, "crowds")
    middle = lambda axis: (F.col(f"{axis}1") + F.col(f"{axis}2")) / 2
    extent = boxes.groupBy(*group).agg(*[f(middle(axis)).alias(f"{name}_{axis}") for axis in "xy" for name, f in (("low", F.min), ("high", F.max))])

    def tile(value, axis: str):
        side = (F.col(f"high_{axis}") - F.col(f"low_{axis}")) / TILES
        return F.greatest(F.lit(0), F.least(F.lit(TILES - 1), F.floor(F.try_divide(value - F.col(f"low_{axis}"), side)))).cast("int")

    placed = boxes.join(extent, group).select(*BOX_COLUMNS, F.lit(None).cast("boolean").alias("kept"), *[
        F.struct(tile(F.least(f"{axis}1", f"{axis}2"), axis).alias("first"), tile(middle(axis), axis).alias("home"),
                 tile(F.greatest(f"{axis}1", f"{axis}2"), axis).alias("last")).alias(axis) for axis in "xy"])
    state, turn = write_and_read(placed, f"{work}/0"), 0
    while not state.filter("kept is null").isEmpty():
        open_now = state.select("*", F.explode(F.sequence("x.first", "x.last")).alias("tx")).select(
            "*", F.explode(F.sequence("y.first", "y.last")).alias("ty"))
        open_now = open_now.withColumn("home", F.expr("tx = x.home and ty = y.home")).drop("x", "y")
        decided = open_now.groupBy(*group, "tx", "ty").applyInPandas(lambda rows: _decide(rows, threshold), open_now.schema)
        state = state.drop("kept").join(decided.select("box_id", "kept"), "box_id")
        turn += 1
        state = write_and_read(state, f"{work}/{turn}")
        discard(boxes.sparkSession, f"{work}/{turn - 1}")
    return state.filter("kept").select(*BOX_COLUMNS)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per ``(video_id, frame_no)`` (a repeated frame is an exact copy)."""
    return frames.dropDuplicates(list(FRAME_KEY))


def letterbox_geometry(frames: DataFrame, size: int = 640, **mode: bool) -> DataFrame:
    """Per frame: ratio, resized shape, four pads and output shape of the letterboxed input; ``mode`` as in :func:`letterbox_columns`."""
    f = distinct_frames(frames.select(*FRAME_KEY, "height", "width"))
    cols = letterbox_columns(F.col("height"), F.col("width"), size, **mode)
    return f.select(*FRAME_KEY, "height", "width", *[v.alias(k) for k, v in cols.items()])


def rescale_boxes(boxes: DataFrame, geometry: DataFrame) -> DataFrame:
    """Boxes mapped back to source pixels: remove the pad, divide by the ratio, clip, round half to even.

    Boxes whose frame has no geometry are dropped.
    """
    g = geometry.select(*FRAME_KEY, "height", "width", "ratio_w", "ratio_h", "pad_left", "pad_top")
    j = boxes.join(g, list(FRAME_KEY), "inner")

    def back(c: str, pad: str, ratio: str, limit: str):
        v = (F.col(c) - F.col(pad)) / F.col(ratio)
        return F.bround(F.least(F.greatest(v, F.lit(0.0)), F.col(limit).cast("double")), 0).cast("int").alias(c)

    return j.select(
        "box_id", *FRAME_KEY,
        back("x1", "pad_left", "ratio_w", "width"), back("y1", "pad_top", "ratio_h", "height"),
        back("x2", "pad_left", "ratio_w", "width"), back("y2", "pad_top", "ratio_h", "height"),
        "conf", "class_id",
    )


def normalize_boxes(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Source-pixel boxes as fractions of their frame's width and height."""
    f = distinct_frames(frames.select(*FRAME_KEY, "height", "width"))
    j = boxes.join(f, list(FRAME_KEY), "inner")
    return j.select(
        "box_id",
        (F.col("x1") / F.col("width")).alias("nx1"), (F.col("y1") / F.col("height")).alias("ny1"),
        (F.col("x2") / F.col("width")).alias("nx2"), (F.col("y2") / F.col("height")).alias("ny2"),
    )


def with_class_name(boxes: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``name`` from the class dictionary; an unknown class is named ``class_<id>``.

    The dictionary is a fixed, small table, so it is broadcast.
    """
    j = boxes.join(F.broadcast(names.select("class_id", F.col("name").alias("_name"))), "class_id", "left")
    return j.withColumn("name", F.coalesce(F.col("_name"), F.concat(F.lit("class_"), F.col("class_id").cast("string")))).drop("_name")


def caption(name: str = "name", conf: str = "conf"):
    """``"<name> <conf>"`` with the confidence rounded half to even and printed with two decimals."""
    return F.concat(F.col(name), F.lit(" "), F.format_string("%.2f", F.bround(F.col(conf), 2)))


def count_per_frame_class(kept: DataFrame, names: DataFrame) -> DataFrame:
    """``(video_id, frame_no, class_id, name, n)`` for every class with a kept box in a frame."""
    counts = kept.groupBy(*FRAME_KEY, "class_id").agg(F.count(F.lit(1)).alias("n"))
    return with_class_name(counts, names).select(*FRAME_KEY, "class_id", "name", "n")


def frame_summary(counts: DataFrame) -> DataFrame:
    """One line per frame, ``"<n> <name>s"`` items in class order joined by ``", "``.

    The list per frame holds at most one item per class.
    """
    item = F.struct("class_id", F.concat(F.col("n").cast("string"), F.lit(" "), F.col("name"), F.lit("s")).alias("t"))
    g = counts.groupBy(*FRAME_KEY).agg(F.array_sort(F.collect_list(item)).alias("items"), F.sum("n").alias("n_boxes"))
    return g.select(*FRAME_KEY, F.array_join(F.transform("items", lambda x: x["t"]), ", ").alias("summary"),
                    F.col("n_boxes").cast("long").alias("n_boxes"))
