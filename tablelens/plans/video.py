"""Jobs over decoded frames and detector boxes: suppression, rescaling, labels, counts and timing.

``frames`` has one row per decoded frame (``video_id, frame_no, ts_ms, height, width, pixels``
BGR bytes, and when the detector started and ended on it). ``detections`` has the detector's raw
candidate boxes in its 640-pixel letterboxed input space. ``class_names`` is the class dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.dates import seconds_between
from tablelens.functions.geometry import letterbox_columns
from tablelens.operators import boxes as B
from tablelens.operators import pixels as X
from tablelens.operators.sequence import resample
from tablelens.session import job_dir, settings
from tablelens.sources.store import write_and_read
from tablelens.sources.tables import read_table

CONF = 0.4
IOU = 0.5
SIZE = 640


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frames")


def detections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detections")


def class_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "class_names")


def confident(spark: SparkSession, folder: str) -> DataFrame:
    return B.filter_boxes(detections(spark, folder), CONF)


def kept_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return B.suppress_overlaps(confident(spark, folder), IOU)


def source_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return B.rescale_boxes(kept_boxes(spark, folder), B.letterbox_geometry(frames(spark, folder), SIZE))


def filter_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate boxes with confidence strictly above 0.4, a resent box once."""
    return confident(spark, folder)


_CONFIDENT_SQL = """
b AS (SELECT DISTINCT box_id, video_id, frame_no, x1, y1, x2, y2, conf, class_id FROM detections WHERE conf > 0.4)"""

FILTER_DETECTIONS_SQL = f"WITH {_CONFIDENT_SQL} SELECT * FROM b"


def suppress_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy non-maximum suppression of the confident boxes per frame and class at IoU 0.5."""
    return kept_boxes(spark, folder)


def _iou_sql(a: str, b: str) -> str:
    iw = f"greatest(0.0, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1))"
    ih = f"greatest(0.0, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1))"
    area_a = f"(greatest(0.0, {a}.x2 - {a}.x1) * greatest(0.0, {a}.y2 - {a}.y1))"
    area_b = f"(greatest(0.0, {b}.x2 - {b}.x1) * greatest(0.0, {b}.y2 - {b}.y1))"
    union = f"({area_a} + {area_b} - {iw} * {ih})"
    return f"(CASE WHEN {union} > 0 THEN {iw} * {ih} / {union} ELSE 0.0 END)"


# Walks each frame-class's boxes in rank order, carrying the list of kept boxes.
_KEPT_SQL = _CONFIDENT_SQL + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY video_id, frame_no, class_id ORDER BY conf DESC, box_id) AS rn FROM b),
walk AS (
  SELECT video_id, frame_no, class_id, rn,
         [{{'box_id': box_id, 'x1': x1, 'y1': y1, 'x2': x2, 'y2': y2}}] AS kept
  FROM r WHERE rn = 1
  UNION ALL
  SELECT w.video_id, w.frame_no, w.class_id, r.rn,
         CASE WHEN len(list_filter(w.kept, lambda k: {_iou_sql('k', 'r')} > 0.5)) > 0 THEN w.kept
              ELSE list_append(w.kept, {{'box_id': r.box_id, 'x1': r.x1, 'y1': r.y1, 'x2': r.x2, 'y2': r.y2}}) END
  FROM walk w JOIN r ON r.video_id = w.video_id AND r.frame_no = w.frame_no AND r.class_id = w.class_id
                    AND r.rn = w.rn + 1
),
fin AS (SELECT kept FROM walk QUALIFY rn = max(rn) OVER (PARTITION BY video_id, frame_no, class_id)),
ids AS (SELECT unnest(kept).box_id AS box_id FROM fin),
kept AS (SELECT b.* FROM b JOIN ids USING (box_id))"""

SUPPRESS_OVERLAPS_SQL = f"WITH RECURSIVE {_KEPT_SQL} SELECT * FROM kept"


def letterbox_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame's resize ratio, resized shape and padding for the 640-pixel detector input."""
    g = B.letterbox_geometry(frames(spark, folder), SIZE)
    return g.select("video_id", "frame_no", "ratio", "new_w", "new_h", "pad_left", "pad_top", "pad_right",
                    "pad_bottom", "out_w", "out_h")


_GEOMETRY_SQL = """
f AS (SELECT DISTINCT video_id, frame_no, height, width FROM frames),
g0 AS (SELECT *, least(640.0 / height, 640.0 / width) AS ratio FROM f),
g1 AS (SELECT *, round_even(width * ratio, 0)::INTEGER AS new_w, round_even(height * ratio, 0)::INTEGER AS new_h FROM g0),
g2 AS (SELECT *, (640 - new_w) % 64 AS dw, (640 - new_h) % 64 AS dh FROM g1),
geo AS (SELECT video_id, frame_no, height, width, ratio, new_w, new_h,
               (dw // 2)::INTEGER AS pad_left, (dh // 2)::INTEGER AS pad_top,
               (dw - dw // 2)::INTEGER AS pad_right, (dh - dh // 2)::INTEGER AS pad_bottom,
               (new_w + dw)::INTEGER AS out_w, (new_h + dh)::INTEGER AS out_h FROM g2)"""

LETTERBOX_GEOMETRY_SQL = f"WITH {_GEOMETRY_SQL} SELECT * EXCLUDE (height, width) FROM geo"


#: Letterboxes beside the default one, by what they are for: batches of mixed shapes, inputs without padding, small frames.
LETTERBOX_MODES = {
    "square": {"square": True}, "stretch": {"stretch": True}, "shrink": {"enlarge": False}, "square_shrink": {"square": True, "enlarge": False},
}


def letterbox_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame's letterbox in every mode beside the default one."""
    f = B.distinct_frames(frames(spark, folder).select(*B.FRAME_KEY, "height", "width"))
    boxes = [F.struct(F.lit(name).alias("mode"), *[v.alias(k) for k, v in letterbox_columns(F.col("height"), F.col("width"), SIZE, **mode).items()])
             for name, mode in LETTERBOX_MODES.items()]
    return f.select(*B.FRAME_KEY, F.inline(F.array(*boxes))).drop("ratio")


LETTERBOX_MODES_SQL = """
WITH f AS (SELECT DISTINCT video_id, frame_no, height, width FROM frames),
m(mode, square, stretch, enlarge) AS (VALUES ('square', true, false, true), ('stretch', false, true, true),
                                             ('shrink', false, false, false), ('square_shrink', true, false, false)),
r AS (SELECT *, CASE WHEN enlarge THEN 640.0 / greatest(height, width) ELSE least(1.0, 640.0 / greatest(height, width)) END::DOUBLE AS ratio FROM f, m),
n AS (SELECT *, CASE WHEN stretch THEN 640 ELSE round_even(width * ratio, 0) END::INTEGER AS new_w,
                CASE WHEN stretch THEN 640 ELSE round_even(height * ratio, 0) END::INTEGER AS new_h FROM r),
d AS (SELECT *, CASE WHEN square OR stretch THEN 640 - new_w ELSE (640 - new_w) % 64 END AS dw,
                CASE WHEN square OR stretch THEN 640 - new_h ELSE (640 - new_h) % 64 END AS dh FROM n)
SELECT video_id, frame_no, mode, CASE WHEN stretch THEN 640.0 / width ELSE ratio END::DOUBLE AS ratio_w,
       CASE WHEN stretch THEN 640.0 / height ELSE ratio END::DOUBLE AS ratio_h, new_w, new_h,
       (dw // 2)::INTEGER AS pad_left, (dh // 2)::INTEGER AS pad_top, (dw - dw // 2)::INTEGER AS pad_right, (dh - dh // 2)::INTEGER AS pad_bottom,
       (new_w + dw)::INTEGER AS out_w, (new_h + dh)::INTEGER AS out_h FROM d
"""


def rescale_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Kept boxes mapped back to source-frame pixels (integers); boxes without a frame dropped."""
    return source_boxes(spark, folder)


def normalize_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Source-pixel boxes as fractions of frame width and height."""
    return B.normalize_boxes(source_boxes(spark, folder), frames(spark, folder))


def count_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Kept boxes per frame and class, with the class name."""
    return B.count_per_frame_class(kept_boxes(spark, folder), class_names(spark, folder))


def frame_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One readable line per frame listing kept boxes by class, e.g. ``2 walkers, 1 sedans``."""
    return B.frame_summary(B.count_per_frame_class(kept_boxes(spark, folder), class_names(spark, folder)))


def label_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept box captioned with its class name and confidence to two decimals."""
    named = B.with_class_name(kept_boxes(spark, folder), class_names(spark, folder))
    return named.select("box_id", B.caption().alias("label"))


def detect_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final source-pixel detections with labels for every video.

    Writes the detections partitioned by video and the class counts of every frame. The counts cover
    all kept boxes, also those whose frame is missing and which have no place in source pixels.
    """
    names, out = class_names(spark, folder), job_dir(spark, "detect_batch")
    kept = write_and_read(kept_boxes(spark, folder), f"{out}/kept")
    final = B.with_class_name(B.rescale_boxes(kept, B.letterbox_geometry(frames(spark, folder), SIZE)), names)
    final = final.select(*B.BOX_COLUMNS[:3], "class_id", "x1", "y1", "x2", "y2", "conf", B.caption().alias("label"))
    B.count_per_frame_class(kept, names).write.parquet(f"{out}/frame_counts")
    return write_and_read(final, f"{out}/detections", partition_by=["video_id"], tiebreak=["frame_no", "box_id"])


def frame_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Detector seconds and frames per second for each video with scored frames."""
    f = B.distinct_frames(frames(spark, folder)).filter(
        F.col("scored_start").isNotNull() & F.col("scored_end").isNotNull()
    )
    g = f.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames_scored"),
        F.sum(seconds_between("scored_start", "scored_end")).alias("inference_seconds"),
    )
    return g.withColumn("fps", F.try_divide(F.col("frames_scored").cast("double"), F.col("inference_seconds")))


FRAME_THROUGHPUT_SQL = """
WITH f AS (SELECT DISTINCT video_id, frame_no, scored_start, scored_end FROM frames
           WHERE scored_start IS NOT NULL AND scored_end IS NOT NULL)
SELECT video_id, count(*) AS frames_scored,
       sum(epoch_us(scored_end) - epoch_us(scored_start)) / 1e6 AS inference_seconds,
       CASE WHEN sum(epoch_us(scored_end) - epoch_us(scored_start)) = 0 THEN NULL
            ELSE count(*) / (sum(epoch_us(scored_end) - epoch_us(scored_start)) / 1e6) END AS fps
FROM f GROUP BY video_id
"""


def sample_frames(spark: SparkSession, folder: str, every_ms: int = 10) -> DataFrame:
    """Each video resampled to one frame per ``every_ms`` tick, repeating the latest frame."""
    f = B.distinct_frames(frames(spark, folder).select("video_id", "frame_no", "ts_ms"))
    s = resample(f, ["video_id"], "ts_ms", "frame_no", every_ms)
    return s.select("video_id", "sample_no", "frame_no", "ts_ms")


SAMPLE_FRAMES_SQL = """
WITH f AS (SELECT DISTINCT video_id, frame_no, ts_ms FROM frames),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY video_id ORDER BY ts_ms, frame_no) AS nxt FROM f),
s AS (SELECT *, greatest(0, ceil(ts_ms / 10))::BIGINT AS lo,
             (CASE WHEN nxt IS NULL THEN floor(ts_ms / 10) ELSE ceil(nxt / 10) - 1 END)::BIGINT AS hi FROM n)
SELECT video_id, k AS sample_no, frame_no, ts_ms FROM s, range(lo, hi + 1) t(k) WHERE lo <= hi
"""


def frame_store(spark: SparkSession, folder: str) -> DataFrame:
    """The frame table written partitioned by video and read back unchanged.

    Decoded frames lie video by video, so every task writes its rows where they belong and no pixels are shuffled.
    """
    return write_and_read(frames(spark, folder), f"{job_dir(spark, 'frame_store')}/frames", partition_by=["video_id"], cluster=False)


FRAME_STORE_SQL = "SELECT * FROM frames"


def prepare_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Letterboxed float32 detector tensors for every frame, stored; returns shape and channel means.

    The store has a tensor for each row of the frame table, the result a row for each frame.
    """
    out = job_dir(spark, "prepare_frames")
    with settings(spark, X.FEW_ROWS):
        stored = write_and_read(X.prepare_frames(frames(spark, folder), SIZE), f"{out}/tensors", options=X.TENSOR_FILES)
        return write_and_read(X.tensor_summary(stored).dropDuplicates([*B.FRAME_KEY]), f"{out}/summary")


def _known_classes(spark: SparkSession, folder: str) -> list[int]:
    """Class ids of the class dictionary (a fixed table of a few dozen rows)."""
    return [r.class_id for r in class_names(spark, folder).select("class_id").distinct().collect()]


def video_class_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Confident boxes per video and known class, zeros included."""
    ids = sorted(_known_classes(spark, folder))
    videos = frames(spark, folder).select("video_id").distinct()
    grid = videos.select("video_id", F.explode(F.array(*[F.lit(i) for i in ids])).alias("class_id"))
    counts = confident(spark, folder).groupBy("video_id", "class_id").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["video_id", "class_id"], "left").select(
        "video_id", "class_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


VIDEO_CLASS_GRID_SQL = f"""WITH {_CONFIDENT_SQL}
SELECT v.video_id, c.class_id, count(b.box_id) AS n
FROM (SELECT DISTINCT video_id FROM frames) v CROSS JOIN class_names c
LEFT JOIN b ON b.video_id = v.video_id AND b.class_id = c.class_id
GROUP BY v.video_id, c.class_id
"""


def _frame_classes(spark: SparkSession, folder: str, ids: list[int]) -> DataFrame:
    """Per frame with a confident box: the sorted distinct known classes seen in it."""
    boxes = confident(spark, folder)
    return boxes.groupBy(*B.FRAME_KEY).agg(
        F.array_sort(F.collect_set(F.when(F.col("class_id").isin(ids), F.col("class_id")))).alias("cs")
    )


def _pairs_in_frames(frame_classes: DataFrame) -> DataFrame:
    """``(class_a, class_b)`` once per frame for every two distinct classes in it (a < b).

    A frame holds at most one entry per known class, so the pairs per frame are bounded by
    the size of the class dictionary.
    """
    pairs = F.flatten(
        F.transform("cs", lambda x, i: F.transform(F.slice("cs", i + 2, F.size("cs")),
                                                   lambda y: F.struct(x.alias("a"), y.alias("b"))))
    )
    return frame_classes.select(F.explode(pairs).alias("p")).select(
        F.col("p.a").alias("class_a"), F.col("p.b").alias("class_b")
    )


def class_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """For every unordered pair of known classes, the frames in which both have a confident box."""
    ids = sorted(_known_classes(spark, folder))
    observed = _pairs_in_frames(_frame_classes(spark, folder, ids)).groupBy("class_a", "class_b").agg(
        F.count(F.lit(1)).alias("n_frames")
    )
    all_pairs = spark.createDataFrame([(a, b) for a in ids for b in ids if a < b], "class_a int, class_b int")
    return all_pairs.join(observed, ["class_a", "class_b"], "left").select(
        "class_a", "class_b", F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames")
    )


_FRAME_CLASSES_SQL = _CONFIDENT_SQL + """,
fc AS (SELECT DISTINCT b.video_id, b.frame_no, b.class_id FROM b JOIN class_names c USING (class_id))"""

CLASS_COOCCURRENCE_SQL = f"""WITH {_FRAME_CLASSES_SQL}
SELECT a.class_id AS class_a, c2.class_id AS class_b,
       count(DISTINCT CASE WHEN y.class_id IS NOT NULL THEN (y.video_id, y.frame_no) END) AS n_frames
FROM class_names a JOIN class_names c2 ON a.class_id < c2.class_id
LEFT JOIN fc x ON x.class_id = a.class_id
LEFT JOIN fc y ON y.class_id = c2.class_id AND y.video_id = x.video_id AND y.frame_no = x.frame_no
GROUP BY a.class_id, c2.class_id
"""


def class_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Observed class co-occurrence against the outer product of per-class frame counts."""
    ids = sorted(_known_classes(spark, folder))
    fc = _frame_classes(spark, folder, ids)
    n_frames = fc.count()
    per_class = fc.select(F.explode("cs").alias("class_i")).groupBy("class_i").agg(F.count(F.lit(1)).alias("n_i"))
    pairs = _pairs_in_frames(fc).groupBy("class_a", "class_b").agg(F.count(F.lit(1)).alias("both"))
    both = pairs.select(F.col("class_a").alias("class_i"), F.col("class_b").alias("class_j"), "both").unionByName(
        pairs.select(F.col("class_b").alias("class_i"), F.col("class_a").alias("class_j"), "both")
    )
    grid = spark.createDataFrame([(a, b) for a in ids for b in ids], "class_i int, class_j int")
    ni = per_class
    nj = per_class.select(F.col("class_i").alias("class_j"), F.col("n_i").alias("n_j"))
    j = (
        grid.join(ni, "class_i", "left").join(nj, "class_j", "left").join(both, ["class_i", "class_j"], "left")
        .withColumn("N", F.lit(n_frames))
    )
    n_i = F.coalesce("n_i", F.lit(0))
    n_j = F.coalesce("n_j", F.lit(0))
    observed = F.when(F.col("class_i") == F.col("class_j"), n_i).otherwise(F.coalesce("both", F.lit(0))).cast("long")
    expected = F.when(F.col("N") > 0, n_i * n_j / F.col("N"))
    return j.select(
        "class_i", "class_j", observed.alias("observed"), expected.alias("expected"),
        F.when(expected > 0, observed / expected).alias("lift"),
    )


CLASS_PAIR_LIFT_SQL = f"""WITH {_CONFIDENT_SQL},
fr AS (SELECT count(*) AS N FROM (SELECT DISTINCT video_id, frame_no FROM b)),
fc AS (SELECT DISTINCT b.video_id, b.frame_no, b.class_id FROM b JOIN class_names c USING (class_id)),
ni AS (SELECT class_id, count(*) AS n FROM fc GROUP BY class_id),
both_ AS (SELECT x.class_id AS ci, y.class_id AS cj, count(*) AS n FROM fc x JOIN fc y
          ON x.video_id = y.video_id AND x.frame_no = y.frame_no AND x.class_id <> y.class_id GROUP BY 1, 2),
g AS (SELECT a.class_id AS class_i, c.class_id AS class_j FROM class_names a CROSS JOIN class_names c),
j AS (SELECT g.*, coalesce(n1.n, 0) AS n_i, coalesce(n2.n, 0) AS n_j,
             CASE WHEN class_i = class_j THEN coalesce(n1.n, 0) ELSE coalesce(both_.n, 0) END AS observed, fr.N
      FROM g LEFT JOIN ni n1 ON n1.class_id = g.class_i LEFT JOIN ni n2 ON n2.class_id = g.class_j
      LEFT JOIN both_ ON both_.ci = g.class_i AND both_.cj = g.class_j CROSS JOIN fr)
SELECT class_i, class_j, observed::BIGINT AS observed,
       CASE WHEN N > 0 THEN n_i * n_j / N END AS expected,
       CASE WHEN N > 0 AND n_i * n_j > 0 THEN observed / (n_i * n_j / N) END AS lift
FROM j
"""


_RESCALED_SQL = _KEPT_SQL + ",\n" + _GEOMETRY_SQL + """,
rs AS (
  SELECT k.box_id, k.video_id, k.frame_no,
         round_even(least(greatest((k.x1 - g.pad_left) / g.ratio, 0.0), g.width), 0)::INTEGER AS x1,
         round_even(least(greatest((k.y1 - g.pad_top) / g.ratio, 0.0), g.height), 0)::INTEGER AS y1,
         round_even(least(greatest((k.x2 - g.pad_left) / g.ratio, 0.0), g.width), 0)::INTEGER AS x2,
         round_even(least(greatest((k.y2 - g.pad_top) / g.ratio, 0.0), g.height), 0)::INTEGER AS y2,
         k.conf, k.class_id, g.width, g.height
  FROM kept k JOIN geo g USING (video_id, frame_no)
)"""

RESCALE_BOXES_SQL = f"WITH RECURSIVE {_RESCALED_SQL} SELECT * EXCLUDE (width, height) FROM rs"

NORMALIZE_BOXES_SQL = (
    f"WITH RECURSIVE {_RESCALED_SQL} SELECT box_id, x1 / width AS nx1, y1 / height AS ny1, "
    "x2 / width AS nx2, y2 / height AS ny2 FROM rs"
)

_NAME_SQL = "coalesce(c.name, 'class_' || CAST(k.class_id AS VARCHAR))"

COUNT_DETECTIONS_SQL = f"""WITH RECURSIVE {_KEPT_SQL}
SELECT k.video_id, k.frame_no, k.class_id, {_NAME_SQL} AS name, count(*) AS n
FROM kept k LEFT JOIN class_names c ON c.class_id = k.class_id
GROUP BY k.video_id, k.frame_no, k.class_id, c.name
"""

FRAME_SUMMARIES_SQL = f"""WITH RECURSIVE {_KEPT_SQL},
cnt AS (SELECT k.video_id, k.frame_no, k.class_id, {_NAME_SQL} AS name, count(*) AS n
        FROM kept k LEFT JOIN class_names c ON c.class_id = k.class_id
        GROUP BY k.video_id, k.frame_no, k.class_id, c.name)
SELECT video_id, frame_no, string_agg(n || ' ' || name || 's', ', ' ORDER BY class_id) AS summary,
       sum(n)::BIGINT AS n_boxes
FROM cnt GROUP BY video_id, frame_no
"""

_LABEL_SQL = f"{_NAME_SQL} || ' ' || printf('%.2f', round_even(k.conf, 2))"

LABEL_DETECTIONS_SQL = f"""WITH RECURSIVE {_KEPT_SQL}
SELECT k.box_id, {_LABEL_SQL} AS label FROM kept k LEFT JOIN class_names c ON c.class_id = k.class_id
"""

DETECT_BATCH_SQL = f"""WITH RECURSIVE {_RESCALED_SQL}
SELECT k.box_id, k.video_id, k.frame_no, k.class_id, k.x1, k.y1, k.x2, k.y2, k.conf, {_LABEL_SQL} AS label
FROM rs k LEFT JOIN class_names c ON c.class_id = k.class_id
"""


def class_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """When each class is in view in each video: runs of successive frames with a kept box of the class.

    A video's frames count in the order of their numbers, whatever numbers are missing.
    """
    shown = B.distinct_frames(frames(spark, folder).select(*B.FRAME_KEY, "ts_ms"))
    shown = shown.withColumn("at", F.row_number().over(Window.partitionBy("video_id").orderBy("frame_no")))
    seen = kept_boxes(spark, folder).groupBy(*B.FRAME_KEY, "class_id").agg(F.count(F.lit(1)).alias("n")).join(shown, list(B.FRAME_KEY))
    in_turn = Window.partitionBy("video_id", "class_id").orderBy("at")
    runs = seen.withColumn("run", F.col("at") - F.row_number().over(in_turn)).groupBy("video_id", "class_id", "run").agg(
        F.min("frame_no").alias("first_frame"), F.max("frame_no").alias("last_frame"), F.min_by("ts_ms", "frame_no").alias("start_ms"),
        F.max_by("ts_ms", "frame_no").alias("end_ms"), F.count(F.lit(1)).alias("n_frames"), F.max("n").alias("most_at_once"))
    return B.with_class_name(runs, class_names(spark, folder)).select(
        "video_id", "class_id", "first_frame", "last_frame", "start_ms", "end_ms", "n_frames", "most_at_once", "name")


CLASS_APPEARANCES_SQL = f"""WITH RECURSIVE {_KEPT_SQL},
shown AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frame_no) AS place FROM (SELECT DISTINCT video_id, frame_no, ts_ms FROM frames)),
seen AS (SELECT video_id, frame_no, class_id, count(*) AS n FROM kept GROUP BY ALL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY video_id, class_id ORDER BY place) AS run FROM seen JOIN shown USING (video_id, frame_no))
SELECT video_id, class_id, min(frame_no) AS first_frame, max(frame_no) AS last_frame, arg_min(ts_ms, frame_no) AS start_ms,
       arg_max(ts_ms, frame_no) AS end_ms, count(*) AS n_frames, max(n) AS most_at_once, coalesce(any_value(name), 'class_' || class_id) AS name
FROM runs LEFT JOIN class_names USING (class_id) GROUP BY video_id, class_id, run
"""
