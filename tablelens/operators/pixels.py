"""Pixel work on frame tables: letterboxed detector tensors, model scoring and box crops.

Geometry (ratio, resized shape, pads) is computed by JVM expressions; only the pixel arrays go
through Python, in Arrow batches (``mapInPandas``) with NumPy. Pixels are read where they lie: a repeated
frame is worked on again, and only its small result is dropped. Frames are decoded from
``height x width x 3`` BGR bytes; a NULL or truncated pixel buffer is reported, not raised.
Models are passed as loaders (a callable returning the model), so each Python worker loads its
model once and reuses it for every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.geometry import letterbox_columns

PAD_VALUE = 114

#: Frames whose tensors (up to 5 MB each) a task holds at once.
AT_ONCE = 8

#: Session settings under which Python gets that many frames at a time.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(AT_ONCE)}

#: Parquet options for tensors: readers and writers hold a whole row group, whose size is looked at after 100 rows by default.
#: Statistics would keep the least and greatest tensor of every row group until the file is closed.
TENSOR_FILES = {"parquet.block.row.count.limit": str(AT_ONCE), "parquet.page.row.count.limit": "1", "parquet.page.size.row.check.min": "1",
                "parquet.page.size.row.check.max": "1", "parquet.enable.dictionary#tensor": "false",
                "parquet.column.statistics.enabled#tensor": "false"}

TENSOR_SCHEMA = (
    "video_id long, frame_no long, status string, channels int, height int, width int, tensor binary"
)
FOUND_SCHEMA = ("video_id long, frame_no long, "
                "found array<struct<x1: double, y1: double, x2: double, y2: double, conf: double, class_id: int>>")


def decode(pixels, height: int, width: int) -> np.ndarray | None:
    """``height x width x 3`` uint8 BGR image, or None when the buffer is missing or the wrong size."""
    if pixels is None:
        return None
    buf = np.frombuffer(bytes(pixels), dtype=np.uint8)
    if buf.size != height * width * 3:
        return None
    return buf.reshape(height, width, 3)


def resize_bilinear(img: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    """Bilinear resize with pixel-centre alignment, rounded back to uint8.

    Each source row in use is stretched once, whatever number of new rows lies between it and the next.
    """
    h, w = img.shape[:2]
    ys = np.clip((np.arange(new_h) + 0.5) * (h / new_h) - 0.5, 0, h - 1)
    xs = np.clip((np.arange(new_w) + 0.5) * (w / new_w) - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(np.int64)
    x0 = np.floor(xs).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    used, at = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    f = img[used].astype(np.float32)
    wide = f[:, x0] * (1 - wx) + f[:, x1] * wx
    out = wide[at[:new_h]]
    out *= 1 - wy
    below = wide[at[new_h:]]
    below *= wy
    out += below
    return np.clip(np.rint(out, out=out), 0, 255, out=out).astype(np.uint8)


def letterbox_tensor(img: np.ndarray, new_h: int, new_w: int, pad_top: int, pad_bottom: int, pad_left: int,
                     pad_right: int) -> np.ndarray:
    """Resize, pad with grey 114, BGR to RGB, channels first, scaled to [0, 1] float32."""
    resized = resize_bilinear(img, new_h, new_w) if (new_h, new_w) != img.shape[:2] else img
    padded = np.pad(resized, ((pad_top, pad_bottom), (pad_left, pad_right), (0, 0)), constant_values=PAD_VALUE)
    rgb = padded[:, :, ::-1]
    return np.ascontiguousarray(rgb.transpose(2, 0, 1)).astype(np.float32) / np.float32(255.0)


def with_geometry(frames: DataFrame, size: int = 640, **mode: bool) -> DataFrame:
    geo = letterbox_columns(F.col("height"), F.col("width"), size, **mode)
    keep = ["new_w", "new_h", "pad_left", "pad_top", "pad_right", "pad_bottom"]
    return frames.select("video_id", "frame_no", "height", "width", "pixels", *[geo[k].alias(k) for k in keep])


def in_pieces(batches: Iterator[pd.DataFrame], rows: int = AT_ONCE) -> Iterator[pd.DataFrame]:
    """The same rows a few at a time, so that what is made of their pixels stays small."""
    for pdf in batches:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at:at + rows]


def _tensors(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list]]:
    for pdf in in_pieces(batches):
        out = []
        for r in pdf.itertuples(index=False):
            img = decode(r.pixels, int(r.height), int(r.width))
            if img is None:
                out.append(None)
                continue
            out.append(letterbox_tensor(img, int(r.new_h), int(r.new_w), int(r.pad_top), int(r.pad_bottom),
                                        int(r.pad_left), int(r.pad_right)))
        yield pdf, out


def prepare_frames(frames: DataFrame, size: int = 640, **mode: bool) -> DataFrame:
    """Detector input tensors: ``(video_id, frame_no, status, channels, height, width, tensor)``.

    ``tensor`` holds float32 values, channels first (RGB), little-endian. ``status`` is ``ok``,
    or ``missing`` / ``truncated`` when the pixel buffer cannot be decoded (then no tensor). ``mode`` is
    passed to :func:`~tablelens.functions.geometry.letterbox_columns`.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, tensors in _tensors(batches):
            rows = []
            for r, t in zip(pdf.itertuples(index=False), tensors):
                if t is None:
                    status = "missing" if r.pixels is None else "truncated"
                    rows.append((r.video_id, r.frame_no, status, None, None, None, None))
                else:
                    rows.append((r.video_id, r.frame_no, "ok", t.shape[0], t.shape[1], t.shape[2],
                                 t.astype("<f4").tobytes()))
            yield pd.DataFrame(rows, columns=["video_id", "frame_no", "status", "channels", "height", "width",
                                              "tensor"])

    return with_geometry(frames, size, **mode).mapInPandas(run, TENSOR_SCHEMA)


def tensor_summary(tensors: DataFrame) -> DataFrame:
    """Per frame: shape and the mean of each channel, computed from the stored tensor bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            means = []
            for r in pdf.itertuples(index=False):
                if r.tensor is None:
                    means.append((None, None, None))
                    continue
                t = np.frombuffer(r.tensor, dtype="<f4").reshape(int(r.channels), int(r.height), int(r.width))
                means.append(tuple(float(x) for x in t.mean(axis=(1, 2))))
            m = pd.DataFrame(means, columns=["mean_r", "mean_g", "mean_b"])
            yield pd.concat([pdf.drop(columns=["tensor"]).reset_index(drop=True), m], axis=1)

    schema = "video_id long, frame_no long, status string, channels int, height int, width int, " \
             "mean_r double, mean_g double, mean_b double"
    return tensors.mapInPandas(run, schema)


def score_frames(frames: DataFrame, load_detector: Callable[[], Callable], size: int = 640) -> DataFrame:
    """Candidate boxes from a caller-supplied detector run on every decodable frame.

    ``load_detector()`` returns a function from a list of ``3 x H x W`` tensors to a list of
    ``k x 6`` arrays ``(x1, y1, x2, y2, conf, class_id)`` in letterboxed input pixels. It is
    called once per Python worker. ``cell`` is the box's number in the detector's output for its
    frame, and ``box_id`` a hash of frame and cell. A repeated frame gives its boxes once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = load_detector()
        for pdf, tensors in _tensors(batches):
            ok = [i for i, t in enumerate(tensors) if t is not None]
            results = detector([tensors[i] for i in ok]) if ok else []
            rows = []
            for i, boxes in zip(ok, results):
                found = [dict(zip(("x1", "y1", "x2", "y2", "conf"), map(float, b[:5])), class_id=int(b[5]))
                         for b in np.asarray(boxes, dtype=np.float64).reshape(-1, 6)]
                rows.append((int(pdf["video_id"].iat[i]), int(pdf["frame_no"].iat[i]), found))
            yield pd.DataFrame(rows, columns=["video_id", "frame_no", "found"])

    per_frame = with_geometry(frames, size).mapInPandas(run, FOUND_SCHEMA).dropDuplicates(["video_id", "frame_no"])
    return per_frame.select("video_id", "frame_no", F.posexplode("found").alias("cell", "b")).select(
        F.xxhash64("video_id", "frame_no", "cell").alias("box_id"), "video_id", "frame_no", "cell", "b.*")


def classify_crops(boxes: DataFrame, frames: DataFrame, load_classifier: Callable[[], Callable]) -> DataFrame:
    """``(box_id, predicted_class)`` from a second-stage classifier run on each box's crop.

    ``boxes`` are in source pixels (integer corners). ``load_classifier()`` returns a function
    from a list of ``h x w x 3`` BGR crops to a list of class ids. Boxes whose frame cannot be
    decoded or whose crop is empty get no prediction. A frame meets all its boxes in one row, so its
    pixels move once at most, however many boxes it has.
    """
    box = F.struct("box_id", "x1", "y1", "x2", "y2")
    per_frame = boxes.groupBy("video_id", "frame_no").agg(F.collect_list(box).alias("boxes"))
    j = frames.select("video_id", "frame_no", "height", "width", "pixels").join(per_frame, ["video_id", "frame_no"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = load_classifier()
        for pdf in in_pieces(batches):
            ids, crops = [], []
            for r in pdf.itertuples(index=False):
                img = decode(r.pixels, int(r.height), int(r.width))
                if img is None:
                    continue
                for b in r.boxes:
                    crop = img[int(b["y1"]):int(b["y2"]), int(b["x1"]):int(b["x2"])]
                    if crop.size:
                        ids.append(int(b["box_id"]))
                        crops.append(crop)
            preds = classifier(crops) if crops else []
            yield pd.DataFrame({"box_id": ids, "predicted_class": [int(p) for p in preds]}, dtype="int64")

    return j.mapInPandas(run, "box_id long, predicted_class long").dropDuplicates(["box_id"])


def confirm_boxes(boxes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Boxes whose class the second-stage prediction agrees with."""
    agree = predictions.select("box_id", F.col("predicted_class").cast("int").alias("class_id"))
    return boxes.join(agree, ["box_id", "class_id"], "left_semi")
