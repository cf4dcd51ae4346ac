"""Streams over small made-up batches: late and resent rows, restarts, and a replayed batch."""

import datetime as dt
import os
import tempfile

from tablelens.operators import boxes as B
from tablelens.streaming import detections as SD
from tablelens.streaming import frames as SF
from tablelens.streaming import telemetry as ST
from tablelens.streaming.sinks import newest_snapshot

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _box(box_id, frame, x1, conf, cls, minutes):
    return (0, frame, box_id, float(x1), 0.0, float(x1) + 10.0, 10.0, conf, cls, T0 + dt.timedelta(minutes=minutes))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SD.FINAL_SCHEMA.fieldNames()).collect())


def test_detect_stream_late_box_revises_frame_and_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="tablelens-stream-")
    frames = spark.createDataFrame([(0, 0, 0, 1080, 1920, None), (0, 1, 40, 1080, 1920, None)],
                                   "video_id long, frame_no long, ts_ms long, height int, width int, pixels binary")
    names = spark.createDataFrame([(0, "walker"), (1, "sedan")], "class_id int, name string")
    batches = [
        [_box(2, 0, 3, 0.8, 0, 0), _box(3, 0, 6, 0.7, 0, 0)],       # b then c: c overlaps b only
        [_box(1, 0, 0, 0.9, 0, 5), _box(2, 0, 3, 0.8, 0, 5)],       # late a suppresses b, so c comes back; b resent
        [_box(4, 1, 100, 0.95, 1, 9), _box(5, 1, 300, 0.3, 1, 9)],  # another frame; a low-confidence box
    ]
    schema = SD.DETECTION_SCHEMA
    source, sink, ckpt = f"{root}/src", f"{root}/sink", f"{root}/ckpt"
    for i, rows in enumerate(batches[:2]):
        _write(spark, rows, schema, f"{source}/b{i}")
    SD.start_detect_stream(spark, f"{source}/*", frames, names, sink, ckpt).awaitTermination()
    _write(spark, batches[2], schema, f"{source}/b2")
    SD.start_detect_stream(spark, f"{source}/*", frames, names, sink, ckpt).awaitTermination()

    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    expected = SD.final_detections(B.suppress_overlaps(B.filter_boxes(everything, 0.4), 0.5), B.letterbox_geometry(frames, 640), names)
    got = SD.read_final_detections(spark, sink)
    assert sorted(r.box_id for r in got.collect()) == [1, 3, 4]
    assert _rows(got) == _rows(expected)

    # forget that the last batch was committed: the restarted query replays it into the same folders
    commits = os.path.join(ckpt, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    SD.start_detect_stream(spark, f"{source}/*", frames, names, sink, ckpt).awaitTermination()
    again = SD.read_final_detections(spark, sink)
    assert _rows(again) == _rows(expected)
    counts = {(r.frame_no, r.class_id): r.n for r in SD.read_frame_counts(spark, sink).collect()}
    assert counts == {(0, 0): 2, (1, 1): 1}


def _bright_corner_detector():
    """Made up for the test: three boxes per frame, of which the second overlaps the first."""
    def detect(tensors):
        return [[[0, 0, 320, 320, 0.9, 0], [0, 0, 320, 300, 0.9, 0], [320, 320, 640, 640, 0.7, 7], [0, 0, 9, 9, 0.4, 0]] for _ in tensors]
    return detect


def test_frame_stream_scores_each_frame_once(spark):
    root = tempfile.mkdtemp(prefix="tablelens-stream-")
    kind = "video_id long, frame_no long, height int, width int, pixels binary"
    whole = lambda n: (1, n, 64, 64, bytes(64 * 64 * 3))
    batches = [[whole(0), (1, 1, 64, 64, None), (1, 2, 64, 64, b"broken off")], [whole(3), whole(0)]]  # frame 0 comes twice
    names = spark.createDataFrame([(0, "walker")], "class_id int, name string")
    for i, rows in enumerate(batches):
        _write(spark, rows, kind, f"{root}/src/b{i}")
        SF.start_score_stream(spark, f"{root}/src/*", spark.createDataFrame([], kind).schema, names, _bright_corner_detector,
                              f"{root}/sink", f"{root}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in SF.read_boxes(spark, f"{root}/sink").select(*SF.BOX_SCHEMA.names).collect())
    assert got == [row for n in (0, 3) for row in ((1, n, 0, 0, 0, 0, 32, 32, 0.9, "walker"), (1, n, 7, 2, 32, 32, 64, 64, 0.7, "class_7"))]
    assert sorted((r.frame_no, r.class_id, r.n) for r in SF.read_box_counts(spark, f"{root}/sink").collect()) == [
        (0, 0, 1), (0, 7, 1), (3, 0, 1), (3, 7, 1)]


REPORT_SCHEMA = "machine_identifier string, country_identifier string, report_ts timestamp, received_at timestamp, has_detections string"


def _report(mid, country, day, hour, arrive_days, label):
    ts = T0 + dt.timedelta(days=day, hours=hour)
    return (mid, country, ts, ts + dt.timedelta(days=arrive_days), label)


def test_report_streams_handle_late_and_resent_rows(spark):
    root = tempfile.mkdtemp(prefix="tablelens-stream-")
    batches = [
        [_report("d1", "141", 0, 1, 0, "1"), _report("d2", None, 0, 2, 0, "0")],
        [_report("d1", "141", 3, 0, 0, "0"), _report("d1", "141", 0, 1, 0, "1")],   # newer report; a resend
        [_report("d1", "141", 1, 0, 20, None), _report("d2", None, 2, 0, 0, "1")],  # 20 days late and older
    ]
    schema = spark.createDataFrame([], REPORT_SCHEMA).schema
    source = f"{root}/src"
    for i, rows in enumerate(batches):
        _write(spark, rows, schema, f"{source}/b{i}")
    # one file a batch: a snapshot covers the first two batches, the third comes after it
    ST.start_latest_upsert(spark, f"{source}/*", schema, f"{root}/dev", f"{root}/ck1", files_per_batch=1, snapshot_every=2).awaitTermination()
    ST.start_stream_counts(spark, f"{source}/*", schema, f"{root}/cnt", f"{root}/ck2", files_per_batch=1, snapshot_every=2).awaitTermination()
    assert newest_snapshot(spark, f"{root}/dev") == newest_snapshot(spark, f"{root}/cnt") == 1
    assert newest_snapshot(spark, f"{root}/none") is None

    dev = {r.machine_identifier: r for r in ST.read_device_table(spark, f"{root}/dev").collect()}
    assert dev["d1"].received_at == dev["d1"].report_ts
    assert dev["d1"].n_reports == 3 and dev["d1"].has_detections == "0"
    assert dev["d2"].n_reports == 2 and dev["d2"].has_detections == "1"

    counts = {(r.country_identifier, str(r.report_date), r.has_detections): r.n
              for r in ST.read_counts(spark, f"{root}/cnt").collect()}
    assert counts == {
        ("141", "2026-01-01", "1"): 1,
        (None, "2026-01-01", "0"): 1,
        ("141", "2026-01-04", "0"): 1,
        ("141", "2026-01-02", None): 1,
        (None, "2026-01-03", "1"): 1,
    }


def test_report_streams_shuffle_only_columns_in_use(spark):
    root = tempfile.mkdtemp(prefix="tablelens-stream-")
    schema = spark.createDataFrame([], REPORT_SCHEMA + ", unused string").schema
    _write(spark, [(*_report("d1", "141", 0, 1, 0, "1"), "wide text")], schema, f"{root}/src/b0")
    for start in (ST.start_latest_upsert, ST.start_stream_counts):
        query = start(spark, f"{root}/src/*", schema, f"{root}/{start.__name__}", f"{root}/ck-{start.__name__}")
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)
        assert "Exchange" in plan and "unused" not in plan
