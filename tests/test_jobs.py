"""Laws of the jobs whose results SQL cannot state exactly: estimates, splits, round trips, models."""

import collections
import datetime as dt
import io
import math
import os
import re
import tempfile
import zipfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from tablelens.operators import pixels as X
from tablelens.plans import bugs, ingest, members, modelling, telemetry, video
from tablelens.plans.telemetry import ID
from tablelens.sources.csv import read_csv, write_csv
from tablelens.sources.workbooks import cells_of, read_workbook_cells, sheet_records


def test_approx_levels_within_error(spark, sf001):
    rows = telemetry.approx_level_counts(spark, sf001).collect()
    assert len(rows) == 49
    within5 = 0
    for r in rows:
        rel = abs(r.approx_levels - r.exact_levels) / max(r.exact_levels, 1)
        assert rel <= 0.10, r
        within5 += rel <= 0.05
        if r.exact_levels <= 100:
            assert r.approx_levels == r.exact_levels, r
    assert within5 >= 0.95 * len(rows)


def test_member_quartiles_rank_error(spark, sf001):
    bd = sorted(v for (v,) in members.members(spark, sf001).select("bd").dropna().collect())
    n = len(bd)
    for r in members.member_quartiles_approx(spark, sf001).collect():
        assert r.value in bd
        lo = bd.index(r.value)
        hi = n - 1 - bd[::-1].index(r.value)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
        assert math.isclose(r.exact_value, float(np.quantile(np.array(bd, dtype=float), r.p)))


def test_split_train_test_laws(spark, sf001):
    split = telemetry.split_train_test(spark, sf001)
    tel = telemetry.telemetry(spark, sf001)
    assert split.count() == tel.count()
    per_device = split.groupBy(ID).agg(F.countDistinct("side").alias("k"))
    assert per_device.filter("k > 1").count() == 0
    share = per_device.join(split.select(ID, "side").distinct(), ID).filter("side = 'train'").count() / per_device.count()
    assert abs(share - 0.7) < 0.03


def test_csv_round_trip_every_column(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tel = telemetry.telemetry(spark, folder)
    out = tempfile.mkdtemp(prefix="tablelens-csv-")
    write_csv(tel, f"{out}/t")
    back = read_csv(spark, f"{out}/t", schema=ingest.TELEMETRY_SCHEMA).select(*tel.columns)
    assert back.count() == tel.count()
    assert back.exceptAll(tel).count() == 0 and tel.exceptAll(back).count() == 0


def test_csv_round_trip_awkward_text(spark):
    # made-up values that CSV writers commonly damage
    values = [None, "", " ", " lead", "trail ", 'say "hi"', "a,b", "line1\nline2", "ＦＵＬＬ", "x" * 5000, "\\", '"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = tempfile.mkdtemp(prefix="tablelens-csv-")
    write_csv(df, f"{out}/t")
    back = {r.i: r.v for r in read_csv(spark, f"{out}/t", schema="i int, v string").collect()}
    assert back == dict(enumerate(values))


def test_csv_round_trip_job_keeps_microseconds(spark, sf0001):
    got = ingest.csv_round_trip(spark, sf0001)
    tel = telemetry.telemetry(spark, sf0001).select(*got.columns)
    assert got.exceptAll(tel).count() == 0 and tel.exceptAll(got).count() == 0


def test_manifest_round_trip_exact(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = ingest.manifest_round_trip(spark, folder)
    src = telemetry.manifest(spark, folder).select("list_name", "position", "feature")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    assert got.filter(F.col("feature").startswith(" ")).count() == src.filter(F.col("feature").startswith(" ")).count()


def test_frame_store_bytes_and_pruning(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = video.frame_store(spark, folder)
    src = video.frames(spark, folder)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    vid = src.select("video_id").first()[0]
    plan = got.filter(F.col("video_id") == vid)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(video_id" in plan


def test_ingest_accounts_for_every_distinct_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clean = ingest.telemetry_ingest(spark, folder)
    raw = telemetry.telemetry(spark, folder)
    distinct = raw.dropDuplicates([ID, "report_ts"])
    bad = distinct.filter(ingest.validation_reason(distinct).isNotNull())
    assert clean.count() + bad.count() == distinct.count()
    assert clean.filter(~F.col(ID).rlike("^[0-9a-f]{32}$")).count() == 0


def test_fit_feature_encoders_laws(spark, sf0001):
    rows = fe = modelling.fit_feature_encoders(spark, sf0001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.feature, {})[r.source] = r
    for f, d in by.items():
        assert d["train"].size == d["score"].size
        assert d["train"].unseen_rows == 0
    assert fe


def test_chi_square_matches_counts(spark, sf0001):
    got = modelling.chi_square_screen(spark, sf0001).filter(F.col("feature") == "os_suite").collect()
    tel = telemetry.labelled(telemetry.telemetry(spark, sf0001)).select(
        F.coalesce("os_suite", F.lit("-1")).alias("v"), F.col("has_detections").cast("int").alias("y")
    ).toPandas()
    for r in got:
        x = (tel.v == r.level).astype(int)
        table = pd.crosstab(x, tel.y).to_numpy().astype(float)
        if table.shape[0] < 2:
            assert r.degrees_of_freedom == 0 and r.statistic == 0.0
            continue
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = ((table - expected) ** 2 / expected).sum()
        assert math.isclose(r.statistic, stat, rel_tol=1e-9)
        assert r.degrees_of_freedom == 1
        assert math.isclose(r.p_value, math.erfc(math.sqrt(stat / 2)), rel_tol=1e-6, abs_tol=1e-12)


@pytest.fixture(scope="module")
def forest_report(spark, sf001):
    return {r.metric: r.value for r in modelling.train_forest(spark, sf001).collect()}


def test_forest_metric_laws(spark, sf001, forest_report):
    m = forest_report
    assert math.isclose(m["test_error"], 1 - m["accuracy"])
    assert math.isclose(m["weighted_recall"], m["accuracy"])
    test = modelling.training_rows(spark, sf001).filter("side = 'test'")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert m["accuracy"] >= majority - 0.01
    assert m["n_test"] == test.count()


def test_forest_reload_scores_identically(spark, sf001, forest_report):
    model, _ = modelling.saved_model(spark, sf001, "forest")
    path = modelling._model_path(spark, sf001, "forest")
    again = PipelineModel.load(path)
    rows = modelling.training_rows(spark, sf001).filter("side = 'test'").limit(500)
    a = modelling.holdout_predictions(spark, sf001, model).select(ID, "report_ts", "targets")
    b = modelling.holdout_predictions(spark, sf001, again).select(ID, "report_ts", F.col("targets").alias("t2"))
    assert a.join(b, [ID, "report_ts"]).filter(F.col("targets") != F.col("t2")).count() == 0
    assert rows.count() > 0


def test_importances_sum_to_one(spark, sf001, forest_report):
    imp = modelling.feature_importances(spark, sf001).collect()
    assert all(r.importance >= 0 for r in imp)
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))


def test_holdout_auc_matches_evaluator(spark, sf001, forest_report):
    r = modelling.holdout_auc_gini(spark, sf001).first()
    model, _ = modelling.saved_model(spark, sf001, "forest")
    preds = modelling.holdout_predictions(spark, sf001, model)
    ev = BinaryClassificationEvaluator(rawPredictionCol="targets", labelCol="label", metricName="areaUnderROC",
                                       numBins=0)
    assert abs(ev.evaluate(preds) - r.auc) < 1e-9
    assert 0.0 <= r.auc <= 1.0 and math.isclose(r.gini, 2 * r.auc - 1)


def test_score_export_laws(spark, sf001, forest_report):
    got = modelling.score_export(spark, sf001)
    unl = modelling.read_table(spark, sf001, "unlabelled_devices").dropDuplicates([ID, "report_ts"])
    assert got.count() == unl.count()
    assert got.filter((F.col("targets") < 0) | (F.col("targets") > 1) | F.col("targets").isNull()).count() == 0
    assert got.filter((F.col("targets") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_prepare_frames_tensor_layout(spark):
    # a made-up 2 x 4 frame: left half pure blue, right half pure red (BGR bytes)
    px = bytes([255, 0, 0] * 2 + [0, 0, 255] * 2) * 2
    frames = spark.createDataFrame(
        [(1, 0, 2, 4, px), (1, 1, 2, 4, px[:-1]), (1, 2, 2, 4, None)],
        "video_id long, frame_no long, height int, width int, pixels binary",
    )
    rows = {r.frame_no: r for r in X.prepare_frames(frames, 8).collect()}
    assert rows[1].status == "truncated" and rows[2].status == "missing"
    t = np.frombuffer(rows[0].tensor, dtype="<f4").reshape(rows[0].channels, rows[0].height, rows[0].width)
    # 4 x 2 resized by 2 to 8 x 4; the 4 missing rows (8 - 4, modulo 64) pad 2 above and 2 below
    assert t.shape == (3, 8, 8)
    body = t[:, 2:6, :]
    assert body[0, :, 0].max() < 0.01 and body[2, :, 0].min() > 0.99  # RGB order: blue is channel 2
    assert body[0, :, -1].min() > 0.99
    assert math.isclose(float(t[1, 0, 0]), 114 / 255, rel_tol=1e-6)


def test_score_frames_with_caller_model(spark):
    px = bytes(range(48)) * 1
    frames = spark.createDataFrame([(7, 0, 4, 4, px), (7, 1, 4, 4, None), (7, 0, 4, 4, px)],  # frame 0 comes twice
                                   "video_id long, frame_no long, height int, width int, pixels binary")

    def load():
        return lambda tensors: [np.array([[1, 2, 3, 4, 0.9, 5], [0, 0, 1, 1, 0.5, 6]]) for _ in tensors]

    got = X.score_frames(frames, load, 64).collect()
    assert sorted((r.frame_no, r.class_id, r.conf) for r in got) == [(0, 5, 0.9), (0, 6, 0.5)]
    assert len({r.box_id for r in got}) == 2
    assert sorted((r.cell, r.x1, r.y2) for r in got) == [(0, 1.0, 4.0), (1, 0.0, 1.0)]
    assert "pixels" not in "".join(_exchanged(X.score_frames(frames, load, 64)))


def _exchanged(df) -> list[str]:
    """What each shuffle of the plan of ``df`` takes in."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\(\d+\) Exchange\nInput.*", plan)


def test_frame_jobs_keep_repeated_frames_apart_from_stored_rows(spark, tmp_path):
    px = bytes(range(48))
    rows = [(1, 0, 0, 4, 4, px), (1, 0, 0, 4, 4, px), (1, 1, 40, 4, 4, px[:9]), (2, 0, 0, 4, 4, None)]
    spark.createDataFrame(rows, "video_id long, frame_no long, ts_ms long, height int, width int, pixels binary").write.parquet(
        f"{tmp_path}/frames.parquet")
    stored = video.frame_store(spark, str(tmp_path))
    assert sorted(map(str, stored.collect())) == sorted(map(str, spark.read.parquet(f"{tmp_path}/frames.parquet").collect()))
    ready = video.prepare_frames(spark, str(tmp_path)).collect()
    assert sorted((r.video_id, r.frame_no, r.status) for r in ready) == [(1, 0, "ok"), (1, 1, "truncated"), (2, 0, "missing")]


def test_tensors_are_stored_a_few_at_a_time(spark, tmp_path):
    px = bytes(range(48))
    spark.createDataFrame([(1, i, i, 4, 4, px) for i in range(150)], "video_id long, frame_no long, ts_ms long, height int, width int, pixels binary"
                          ).coalesce(1).write.parquet(f"{tmp_path}/frames.parquet")
    ready = video.prepare_frames(spark, str(tmp_path))
    assert ready.filter("status = 'ok'").count() == 150
    out = ready.inputFiles()[0].rsplit("/summary/", 1)[0].removeprefix("file:").replace("///", "/")
    files = [pq.ParquetFile(f"{out}/tensors/{f}").metadata for f in os.listdir(f"{out}/tensors") if f.endswith(".parquet")]
    assert sum(f.num_rows for f in files) == 150
    assert all(f.row_group(i).num_rows <= X.AT_ONCE for f in files for i in range(f.num_row_groups))


def _tiny_workbook() -> bytes:
    # a made-up two-row workbook using the shared-strings table, as spreadsheet programs write it
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>Category</t></si><si><t>UI</t></si><si><t>1.2.13</t></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>2</v></c></row>'
                   f'<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>17</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_read_workbooks(spark):
    d = tempfile.mkdtemp(prefix="tablelens-xlsx-")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(d, name), "wb") as f:
            f.write(_tiny_workbook())
    cells = read_workbook_cells(spark, d)
    assert cells.count() == 8
    recs = {(os.path.basename(r.path), r.row_no, r.column): r.value for r in sheet_records(cells).collect()}
    assert recs[("a.xlsx", 2, "Category")] == "UI" and recs[("b.xlsx", 2, "1.2.13")] == "17"


def _manifest_list(spark, folder, name, columns):
    by_lower = {c.lower(): c for c in columns}
    rows = telemetry.manifest(spark, folder).filter(F.col("list_name") == name).orderBy("position").collect()
    out = []
    for r in rows:
        c = by_lower.get(r.feature.strip().lower())
        if c and c not in out:
            out.append(c)
    return out


def test_select_manifest_features_by_hand(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cols = telemetry.telemetry(spark, folder).columns
    drop = set(_manifest_list(spark, folder, "dominant", cols)) | set(_manifest_list(spark, folder, "high_cardinality", cols))
    middle = [c for c in _manifest_list(spark, folder, "no_missing", cols) if c not in drop and c not in (ID, "has_detections")]
    got = [r.feature for r in telemetry.select_manifest_features(spark, folder).orderBy("position").collect()]
    assert got == [ID, *middle, "has_detections"]


def test_detection_rate_by_value_by_hand(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tel = telemetry.telemetry(spark, folder)
    cols = _manifest_list(spark, folder, "model_inputs", tel.columns)
    pdf = tel.filter(F.col("has_detections").isin("0", "1")).select("has_detections", *cols).toPandas()
    got = {(r.feature, r.value): (r.n, r.detection_rate) for r in telemetry.detection_rate_by_value(spark, folder).collect()}
    expected = {}
    y = pdf["has_detections"].astype(float)
    for c in cols:
        keys = pdf[c].where(pdf[c].notna(), None)
        for v in set(keys):
            mask = keys.isna() if v is None else (keys == v)
            expected[(c, v)] = (int(mask.sum()), float(y[mask].mean()))
    assert got.keys() == expected.keys()
    for k, (n, rate) in expected.items():
        assert got[k][0] == n and math.isclose(got[k][1], rate)


def test_confirm_boxes_keeps_agreeing_class(spark):
    # a made-up 4 x 4 frame: left half blue, right half red (BGR bytes)
    px = bytes(([255, 0, 0] * 2 + [0, 0, 255] * 2) * 4)
    frames = spark.createDataFrame([(1, 0, 4, 4, px)] * 2, "video_id long, frame_no long, height int, width int, pixels binary")
    boxes = spark.createDataFrame(
        [(10, 1, 0, 0, 0, 2, 4, 0.9, 0), (11, 1, 0, 2, 0, 4, 4, 0.9, 0), (12, 1, 0, 2, 0, 4, 4, 0.8, 2),
         (13, 1, 0, 3, 3, 3, 3, 0.8, 2)],
        "box_id long, video_id long, frame_no long, x1 int, y1 int, x2 int, y2 int, conf double, class_id int",
    )

    def load():
        return lambda crops: [int(np.argmax(c.reshape(-1, 3).mean(axis=0))) for c in crops]

    preds = X.classify_crops(boxes, frames, load)
    assert preds.count() == 3
    kept = sorted(r.box_id for r in X.confirm_boxes(boxes, preds).collect())
    assert kept == [10, 12]  # box 11 is red but labelled 0; box 13 is empty and gets no prediction


def test_boosted_metric_laws(spark, sf0001):
    m = {r.metric: r.value for r in modelling.train_boosted(spark, sf0001).collect()}
    assert math.isclose(m["test_error"], 1 - m["accuracy"])
    assert math.isclose(m["weighted_recall"], m["accuracy"])
    test = modelling.training_rows(spark, sf0001).filter("side = 'test'")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert m["accuracy"] >= majority - 0.01


def test_submission_scores_every_report_with_the_kept_model(spark, sf0001):
    got = modelling.detection_submission(spark, sf0001)
    reports = modelling.read_table(spark, sf0001, "unlabelled_devices").select(ID, "report_ts").distinct()
    assert got.count() == reports.count() == got.join(reports, [ID, "report_ts"]).count()
    assert got.filter("targets is null or targets < 0 or targets > 1").isEmpty()
    out = got.inputFiles()[0].rsplit("/scores/", 1)[0]
    right = {kind: spark.read.parquet(f"{out}/holdout_predictions/{kind}").agg(F.count_if(F.col("label") == F.col("prediction"))).first()[0]
             for kind in ("forest", "boosted")}
    assert [r.model for r in got.select("model").distinct().collect()] == [max(right, key=right.get)]
    again = PipelineModel.load(f"{out}/model")
    scores = modelling.M.positive_probability(again.transform(modelling.read_table(spark, sf0001, "unlabelled_devices")), "again")
    assert scores.join(got, [ID, "report_ts"]).filter("abs(again - targets) > 1e-12").isEmpty()


def _trend_workbook(rows: list[list], sheet: str = "Trend") -> bytes:
    # a made-up workbook with texts in the cells themselves and numbers as they are
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    text = lambda v: f'<c t="inlineStr"><is><r><t>{v[:2]}</t></r><r><t>{v[2:]}</t></r></is></c>'
    cells = ["".join("<c/>" if v is None else text(v) if isinstance(v, str) else f"<c><v>{v}</v></c>" for v in row) for row in rows]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{sheet}" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>" + "".join(
            f'<row r="{i}">{row}</row>' for i, row in enumerate(cells, 1)) + "</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_trends(spark, tmp_path):
    header = ["Release", "New bugs", "Fixed", "Verified", "Tests run", "New bugs so far", "Fixed so far", "Verified so far", "Tests so far"]
    good = _trend_workbook([["About releases"], header, [" 1.0 ", 3, "2 ", None, 10.0, 3, 2, 0, 10], [None, 9, 9, 9, 9, 9, 9, 9, 9],
                            ["1.1", 1, 1, "n/a", 5, 4, 3, 0, 15], ["1.1", 1, 0, 1, 1, 5, 3, 1, 17], ["1.2", 0, 0, 0, 0, 5, 3, None, 16]])
    files = [(1, good), (2, None), (3, good[:300]), (4, _trend_workbook([header], sheet="Other")), (5, _trend_workbook([["No header"]]))]
    spark.createDataFrame(files, "workbook_id long, content binary").write.parquet(f"{tmp_path}/workbooks.parquet")
    rows = sorted(tuple(r) for r in bugs.workbook_trends(spark, str(tmp_path)).collect())
    assert rows == [(1, 3, "1.0", 3, 2, None, 10, 3, 2, 0, 10, True), (1, 5, "1.1", 1, 1, None, 5, 4, 3, 0, 15, True),
                    (1, 6, "1.1", 1, 0, 1, 1, 5, 3, 1, 17, False), (1, 7, "1.2", 0, 0, 0, 0, 5, 3, None, 16, False)]


def test_large_sheets_are_read_in_portions(spark):
    book = _trend_workbook([[i, f"text {i}"] for i in range(50_000)])
    cells = cells_of(spark.createDataFrame([("a", book)], "path string, content binary"))
    assert cells.count() == 100_000
    assert cells.filter("row_no = 49999").select("col_no", "value").collect() == [(1, "49998"), (2, "text 49998")]


def test_weekly_quality_covers_later_reports_of_new_devices(spark, sf0001):
    weeks = modelling.weekly_model_quality(spark, sf0001).collect()
    reports = {(r[ID], r.report_ts) for r in modelling.training_rows(spark, sf0001).collect()}
    start = dt.datetime(2026, 2, 2)
    known = {device for device, ts in reports if ts < start}
    expected = collections.Counter(ts.date() - dt.timedelta(days=ts.weekday()) for device, ts in reports if ts >= start and device not in known)
    assert {r.week: r.reports for r in weeks} == expected
    assert all(0 <= r.accuracy <= 1 and 0 <= r.detection_rate <= 1 for r in weeks)
