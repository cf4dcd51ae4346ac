"""Values that are easily lost: empty text beside NULL, control characters, boxes without a frame."""

import os

from pyspark.sql import functions as F

from tablelens.functions.text import to_number
from tablelens.operators import profile as P
from tablelens.plans import telemetry, video
from tablelens.session import job_dir, stable_dir
from tablelens.sources.csv import infer_types, read_csv, with_types, write_csv
from tablelens.sources.tables import fingerprint


def test_csv_keeps_control_characters(spark, tmp_path):
    rows = [("\u0001", 1), ("\u0001\u0001x", 2), ("", 3), (None, 4), ('a "b"\n', 5)]
    df = spark.createDataFrame(rows, "t string, k int")
    write_csv(df, f"{tmp_path}/c")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/c", df.schema).collect()), key=lambda r: r[1]) == rows


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("5",), (" 5 ",), ("5\n",), ("5\r\n",)], "t string")
    assert [r.n for r in df.select(to_number("t").alias("n")).collect()] == [5.0, 5.0, None, None]


def test_estimate_counts_the_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("b",)], "t string")
    assert P.approx_levels(df, ["t"]).first().approx_levels == 3


def test_empty_label_is_not_the_missing_label(spark, sf0001, tmp_path):
    reports = telemetry.telemetry(spark, sf0001).limit(90)
    label = F.when(F.rand(1) < 0.3, "").when(F.rand(2) < 0.5, "1")
    reports.withColumn("has_detections", label).write.parquet(f"{tmp_path}/telemetry.parquet")
    stored = {r[0]: r[1] for r in spark.read.parquet(f"{tmp_path}/telemetry.parquet").groupBy("has_detections").count().collect()}
    found = telemetry.label_profile_report(spark, str(tmp_path)).filter("feature = 'platform'").groupBy("label").agg(F.sum("n"))
    assert {r[0]: r[1] for r in found.collect()} == stored and {"", None} < set(stored)


def test_frame_counts_cover_boxes_without_a_frame(spark, sf001):
    video.detect_batch(spark, sf001)
    root = os.path.dirname(job_dir(spark, "detect_batch")).removeprefix("file:")
    newest = max((os.path.join(root, d) for d in os.listdir(root)), key=os.path.getmtime)
    written, expected = spark.read.parquet(f"{newest}/frame_counts"), video.count_detections(spark, sf001)
    assert sorted(map(tuple, written.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_saved_models_outlast_the_session_and_follow_the_files(spark, tmp_path):
    spark.conf.set("spark.tablelens.models.dir", str(tmp_path))
    try:
        assert stable_dir(spark, "models/x") == f"{tmp_path}/tablelens/models/x"
    finally:
        spark.conf.unset("spark.tablelens.models.dir")
    spark.range(3).withColumn("k", F.col("id") % 2).write.partitionBy("k").parquet(f"{tmp_path}/t.parquet")
    before = fingerprint(spark, str(tmp_path), ["t"])
    spark.range(9).write.parquet(f"{tmp_path}/t.parquet/k=7")
    assert fingerprint(spark, str(tmp_path), ["t"]) != before


def test_types_found_from_all_values(spark):
    columns = {
        "small": ["1", " -2 ", None], "large": ["1", "3000000000", ""], "decimal": ["1", "8192.0", "1e-3"], "day": ["2024-02-29", "  ", None],
        "no_day": ["2024-02-29", "2023-02-29", None], "moment": ["2024-02-29T10:00:00Z", "2024-02-29 10:00", None],
        "flag": ["true", "FALSE", None], "junk": ["1", "unknown", "2"], "blank": [None, "", " "], "line": ["5\n", "6", "7"]}
    texts = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} string" for c in columns))
    found = {r.feature: (r.position, r.data_type, r.n_values) for r in infer_types(texts).collect()}
    kinds = ["int", "bigint", "double", "date", "string", "timestamp", "boolean", "string", "string", "string"]
    assert found == dict(zip(columns, zip(range(10), kinds, [2, 2, 3, 1, 2, 2, 2, 3, 0, 3], strict=True), strict=True))
    typed = with_types(texts, {c: kind for c, (_, kind, _) in found.items()})
    assert [kind for _, kind in typed.dtypes] == kinds
    for c, (_, kind, n) in found.items():
        assert kind == "string" or typed.filter(f"{c} is not null").count() == n


def test_csv_files_are_split_unless_a_value_holds_a_line_break(spark, tmp_path):
    path = f"{tmp_path}/a dir, with=signs"
    plain = spark.range(40_000).selectExpr("nullif(id, -1) id", """nullif(concat('say "', id, '", twice'), '') v""")
    write_csv(plain, path, single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert read_csv(spark, path, plain.schema).rdd.getNumPartitions() > 5
        broken = spark.createDataFrame([(-1, "two\nlines"), (-2, "a\r"), (-3, None), (-4, "")], plain.schema)
        write_csv(broken, path, mode="append")
        back = read_csv(spark, path, plain.schema)
        assert back.rdd.getNumPartitions() > 5
        assert sorted(back.collect(), key=lambda r: r.id) == sorted(plain.union(broken).collect(), key=lambda r: r.id)
        assert read_csv(spark, path).count() == 40_004
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
