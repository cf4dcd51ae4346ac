"""Small worked examples for the operators, with answers computed by hand or by plain Python."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tablelens.operators import boxes as B
from tablelens.operators import distributions as D
from tablelens.operators import profile as P
from tablelens.operators import rows as R
from tablelens.operators.joins import add_aligned, add_into
from tablelens.operators.metrics import classification_report, roc_auc
from tablelens.operators.sampling import hash_split
from tablelens.operators.stats import chi_square_levels, cramers_v, pearson_correlations, rank_correlations
from tablelens.plans.documents import word_counts
from tablelens.plans.ingest import distinct_by_time


def test_rare_values_fold_into_the_tail(spark):
    counts = {"red": 30, "green": 12, "blue": 5}  # of 50 rows; the other three values hold 2% each
    values = [v for v, n in counts.items() for _ in range(n)] + ["grey", "pink", "teal"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    report = P.collapse_tail(P.value_shares(P.profile_values(df, ["value"])), P.column_positions(spark, ["value"]), 0.02).collect()
    assert {r.value: r.n for r in report if not r.is_tail} == counts
    assert [(r.value, r.n, round(r.share, 9)) for r in report if r.is_tail] == [(None, 3, 0.06)]


def test_tail_row_present_when_empty(spark):
    df = spark.createDataFrame([("a",), ("a",)], "x string")
    shares = P.value_shares(P.profile_values(df, ["x"]))
    report = P.collapse_tail(shares, P.column_positions(spark, ["x"]), 0.02).collect()
    assert sorted(((r.value or ""), r.is_tail, r.n) for r in report) == [("", True, 0), ("a", False, 2)]


def test_screen_reasons_and_strict_threshold(spark):
    # c1: 8 of 10 equal (share exactly 0.8, not dominant); c2: 9 of 10 (dominant); c3: a NULL (missing)
    rows = [("a" if i < 8 else f"b{i}", "x" if i < 9 else "y", None if i == 0 else str(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    got = {r.feature: r for r in P.screen_features(P.profile_values(df, ["c1", "c2", "c3"]), max_levels=5).collect()}
    assert got["c1"].keep and got["c1"].top_share == 0.8
    assert got["c2"].reason == "dominant"
    assert got["c3"].reason == "missing" and got["c3"].n_levels == 9


def test_describe_and_kde_small_case(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "bd int")
    d = D.describe(df, ["bd"]).first()
    assert (d["count"], d.mean, round(d.std, 6), d.q25, d.q50, d.q75) == (4, 2.5, 1.290994, 1.75, 2.5, 3.25)
    k = D.kde(df, "bd", points=200).orderBy("point").collect()
    xs = np.array([r.x for r in k])
    h = ((xs[-1] - xs[0]) - 3.0) / 6
    assert round(h, 6) == 0.978391
    v = np.array([1, 2, 3, 4.0])

    def density(x):
        return float(np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (4 * h * math.sqrt(2 * math.pi)))

    assert round(density(1.0), 6) == 0.175945
    for r in k[::17]:
        assert math.isclose(r.density, density(r.x), rel_tol=1e-9)


def test_histogram_constant_and_closed_last_bin(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (None,)], "v int")
    h = D.histogram(df, "v", 10).orderBy("bin").collect()
    assert len(h) == 10 and h[-1].n == 1 and h[0].n == 1 and h[5].n == 1 and sum(r.n for r in h) == 3
    const = D.histogram(spark.createDataFrame([(7,), (7,)], "v int"), "v", 10).collect()
    assert [(r.bin, r.n) for r in const] == [(0, 2)]


def test_category_codes_code_point_order(spark):
    df = spark.createDataFrame([("10",), ("2",), ("2",), (None,), ("Male",), ("male",)], "c string")
    got = {r.value: (r.code, r.n) for r in D.category_codes(df, ["c"]).collect()}
    assert got == {"10": (0, 1), "2": (1, 2), "Male": (2, 1), "male": (3, 1), None: (-1, 1)}


def test_row_index_gap_free_with_repeats(spark):
    keys = [5, 3, 3, 9, 1, 7, 7, 7, 2] * 50
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = R.with_row_index(df, ["k"], partitions=5).collect()
    assert sorted(r.row_index for r in got) == list(range(len(keys)))
    assert [r.k for r in sorted(got, key=lambda r: r.row_index)] == sorted(keys)


def test_head_tail_value_at(spark):
    df = spark.createDataFrame([(k,) for k in [4, 1, 3, 2, 5, 5]], "k long")
    assert [(r.position, r.k) for r in R.head(df, 3, ["k"]).orderBy("position").collect()] == [(0, 1), (1, 2), (2, 3)]
    assert [(r.position, r.k) for r in R.tail(df, 3, ["k"]).orderBy("position").collect()] == [(3, 4), (4, 5), (5, 5)]
    assert [r.k for r in R.value_at(df, 4, ["k"]).collect()] == [5]
    assert R.value_at(df, 10, ["k"]).count() == 0


def test_hash_split_is_deterministic_and_by_key(spark):
    df = spark.range(20000).select(F.format_string("dev%05d", F.col("id") % 15000).alias("key"))
    a = hash_split(df, "key", 0.7, 42)
    sides = a.groupBy("key").agg(F.countDistinct("side").alias("k")).filter("k > 1").count()
    assert sides == 0
    share = a.select("key", "side").distinct().filter("side = 'train'").count() / 15000
    assert abs(share - 0.7) < 0.01
    again = hash_split(df, "key", 0.7, 42).select("key", "side").distinct()
    assert again.exceptAll(a.select("key", "side").distinct()).count() == 0
    other = hash_split(df, "key", 0.7, 7).select("key", "side").distinct()
    assert other.exceptAll(a.select("key", "side").distinct()).count() > 0


def test_classification_metrics_worked_example(spark):
    pairs = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    df = spark.createDataFrame(pairs, "y int, p int")
    got = {r.metric: r.value for r in classification_report(df, "y", "p", classes=[0, 1]).collect()}
    assert round(got["accuracy"], 6) == 0.7
    assert round(got["weighted_precision"], 6) == 0.72
    assert round(got["weighted_recall"], 6) == 0.7
    assert round(got["weighted_f1"], 6) == 0.70303
    assert math.isclose(got["test_error"], 0.3)


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5)], "y int, s double")
    r = roc_auc(df, "y", "s").first()
    # pairs (pos, neg): (0.9,0.9)=.5 (0.9,0.1)=1 (0.9,0.5)=1 (0.5,0.9)=0 (0.5,0.1)=1 (0.5,0.5)=.5
    assert math.isclose(r.auc, 4.0 / 6) and (r.n_pos, r.n_neg) == (2, 3)


def test_chi_square_by_hand(spark):
    # "told" tells the label, "apart" is independent of it, "same" is constant; the last row has no label
    rows = [(bool(y), str(y), "x" if k == 2 else None, "s") for y in (0, 1) for k in range(3)] + [(None, "2", None, "s")]
    df = spark.createDataFrame(rows, "y boolean, told string, apart string, same string")
    got = {(r.feature, r.level): (r.statistic, r.degrees_of_freedom, round(r.p_value, 6))
           for r in chi_square_levels(df, ["told", "apart", "same"], "y").collect()}
    assert got == {("told", "0"): (6.0, 1, 0.014306), ("told", "1"): (6.0, 1, 0.014306), ("told", "2"): (0.0, 0, 1.0),
                   ("apart", "x"): (0.0, 1, 1.0), ("same", "s"): (0.0, 0, 1.0)}


@pytest.mark.parametrize("correlate,bent", [(pearson_correlations, 0.981981), (rank_correlations, 1.0)])
def test_correlation_by_hand(spark, correlate, bent):
    # b falls as a rises, c grows faster than a, d is constant
    df = spark.createDataFrame([(1.0, 9.0, 1.0, 3.0), (2.0, 7.0, 2.0, 3.0), (3.0, 5.0, 4.0, 3.0)], "a double, b double, c double, d double")
    r = {(x.col_i, x.col_j): x.r for x in correlate(df, ["a", "b", "c", "d"]).collect()}
    assert round(r["a", "b"], 6) == -1.0 and round(r["a", "c"], 6) == bent and round(r["a", "a"], 6) == 1.0
    assert all(v is None for k, v in r.items() if "d" in k)


def test_rank_correlation_with_a_value_in_most_rows(spark):
    # 0 has the ranks 1 to 18, so 9.5; b puts the last two rows the other way round; the NULL row is left out
    rows = [(0.0, 1.0)] * 18 + [(5.0, 9.0), (7.0, 3.0), (None, 2.0)]
    r = {(x.col_i, x.col_j): x.r for x in rank_correlations(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert r["a", "a"] == 1.0 and round(r["a", "b"], 6) == round((18 + 2 * 8.5 * 9.5) / (18 + 8.5**2 + 9.5**2), 6)
    empty = rank_correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [x.r for x in empty] == [None] * 4


def test_label_aligned_sums(spark):
    left = spark.createDataFrame([("high", 3), ("low", 5)], "k string, l long")
    right = spark.createDataFrame([("high", 4), ("mid", 1)], "k string, r long")
    into = {r.k: r.total for r in add_into(left, right, "k", "l", "r").collect()}
    aligned = {r.k: r.total for r in add_aligned(left, right, "k", "l", "r").collect()}
    assert into == {"high": 7, "low": None}
    assert aligned == {"high": 7, "low": None, "mid": None}


def test_word_counts_single_space_only(spark):
    df = spark.createDataFrame([("Hello Spark",), ("a  b\tc",), (None,), ("",)], "text string")
    got = {r.word: r.n for r in word_counts(df, "text").collect()}
    assert got == {"Hello": 1, "Spark": 1, "a": 1, "": 2, "b\tc": 1}


def _boxes(spark, rows):
    return spark.createDataFrame(
        rows, "box_id long, video_id long, frame_no long, x1 double, y1 double, x2 double, y2 double, conf double, class_id int"
    )


def test_suppression_dropped_box_does_not_suppress(spark):
    rows = [
        (1, 0, 0, 0.0, 0.0, 10.0, 10.0, 0.9, 0),   # a: kept
        (2, 0, 0, 3.0, 0.0, 13.0, 10.0, 0.8, 0),   # b: IoU 7/13 with a, dropped
        (3, 0, 0, 6.0, 0.0, 16.0, 10.0, 0.7, 0),   # c: IoU 1/4 with a; b is gone, so kept
        (4, 0, 0, 0.0, 0.0, 10.0, 10.0, 0.6, 1),   # d: other class, kept
        (5, 0, 0, 50.0, 50.0, 60.0, 60.0, 0.4, 0),  # e: conf exactly 0.4 fails the filter
        (1, 0, 0, 0.0, 0.0, 10.0, 10.0, 0.9, 0),   # a resent
    ]
    kept = B.suppress_overlaps(B.filter_boxes(_boxes(spark, rows), 0.4), 0.5)
    assert sorted(r.box_id for r in kept.collect()) == [1, 3, 4]
    agnostic = B.suppress_overlaps(B.filter_boxes(_boxes(spark, rows), 0.4), 0.5, agnostic=True)
    assert sorted(r.box_id for r in agnostic.collect()) == [1, 3]


def test_rescale_example(spark):
    frames = spark.createDataFrame([(0, 0, 1080, 1920)], "video_id long, frame_no long, height int, width int")
    boxes = _boxes(spark, [(1, 0, 0, 100.0, 112.0, 200.0, 212.0, 0.9, 0), (2, 0, 5, 1.0, 1.0, 2.0, 2.0, 0.9, 0)])
    got = B.rescale_boxes(boxes, B.letterbox_geometry(frames, 640)).collect()
    assert [(r.box_id, r.x1, r.y1, r.x2, r.y2) for r in got] == [(1, 300, 300, 600, 600)]


def test_caption_rounds_half_even(spark):
    df = spark.createDataFrame([("sedan", 0.125), ("walker", 0.875), ("cart", 0.4)], "name string, conf double")
    assert [r.c for r in df.select(B.caption().alias("c")).collect()] == ["sedan 0.12", "walker 0.88", "cart 0.40"]


def test_zip_rows_pairs_by_position(spark):
    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, v string")
    right = spark.createDataFrame([(30.0,), (10.0,), (20.0,)], "score double")
    got = R.zip_rows(left, right, ["k"], ["score"]).collect()
    assert sorted((r.position, r.k, r.v, r.score) for r in got) == [(0, 1, "a", 10.0), (1, 2, "b", 20.0), (2, 3, "c", 30.0)]
    with pytest.raises(ValueError):
        R.zip_rows(left, right.limit(2), ["k"], ["score"])


def test_kde_constant_column_does_not_raise(spark):
    df = spark.createDataFrame([(5,), (5,), (5,)], "v int")
    rows = D.kde(df, "v", points=10).collect()
    assert len(rows) == 10 and all(r.density is None for r in rows)


def test_merge_matches_missing_keys(spark):
    from tablelens.operators.joins import merge

    left = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20), ("d", 40)], "k string, y int")
    got = sorted(((r.k or ""), r.x, r.y) for r in merge(left, right, ["k"], "left").collect())
    assert got == [("", 2, 20), ("a", 1, 10), ("c", 3, None)]
    full = sorted(((r.k or ""), r.x, r.y) for r in merge(left, right, ["k"], "full_outer").collect())
    assert full == [("", 2, 20), ("a", 1, 10), ("c", 3, None), ("d", None, 40)]


def test_density_of_many_distinct_values(spark):
    values = np.random.default_rng(3).normal(size=20_000) * 4
    df = spark.createDataFrame([(float(v), "ab"[i % 2]) for i, v in enumerate(values)], "v double, g string").repartition(4)
    for part, group in ((df.drop("g"), values), (df, values[::2])):
        found = D.kde(part, "v", by=["g"] if "g" in part.columns else [])
        rows = (found.filter("g = 'a'") if "g" in found.columns else found).orderBy("point").collect()
        h = group.std(ddof=1) * len(group) ** -0.2
        for r in rows[::40]:
            assert r.density == pytest.approx(np.exp(-0.5 * ((r.x - group) / h) ** 2).sum() / (len(group) * h * math.sqrt(2 * math.pi)))
        assert len(rows) == 200


def test_quantiles_are_exact(spark):
    df = spark.range(50_003).select(F.rand(1).alias("a"), (F.rand(2) * 5).cast("int").alias("b"), F.when(F.rand(3) < 0.5, F.randn(4)).alias("c"),
                                    F.lit(None).cast("double").alias("d"), F.when(F.col("id") == 5, 7.5).alias("e")).cache()
    for r in D.describe(df, df.columns).collect():
        expected = df.select(F.percentile(F.col(r.feature).cast("double"), F.array(*map(F.lit, D.QUARTILES)))).first()[0]
        assert [r.q25, r.q50, r.q75] == (expected or [None] * 3)
    df.unpersist()


@pytest.mark.parametrize("shape", ["spread", "stacked", "chain"])
def test_crowded_frames_equal_greedy_suppression(spark, monkeypatch, shape):
    """Made-up boxes: all over the frame, all in one place, or each overlapping the next one only."""
    rng = np.random.default_rng(5)
    n = 3000
    x, y = {"spread": rng.uniform(0, 600, (2, n)), "stacked": rng.normal(300, 3, (2, n)), "chain": np.array([np.arange(n) * 4.0, np.zeros(n)])}[shape]
    side = np.full((2, n), 14.0) if shape == "chain" else rng.uniform(5, 90, (2, n))
    conf = np.round(rng.uniform(0.4, 1, n), 2)
    rows = [(i, 1, i % 7 // 6, float(a), float(b), float(a + w), float(b + h), float(c), 3) for i, (a, b, w, h, c) in enumerate(zip(x, y, *side, conf))]
    boxes = spark.createDataFrame(rows, "box_id long, video_id long, frame_no long, x1 double, y1 double, x2 double, y2 double, conf double, class_id int")
    crowded = sorted(B.suppress_overlaps(boxes).collect())
    monkeypatch.setattr(B, "CROWD", 10**9)
    assert crowded == sorted(B.suppress_overlaps(boxes).collect()) and crowded


def test_association_of_columns(spark):
    rows = [("a", "x", "1", None), ("a", "x", "1", None), ("b", "y", "2", None), ("b", "x", "2", None)]
    df = spark.createDataFrame(rows, "p string, q string, same string, none string")
    found = {(r.feature_a, r.feature_b): r.v for r in cramers_v(df.union(df).repartition(3), df.columns).collect()}
    assert found[("p", "q")] == pytest.approx(1 / math.sqrt(3)) and found[("p", "same")] == pytest.approx(1)
    assert len(found) == 6 and found[("none", "p")] is None


def test_association_of_many_values(spark):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 30, 5000), rng.integers(0, 4, 5000)
    b = np.where(rng.random(5000) < 0.3, a % 4, b)
    text = [None if x == 0 else str(x) for x in range(30)]
    df = spark.createDataFrame([(text[x], text[y]) for x, y in zip(a, b)], "a string, b string").repartition(5)
    table = np.zeros((30, 4))
    np.add.at(table, (a, b), 1)
    expected = np.outer(table.sum(1), table.sum(0)) / 5000
    v = math.sqrt(((table - expected) ** 2 / expected).sum() / 5000 / 3)
    assert cramers_v(df, ["b", "a"]).collect() == [("a", "b", pytest.approx(v))]


def test_repeated_reports_are_found_while_rows_are_laid_out_by_time(spark):
    reports = spark.range(400).selectExpr("concat('m', id % 7) AS machine_identifier", "timestamp_seconds(id % 200 * 3600) AS report_ts", "id % 1 AS x")
    found = distinct_by_time(reports.unionAll(reports)).select("*", F.spark_partition_id().alias("part"))
    assert found.count() == reports.distinct().count()
    spans = found.groupBy("part").agg(F.min("report_ts").alias("low"), F.max("report_ts").alias("high")).orderBy("low").collect()
    assert all(a.high <= b.low for a, b in zip(spans, spans[1:]))


def test_repeated_reports_are_left_out_without_aggregating_their_columns(spark):
    at = dt.datetime(2026, 1, 1, 12)
    rows = [("m1", at, "a"), ("m1", None, "b"), (None, at, None), (None, None, "d"), ("M1", at, ""), ("m2", at, "a")]
    reports = spark.createDataFrame(rows * 3, "machine_identifier string, report_ts timestamp, x string")
    found = distinct_by_time(reports)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "WindowGroupLimit" in plan and "Aggregate" not in plan
    assert found.columns == reports.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    assert distinct_by_time(reports.limit(0)).count() == 0
