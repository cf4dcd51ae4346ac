"""Language identification, vector search, web archives and the corpus pipeline."""

import glob
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelens.llm import language, vector_search, web_archive
from tablelens.llm.gru import gradients, label_positions, new_network
from tablelens.llm.jobs import document_languages
from tablelens.llm.language import LanguageModel, learn_languages, predict_languages
from tablelens.llm.vector_search import nearest_vectors
from tablelens.llm.web_archive import build_index, read_captures, sort_key, write_archive
from tests.llm.conftest import prose


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in new_network(3, 4, rng).items()}
    data, length = rng.integers(0, 256, (5, 6)), np.array([6, 1, 3, 5, 2])
    inside, wanted, weight = np.arange(6) < length[:, None], np.array([0, 1, 2, 1, 0]), np.ones(5)

    def loss():
        found = label_positions(net, data, inside)[0][np.arange(5), :, wanted]
        return -(np.log(found) * inside).sum() / inside.sum()

    for name, grad in gradients(net, data, inside, wanted, weight).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, step = net[name][at], 1e-3
        net[name][at] = old + step
        up = loss()
        net[name][at] = old - step
        down = loss()
        net[name][at] = old
        assert grad[at] == pytest.approx((up - down) / (2 * step), rel=0.02, abs=1e-4), name


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = found.filter("held_out").join(docs, "doc_id").filter("lang is not null")
    assert held.count() > 200 and held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(make_docs, odd_texts):
    docs = make_docs([(i, t, "s", "en" if i % 2 else "de") for i, t in enumerate(odd_texts)] + [(90, "12 34", "s", None)])
    found = {r.doc_id: r for r in predict_languages(docs, learn_languages(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 90}
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(odd_texts) + 1
    assert {r.lang_pred for r in predict_languages(docs, LanguageModel([], None)).collect()} == {"und"}
    assert {r.lang_pred for r in predict_languages(docs, LanguageModel(["xx"], None)).collect()} == {"und", "xx"}


def test_rare_languages_are_learned(make_docs, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 20)
    rng = random.Random(4)
    docs = make_docs([*((i, prose(rng, 5), "s", "en") for i in range(2000)), (5000, "žluťoučký kůň úpěl", "s", "cs")])
    model = learn_languages(docs)
    assert model.languages == ["cs", "en"]
    assert [r.lang_pred for r in predict_languages(docs.filter("doc_id = 5000"), model).collect()] == ["cs"]


def test_texts_stay_if_no_language_is_named(spark, make_docs):
    docs = make_docs([(1, "some words"), (2, "слова"), (3, "12 34"), (4, None)])
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()} == {1, 2}


def test_texts_stay_if_labels_are_much_alike(spark, make_docs):
    rng = random.Random(6)
    docs = make_docs([*((i, prose(rng, 30), "s", f"en-{i % 3}") for i in range(90)), (500, "12 34", "s", None)])
    assert corpus_pipeline.drop_unknown_languages(spark, docs, "").count() == 90


def test_texts_that_contradict_their_named_language_go(spark, make_docs):
    words = {"en": "the house with this weather would have been nothing", "de": "das Haus für dieses Wetter wäre nicht schlecht gewesen"}
    rows = [(i, " ".join(random.Random(i).choices(words[x].split(), k=30)), "s", x) for i, x in enumerate(["en", "de"] * 40)]
    wrong, unnamed = (100, rows[0][1], "s", "de"), (101, rows[1][1], "s", None)
    kept = corpus_pipeline.drop_unknown_languages(spark, make_docs([*rows, wrong, unnamed]), "")
    assert {r.doc_id for r in kept.collect()} == {*range(80), 101}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(0, 0.3, (400, 8)))]
    rows += [(i, rows[7][1], "x") for i in range(500, 640)]  # many equal vectors
    rows += [(700, None, "x"), (720, [1.0, None], "x"), (740, [float("nan")] * 8, "x"), (760, [float("inf")] * 8, "x"), (7, rows[7][1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block string")
    vectors = {i: np.floor(64 * np.float32(v).astype(float)) for i, v, _ in rows if i < 700}
    expected = set()
    for q in vectors:
        if q % 20 == 0:
            best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:20]
            expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()} == expected
    assert nearest_vectors(df.filter("vec_id in (0, 3)"), F.col("vec_id") % 20 == 0).count() == 1
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90
    pages = [(i, f"http://b.example.org/{i % 7}?q=1", long) for i in range(30)] + [
        (40, "http://a.example.org/x y\n", "short"), (41, None, "short"), (42, "not a url", None), (43, "", ""), (44, "http://[bad/", long + "!")]
    df = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, bytes string, digest string").repartition(4)
    write_archive(df, f"{tmp_path}/a")
    build_index(spark, f"{tmp_path}/a", f"{tmp_path}/i")
    groups = defaultdict(list)
    for i, _, html in pages:
        groups[(html or "").encode()].append(i)
    expected = {(i, len(b), hashlib.sha1(b).hexdigest(), *(("revisit", max(own)) if len(b) >= 1000 and i < max(own) else ("response", None)))
                for b, own in groups.items() for i in own}
    found = read_captures(spark, f"{tmp_path}/a", f"{tmp_path}/i").collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    assert all(bytes(r.payload) in groups for r in found if r.record_type == "response") and len(found) == len(pages)
    some = read_captures(spark, f"{tmp_path}/a", f"{tmp_path}/i", ["http://b.example.org/3?q=1", "http://a.example.org/x y\n", "http://none/"])
    assert {r.page_id for r in some.collect()} == {3, 10, 17, 24, 40}
    one = read_captures(spark, f"{tmp_path}/a", f"{tmp_path}/i", ["http://a.example.org/x y\n"])
    assert len([f for f in one.inputFiles() if "/a/" in f]) == 1 and [r.page_id for r in one.collect()] == [40]
    assert read_captures(spark, f"{tmp_path}/a", f"{tmp_path}/i", ["http://none/"]).isEmpty()


def test_a_lookup_reads_one_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 50)
    pages = spark.range(2000).selectExpr("id page_id", "concat('http://a.org', if(id % 2 = 0, ':8080', ''), '/', id div 2) url", "'x' html")
    write_archive(pages, f"{tmp_path}/a")
    build_index(spark, f"{tmp_path}/a", f"{tmp_path}/i")
    assert spark.read.parquet(f"{tmp_path}/i/directory").count() >= 40
    assert len(web_archive._blocks_of(spark, f"{tmp_path}/i", [sort_key("http://a.org:8080/77")])) == 1
    assert [r.page_id for r in read_captures(spark, f"{tmp_path}/a", f"{tmp_path}/i", ["http://a.org:8080/77"]).collect()] == [154]
    groups = sum(pq.ParquetFile(f).num_row_groups for f in glob.glob(f"{tmp_path}/i/blocks/*.parquet"))
    assert groups >= 20


def test_sort_key_reverses_the_host():
    assert sort_key("http://www.example.org/a?b=1") == "org,example,www)/a?b=1" and sort_key("") == ")/"


def test_pipeline_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    odd = docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    now = docs.unionByName(odd).unionByName(docs.filter("doc_id % 50 = 0"))
    sizes = [now.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, sf001).persist()
        assert now.columns == docs.columns, name
        sizes.append(now.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, now, sf001)
    assert packed.select("doc_id").distinct().count() == now.select("doc_id").distinct().count()


def test_each_stage_with_odd_rows_and_clashing_columns(spark, make_docs, odd_texts):
    rows = [(i, t, "web" if i % 2 else None, "en" if i % 3 else "de") for i, t in enumerate(odd_texts)]
    for docs in (make_docs([*rows, rows[5], (None, "no id", "web", None)]), make_docs(rows).limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, "")
            assert left.columns == docs.columns and left.count() <= 2 * docs.count(), name
        assert corpus_pipeline.pack(spark, docs, "").select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
