"""The corpus operators over the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.clusters import cluster_vectors
from tablelens.llm.language import held_out, learn_languages, predict_languages
from tablelens.llm.license_scan import scan_licenses
from tablelens.llm.near_dedup import near_duplicates
from tablelens.llm.packing import pack_documents
from tablelens.llm.placement import even_tree, place_on_shards
from tablelens.llm.quality import rate_quality
from tablelens.llm.secrets import find_secrets
from tablelens.llm.source_mix import mix_sources
from tablelens.llm.token_file import read_tokens, write_tokens
from tablelens.llm.vector_search import nearest_vectors
from tablelens.llm.web_archive import build_index, read_captures, write_archive
from tablelens.session import job_dir
from tablelens.sources import read_table

#: The id that ends each document.
END_ID = 2


def byte_level_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of half as many words again, with sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, epochs=2)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and signatures in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document on eight shards, and where it would be with a ninth."""
    return place_on_shards(read_table(spark, folder, "documents"), even_tree(8), even_tree(9))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, written as token files and read back."""
    path = f"{job_dir(spark, 'token_file')}/segments"
    write_tokens(read_table(spark, folder, "documents"), path, byte_level_tokenizer(), END_ID)
    return read_tokens(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), byte_level_tokenizer(), END_ID, capacity=1024)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rate_quality(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to web archives and read back through their capture index."""
    work = job_dir(spark, "web_archive")
    write_archive(read_table(spark, folder, "pages"), f"{work}/records")
    build_index(spark, f"{work}/records", f"{work}/index")
    return read_captures(spark, f"{work}/records", f"{work}/index").drop("url", "payload")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the kinds that tell by themselves, and the places of all."""
    found = find_secrets(read_table(spark, folder, "documents"))
    alone = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in alone],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*alone))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of 40 centroids, the spread of its cluster and of all, and the centroid's digest."""
    placed, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), k=40, rounds=5, scale=256.0, width=64, seed=2)
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.crossJoin(spread.agg(F.sum("cluster_inertia").alias("inertia"))).join(centroids, "cluster")
    return placed.join(F.broadcast(spread), "cluster").select(  # one row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
