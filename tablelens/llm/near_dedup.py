"""Near-duplicate documents by similarity sketches, banding and exact comparison of shingle sets.

1. Every document's shingle set is sketched (:mod:`tablelens.llm.shingles`). Documents with the
   same set form one class, and only its first document goes on.
2. Classes that agree in all coordinates of some band fall into one cluster. With 48 bands of 8
   coordinates, a pair of similarity 0.8 is missed about once in 7,000 and a closer one more rarely.
3. Within clusters, full sets are compared. A cluster is cut into blocks of bounded size and every
   two blocks meet in one task, which counts all intersections by a matrix product and returns
   no more links than connect what is similar. No link between clustered documents is lost.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.shingles import SpanHasher, band_keys, runs_of, shingle_sets, sketches
from tablelens.operators.components import connected_components
from tablelens.session import job_dir
from tablelens.sources.store import write_and_read

BANDS, ROWS = 48, 8

#: Documents of one cluster block; a task compares two blocks at most.
BLOCK = 768
_COLUMNS = 4096


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """``(id, n_shingles, digest, bands)``; documents without words have no digest and no bands."""
    kind = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                      ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            ids = batch.column(0)
            for first, texts in runs_of(batch.column(1).to_pylist()):
                sets = shingle_sets(texts, hasher, width)
                keys = iter(band_keys(sketches([s for s in sets if len(s)], BANDS * ROWS), ROWS))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                             , pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))], schema=kind)

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>")


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, as a matrix product over shared elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), dtype=bool)
    new[1:] = flat[1:] != flat[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)  # exact: no set holds 2**24 shingles of one chunk
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - a)), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - a] = 1
        out += has @ has.T
    return out


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """``(id, least id)`` of all that links connect; with two blocks, only links across them count."""
    size = np.array([len(s) for s in sets], dtype=np.float64)
    common = intersections(sets).astype(np.float64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    out = []
    left = np.ones(len(ids), dtype=bool)
    for i in np.argsort(ids, kind="stable"):
        if not left[i]:
            continue
        left[i] = False
        edge = np.array([i])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
            out += [(int(ids[k]), int(ids[i])) for k in edge]
    return out


def _cluster_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``(id, cluster, blocks, shingles)`` for the documents named by ``members``.

    ``members`` grows with the corpus, so it is never broadcast: texts are dealt by id at every size.
    """
    kind = pa.schema([("id", pa.int64()), ("cluster", pa.int64()), ("blocks", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for first, texts in runs_of(batch.column(3).to_pylist()):
                part = batch.slice(first, len(texts))
                sets = [s.tobytes() for s in shingle_sets(texts, hasher, width)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sets, pa.binary())], schema=kind)

    return (docs.join(members.hint("merge"), "id").select("id", "cluster", "blocks", "text")
            .mapInArrow(run, "id long, cluster long, blocks long, shingles binary"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links that connect all similar documents of each cluster."""
    own = F.pmod(F.xxhash64("id"), "blocks")
    met = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id",
                   "shingles"))
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links() -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                own, ids, sets = zip(*rows, strict=True)
                found = linked_groups(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets], np.array(own), percent)
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=kind)

        for batch in batches:
            for *here, own, one, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if here != key:
                    yield from links()
                    key, rows = here, []
                rows.append((own, one, shingles))
        yield from links()

    return (met.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the least id reachable over links, and ``kept``
    marks the document that has it. NULL, empty and blank texts have no shingles and are linked
    with nothing. Rows without an id are linked with nothing, have no component and are kept.
    Rows that repeat an id count as one document. Other columns are not looked at.
    """
    spark = docs.sparkSession
    work = job_dir(spark, "near_dedup")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    all_rows = write_and_read(_sketched(named, width), f"{work}/sketches")
    some = all_rows.filter("id is not null and digest is not null")
    classes = some.groupBy("digest").agg(F.min("id").alias("first"))
    firsts = some.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    keys = firsts.select("id", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head != last")
    near = keys.join(heads.select("key", "head"), "key").select(F.col("id").alias("a"), F.col("head").alias("b"))
    clusters = connected_components(near).select(F.col("node").alias("id"), F.col("root").alias("cluster"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    sets = _cluster_sets(named, clusters.join(blocks, "cluster"), width)
    groups = connected_components(_links(sets, percent))

    roots = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "digest", F.coalesce("root", "first").alias("root"))
    return all_rows.join(roots, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("root", "id"))).alias("kept"))
