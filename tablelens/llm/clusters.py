"""Centroid clustering of vectors in whole numbers, with a vantage-point tree over the centroids.

A round sends the tree of the current centroids to every task. Each vector searches it best-first: it always enters the
branch that may hold the nearest centroid yet, until no branch left can hold one as near as the best found.
Distances are whole numbers, so ties are real ties and every run gives the same clusters. Tasks return sums for
each centroid, never vectors, and the new centroids follow from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import discard, job_dir
from tablelens.sources.store import write_and_read

#: Greatest component, so that sums of squares of 64 differences and more fit 64 bits.
LARGEST = 2**27

#: Centroids of a leaf, and vectors that search the tree together.
_LEAF, _AT_ONCE = 4, 4096

#: Relative room for rounding when distances are compared with a branch's radius.
_ROOM = 1e-9


@dataclass(frozen=True)
class _Branch:
    """A vantage point with the centroids up to a distance from it (``inner``) and the others, or a leaf."""

    members: np.ndarray
    radii: tuple[tuple[float, float], ...] = ()
    children: tuple[int, ...] = ()


def vantage_tree(centroids: np.ndarray) -> list[_Branch]:
    """Branches of a vantage-point tree, the root first.

    ``members`` names a branch's vantage point, or the centroids of a leaf. Each child comes with the least
    and greatest distance of its centroids from the vantage point.
    """
    tree: list[_Branch] = []

    def grow(members: np.ndarray) -> int:
        at = len(tree)
        tree.append(_Branch(members))
        if len(members) > _LEAF:
            point, rest = members[:1], members[1:]
            away = np.sqrt(((centroids[rest] - centroids[point]) ** 2).sum(axis=1).astype(np.float64))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            tree[at] = _Branch(point, tuple((away[h[0]], away[h[-1]]) for h in halves), tuple(grow(rest[h]) for h in halves))
        return at

    grow(np.arange(len(centroids)))
    return tree


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[_Branch]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, ties to the smaller number.

    All vectors search at once, each in its own order: in every step, those that enter the same branch are measured together.
    """
    everyone = np.arange(len(vectors))
    found, best = np.full(len(vectors), len(centroids)), np.full(len(vectors), np.iinfo(np.int64).max)
    least = np.full((len(vectors), len(tree)), np.inf)  # how near a branch's centroids may be; infinite if not to be entered
    least[:, 0] = 0
    searching = everyone
    while len(searching):
        entered = least[searching].argmin(axis=1)
        open_still = least[searching, entered] <= np.sqrt(best[searching].astype(np.float64)) * (1 + _ROOM)
        searching, entered = searching[open_still], entered[open_still]
        least[searching, entered] = np.inf
        for b in np.unique(entered).tolist():
            who, branch = searching[entered == b], tree[b]
            for c in branch.members.tolist():
                d = ((vectors[who] - centroids[c]) ** 2).sum(axis=1)
                nearer = (d < best[who]) | ((d == best[who]) & (c < found[who]))
                best[who[nearer]], found[who[nearer]] = d[nearer], c
            for child, (low, high) in zip(branch.children, branch.radii, strict=True):
                away = np.sqrt(d.astype(np.float64))
                least[who, child] = np.maximum(0, np.maximum(low - away, away - high) - _ROOM * (away + high))
    return found, best


def _whole_numbers(vector: str, scale: float, width: int) -> Column:
    """``floor(scale * x)`` of every component, or NULL for a vector that takes no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when((F.size(vector) == width) & usable, numbers)


def _assigned(rows: DataFrame, centroids: np.ndarray, sums_only: bool) -> DataFrame:
    """``(id, cluster, distance)`` of every row, or the components' sums of each cluster for every run of rows."""
    tree, ids = vantage_tree(centroids), rows.schema["id"]
    names = ["cluster", "n", "sums"] if sums_only else ["id", "cluster", "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _AT_ONCE):
                part = batch.slice(first, _AT_ONCE)
                vectors = part.column(1).flatten().to_numpy().reshape(len(part), -1)
                cluster, distance = nearest(vectors, centroids, tree)
                if sums_only:
                    order = np.argsort(cluster, kind="stable")
                    own, start, n = np.unique(cluster[order], return_index=True, return_counts=True)
                    columns = [own, n, pa.array(list(np.add.reduceat(vectors[order], start)), pa.list_(pa.int64()))]
                else:
                    columns = [part.column(0), cluster.astype(np.int32), distance]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return rows.select("id", "v").mapInArrow(run, "cluster long, n long, sums array<long>" if sums_only
                                             else f"id {ids.dataType.simpleString()}, cluster int, distance long")


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's rows; a centroid without rows stays."""
    sums = _assigned(rows, centroids, sums_only=True).select("cluster", "n", F.posexplode("sums").alias("d", "part"))
    sums = sums.groupBy("cluster", "d").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    out = centroids.copy()
    for r in sums.collect():  # one row per centroid and component
        out[r.cluster, r.d] = int(r.total) // r.n
    return out


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, scale: float, width: int, seed: int = 0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``(id, cluster, distance)`` for every vector, and the table ``(cluster, centroid)``.

    Components count as ``floor(scale * x)``. Centroids start as the ``k`` vectors with the least SHA-256 of
    ``seed:id``, in this order; with fewer vectors there are fewer centroids. Each of ``rounds`` rounds assigns all
    vectors and moves every centroid to the rounded-down mean of its vectors; then vectors are assigned once more.
    ``distance`` is the squared Euclidean one; ties go to the smaller number.

    Vectors that are NULL, have another ``width``, or hold a NULL, NaN, infinite or huge component (``LARGEST`` after scaling) take
    no part. Rows that repeat an id count one by one, and rows without one are chosen as centroids last. Of an
    empty table both results are empty. Other columns are not looked at.
    """
    spark, work = vectors.sparkSession, job_dir(vectors.sparkSession, "clusters")
    rows = vectors.select(F.col(id_col).alias("id"), _whole_numbers(vector_col, scale, width).alias("v")).filter("v is not null")
    rows = write_and_read(rows, f"{work}/vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(len(first), width)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)
    placed = write_and_read(_assigned(rows, centroids, sums_only=False), f"{work}/placed")
    discard(spark, f"{work}/vectors")
    return placed, spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
