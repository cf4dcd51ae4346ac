"""Exact nearest vectors by inner product with vector-approximation cells.

Vectors and queries are dealt into blocks of bounded size, and every query block meets every vector
block in one task. There, each component is known first by its cell alone, a narrow range of
values, which bounds the score of every vector. Exact vectors are then read in the order of their
bounds, until no unread bound reaches the last result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of vectors and of a block of queries.
VECTORS, QUERIES = 16_384, 4_096

#: Cells per dimension, with about equally many vectors in each.
CELLS = 64

#: Exact vectors read at once, and queries whose bounds are held at once.
_READ, _AT_ONCE = 64, 128


def _matrix(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``; a shorter vector ends in zeros. Exact while scores stay below 2**53."""
    lists = vectors.combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < length[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def cell_bounds(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest value of the cell in which each component lies."""
    low, high = np.empty_like(vectors), np.empty_like(vectors)
    for d in range(vectors.shape[1]):
        column = vectors[:, d]
        edges = np.unique(np.quantile(column, np.linspace(0, 1, CELLS + 1), method="lower"))
        cell = np.searchsorted(edges, column, side="right") - 1
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        names = cell[order][starts]
        least, most = np.zeros(len(edges)), np.zeros(len(edges))
        least[names], most[names] = np.minimum.reduceat(column[order], starts), np.maximum.reduceat(column[order], starts)
        low[:, d], high[:, d] = least[cell], most[cell]
    return low, high


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """``(query row, vector row, score)`` of each query's ``k`` best vectors, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low, high = cell_bounds(vectors)
    out = []
    for a in range(0, len(queries), _AT_ONCE):
        some = queries[a : a + _AT_ONCE]
        bounds = np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
        bounds[query_ids[a : a + _AT_ONCE, None] == ids] = -np.inf
        for i, (q, bound) in enumerate(zip(some, bounds, strict=True), a):
            first = np.argpartition(-bound, min(_READ, len(bound) - 1))[:_READ]
            first = first[bound[first] > -np.inf]
            rows, scores = first, vectors[first] @ q
            certain = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            bound[first] = -np.inf
            rest = np.flatnonzero((bound >= certain) & (bound > -np.inf))
            rest = rest[np.argsort(-bound[rest], kind="stable")]
            for b in range(0, len(rest), _READ):
                if bound[rest[b]] < certain:
                    break
                part = rest[b : b + _READ]
                rows, scores = np.concatenate([rows, part]), np.concatenate([scores, vectors[part] @ q])
                best = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[best], scores[best]
                certain = scores[-1] if len(scores) == k else -np.inf
            best = np.lexsort((rows, -scores))[:k]
            out += [(i, order[r], s) for r, s in zip(rows[best].tolist(), scores[best].tolist(), strict=True)]
    return out


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores for each row where ``is_query`` holds.

    Components count as ``floor(scale * x)``, and a score is the inner product of two rows. A query is
    not its own result; ties go to the smaller id; with fewer than ``k`` other rows, all are returned.
    Vectors that are NULL or hold a NULL, NaN or infinite component take no part, nor do rows
    without an id; of rows that repeat an id the one with the least vector counts. Other columns are not looked at.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("is_query"))
    rows = rows.groupBy("id").agg(F.min(F.struct("v", "is_query")).alias("row")).select("id", "row.*")
    n, queries, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks, groups = -(-n // VECTORS) or 1, -(-queries // QUERIES) or 1
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.select("id", "v", own(blocks).alias("block"), every(groups).alias("group"))
    right = rows.filter("is_query").select("id", "v", own(groups).alias("group"), every(blocks).alias("block"))
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(some) or not len(asked):
            return kind.empty_table()
        ids, query_ids = some["id"].to_numpy(), asked["id"].to_numpy()
        found = best_in_block(_matrix(asked["v"], scale, width), query_ids, _matrix(some["v"], scale, width), ids, k)
        q, r, s = (np.array(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
        return pa.table([query_ids[q], ids[r], s.astype(np.int64)], schema=kind)

    best = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
