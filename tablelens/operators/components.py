"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import job_dir
from tablelens.sources.store import write_and_read


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """``(a, least)``: the smallest node among ``a`` and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the component's least node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the least node it
    knows, so paths shrink by a constant factor and the table never holds more rows than edges.
    A pass ends in a written table, so the plan stays short and a lost executor costs one pass.
    Nodes are joined with their least neighbour only, so a node with very many edges is spread
    by the shuffle's skew handling. An empty edge table gives an empty result.
    """
    spark = edges.sparkSession
    work = job_dir(spark, "components")
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state, turn = None, 0
    while True:
        now = write_and_read(now, f"{work}/{turn}")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state, turn = mark, turn + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_least_neighbour(both), "a").filter("b > a and b != least")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        hung = larger.join(_least_neighbour(larger), "a")
        now = (hung.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
               .select("e.a", "e.b").filter("a != b").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
