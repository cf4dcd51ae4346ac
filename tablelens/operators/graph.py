"""Weighted undirected graphs stored as edge tables: shortest distances and routes by an overlay graph.

Edges are sorted by their ends' names and cut into small blocks, which are searched in parallel. A node whose edges
lie in several blocks is a border node. Each block is replaced by the distances between its border nodes, or
kept if that takes fewer edges. The result, the overlay, has the same distances between the nodes that are left. It
is cut and replaced in turn until one block remains or it stops shrinking. There the distances from the origins are
found, and every level passes them on to the nodes it had left out, in one pass each. So neither the number of
passes nor a task's share depends on how long the paths are. Each pass ends in a written table, so a lost
executor repeats one pass at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import discard, job_dir
from tablelens.sources.store import write_and_read

#: Edges of a block, and origins whose distances a task holds at once.
BLOCK_EDGES, ORIGINS = 250, 64

#: Tasks over which small graphs are spread, as long as there are blocks for them; large ones follow the session's setting.
SMALL_TASKS = 128

#: An overlay is used if it has at most this share of the edges that it replaces.
SHRUNK = 0.8

_FAR = np.int64(2**62)


def undirected_edges(df: DataFrame, src: str, dst: str, weight: str, order: list[str]) -> DataFrame:
    """``(a, b, weight, n_obs)``: one edge per unordered node pair, ``a < b`` in code-point order.

    Rows with a NULL weight and self-loops are ignored; the pair's weight comes from the row
    with the greatest ``order`` tuple; ``n_obs`` counts the rows that were not ignored.
    """
    valid = df.filter(F.col(weight).isNotNull() & (F.col(src) != F.col(dst)))
    pairs = valid.select(
        F.least(src, dst).alias("a"),
        F.greatest(src, dst).alias("b"),
        F.col(weight).alias("weight"),
        F.struct(*[F.col(c) for c in order]).alias("_o"),
    )
    return pairs.groupBy("a", "b").agg(
        F.max_by("weight", "_o").alias("weight"), F.count(F.lit(1)).alias("n_obs")
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """``(node, nbr, w)`` with both directions of every edge."""
    fwd = edges.select(F.col("a").alias("node"), F.col("b").alias("nbr"), F.col("weight").cast("long").alias("w"))
    back = edges.select(F.col("b").alias("node"), F.col("a").alias("nbr"), F.col("weight").cast("long").alias("w"))
    return fwd.unionByName(back)


def nodes_with_degree(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: distinct neighbours per node (edges are one row per pair)."""
    adj = adjacency(edges)
    return adj.groupBy("node").agg(F.count_distinct("nbr").alias("degree"))


class _Block:
    """The edges of one block in both directions, by the node where they end."""

    def __init__(self, ways: pa.Table, others: pa.ChunkedArray) -> None:
        names = pa.chunked_array([c for x in (ways["a"], ways["b"], others) for c in x.chunks], ways["a"].type)
        numbered = names.combine_chunks().dictionary_encode()
        self.names = numbered.dictionary
        a, b, self.others = np.split(numbered.indices.to_numpy(), [len(ways), 2 * len(ways)])
        start, end, length = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(ways["w"].to_numpy(), 2)
        order = np.argsort(end, kind="stable")
        self.start, self.length = start[order], length[order]
        self.first = np.flatnonzero(np.diff(end[order], prepend=-1))
        self.end = end[order][self.first]

    def settle(self, distances: np.ndarray, closed: np.ndarray | None = None) -> np.ndarray:
        """Distances, one row per origin, after spreading over the edges until none drops; ``closed`` marks where they stop."""
        now, last = distances.copy(), None
        while last is None or (now < last).any():
            last = now.copy()
            leaving = last if closed is None else np.where(closed, _FAR, last)
            reached = np.minimum.reduceat(leaving[:, self.start] + self.length, self.first, axis=1)
            now[:, self.end] = np.minimum(last[:, self.end], reached)
        return now


def _passed_on(known: pa.Table, ways: pa.Table) -> pa.Table:
    """``(origin, node, d)`` for distances that drop when ``known`` ones spread over the edges of one block."""
    if not len(ways) or not any(known["fresh"].to_pylist()):
        return known.select(["origin", "node", "d"]).slice(0, 0)
    block, origins = _Block(ways, known["node"]), known["origin"].combine_chunks().dictionary_encode()
    before = np.full((len(origins.dictionary), len(block.names)), _FAR)
    before[origins.indices.to_numpy(), block.others] = known["d"].to_numpy()
    now = block.settle(before)
    i, k = np.nonzero((now < before) & (now < _FAR))
    return pa.table({"origin": origins.dictionary.take(pa.array(i)), "node": block.names.take(pa.array(k)), "d": now[i, k]})


def _shortcuts(border: pa.Table, ways: pa.Table) -> pa.Table:
    """``(a, b, w)``: distances between the border nodes of a block by ways that meet no other one, or its edges if these are fewer."""
    ways = ways.select(["a", "b", "w"])
    if not len(ways) or not len(border):
        return ways.slice(0, 0)
    block = _Block(ways, border["node"])
    own = np.full((len(border), len(block.names)), _FAR)
    own[np.arange(len(border)), block.others] = 0
    closed = np.zeros(own.shape, dtype=bool)
    closed[:, block.others] = True
    closed[np.arange(len(border)), block.others] = False
    between = block.settle(own, closed)[:, block.others]
    i, k = np.nonzero(np.triu(between < _FAR, 1))
    if len(i) > len(ways):
        return ways
    name = lambda x: block.names.take(pa.array(block.others[x]))
    return pa.table({"a": name(i), "b": name(k), "w": between[i, k]})


def _in_blocks(ways: DataFrame, size: int, path: str) -> tuple[DataFrame, DataFrame]:
    """``ways`` with their ``block``, about ``size`` edges that are neighbours in the order of their ends, and each block's nodes."""
    rows = ways.repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn("row", F.monotonically_increasing_id())
    part = F.floor(F.col("row") % (1 << 33) / size)
    rows = write_and_read(rows.withColumn("block", F.col("row") - F.col("row") % (1 << 33) + part).drop("row"), f"{path}/ways")
    nodes = rows.select("block", F.explode(F.array("a", "b")).alias("node")).distinct()
    return rows, write_and_read(nodes, f"{path}/nodes")


def _by_block(left: DataFrame, right: DataFrame, keys: list[str], edges: int, size: int, work, kind) -> DataFrame:
    """``work`` on the rows of both tables for each block. The number of tasks is set, as small blocks would else be put together in one."""
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(SMALL_TASKS, 4 * -(-edges // size)))
    return left.repartition(tasks, *keys).groupBy(*keys).cogroup(right.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(work, kind)


def _spread(state: DataFrame, ways: DataFrame, nodes: DataFrame, shares: int, size: int, path: str) -> DataFrame:
    """One pass: every block spreads the distances known for its nodes; ``fresh`` marks those that dropped."""
    known = state.join(nodes, "node").withColumn("share", F.pmod(F.hash("origin"), F.lit(shares)))
    dealt = ways.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dropped = _by_block(known, dealt, ["block", "share"], ways.count(), size, _passed_on, state.select("origin", "node", "d").schema)
    state = state.withColumn("fresh", F.lit(False)).unionByName(dropped.withColumn("fresh", F.lit(True)))
    return write_and_read(state.groupBy("origin", "node").agg(F.min("d").alias("d"), F.max_by("fresh", -F.col("d")).alias("fresh")), path)


def shortest_paths(edges: DataFrame, origins: DataFrame, max_rounds: int | None = None, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """``(origin, node, distance)`` for every node reachable from each origin (0 at the origin).

    ``origins`` has one column ``origin``. Weights must be non-negative whole numbers. Where node names say
    nothing about links, blocks have too many border nodes for an overlay to be smaller. Distances then spread from
    block to block in rounds, until none drops. Raises if they have not settled after ``max_rounds`` (default: one
    more than there are edges, which always suffices).
    """
    spark = edges.sparkSession
    n_edges, n_negative = edges.agg(F.count(F.lit(1)), F.count_if(F.col("weight") < 0)).first()
    if n_negative:
        raise ValueError("shortest paths need non-negative weights")
    work = job_dir(spark, "shortest_paths")
    state = write_and_read(origins.distinct().select(
        "origin", F.col("origin").alias("node"), F.lit(0).cast("long").alias("d"), F.lit(True).alias("fresh")), f"{work}/origins")
    shares = -(-state.count() // ORIGINS) or 1
    ways, nodes = _in_blocks(edges.select("a", "b", F.col("weight").cast("long").alias("w")), block_edges, f"{work}/blocks/0")
    n, levels = n_edges, []
    while n > block_edges:
        border = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("node")
        border = nodes.join(border.unionByName(state.select("node")).distinct(), "node")
        short = _by_block(border, ways, ["block"], n, block_edges, _shortcuts, ways.drop("block").schema)
        short = short.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("w").alias("w"))
        overlay = _in_blocks(short, block_edges, f"{work}/blocks/{len(levels) + 1}")
        left = overlay[0].count()
        if left > SHRUNK * n:
            break
        levels.append((ways, nodes))
        (ways, nodes), n = overlay, left

    for turn in range(1, (max_rounds or n_edges + 1) + 1):
        state = _spread(state, ways, nodes, shares, block_edges, f"{work}/round{turn}")
        if state.filter("fresh").isEmpty():
            break
        if turn > 1:
            discard(spark, f"{work}/round{turn - 1}")
    else:
        raise RuntimeError(f"shortest paths did not settle within {max_rounds} rounds")
    for level, (ways, nodes) in reversed(list(enumerate(levels))):
        state = _spread(state.withColumn("fresh", F.lit(True)), ways, nodes, shares, block_edges, f"{work}/level{level}")
    discard(spark, f"{work}/blocks")
    return state.select("origin", "node", F.col("d").alias("distance"))


def nearest_routes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """``(node, origin, distance, route)``: the shortest way to every reachable node from the origin nearest to it.

    Of equally near origins the first by name is taken, and of equally short ways one with the fewest stops. ``route`` lists
    all stops from the origin to the node. Every node first learns its last stop before; then routes are
    joined at their ends, each time doubling in length. Distances times edges must stay below 2**62.
    """
    spark = edges.sparkSession
    work = job_dir(spark, "routes")
    unit = 1 << (edges.count() + 1).bit_length()  # a stop weighs less than any difference in length
    steps = edges.select("a", "b", (F.col("weight").cast("long") * unit + 1).alias("weight"))
    length = F.shiftright("distance", unit.bit_length() - 1)
    near = shortest_paths(steps, origins).groupBy("node").agg(F.min(F.struct(
        length.alias("distance"), "origin", F.col("distance").alias("far"))).alias("best"))
    near = write_and_read(near.select("node", "best.*"), f"{work}/near")
    stops = near.select(F.col("node").alias("nbr"), F.col("origin").alias("start"), F.col("far").alias("before"))
    last = (adjacency(steps).join(near, "node").join(stops, "nbr").filter("start = origin and before + w = far")
            .groupBy("node").agg(F.min("nbr").alias("up")))
    trail = write_and_read(near.join(last, "node", "left").select("node", "up", F.array("node").alias("route")), f"{work}/0")
    turn = 0
    while not trail.filter("up is not null").isEmpty():
        ahead = trail.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("route").alias("first"))
        longer = trail.join(ahead, "up").select("node", F.col("next").alias("up"), F.concat("first", "route").alias("route"))
        trail = write_and_read(longer.unionByName(trail.filter("up is null")), f"{work}/{turn + 1}")
        discard(spark, f"{work}/{turn}")
        turn += 1
    return near.join(trail, "node").select("node", "origin", "distance", "route")
