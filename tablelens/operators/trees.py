"""Tree ensembles on categories, for columns of many levels and tables of any length.

A split asks whether a column holds one level, as a split of that level's one-hot slot does. Rows keep one number per
column, however many levels there are, and are stored in blocks, as every pass reads them all: each task adds up its
rows per node and level, Spark sums these up and finds the best split of every node, and only the splits reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import settings
from tablelens.sources.store import write_and_read

#: Rows of one block.
BLOCK = 50_000

SUMS = "tree int, node int, slot int, n double, total double"

#: Chance of being drawn 0, 1, 2, ... times or fewer when as many rows are drawn as there are.
DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


@dataclass(frozen=True)
class Ensemble:
    """A ``forest`` of equal trees on drawn rows, or ``boosted`` trees that each correct the ones before (logistic loss)."""

    kind: str
    trees: int
    depth: int
    seed: int
    step: float = 1.0

    def weight(self, tree: int) -> float:
        return 1 / self.trees if self.kind == "forest" else self.step if tree else 1.0


@dataclass
class Tree:
    """Nodes are numbered from 1; node ``i`` leads to ``2 i + 1`` if the row has its slot, else to ``2 i``."""

    depth: int
    slot: np.ndarray = field(init=False)
    column: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        nodes = 2 ** (self.depth + 1)
        self.slot, self.column = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64)
        self.value, self.gain = np.zeros(nodes), np.zeros(nodes)

    def places(self, slots: Sequence[np.ndarray], node: int = 1) -> np.ndarray:
        """The node that each row ends in, from ``node`` downwards; ``slots`` has the rows' slots column by column.

        Slots are compared, and nodes picked, in the narrowest numbers that hold them, as boosted trees do this most of their time.
        """
        kind = np.min_scalar_type(len(self.slot) - 1)
        if self.slot[node] < 0:
            return np.full(len(slots[0]), node, dtype=kind) if node == 1 else kind.type(node)
        yes, no = self.places(slots, 2 * node + 1), self.places(slots, 2 * node)
        return no ^ (yes ^ no) * (slots[self.column[node]] == int(self.slot[node]))


def _times_drawn(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row: the same in every pass, wherever the row lies."""
    z = key.view(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWN, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")


def in_blocks(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` of a label of 0 or 1, a number that tells rows apart and a slot for each column, stored in blocks under ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            label, key, *slots = (c.to_numpy() for c in batch.columns)
            slots = np.stack(slots)
            block = [label.astype(np.float64), key.astype(np.int64), slots.astype(np.min_scalar_type(slots.max()))]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in block], names=["label", "key", "slots"])

    with settings(rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOCK)}):
        return write_and_read(rows.mapInArrow(run, "label binary, key binary, slots binary"), path)


def _sums(rows: DataFrame, plan: Ensemble, done: list[Tree], growing: dict[int, Tree], level: int, sizes: Sequence[int],
          chosen: dict[int, np.ndarray] | None) -> DataFrame:
    """Rows and targets per node of ``level`` and slot, added up by each task; slot -1 stands for the whole node."""
    first, n_slots, starts = 2**level, int(sum(sizes)), np.cumsum([0, *sizes]).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = {t: np.zeros((first, n_slots + 1)) for t in growing}
        total = {t: np.zeros((first, n_slots + 1)) for t in growing}
        for batch in batches:
            found = {name: c[0].as_buffer() for name, c in zip(batch.schema.names, batch.columns, strict=True)}
            label = np.frombuffer(found["label"], np.float64)
            slots = np.frombuffer(found["slots"], f"u{found['slots'].size // (len(sizes) * len(label))}").reshape(len(sizes), -1)
            target = label
            if plan.kind == "boosted":
                sign = 2 * label - 1
                margin = sum(plan.weight(i) * t.value[t.places(slots)] for i, t in enumerate(done))
                target = 4 * sign / (1 + np.exp(2 * sign * margin)) if done else sign
            for t, tree in growing.items():
                at = tree.places(slots).astype(np.int64) - first
                times = _times_drawn(np.frombuffer(found["key"], np.int64), t, plan.seed) if plan.kind == "forest" else None
                used = np.flatnonzero(at >= 0 if times is None else (at >= 0) & (times > 0))
                at, drawn = at[used], None if times is None else times[used]
                sums = target[used] if times is None else drawn * target[used]
                for start, size, slot in zip([*starts[:-1], n_slots], [*sizes, 1], [*slots, None], strict=True):  # the whole node comes last
                    where = at if slot is None else at * size + (slot[used] - start)
                    for out, x in ((n, drawn), (total, sums)):
                        out[t][:, start : start + size] += np.bincount(where, x, first * size).reshape(first, size)
        for t in growing:
            wanted = n[t] > 0
            if chosen:
                allowed = np.zeros_like(wanted)
                np.put_along_axis(allowed, chosen[t], True, axis=1)
                wanted &= allowed
            node, slot = np.nonzero(wanted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(node), t), pa.int32()), pa.array(node + first, pa.int32()),
                 pa.array(np.where(slot == n_slots, -1, slot), pa.int32()), pa.array(n[t][node, slot]), pa.array(total[t][node, slot])],
                names=["tree", "node", "slot", "n", "total"])

    return rows.select("label", "slots", *["key"] * (plan.kind == "forest")).mapInArrow(run, SUMS)


def _best_splits(sums: DataFrame) -> DataFrame:
    """Per node its size and mean, and the slot that lowers its impurity most (variance, and with it Gini's, which is twice that)."""
    sums = sums.groupBy("tree", "node", "slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    node = Window.partitionBy("tree", "node")
    whole = [F.max(F.when(F.col("slot") == -1, F.col(c))).over(node) for c in ("n", "total")]
    both = sums.select("*", whole[0].alias("node_n"), whole[1].alias("node_total"))
    rest_n, rest = F.col("node_n") - F.col("n"), F.col("node_total") - F.col("total")
    gain = F.when((F.col("slot") >= 0) & (rest_n > 0), F.col("total") ** 2 / F.col("n") + rest**2 / rest_n - F.col("node_total") ** 2 / F.col("node_n"))
    best = F.max(F.struct(gain.alias("gain"), (-F.col("slot")).alias("slot"), "n", "total"))
    return both.groupBy("tree", "node", "node_n", "node_total").agg(best.alias("best"))


def grow(rows: DataFrame, sizes: Sequence[int], plan: Ensemble) -> list[Tree]:
    """Fit ``plan`` to ``rows``, which come from :func:`in_blocks`.

    ``sizes`` are the columns' numbers of slots, which follow each other. Each node of a forest looks at the root of their number.
    """
    ends, n_slots, rng = np.cumsum(sizes), int(sum(sizes)), np.random.default_rng(plan.seed)
    done: list[Tree] = []
    while len(done) < plan.trees:
        growing = {len(done) + i: Tree(plan.depth) for i in range(plan.trees if plan.kind == "forest" else 1)}
        for level in range(plan.depth):
            chosen, few = None, int(np.ceil(np.sqrt(n_slots)))
            if plan.kind == "forest":  # and the whole node, which comes last
                chosen = {t: np.array([[*rng.choice(n_slots, few, replace=False), n_slots] for _ in range(2**level)]) for t in growing}
            with settings(rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
                found = _best_splits(_sums(rows, plan, done, growing, level, sizes, chosen)).collect()  # a row per node
            for r in found:
                tree, best = growing[r.tree], r.best
                tree.value[r.node] = r.node_total / r.node_n
                if best.gain is None or best.gain <= 1e-9 * r.node_n:
                    continue
                slot = -best.slot
                tree.slot[r.node], tree.column[r.node], tree.gain[r.node] = slot, np.searchsorted(ends, slot, side="right"), best.gain
                tree.value[2 * r.node + 1] = best.total / best.n
                tree.value[2 * r.node] = (r.node_total - best.total) / (r.node_n - best.n)
            if not found:
                break
        done += growing.values()
    return done


def column_importances(trees: Sequence[Tree], n_columns: int) -> np.ndarray:
    """Each column's share of what the splits gained; every tree with a split counts alike."""
    gains = [np.bincount(t.column, t.gain, n_columns) for t in trees]
    total = sum((g / g.sum() for g in gains if g.sum() > 0), np.zeros(n_columns))
    return total / total.sum() if total.sum() > 0 else total


def as_sql(trees: Sequence[Tree], plan: Ensemble, columns: Sequence[str], sizes: Sequence[int]) -> str:
    """The weighted sum of the trees' values as an expression on the columns' level numbers."""
    starts = np.cumsum([0, *sizes])

    def below(tree: Tree, node: int) -> str:
        if tree.slot[node] < 0:
            return f"{float(tree.value[node])!r}D"
        c = tree.column[node]
        return f"IF({columns[c]} = {tree.slot[node] - starts[c]}, {below(tree, 2 * node + 1)}, {below(tree, 2 * node)})"

    return " + ".join(f"{plan.weight(i)!r}D * {below(t, 1)}" for i, t in enumerate(trees))
