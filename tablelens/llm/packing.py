"""Packing documents into sequences of bounded length by best-fit decreasing.

Texts are encoded where they lie, and only piece lengths move on. There are no more different
lengths than tokens in a sequence, so the packing itself works on their counts: from the longest
down, each piece goes into the open sequence with the least room that still holds it, which a
segment tree over the remaining capacities finds. All pieces of one length that meet sequences
with the same room are placed in one step. Each piece then finds its place from its number among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.tokens import encoder
from tablelens.session import job_dir
from tablelens.sources.store import write_and_read


class CapacityTree:
    """Counts open sequences by remaining capacity; finds the least sufficient one in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += sequences
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that an open sequence has."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.leaves
            node //= 2
        return None


class Run(NamedTuple):
    """Pieces of one length, numbered from ``rank``, that fill sequences from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    offset: int
    each: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length; the runs say where each numbered piece goes."""
    tree, runs, opened = CapacityTree(capacity), [], 0
    by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # first sequence and number of sequences

    def put(first: int, sequences: int, room: int) -> None:
        if sequences and room:
            by_room[room].append((first, sequences))
            tree.add(room, sequences)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, need = capacity, -(-left // (capacity // length))
                first, free = opened, need
                opened += need
            else:
                first, free = by_room[room].pop()
                tree.add(room, -free)
            each = room // length  # a sequence just served is the tightest for the next piece of this length
            full = min(free, left // each)
            rest = left - full * each if full < free else 0
            runs.append(Run(length, rank, first, capacity - room, each))
            put(first, full, room - each * length)
            if rest:
                put(first + full, 1, room - rest * length)
            put(first + full + bool(rest), free - full - bool(rest), room)
            rank, left = rank + full * each + rest, left - full * each - rest
    return runs


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every piece with its number among the pieces of its length that the same task met."""
    kind = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                      ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, met = encoder(tokenizer), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(at, 500)
                for name, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((name, k, a, b - a, zlib.crc32(ids[a:b]), part, met[b - a]))
                        met[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind)

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every row.

    A document is its text's ids (NULL counts as empty) and ``end_id``. One longer than ``capacity`` is
    cut into pieces of that length, of which the first may be shorter. Pieces fill a sequence from
    offset 0 without gaps. Each row is packed, so repeated rows are packed repeatedly; rows
    without an id are packed like others. Other columns are not looked at.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = write_and_read(_pieces(named, tokenizer, end_id, capacity), f"{job_dir(docs.sparkSession, 'packing')}/pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length, ``capacity`` at most
    runs = best_fit({r["length"]: r["n"] for r in lengths}, capacity)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    places = docs.sparkSession.createDataFrame(runs, "length long, rank long, sequence long, offset long, each long")
    places = places.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("rank", "sequence", "offset", "each"))).alias("runs"))
    rank = F.col("first") + F.col("nth")
    placed = (pieces.join(first, ["part", "length"]).join(F.broadcast(places), "length").withColumn("rank", rank)
              .withColumn("run", F.element_at(F.filter("runs", lambda r: r["rank"] <= F.col("rank")), -1)))
    inside = F.col("rank") - F.col("run.rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.sequence") + F.floor(inside / F.col("run.each"))).cast("long").alias("sequence_id"),
        (F.col("run.offset") + F.pmod(inside, "run.each") * F.col("length")).cast("long").alias("offset"))
