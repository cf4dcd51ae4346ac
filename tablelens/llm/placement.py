"""Placing documents on shards with a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A document descends from the root: at every level it draws a hash for each
branch and enters the one with the least draw. A draw is exponential with the branch's weight as its rate, so a
branch is entered with a probability equal to its share of the weight. If a branch grows, only its own draw changes, and
rows move only into it; below, they move only where weights changed too. So a shard that opens a region of its own
takes rows into itself and moves no others, while one that joins a rack also shifts rows within its region.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.columns import bind
from tablelens.operators.rows import with_group_index


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and then regions in turn."""
    return [Shard(i, i // (per_rack * racks), i // per_rack) for i in range(shards)]


def _entered(key: Column, branches: dict[str, list[Shard]], inside: Callable[[list[Shard]], Column], seed: int) -> Column:
    """What ``inside`` gives for the branch that ``key`` enters; other branches are not looked into."""
    if len(branches) == 1:
        return inside(*branches.values())

    def drawn(name: str, shards: list[Shard]) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(name), key), 11) + 1) / F.lit(float(2**53))
        return F.struct((-F.log(even) / sum(s.weight for s in shards)).alias("draw"), F.lit(name).alias("name"))

    least = F.least(*[drawn(name, shards) for name, shards in branches.items()])["name"]
    return bind(least, lambda chosen: F.coalesce(*[F.when(chosen == name, inside(shards)) for name, shards in branches.items()]))


def shard_of(key: Column, tree: Sequence[Shard], seed: int = 5) -> Column:
    """The shard for ``key``, found by descending regions, racks and shards."""
    levels = [lambda s: f"region {s.region}", lambda s: f"rack {s.region}.{s.rack}", lambda s: f"shard {s.number}"]

    def descend(shards: Sequence[Shard], level: int = 0) -> Column:
        if level == len(levels):
            return F.lit(shards[0].number)
        branches: dict[str, list[Shard]] = {}
        for s in shards:
            branches.setdefault(levels[level](s), []).append(s)
        return _entered(key, branches, lambda own: descend(own, level + 1), seed)

    return descend(tree)


def place_on_shards(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus one, and NULL texts count as empty. ``law`` is ``key``:
    the id and the tree decide alone. ``slot`` numbers a shard's rows from 0 without gaps, in id
    order. ``grown_shard`` is the place after the tree has become ``grown``. Rows that repeat an id
    go to one shard, as do rows without an id. Other columns are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    rows = rows.withColumn("shard", shard_of(F.col("doc_id"), tree)).withColumn("grown_shard", shard_of(F.col("doc_id"), grown))
    return with_group_index(rows, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
