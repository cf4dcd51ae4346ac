"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget in proportion to its weight, but at most a fixed number of epochs of
its own words; what a full source can't use is shared among the others. A source first takes its
complete epochs. For the fraction that is left, every document draws an exponential key whose rate
is its quality weight, and documents are taken in key order until the budget is reached, so better
documents come first more often. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import job_dir
from tablelens.sources.store import write_and_read

WORD = r"[^\x20\x09-\x0D]+"

#: Key ranges per source: a range's total is known before its documents are put in order, so
#: even a source with most of the rows is ordered in many small pieces.
RANGES = 4096


def plain_quality(text: Column, words: Column) -> Column:
    """A weight from 0.1 to 1: highest for texts whose words have the length of ordinary prose."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.abs(mean - 6.5) / 10)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources take ``weights`` in turn in code-point order, NULL last. With the sources in the order
    in which they fill up, a source's level is what is left for it and all later ones per unit of
    weight; the first source that stays below its limit sets the level for the rest.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    everything = listed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights))).cast("int") + 1)
    out = (sizes.withColumn("weight", turn).withColumn("budget", share * F.sum("source_size").over(everything))
           .withColumn("limit", F.col("source_size") * F.lit(float(epochs))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - before) / later
    out = out.withColumn("level", F.when(level <= F.col("limit") / F.col("weight"), level))
    set_by = F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.withColumn("target", F.least("limit", F.coalesce(set_by * F.col("weight"), "limit"))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, epochs: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", quality: Column | None = None, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` for every row of ``docs``.

    ``size`` counts the text's words (0 for NULL); the mix takes the document ``copies`` times,
    ``taken`` words in all. A source's taken words differ from its target by half a document at
    most. ``quality`` is a positive weight per row. NULL sources form a source of their own. Keys depend
    on ``seed`` and the id, so reruns agree; rows that repeat an id draw the same key and stand
    together. Other columns are not looked at. An empty table gives an empty result.
    """
    text, words = F.col(text_col), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(2**53))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"),
                       text.alias("text"), draw.alias("draw"), *([quality.alias("quality")] if quality is not None else []))
    weight = F.col("quality") if quality is not None else F.coalesce(plain_quality(F.col("text"), F.col("size")), F.lit(0.1))
    # For an exponential key of rate w, 1 - exp(-key) keeps the order and lies between 0 and 1.
    rows = rows.select("doc_id", "source", "size", (1 - F.pow("draw", 1 / weight)).alias("key"))
    rows = rows.withColumn("part", F.least(F.floor(F.col("key") * RANGES), F.lit(RANGES - 1)))
    rows = write_and_read(rows, f"{job_dir(docs.sparkSession, 'source_mix')}/sizes")

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = parts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("part").alias("p"), "before", "source_size", "target")

    ordered = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("upto", F.sum("size").over(ordered)).join(
        parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - whole * F.col("source_size")
    more = (F.col("before") + F.col("upto") - F.col("size") / 2 <= rest) & (rest > 0) & (whole < epochs)
    copies = (whole + more.cast("int")).cast("int")
    return out.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
