"""Order-dependent row operators: global row index, head, tail, one cell by position.

None of them funnels the table through one task. The row index range-partitions on the order
key, numbers rows inside each partition and adds per-partition offsets (one row per partition,
so the offset table is bounded by the partition count). Head, tail and value-at are top-k
selections that Spark runs as per-task partial top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import checkpoint_root, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _reverse(c: str) -> Column:
    """The reversed order of an ascending order column (nulls first ascending, so last reversed)."""
    return F.col(c).desc_nulls_last()


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index", partitions: int | None = None
) -> DataFrame:
    """Add a gap-free zero-based ``name`` in ``order_by`` order (rows tied on the key in any order).

    One range shuffle; the partition assignment is checkpointed so that counting and numbering
    see the same partitions (range boundaries come from sampling and may differ between runs).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    tagged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    return out.withColumn(name, (F.col("_off") + local).cast("long")).drop("_rid", "_pid", "_off")


def head(df: DataFrame, n: int, order_by: Sequence[Column | str], position: str = "position") -> DataFrame:
    """First ``n`` rows in order, with a zero-based ``position``."""
    order = _cols(order_by)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def tail(df: DataFrame, n: int, order_by: Sequence[str], position: str = "position") -> DataFrame:
    """Last ``n`` rows in ascending ``order_by`` order; ``position`` counts from the start of the whole order."""
    rev = [_reverse(c) for c in order_by]
    total = df.count()  # one scalar; the positions count from the start of the whole order
    last = df.orderBy(*rev).limit(n).withColumn("_back", F.row_number().over(Window.orderBy(*rev)))
    return last.withColumn(position, (F.lit(total) - F.col("_back")).cast("long")).drop("_back")


def value_at(df: DataFrame, index: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The row at zero-based ``index`` in order (no row when the table is shorter)."""
    order = _cols(order_by)
    top = df.orderBy(*order).limit(index + 1)
    ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order)) - 1)
    return ranked.filter(F.col("_pos") == index).drop("_pos")


def between_keys(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= key <= hi`` (both ends included); pushed down to the Parquet scan."""
    return df.filter(F.col(key).between(lo, hi))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str],
             right_order: Sequence[Column | str], position: str = "position") -> DataFrame:
    """Pair two equally long tables by ``position``: row ``i`` of each order. Tables of different length are an error."""
    a, b = with_row_index(left, left_order, position), with_row_index(right, right_order, position)
    rows = a.count(), b.count()
    if rows[0] != rows[1]:
        raise ValueError(f"tables of {rows[0]} and {rows[1]} rows can't be paired by position")
    return a.join(b, position)


def with_group_index(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], name: str = "group_index",
    partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free zero-based ``name`` within each group of ``group`` (non-NULL keys), in order.

    Like :func:`with_row_index`, but the range partitioning runs on the group keys followed by
    the order key, so one large group is spread over many tasks; the offsets are kept per
    partition and group (a table of about groups plus partitions rows).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(group)
    order = _cols(order_by)
    tagged = materialize(
        df.repartitionByRange(n, *[F.col(c) for c in g], *order)
        .sortWithinPartitions(*[F.col(c) for c in g], *order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    firsts = tagged.groupBy(pid.alias("_pid"), *g).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in g], "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    cond = [pid == F.col("_pid")] + [F.col(c) == F.col(f"_g_{c}") for c in g]
    out = tagged.join(offsets, cond, "inner")
    idx = (F.col("_off") + F.col("_rid") - F.col("_first")).cast("long")
    return out.withColumn(name, idx).drop("_rid", "_pid", "_first", "_off", *[f"_g_{c}" for c in g])


def with_running_sum(df: DataFrame, group: Sequence[str], order_by: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of each group (non-NULL keys); 0 for its first row.

    Spread like :func:`with_group_index`: sums run inside each range of a group, on top of the
    totals of the ranges before it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    g = list(group)
    tagged = materialize(df.repartitionByRange(n, *g, *order_by).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*g, "_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(*g, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*g, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(offsets, [*g, "_range"]).withColumn(name, F.col("_before") + F.col("_inside")).drop(
        "_range", "_before", "_inside")
