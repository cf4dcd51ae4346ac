"""One-hot encoding by a stored table of levels, for columns of any number of levels.

The levels of all columns lie in one table, which is joined to the rows to be encoded. Only the number
of levels per column reaches the driver, and the levels themselves where they are few. Slots are laid out as by :mod:`tablelens.operators.features`: columns in
order, levels by falling frequency, and a last slot for values never seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators.features import FEATURES, MISSING_LEVEL, frequency_index
from tablelens.sources.store import write_and_read

#: Slots of a column whose levels are sent to all tasks.
FEW = 10_000


@dataclass(frozen=True)
class LevelTable:
    """Fitted levels ``(feature, value, index, n)``, stored under ``path``; a NULL value marks a column's last slot."""

    path: str
    columns: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def layout(self, spark: SparkSession) -> list[dict]:
        """Per column: order, first slot and number of slots."""
        size = {r.feature: int(r["index"]) + 1 for r in self.read(spark).filter("value is null").collect()}  # one row per column
        out, offset = [], 0
        for order, c in enumerate(self.columns):
            out.append({"feature": c, "order": order, "offset": offset, "size": size[c]})
            offset += size[c]
        return out


def _filled(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, *[F.coalesce(c, F.lit(MISSING_LEVEL)).alias(c) for c in cols])


def fit_levels(df: DataFrame, cols: Sequence[str], path: str) -> LevelTable:
    """Count and store the levels of text columns; a missing value is a level of its own."""
    write_and_read(frequency_index(_filled(df, cols), cols), path)
    return LevelTable(path, tuple(cols))


def _few_to_slots(rows: DataFrame, known: DataFrame, few: dict[str, dict]) -> DataFrame:
    """Replace the values of columns of few levels by their slots, where the rows lie."""
    found: dict[str, list] = {x["feature"]: [] for x in few.values()}
    for r in known.filter(F.col("feature").isin(list(found))).orderBy("feature", "index").collect():  # FEW for each column at most
        found[r.feature].append(r.value)
    places = {c: (found[x["feature"]], x["offset"], x["size"] - 1) for c, x in few.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_here = {c: pa.array(values, pa.string()) for c, (values, _, _) in places.items()}
        for batch in batches:
            out = []
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                if name in places:
                    _, offset, unseen = places[name]
                    column = pc.add(pc.fill_null(pc.index_in(column.cast(pa.string()), known_here[name]), unseen), pa.scalar(offset, pa.int32()))
                out.append(column)
            yield pa.RecordBatch.from_arrays(out, names=batch.schema.names)

    kind = T.StructType([T.StructField(f.name, T.IntegerType()) if f.name in few else f for f in rows.schema])
    return rows.mapInArrow(run, kind)


def encode(df: DataFrame, keys: Sequence[str], levels: LevelTable, path: str) -> DataFrame:
    """``keys`` and the sparse vector ``features`` of every row, written to ``path``.

    Rows stay whole, and only move for columns of more than ``FEW`` levels, which are joined to theirs one after another.
    """
    spark = df.sparkSession
    layout = {f"_slot{i}": x for i, x in enumerate(levels.layout(spark))}
    known = levels.read(spark).filter("value is not null")
    rows = _few_to_slots(_filled(df, levels.columns, keys).toDF(*keys, *layout), known, {c: x for c, x in layout.items() if x["size"] <= FEW})
    for c, x in layout.items():
        if x["size"] > FEW:
            own = known.filter(F.col("feature") == x["feature"]).select(F.col("value").alias(c), "index")
            slot = (x["offset"] + F.coalesce("index", F.lit(x["size"] - 1))).cast("int")
            rows = rows.join(own, c, "left").withColumn(c, slot).drop("index")
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(sum(x["size"] for x in layout.values())).alias("size"),
                      F.array(*layout).alias("indices"), F.array_repeat(F.lit(1.0), len(layout)).alias("values"))
    stored = rows.select(*keys, sparse.alias(FEATURES))
    stored.write.parquet(path)
    kind = T.StructType([*[stored.schema[k] for k in keys], T.StructField(FEATURES, VectorUDT())])  # a vector is stored as this struct
    return spark.read.schema(kind).parquet(path)
