"""Missing-value operators: masks, dropping and filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_missing(df: DataFrame, c: str):
    """NULL, or NaN in a floating-point column. An empty string is a value, not missing."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_mask(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), negate: bool = False,
              suffix: str = "_missing") -> DataFrame:
    """``keep`` columns plus one boolean per column: missing (or present when ``negate``)."""
    flags = [(~is_missing(df, c) if negate else is_missing(df, c)).alias(f"{c}{suffix}") for c in cols]
    return df.select(*[F.col(k) for k in keep], *flags)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows where none of ``subset`` (default: every column) is missing."""
    cols = list(subset) if subset else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    return df.filter(cond)


def fill_missing(df: DataFrame, numeric=0, text="0", subset: Sequence[str] | None = None) -> DataFrame:
    """Replace missing values with a sentinel of each column's type (``numeric`` or ``text``)."""
    cols = set(subset) if subset else set(df.columns)
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in cols and isinstance(f.dataType, _NUMERIC):
            out.append(F.when(is_missing(df, c), F.lit(numeric).cast(f.dataType)).otherwise(F.col(c)).alias(c))
        elif c in cols and isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(F.col(c), F.lit(text)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
