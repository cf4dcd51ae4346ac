"""Headered CSV that round-trips without loss.

Spark's CSV defaults trim leading and trailing spaces on write, escape quotes with a
backslash and keep only milliseconds of a timestamp. The options below keep spaces, double
quotes the RFC 4180 way, keep microseconds with an explicit UTC offset, and write NULL as an empty
field and the empty string as ``""``. A value may hold line breaks. A file with such values can only be read by
one task, so they are looked for first, and all other files are split among tasks.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.profile import column_positions, profile_values

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LOSSLESS_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "error",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headered CSV. ``single_file`` gathers one part file (opt-in: it is one task)."""
    if single_file:
        df = df.repartition(1)
    w = df.write.mode(mode).options(**LOSSLESS_OPTIONS, nullValue="", emptyValue='""')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def files_with_broken_lines(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The text files under ``path``: those in which a quoted value holds a line break, and the others.

    Where a value goes on in the next line, the line has an odd number of quotes. Only file names reach the driver.
    """
    lines = spark.read.text(path)
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    broken = {r[0] for r in lines.filter(odd).select(F.input_file_name()).distinct().collect()}
    name = lambda uri: unquote(uri).removeprefix("file://")
    found = {name(f) for f in lines.inputFiles()}
    broken = {name(f) for f in broken}
    return sorted(broken), sorted(found - broken)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headered CSV with an explicit schema, or every column as text.

    The reader compares fields with its text for NULL after unquoting. That text is therefore a new random one each time, so
    that no value equals it.
    """
    options = LOSSLESS_OPTIONS | {"nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST"}
    broken, plain = files_with_broken_lines(spark, path)

    def read(files: str | list[str], **more: str) -> DataFrame:
        reader = spark.read.options(**options, **more)
        return (reader if schema is None else reader.schema(schema)).csv(files)

    if not broken or not plain:
        return read(path, multiLine=str(bool(broken)))
    return read(plain, basePath=path).unionByName(read(broken, basePath=path, multiLine="true"))


#: Types that text columns may turn out to have, in order of preference, with the form of their values.
VALUE_FORMS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}.*",
    "boolean": r"(?i)true|false",
}


def _value(c: str) -> Column:
    return F.nullif(F.trim(c), F.lit(""))


def infer_types(texts: DataFrame) -> DataFrame:
    """``(position, feature, data_type, n_values)``: the first type that fits every value of a text column.

    NULL, empty and blank texts are no values; a column without values stays text. All values
    count, each distinct one being looked at once.
    """
    values = profile_values(texts.select(*[_value(c).alias(c) for c in texts.columns]), texts.columns).filter("value is not null")
    fits = {kind: F.bool_and(F.col("value").rlike(rf"\A(?:{form})\z") & F.col("value").try_cast(kind).isNotNull())
            for kind, form in VALUE_FORMS.items()}
    found = values.groupBy("feature").agg(F.sum("n").alias("n_values"), *[fit.alias(kind) for kind, fit in fits.items()])
    first = F.coalesce(*[F.when(F.col(kind), F.lit(kind)) for kind in fits], F.lit("string"))
    return column_positions(texts.sparkSession, texts.columns).join(found, "feature", "left").select(
        "position", "feature", first.alias("data_type"), F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))


def with_types(texts: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Text columns turned into the types of ``kinds``; blank texts become NULL unless they stay text."""
    return texts.select(*[F.col(c) if kinds[c] == "string" else _value(c).cast(kinds[c]).alias(c) for c in texts.columns])
