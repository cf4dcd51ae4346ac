"""Jobs over the document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import read_table


def word_counts(df: DataFrame, col: str) -> DataFrame:
    """``(word, n)``: text split on the single space character only; empty words count; NULL has none.

    Counting is combined map-side, so a very common word costs one row per task in the shuffle.
    """
    words = df.select(F.explode(F.split(F.col(col), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word of the document texts."""
    return word_counts(read_table(spark, folder, "documents"), "text")


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""
