"""From raw documents to packed training sequences, in stages that each leave a table behind.

Every stage takes ``(spark, docs, folder)`` and works on all that its predecessor kept. All but the last
return the columns of ``documents``. Rows that repeat an id stay or go together; a NULL id is an id like others,
except that such rows are nobody's near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.jobs import END_ID, byte_level_tokenizer
from tablelens.llm.language import keep_recognised, learn_languages
from tablelens.llm.near_dedup import near_duplicates
from tablelens.llm.packing import pack_documents
from tablelens.llm.quality import keep_good_texts
from tablelens.llm.source_mix import mix_sources
from tablelens.session import job_dir
from tablelens.sources import read_table
from tablelens.sources.store import write_and_read


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return keep_good_texts(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised and doesn't clearly contradict the one they name.

    If no document names its language, all with a letter stay.
    """
    return keep_recognised(docs, learn_languages(docs), lang_col="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return docs.join(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    copies = mix_sources(docs, weights=(3, 1, 2)).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))  # keeps the columns of docs apart from those of the mix
    taken = rows.join(copies.filter("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return pack_documents(docs, byte_level_tokenizer(), END_ID, capacity=1024)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again as the next one's input."""
    docs, work = read_table(spark, folder, "documents"), job_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{work}/{n}")
    return docs
