"""Quality rules: a table of thresholds compiled into one projection without user functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.columns import computed_once

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

#: The most frequent function words of languages in Latin script, in lower case: English, German, French, Spanish,
#: Portuguese, Italian, Romanian, Catalan, Dutch, Swedish, Danish and Norwegian, Finnish, Estonian, Polish, Czech and
#: Slovak, Croatian and Slovenian, Hungarian, Lithuanian, Latvian, Turkish, Indonesian and Malay, Vietnamese, Tagalog, Swahili.
STOP_WORDS = """
the of and to in is was that for it with as on be at by this are or an from not have but
der die das und ist in den von zu mit auf nicht ein eine für als auch des dem im sich es
le la les de des et un une du est que en dans qui pour par sur pas au ce il plus avec
el los las y que en un una por con para es del se no al lo como más su
o a os as e do da dos das em um uma não que com por mais foi
il lo gli di che è un una non per con sono della del nel alla anche
și în la cu de nu este pe care din mai sunt
i el els amb per no és dels va més
de het een en van is dat niet op te zijn met voor maar ook aan er
och att det som en på är av för inte med den till har om ett
og i det at en til er som på de med af ikke av for har et jeg
ja on ei se että oli hän mutta ovat kun niin myös tai
ja on ei et see ta oli kui ka mis aga
i w na z do to się nie że jest o jak po ale od za przez
a se na v je že to s z i o do ve pro jako ale sa čo nie
i je u na se da su za od s što in ne ki so pa
a az és hogy nem is egy ez meg de volt van csak
ir yra į kad su iš tai kaip bet buvo
un ir ka no ar uz par bija kas arī
ve bir bu da de için ile çok ne gibi daha olarak
yang dan di itu dengan untuk tidak ini dari dalam pada adalah
và là của có không một được cho trong với người những các
ang ng sa na mga ay at hindi ito
ya na wa kwa ni katika la za kuwa
""".split()

#: Letters, with their marks, of scripts other than Latin, whose languages the stop words leave out.
OTHER_LETTER, LATIN_LETTER = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]", r"\p{IsLatin}"

#: Letters of scripts that put no space between words.
UNSPACED_LETTER = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


@dataclass(frozen=True)
class Threshold:
    """Keep a text only if ``measure`` lies between ``least`` and ``most``, or is NULL as it says nothing about the text."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


#: Bounds follow common practice for web text and are set wide, so clean prose of any length passes.
THRESHOLDS = [
    Threshold("n_words", least=20),
    Threshold("chars_per_word", least=2, most=14),
    Threshold("symbols_per_word", most=0.2),
    Threshold("stop_word_share", least=0.01),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("repeated_word_share", most=0.3),
]


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside some run of eight words that the text has twice or more.

    Runs are compared by hash. Only texts with a repeated hash sort their runs; the words covered by
    repeated runs are then counted from the gaps between the runs' starts. Every step is a column
    of its own, so that no step is computed again for each element of the next.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    docs = docs.withColumn("runs", computed_once(F.when(F.size("words") > WINDOW, runs)))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("placed", computed_once(F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)))
    again = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i + 1)["h"]) | (x["h"] == F.get("placed", i - 1)["h"]))
    docs = docs.withColumn("starts", computed_once(F.sort_array(F.transform(again, lambda x: x["i"]))))
    covered = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    n = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    return docs.withColumn("n_repeat_words", computed_once(n))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and every measure that a threshold may name, for every row of ``docs``.

    ``stop_word_share`` is NULL for texts with more letters of other scripts than of the Latin one, and
    ``chars_per_word`` for texts of which more than half the letters belong to scripts without spaces between words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    letters = lambda script: F.regexp_count(text, F.lit(script))
    scripts = F.when(text.rlike(OTHER_LETTER), F.struct(*[
        letters(script).alias(name) for name, script in (("other", OTHER_LETTER), ("latin", LATIN_LETTER), ("unspaced", UNSPACED_LETTER))]))
    rows = docs.select(F.col(id_col).alias("doc_id"), computed_once(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words"),
                       computed_once(F.regexp_count(text, F.lit("[#*$%&|<>]"))).cast("long").alias("n_symbols"),
                       computed_once(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))).alias("lines"),
                       computed_once(scripts).alias("letters"))
    stop = computed_once(F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))))
    rows = _repeated_words(rows.withColumn("n_words", F.size("words").cast("long")))
    per_word = lambda c: c / F.greatest("n_words", F.lit(1))
    rows = rows.select("doc_id", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       "n_repeat_words", F.size("lines").alias("n_lines"), stop.alias("n_stop_words"), "letters")
    other, latin, unspaced = (F.coalesce(f"letters.{name}", F.lit(0)) for name in ("other", "latin", "unspaced"))
    return rows.select(
        "*", F.when(2 * unspaced <= other + latin, per_word(F.col("word_chars"))).alias("chars_per_word"), per_word(F.col("n_symbols")).alias("symbols_per_word"),
        F.when(other <= latin, per_word(F.col("n_stop_words"))).alias("stop_word_share"),
        per_word(F.col("n_repeat_words")).alias("repeated_word_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"))


def verdict(thresholds: list[Threshold]) -> Column:
    """True if every measure that is not NULL keeps to its threshold."""
    out = F.lit(True)
    for t in thresholds:
        out = out & F.coalesce(F.col(t.measure).between(t.least, t.most), F.lit(True))
    return out


def rate_quality(docs: DataFrame, thresholds: list[Threshold] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Measures and verdict for every row of ``docs``; the table is read once and nothing is shuffled.

    ``base_failed`` marks texts of fewer than 20 words or with more than 30% repeated words, and
    ``kept`` those that pass this and every threshold. NULL and empty texts have no words and fail.
    Repeated rows give repeated results. Other columns are not looked at.
    """
    rows = measured(docs, id_col, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & verdict(THRESHOLDS if thresholds is None else thresholds)).alias("kept"))


def keep_good_texts(docs: DataFrame, thresholds: list[Threshold] | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`rate_quality` keeps, with all their columns and no join."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rate_quality(whole, thresholds, id_col="row").filter("kept").select("doc_id.*")
