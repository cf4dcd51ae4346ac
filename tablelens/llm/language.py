"""Language of whole texts, from a recurrent network that labels every byte.

The network reads one word at a time (long words in windows), so a worker labels each distinct word
once and remembers the sum of its positions' probabilities. A document's score is the mean over
all its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.gru import Params, label_positions, train
from tablelens.llm.shingles import IS_SPACE, SpanHasher, runs_of
from tablelens.session import job_dir
from tablelens.sources.store import write_and_read

#: Bytes that the network reads at once.
WINDOW = 24

#: Labelled documents (about so many) and distinct words of them that the network learns from, for each language.
SAMPLE_DOCS, SAMPLE_WORDS = 2_000, 12_000

#: Words remembered by one task; beyond it, memory starts afresh.
REMEMBERED_WORDS = 1_000_000

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: Params | None


def _windows(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of ``raw``, longer ones cut after every ``WINDOW`` bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[raw]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    pieces = (end - start - 1) // WINDOW + 1
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(start, pieces) + nth * WINDOW
    return first, np.minimum(first + WINDOW, np.repeat(end, pieces))


def _matrix(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as rows of bytes, and which of them are inside."""
    length = end - start
    inside = np.arange(int(length.max())) < length[:, None]
    return np.where(inside, raw[np.minimum(start[:, None] + np.arange(inside.shape[1]), len(raw) - 1)], 0), inside


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on a sample of the rows that have a text and a language: about ``SAMPLE_DOCS`` ids of each language.

    The sample is drawn by a hash of the id; a language with fewer ids gives (nearly) all, and at least one. Only
    counts of the sample's distinct words reach the driver, at most ``SAMPLE_WORDS`` for each language.
    Languages count alike, however rare.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    named = named.filter("text is not null and lang is not null")
    named = named.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(2**53)))
    share = F.lit(SAMPLE_DOCS) / F.approx_count_distinct("draw")
    shares = named.groupBy("lang").agg(F.greatest(share, F.min("draw")).alias("share"))
    words = (named.join(F.broadcast(shares), "lang").filter("draw <= share")
             .select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).alias("word"))
             .groupBy("lang", F.substring("word", 1, WINDOW).alias("word")).agg(F.count(F.lit(1)).alias("n")))
    words = write_and_read(words, f"{job_dir(docs.sparkSession, 'languages')}/words")  # the texts are read once
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    rows = [r for x in languages for r in words.filter(F.col("lang") == x).orderBy(F.desc("n"), "word").limit(SAMPLE_WORDS).collect()]
    if len(languages) < 2:
        return LanguageModel(languages, None)
    texts = [r["word"].encode().lower()[:WINDOW] for r in rows]
    end = np.cumsum([len(t) for t in texts])
    data, inside = _matrix(np.frombuffer(b"".join(texts), np.uint8), end - [len(t) for t in texts], end)
    wanted = np.array([languages.index(r["lang"]) for r in rows])
    count = np.array([r["n"] for r in rows], dtype=np.float64)
    chance = count / np.bincount(wanted, count)[wanted] / len(languages)
    return LanguageModel(languages, train(data, inside, wanted, chance / chance.sum(), len(languages)))


class Labeller:
    """Sums each document's position probabilities, labelling every distinct word once."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.hasher = model, SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.sums = np.zeros((0, len(self.model.languages)), dtype=np.float32)

    def _label(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.zeros((len(start), len(self.model.languages)), dtype=np.float32)
        by_length = np.argsort(end - start, kind="stable")
        for at in range(0, len(start), 2048):
            some = by_length[at : at + 2048]
            data, inside = _matrix(raw, start[some], end[some])
            found = label_positions(self.model.network, data, inside)[0]
            out[some] = (found * inside[:, :, None]).sum(axis=1)
        return out

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over each text's positions; zeros without any."""
        raw = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        start, end = _windows(raw)
        out = np.zeros((len(texts), len(self.model.languages)))
        if not len(start):
            return out
        keys, at, back = np.unique(self.hasher.spans(raw, start, end), return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        known = keys.tolist()
        if new := [i for i, k in enumerate(known) if k not in self.slots]:
            base = len(self.slots)
            self.slots.update((known[i], base + n) for n, i in enumerate(new))
            self.sums = np.concatenate([self.sums, self._label(raw, start[at[new]], end[at[new]])])
        sums = self.sums[np.fromiter(map(self.slots.__getitem__, known), np.int64, len(known))[back]]
        doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
        for k in range(out.shape[1]):
            out[:, k] = np.bincount(doc, sums[:, k], len(texts))
        return out / np.maximum(np.bincount(doc, end - start, len(texts)), 1)[:, None]


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _recognised(model: LanguageModel, texts: list[str | None], label: Labeller | None,
                named: list[str | None] | None = None) -> tuple[list[str], list[float], list[float]]:
    """Language and score of each text, and the score of the language that it is ``named`` (its own without a known one)."""
    names, scores, of_named = [], [], []
    column = {x: k for k, x in enumerate(model.languages)}
    for first, run in runs_of(texts):
        share = label(run) if label else np.ones((len(run), max(1, len(model.languages))))
        best = share.argmax(axis=1)
        for i, text in enumerate(texts[first : first + len(run)]):
            known = bool(model.languages) and _has_letter(text)
            names.append(model.languages[best[i]] if known else UNKNOWN)
            scores.append(min(1.0, float(share[i, best[i]])) if known else 0.0)
            at = column.get(named[first + i]) if named and known else None
            of_named.append(scores[-1] if at is None else float(share[i, at]))
    return names, scores, of_named


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, read once without a shuffle.

    ``lang_pred`` is the language with the highest mean probability, which is ``score``. Texts that are
    NULL or have no letter are ``und`` with a score of 0, as is everything if the model knows no
    language. Repeated rows give repeated results. Other columns are not looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = Labeller(model) if model.network else None
        for batch in batches:
            names, scores, _ = _recognised(model, batch.column(1).to_pylist(), label)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def keep_recognised(docs: DataFrame, model: LanguageModel, least: float = 0.0, text_col: str = "text",
                    lang_col: str | None = None, agree: float = 0.25) -> DataFrame:
    """The rows of ``docs`` that have a language with a score of ``least`` or more, with all columns.

    Languages that are much alike share a text's probability, so that none of them may reach a half. By default
    the score doesn't count, and only texts without a language (``und``) go.
    With ``lang_col``, texts also go that are clearly not in the language named there: its score is less than
    ``agree`` times that of the recognised one. Languages much alike have similar scores, so their texts stay.
    If the model knows no language, all texts with a letter stay, as nothing speaks against them.
    """
    at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col) if lang_col else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = Labeller(model) if model.network else None
        for batch in batches:
            texts = batch.column(at).to_pylist()
            if model.languages:
                named = None if lang_at is None else batch.column(lang_at).to_pylist()
                found = zip(*_recognised(model, texts, label, named), strict=True)
                kept = [n != UNKNOWN and s >= least and own >= agree * s for n, s, own in found]
            else:
                kept = [_has_letter(t) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
