"""Periodic runs in whole texts: stretches of words that repeat with a fixed period.

Every run of period ``q`` holds a Lyndon word of ``q`` words, under the order of the words or under its reverse,
that is the longest one at its place. The first phase of Baier's suffix sorting groups the places of a
text by just these words, so it is run once under each order. Where a root is followed by others of its
length, it is extended to both sides as far as the text keeps its period, which gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tablelens.llm.texts import map_texts

#: A run repeats its period this often at least, and has this many words.
REPEATS, WORDS = 4, 6

#: Every word of a run lies in this many neighbouring words that stand elsewhere in the run as well.
_GRAM = 4


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; ``ranks`` are 0, 1, ... without gaps.

    Places start in one group per rank, and groups are finished from the highest to the lowest. Each
    place of the finished group extends the nearest unfinished place before it. A place that was extended moves to a
    new group just above its own, and the higher the more often it was extended.
    """
    n, top = len(ranks), max(ranks, default=-1)
    group, before, out = list(ranks), list(range(-1, n - 1)), [0] * n
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, g in enumerate(ranks):
        members[g].append(i)
    length, below, above = [1] * (top + 1), list(range(-1, top)), list(range(1, top + 2))
    while top >= 0:
        finished = [i for i in members[top] if group[i] == top]
        for i in finished:
            out[i] = length[top]
        extended: dict[int, int] = {}
        for i in finished:
            j = before[i]
            while j >= 0 and out[j]:  # finished places are skipped, and the way past them is shortened
                before[i] = j = before[j]
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            new, over = len(members), above[old]
            members.append(moves[times, old])
            length.append(length[old] + times * length[top])
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
            for j in members[new]:
                group[j] = new
        top = below[top]
    return out


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of ``a`` and ``b`` are equal, compared in pieces of growing length."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def _extended_roots(words: np.ndarray, roots: np.ndarray) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs around places where ``REPEATS - 1`` roots of one length follow another."""
    place = np.arange(len(words))
    follows = np.ones(len(words), dtype=bool)
    for k in range(1, REPEATS - 1):
        at = place + k * roots
        inside = at < len(words)
        at[~inside] = 0
        follows &= inside & (roots[at] == roots) & (words[at] == words)
    out, reached = set(), {}
    for i in np.flatnonzero(follows).tolist():
        q = int(roots[i])
        if i + q < reached.get(q, 0):  # a root of the run found last
            continue
        end = i + q + _agreeing(words[i:], words[i + q :])
        start = i - _agreeing(words[:i][::-1], words[: i + q][::-1])
        if end - start >= max(WORDS, REPEATS * q):
            out.add((start, end - start, q))
            reached[q] = end
    return out


def _repetitive(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches outside of which no run has a word: those covered by ``_GRAM`` words that occur twice.

    A run of four periods or more holds each of its sequences of up to ``_GRAM`` words at least twice.
    """
    n = len(words) - _GRAM + 1
    if n < 2:
        return
    gram = words
    for _ in range(_GRAM // 2):  # pairs of words, then pairs of pairs, numbered afresh each time
        step = 1 if gram is words else 2
        gram = np.unique(gram[:-step] * (int(gram.max()) + 1) + gram[step:], return_inverse=True)[1]
    twice = np.bincount(gram)[gram] > 1
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, np.flatnonzero(twice), 1)
    np.add.at(cover, np.flatnonzero(twice) + _GRAM, -1)
    edge = np.diff(np.cumsum(cover) > 0, prepend=False).nonzero()[0]
    yield from zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True)


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start and period."""
    out = set()
    for a, b in _repetitive(words):
        if b - a < WORDS:
            continue
        some = np.unique(words[a:b], return_inverse=True)[1]
        for order in (some, some.max() - some):
            roots = np.array(lyndon_lengths(order.tolist()))
            out |= {(a + start, length, q) for start, length, q in _extended_roots(some, roots)}
    return sorted(out, key=lambda r: (r[0], r[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, leaving out those that a run has after its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, q in runs:
            kept[start + q : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``: the periodic runs of every row's whole text, and the text without repeats.

    Words are what stands between white space (``[\\x20\\x09-\\x0D]``). ``runs`` lists ``(start, length, period)`` by
    start and period, in words from 0: every stretch that has a smallest period, repeats it four times or more, has
    at least six words and can't be extended. ``collapsed`` holds the remaining words, joined by one space.
    NULL and blank texts have no words, no runs and an empty ``collapsed``. Rows are looked at one by one, so ids may
    be NULL or repeat. Other columns are not looked at.
    """

    def find(text: str) -> tuple:
        words = text.encode().split()
        numbers: dict[bytes, int] = {}
        runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64))
        named = [{"start": start, "length": length, "period": q} for start, length, q in runs]
        return len(words), named, _without_repeats(words, runs).decode()

    return map_texts(docs, find, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
                     id_col, text_col)
