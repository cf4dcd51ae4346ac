"""Token ids of whole texts from a ``tokenizers`` file, each distinct piece encoded once per worker.

A byte-level tokenizer with the usual split pattern never joins bytes across the start of white
space that follows a visible character, nor across the step from a letter to a punctuation mark.
Texts are cut at those places, and the library encodes each distinct piece once. Tokenizers built
otherwise, and texts that hold one of the tokenizer's added tokens, are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

from tablelens.llm.shingles import IS_SPACE, RUN_BYTES, SpanHasher, distinct

#: Pieces remembered by one Python worker (about 100 bytes each); beyond it, memory starts afresh.
REMEMBERED_PIECES = 1_000_000

_LETTER, _MARK, _PAIR_LEAD = (np.zeros(256, dtype=bool) for _ in range(3))
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_PAIR_LEAD[0xC3:0xE0] = True  # leads of two-byte characters, none of which from here on is white space
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Positions where a new piece may start without changing any token."""
    before, here = raw[:-1], raw[1:]
    visible = _VISIBLE[before]
    visible[1:] |= (before[1:] >= 0x80) & _PAIR_LEAD[before[:-1]]
    return np.flatnonzero((IS_SPACE[here] & visible) | (_MARK[here] & _LETTER[before])) + 1


class Encoder:
    """Encodes runs of texts with the tokenizer stored in ``path``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the machine's cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self.tokenizer.to_str())
        split = kind.get("pre_tokenizer") or {}
        self.by_piece = (kind.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.hasher = SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        plain = self.tokenizer.model.tokenize
        found: list[list[int]] = []
        for p in pieces:
            if p.isascii() and p[p[0] == " ":].isalpha():  # one unit of the split pattern: straight to the merges
                found.append([t.id for t in plain("Ġ" + p[1:] if p[0] == " " else p)])
            else:
                found.append(self.tokenizer.encode(p, add_special_tokens=False).ids)
        self.slots.update(zip(keys, range(len(self.first) - 1, len(self.first) - 1 + len(keys)), strict=True))
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), dtype=np.uint32)])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _run(self, texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        if not data:
            return [np.zeros(0, dtype=np.uint32)] * len(texts)
        raw = np.frombuffer(data, dtype=np.uint8)
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))])
        start = distinct(np.concatenate([_cuts(raw), bounds[:-1][np.diff(bounds) > 0]]))
        end = np.append(start[1:], len(raw))
        keys, at, back = np.unique(self.hasher.spans(raw, start, end), return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED_PIECES:
            self._forget()
        known = keys.tolist()
        if new := [i for i, k in enumerate(known) if k not in self.slots]:
            where = at[new]
            self._learn([known[i] for i in new],
                        [data[a:b].decode() for a, b in zip(start[where].tolist(), end[where].tolist(), strict=True)])
        slot = np.fromiter(map(self.slots.__getitem__, known), dtype=np.int64, count=len(known))[back]
        first, length = self.first[slot], self.first[slot + 1] - self.first[slot]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - total[:-1], length) + np.arange(total[-1])]
        return np.split(ids, total[np.searchsorted(start, bounds[1:-1])])

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text (NULL counts as empty), in the given order."""
        out: list[np.ndarray] = [np.zeros(0, dtype=np.uint32)] * len(texts)
        run: list[bytes] = []
        places: list[int] = []
        size = 0

        def flush() -> None:
            for i, ids in zip(places, self._run(run) if run else [], strict=True):
                out[i] = ids
            run.clear()
            places.clear()

        for i, text in enumerate(texts):
            if not text:
                continue
            if not self.by_piece or any(a in text for a in self.added):
                out[i] = self._whole(text)
                continue
            run.append(text.encode())
            places.append(i)
            size += len(run[-1])
            if size >= RUN_BYTES:
                flush()
                size = 0
        flush()
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``; it lasts as long as the worker, and so do its pieces."""
    return Encoder(path)
