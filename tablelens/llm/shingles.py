"""Word shingles and their fast similarity sketches, computed with NumPy over runs of documents.

Words are the runs of bytes outside ``[\\x20\\x09-\\x0D]`` after lower-casing A-Z. A document's set
holds the 64-bit hashes of its distinct ``width``-word shingles; a document with fewer words has
its whole word sequence as the only shingle, and one without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np

U = np.uint64
_RNG = np.random.default_rng(20_240_229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Spans above this many bytes are hashed one by one: sums modulo 2**64 are alike for some long regular patterns.
SUMMED_BYTES = 64

#: Documents are hashed in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for long arrays a sort beats the hash table of ``np.unique``."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


class SpanHasher:
    """Hashes many spans of a byte string at once: a short span's hash is a difference of prefix sums."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def spans(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The 64-bit hash of ``raw[start:end]`` for every span."""
        if len(raw) >= len(self._up):
            self._up, self._down = _powers(_BASE, len(raw) + 1), _powers(_BASE_INVERSE, len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[raw] * self._up[: len(raw)], out=sums[1:])
        out = mix((sums[end] - sums[start]) * self._down[start])
        for i in np.flatnonzero(end - start > SUMMED_BYTES).tolist():
            out[i] = int.from_bytes(blake2b(raw[start[i] : end[i]], digest_size=8).digest(), "little")
        return out

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """``(start, hash)`` of every word of ``data``."""
        raw = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = ~IS_SPACE[raw]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        return start, self.spans(raw, start, end)


def runs_of(texts: Sequence[str | None], limit: int = RUN_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as lower-cased bytes, about ``limit`` bytes at a time, with the first index."""
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(run[-1])
        if size >= limit:
            yield first, run
            run, first, size = [], i + 1, 0
    if run:
        yield first, run


def shingle_sets(run: list[bytes], hasher: SpanHasher, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a run."""
    sizes = np.fromiter(map(len, run), dtype=np.int64, count=len(run)) + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    start, words = hasher.words(b" ".join(run))
    at = np.searchsorted(start, bounds)
    n = max(0, len(words) - width + 1)
    chained = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        chained = chained * U(_BASE) + words[k : k + n]
    chained = mix(chained)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(distinct(chained[a : b - width + 1]))
        elif b > a:
            whole = U(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole]) * U(_BASE) + w)[0]
            out.append(np.array([whole], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per non-empty set; two sets agree in a coordinate with a
    probability equal to their Jaccard similarity.

    In each round every element is hashed into one bin with a value that grows with the round,
    and a bin keeps its least value. After ``size`` rounds, round ``size + b`` offers every
    element to bin ``b``, so each coordinate is filled at last. A set stops after the first round
    that leaves none of its bins empty, which takes few rounds for all but short documents.
    """
    empty = np.iinfo(np.uint64).max
    out = np.full((len(sets), size), empty, dtype=np.uint64)
    lengths = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    elements = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    row = np.repeat(np.arange(len(sets)), lengths)
    flat = out.reshape(-1)
    for i in range(2 * size):
        if not len(elements):
            break
        h = mix(elements + U((i + 1) * 0xD1342543DE82EF95 % 2**64))
        bins = (h >> U(44)).astype(np.int64) % size if i < size else i - size
        value = (U(i) << U(44)) | (h & U((1 << 44) - 1))
        np.minimum.at(flat, row * size + bins, value)
        full = (out != empty).all(axis=1)
        going = ~full[row]
        if not going.all():
            elements, row = elements[going], row[going]
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Fold each run of ``rows`` coordinates, with its band number, into one signed 64-bit key."""
    parts = sketch.reshape(len(sketch), -1, rows)
    key = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        key = mix(key * U(_BASE) + parts[:, :, k])
    return key.view(np.int64)
