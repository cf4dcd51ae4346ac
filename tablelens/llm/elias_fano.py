"""Elias-Fano coding of rising offsets: about ``2 + log2(largest / count)`` bits for each.

The low bits of every value are packed side by side. The high bits are a bit string in which value
``i`` sets bit ``high + i``; looking up value ``i`` means selecting its ``i``-th set bit. The place of
every 256th set bit is kept, so a lookup reads a few dozen bytes and needs no table of all values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative integers that never fall."""
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        high = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(high[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[high] = 1
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(lows.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(bits, bitorder="little").tobytes(), high[::STEP].astype("<u4").tobytes())

    def _lows(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[a // 8 : b // 8 + 1], bitorder="little")[a % 8 :][: b - a]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Value ``i``, read from its sample onwards."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4")[i // STEP])
        left, byte, high = i % STEP + 1, at // 8, np.frombuffer(self.high, np.uint8)
        first = np.uint8(0xFF << at % 8 & 0xFF)
        while True:
            part = high[byte : byte + 32].copy()
            part[0] &= first
            ones = np.flatnonzero(np.unpackbits(part, bitorder="little"))
            if len(ones) >= left:
                place = byte * 8 + int(ones[left - 1])
                return (place - i << self.low_bits) + int(self._lows(i, i + 1)[0])
            left, byte, first = left - len(ones), byte + 32, np.uint8(0xFF)

    def decode(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (places - np.arange(self.count) << self.low_bits) + self._lows(0, self.count)
