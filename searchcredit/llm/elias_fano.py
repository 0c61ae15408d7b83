"""Elias-Fano coding of ascending numbers.

n numbers up to u take about 2 + log2(u / n) bits each: their low bits are
packed side by side, and their high bits are kept as the gaps between n ones in
a bit string. ``select`` finds any single number from a sample of the ones'
places without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

#: The place of every such one is stored.
SAMPLED = 256
_HEAD = struct.Struct("<QQBI")  # count, first number, low bits, bytes of the high part


def encode(numbers: np.ndarray) -> bytes:
    """Pack ascending 64-bit integers (signed or unsigned); equal neighbours are fine."""
    n = len(numbers)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    first = int(numbers[0])
    gaps = numbers.astype(np.uint64) - np.uint64(first % (1 << 64))
    low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1)
    places = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    high = np.packbits(high, bitorder="little")
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
    sample = places[::SAMPLED].astype("<u4")
    return _HEAD.pack(n, first % (1 << 64), low_bits, len(high)) + sample.tobytes() + high.tobytes() + low.tobytes()


class EliasFano:
    """Reads what ``encode`` packed."""

    def __init__(self, data: bytes):
        self.n, self.first, self.low_bits, size = _HEAD.unpack_from(data)
        samples = -(-self.n // SAMPLED)
        self.sample = np.frombuffer(data, "<u4", samples, _HEAD.size)
        self.high = np.frombuffer(data, np.uint8, size, _HEAD.size + 4 * samples)
        self.low = np.frombuffer(data, np.uint8, offset=_HEAD.size + 4 * samples + size)

    def _value(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        total = (high.astype(np.uint64) << np.uint64(self.low_bits)) + (low * weights).sum(axis=-1, dtype=np.uint64)
        return (total + np.uint64(self.first)).view(np.int64)

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(self.sample[i // SAMPLED])
        ones, byte = i % SAMPLED, place // 8
        part = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        part[: place % 8] = 0
        while (count := int(part.sum())) <= ones:
            ones -= count
            byte += 1
            part = np.unpackbits(self.high[byte : byte + 1], bitorder="little")
        place = 8 * byte + int(np.flatnonzero(part)[ones])
        at = i * self.low_bits
        bits = np.unpackbits(self.low[at // 8 : (at + self.low_bits + 7) // 8], bitorder="little")
        return int(self._value(np.array([place - i]), bits[at % 8 : at % 8 + self.low_bits][None])[0])

    def all(self) -> np.ndarray:
        """All numbers, as signed 64-bit integers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        low = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits)
        return self._value(places - np.arange(self.n), low.reshape(self.n, self.low_bits))
