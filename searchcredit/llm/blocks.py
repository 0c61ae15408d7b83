"""Vectorised text helpers for Arrow batches: words, n-grams and their hashes.

A batch of texts is handled as blocks of whole documents. A block holds the
symbols (UTF-8 bytes or code points) of its documents back to back, so that
splitting and hashing are a few numpy passes instead of a Python loop per word.

Words are compared by 64-bit hashes: two different words share one with a
probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Symbols handled at once; a longer document is a block of its own.
BLOCK_SYMBOLS = 400_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def symbol_values(n: int) -> np.ndarray:
    """The 64-bit value of each of n symbols."""
    return scramble((np.arange(n, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, BLOCK_SYMBOLS + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 16 * BLOCK_SYMBOLS:
            _powers[base] = table
    return table[:n]


class Block:
    """Documents back to back: ``symbols`` and the documents' ``bounds`` in them."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, n_symbols: int = 256):
        self.symbols, self.bounds = symbols, bounds
        n = len(symbols)
        values = symbol_values(n_symbols)[symbols]
        values *= _power_table(_BASE, n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._inverse = _power_table(pow(_BASE, -1, 1 << 64), n + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span of symbols; equal spans get equal hashes."""
        return scramble((self._sums[end] - self._sums[start]) * self._inverse[start])

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of word symbols inside documents,
        and the bounds of each document's words."""
        inside = is_word[self.symbols]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.searchsorted(start, self.bounds)


def ranges(lengths: np.ndarray, limit: int = BLOCK_SYMBOLS) -> Iterator[tuple[int, int]]:
    """Consecutive documents whose lengths add up to the limit, or one longer document."""
    ends = np.cumsum(lengths)
    lo = 0
    while lo < len(lengths):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield lo, hi
        lo = hi


def byte_blocks(texts: pa.Array) -> Iterator[Block]:
    """Blocks of UTF-8 bytes; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for lo, hi in ranges(np.diff(offsets)):
        yield Block(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])


def code_blocks(texts: pa.Array) -> Iterator[Block]:
    """Blocks of lower-cased code points; a null text has none."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for lo, hi in ranges(sizes):
        lowered = [(t or "").lower() for t in texts[lo:hi].to_pylist()]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield Block(codes, np.cumsum([0, *map(len, lowered)]), 0x110000)


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def spaces() -> np.ndarray:
    """Which code points are white space."""
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool, 0x110000)


@cache
def spaced_word_bytes() -> np.ndarray:
    """Bytes of words between ASCII white space."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


@cache
def alphanumeric_bytes() -> np.ndarray:
    """Bytes of words of ASCII letters, ASCII digits and non-ASCII characters."""
    table = np.zeros(256, bool)
    for lo, hi in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[lo:hi] = True
    return table


@cache
def fold_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] of them), then the same for start[1], ..."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    *,
    text: str = "text",
    keep: list[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Rows of ``docs`` with columns computed from their whole texts.

    ``keep`` names the input columns to return (default: all). ``prefix`` is put
    before the new names; an input column with such a name is replaced. Tasks keep no state between rows,
    so a lost executor's work is simply done again.
    """
    added = T.StructType([T.StructField(prefix + f.name, f.dataType) for f in T.StructType.fromDDL(fields)])
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    source = docs.select(*[docs[c] for c in kept], docs[text].alias("__text"))
    schema = T.StructType([source.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(i) for i in range(len(kept))]
                new = compute(batch.column(len(kept)))
                yield pa.RecordBatch.from_arrays(columns + new, names=schema.names)

    return source.mapInArrow(run, schema)
