"""Align the tokens of two tokenizers over the same texts.

Places where tokens of both end cut a text into groups. If the tokens of both give a text back byte by
byte, their decoded bytes tell where each one ends.

No token of either reaches from one word over the space into the next. So texts are cut at such spaces, the
distinct stretches between them are aligned once, many at a time, and a text's alignment is put together from theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from searchcredit.config import written
from searchcredit.llm.blocks import add_columns, spread
from searchcredit.llm.tokenizing import Encoder

#: Texts are aligned in blocks of about so many characters, and longer texts in pieces.
PIECE = 200_000
#: Distinct stretches that a worker process keeps, and links of theirs for each.
KNOWN, KNOWN_LINKS = 200_000, 8
#: Pairs of ids with more than this share of all links are known to every task: 1 / FREQUENT pairs at most.
FREQUENT = 4e-6

_CUT = re.compile(r"(?<! ) (?=\S)")
_SPACE_RUN = re.compile(r"^ | \s| $")
FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Alignment(NamedTuple):
    """Aligned tokens; a pair is the first tokenizer's id times ``Aligner.width`` plus the second's."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: np.ndarray = np.zeros(0, np.int64)
    times: np.ndarray = np.zeros(0, np.int64)


def _room(table: np.ndarray, size: int) -> np.ndarray:
    """The table with room for so many entries in its last dimension."""
    if size <= table.shape[-1]:
        return table
    larger = np.zeros((*table.shape[:-1], 2 * size), table.dtype)
    larger[..., : table.shape[-1]] = table
    return larger


class Aligner:
    """Two tokenizers, the bytes of their tokens, and the stretches aligned so far."""

    def __init__(self, definition: str, model: bytes):
        self.first = Encoder(definition)
        byte = {letter: b for b, letter in self.first.letters.items()}
        vocabulary = sorted((i, t) for t, i in self.first.tokenizer.get_vocab().items())
        self.first_bytes = [b""] * (vocabulary[-1][0] + 1)
        for i, token in vocabulary:
            self.first_bytes[i] = bytes(byte[c] for c in token) if set(token) <= byte.keys() else token.encode()
        self.second = SentencePieceProcessor(model_proto=model)
        self.width = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.width)]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = [np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes)]
        self.ids = max(len(self.first_bytes), self.width)
        self.written = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.ids)]
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        plain = spec.name == "identity" and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        self.cuts = self.first.cuts and plain and not any(re.search("[^▁]▁", p) for p in pieces)
        self.forget()

    def forget(self) -> None:
        """Begin with no known stretches."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # By stretch: tokens of both, groups, links, and where its links start in ``pairs``.
        self.numbers, self.pairs, self.n_pairs = np.zeros((5, 0), np.int64), np.zeros(0, np.int64), 0

    def pieces(self, text: str) -> Iterator[str]:
        """Pieces of bounded length, each after a space that no token reaches over."""
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + PIECE) if self.cuts and len(text) > at + PIECE else None
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end + 1

    def stretches(self, piece: str) -> list[str]:
        """What stands between the spaces that no token reaches over, the one before the piece included."""
        if not self.cuts:
            return [piece]
        if not _SPACE_RUN.search(piece):
            return piece.split(" ")
        first, *rest = _CUT.split(" " + piece)
        return [first[1:], *rest] if first else rest

    def learn(self, stretches: list[str]) -> None:
        """Align stretches, each after a space. One that either tokenizer's tokens do not give back has no tokens."""
        data = [(" " + s).encode("utf-8", "replace") for s in stretches]
        packed = [self.first.after_space(s) for s in stretches]
        a = np.frombuffer(b"".join(packed), f"<u{self.first.width}").astype(np.int64)
        n_a = np.array(list(map(len, packed))) // self.first.width
        second = self.second.encode(stretches, num_threads=1)
        b, n_b = np.array(list(chain.from_iterable(second)), np.int64), np.array(list(map(len, second)))
        size = np.array(list(map(len, data)))
        good = self.given(data, size, a, n_a, 0) & self.given(data, size, b, n_b, 1)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        numbers = np.zeros((5, len(data)), np.int64)
        numbers[0], numbers[1] = n_a * good, n_b * good
        groups, pairs = np.full(len(data), "", object), np.zeros(0, np.int64)
        if good.any():
            groups[good], numbers[2, good], numbers[3, good], pairs = self.link(a, b, np.cumsum(size[good]))
        numbers[4] = self.n_pairs + np.cumsum(numbers[3]) - numbers[3]

        n, self.n_pairs = len(self.known), self.n_pairs + len(pairs)
        self.numbers, self.pairs = _room(self.numbers, n + len(data)), _room(self.pairs, self.n_pairs)
        self.numbers[:, n : n + len(data)], self.pairs[self.n_pairs - len(pairs) : self.n_pairs] = numbers, pairs
        self.groups += groups.tolist()
        self.known.update(zip(stretches, range(n, n + len(data)), strict=True))

    def given(self, data: list[bytes], size: np.ndarray, ids: np.ndarray, n: np.ndarray, side: int) -> np.ndarray:
        """Which stretches the tokens of one side give back."""
        table = (self.first_bytes, self.second_bytes)[side]
        tokens, ends = [table[i] for i in ids.tolist()], np.cumsum(n)
        reached = np.append(0, np.cumsum(self.sizes[side][ids]))[ends]
        if np.array_equal(reached, np.cumsum(size)) and b"".join(tokens) == b"".join(data):
            return np.ones(len(data), bool)
        return np.array([b"".join(tokens[lo:hi]) == d for d, (lo, hi) in zip(data, pairwise([0, *ends.tolist()]), strict=True)])

    def link(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups, their number, the number of links and all linked pairs of stretches that end at these bytes."""
        mark = np.zeros(ends[-1] + 1, np.int8)
        mark[np.cumsum(self.sizes[0][a])] = 1
        mark[np.cumsum(self.sizes[1][b])] += 2
        # Between two neighbouring ends of either kind, one token of each side is linked.
        cuts = np.flatnonzero(mark)
        kind = mark[cuts]
        i, j = (np.cumsum(kind & side > 0) - (kind & side > 0) for side in (1, 2))
        shared = np.flatnonzero(kind == 3)
        last = np.searchsorted(cuts, ends)
        last_group = np.searchsorted(shared, last)

        # Ids in the order of groups, the first tokenizer's before the second's, each with the mark after it.
        to_a, to_b = i[shared] + 1, j[shared] + 1
        place_a = np.arange(len(a)) + np.repeat(np.append(0, to_b[:-1]), np.diff(to_a, prepend=0))
        place_b = np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))
        written = np.zeros(len(a) + len(b), np.int64)
        written[place_a], written[place_b] = a, b
        written[place_a[to_a - 1]] += self.ids
        written[place_b[to_b - 1]] += 2 * self.ids
        written[place_b[to_b[last_group] - 1]] += self.ids
        groups = "".join([self.written[k] for k in written.tolist()]).split("\n")[:-1]
        return groups, np.diff(last_group, prepend=-1), np.diff(last, prepend=-1), a[i] * self.width + b[j]

    def align(self, pieces: list[str]) -> list[Alignment | None]:
        """Align the tokens of a space and each piece; None for one that they do not give back."""
        parts = [self.stretches(p) for p in pieces]
        each = list(chain.from_iterable(parts))
        new = set(each) - self.known.keys()
        if len(self.known) + len(new) > KNOWN or self.n_pairs > KNOWN * KNOWN_LINKS:
            self.forget()
            new = set(each)
        if new:
            self.learn(list(new))
        at = np.array([*map(self.known.__getitem__, each)])
        bounds = np.cumsum([0, *map(len, parts)])
        numbers = self.numbers[:, at]
        given = np.minimum.reduceat(numbers[0], bounds[:-1]) > 0
        sums = np.add.reduceat(numbers[:4], bounds[:-1], axis=1)

        # The pairs of all pieces are counted in one sorted list.
        span = self.ids * self.width
        linked = self.pairs[spread(numbers[4], numbers[3])] + np.repeat(np.arange(len(parts)) * span, sums[3])
        linked.sort()
        starts = np.flatnonzero(np.diff(linked, prepend=-1))
        pairs, times = linked[starts], np.diff(starts, append=len(linked))
        ends = np.searchsorted(pairs, np.arange(len(parts) + 1) * span)
        pairs %= span
        groups, places = self.groups, at.tolist()
        return [
            Alignment(*n, ";".join([groups[k] for k in places[lo:hi]]), pairs[x:y], times[x:y]) if ok else None
            for ok, n, (lo, hi), (x, y) in zip(given.tolist(), sums.T.tolist(), pairwise(bounds.tolist()), pairwise(ends.tolist()), strict=True)
        ]


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The process's aligner of two tokenizers."""
    return Aligner(definition, model)


def _joined(parts: list[Alignment | None]) -> Alignment:
    """A text's alignment from those of its pieces; no tokens if it is empty or any piece is not given back."""
    if not parts or None in parts:
        return Alignment()
    if len(parts) == 1:
        return parts[0]
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(place, np.concatenate([p.times for p in parts])).astype(np.int64)
    return Alignment(*[sum(n) for n in list(zip(*parts, strict=True))[:4]], ";".join([p.groups for p in parts]), pairs, times)


def align_texts(texts: Iterable[str], tokens: Aligner) -> Iterator[Alignment]:
    """Align whole texts, in order."""
    found: list[list] = []
    block, size = [], 0

    def finish() -> None:
        for (parts, _), aligned in zip(block, tokens.align([p for _, p in block]), strict=True):
            parts.append(aligned)

    for text in texts:
        found.append([])
        for piece in tokens.pieces(text):
            block.append((found[-1], piece))
            size += len(piece)
            if size >= PIECE:
                finish()
                block, size = [], 0
        if not block:
            yield from map(_joined, found)
            found = []
    if block:
        finish()
    yield from map(_joined, found)


def align_text(text: str, tokens: Aligner) -> Alignment:
    """Align a whole text."""
    return next(align_texts([text], tokens))


def align_tokenizers(docs: DataFrame, *, tokenizer: str, pieces: str, keep: list[str] | None = None) -> DataFrame:
    """Align the tokens of each document's whole text by a byte-level ``tokenizers`` JSON file and a sentencepiece model.

    Both read the text after one more space, without special tokens, whose strings are ordinary text.
    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, each group's ids as ``a1,a2|b1``, joined by
    ``;``; and the linked id pairs with how often each occurs (``pairs``, ``times``). Tokens are linked
    if they share a byte. A null or empty text, and one that either tokenizer's tokens do not give back, has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def compute(texts: pa.Array) -> list[pa.Array]:
        tokens = aligner(*files.value)
        rows = list(align_texts((t.as_py() or "" for t in texts), tokens))
        *numbers, groups, pairs, times = zip(*rows, strict=True)
        ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        return [
            *[pa.array(n, pa.int64()) for n in numbers],
            pa.array(groups, pa.string()),
            *[pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times)],
        ]

    return add_columns(docs, compute, FIELDS, keep=keep)


def second_ids(pieces: str) -> int:
    """How many ids the second tokenizer has; a pair is the first id times this number plus the second."""
    return SentencePieceProcessor(model_file=pieces).get_piece_size()


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """How many links all documents have of each pair (``links``), and whether no other pair of its second id has more."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = written(each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links")), "pair-counts")
    second = (F.col("pair") % width).alias("second")
    most = counts.groupBy(second).agg(F.max("links").alias("most"))  # one row per id of the second vocabulary
    best = counts.select("pair", "links", second).join(F.broadcast(most), "second")
    return written(best.select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "pair-ranks")


def with_link_scores(aligned: DataFrame, width: int) -> DataFrame:
    """Replace ``pairs`` and ``times`` of a written table of aligned documents by ``n_best`` (links whose pair no
    other of its second id outnumbers in all documents) and ``count_sum`` (the sum of the links' counts).

    Frequent pairs are looked up in a table of bounded size; only the others are shuffled.
    """
    counts = pair_counts(aligned, width)
    total = counts.agg(F.sum("links")).first()[0] or 0
    common = counts.where(F.col("links") > total * FREQUENT).orderBy("pair").toArrow()
    common = aligned.sparkSession.sparkContext.broadcast([common.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "links", "best")])
    names = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = "n_best long, count_sum long, pairs array<long>, times array<long>"
    rows = written(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = common.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            sizes = np.diff(pairs.offsets.to_numpy())
            each, often = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, each), max(len(pair) - 1, 0))
            known = pair[at] == each if len(pair) else np.zeros(len(each), bool)
            at, row = at[known], np.repeat(np.arange(len(sizes)), sizes)
            n_best, count_sum = np.zeros((2, len(sizes)), np.int64)
            np.add.at(n_best, row[known], often[known] * best[at])
            np.add.at(count_sum, row[known], often[known] * links[at])
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(sizes)))), pa.int32())
            rest = [pa.ListArray.from_arrays(ends, pa.array(x[~known])) for x in (each, often)]
            kept = [batch.column(c) for c in [*names, "__row"]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n_best), pa.array(count_sum), *rest], names=[*names, "__row", "n_best", "count_sum", "pairs", "times"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*names, "__row").schema)
    scored = written(rows.mapInArrow(run, f"{kinds}, {fields}"), "aligned-scores")
    rare = scored.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    rare = rare.select("__row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("often")).join(counts, "pair")
    sums = rare.groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("often")).otherwise(0)).alias("more_best"), F.sum(F.col("often") * F.col("links")).alias("more_sum")
    )
    more = lambda column, extra: (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)
    return scored.join(sums, "__row", "left").select(*names, more("n_best", "more_best"), more("count_sum", "more_sum"))
