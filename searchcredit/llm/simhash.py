"""Near duplicates by SimHash: fingerprints that differ in few bits, found with BK-trees.

A fingerprint has one bit for each bit of a 64-bit hash: the majority's value among
the hashes of all three-word shingles of a text. Similar texts differ in few bits.

Distinct fingerprints are dealt into shards: cut into ``radius + 1`` blocks of bits, two
fingerprints within the radius agree on at least one whole block, so one shard for
each block and value brings every such pair together. A shard that is too large is cut
again in the same way by its other bits. Each shard gets a BK-tree, whose children are
keyed by their distance to the parent, and a search follows only the edges within the
radius of its own distance to a node. Trees go to the tasks that search them; sent to
every executor, they would grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from searchcredit.config import written
from searchcredit.llm.blocks import add_columns, spread
from searchcredit.operators.components import connected_components
from searchcredit.operators.joins import join_groups

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link at so many differing bits or fewer.
RADIUS = 3
#: A shard with more fingerprints is cut again, at most so many times.
SHARD_ROWS = 512
MAX_CUTS = 4
#: Text is hashed in pieces of about so many bytes.
PIECE_BYTES = 1_000_000
#: (fingerprint, tree node) pairs that a search looks at together.
_PAIRS_AT_ONCE = 4_000_000
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of the shingles of a text, repeats included, piece by piece."""
    words, at, short = [], 0, True
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        if len(words) >= SHINGLE_WORDS:
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.append(0, ends[: -SHINGLE_WORDS]).tolist()
            line, ends = b" ".join(words), (ends[SHINGLE_WORDS - 1 :] - 1).tolist()
            shingles = [line[a:b] for a, b in zip(starts, ends, strict=True)]
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
            words, short = words[1 - SHINGLE_WORDS :], False
        at = end
    if words and short:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def simhash(text: bytes) -> int:
    """The fingerprint of UTF-8 text as a signed 64-bit integer; 0 without words."""
    count, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes(text):
        count += len(hashes)
        for lo in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long) of each document's whole text. A null text has no words."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.binary())
        return [pa.array([simhash(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts], pa.int64())]

    return add_columns(docs, compute, "fingerprint long", keep=keep)


def _masks(fixed: int, radius: int) -> list[int]:
    """The bits that are fixed already with each of ``radius + 1`` blocks of the others."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << int(b) for b in block) for block in np.array_split(free, radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cut(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Rows (mask, fingerprint) again for each finer mask of theirs."""
    finer = F.lit(None)
    for mask, under in masks.items():
        finer = F.when(F.col("mask") == _signed(mask), F.array(*[F.lit(_signed(m)) for m in under])).otherwise(finer)
    return rows.select(F.explode(finer).alias("mask"), "fingerprint")


def shards(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Distinct fingerprints as (mask, value, fingerprint): two within the radius share
    a mask and the value of its bits at least once."""
    value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    level, done = [0], None
    rows = points.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    for cuts in range(1, MAX_CUTS + 1):
        finer = {m: _masks(m, radius) for m in level}
        level = sorted({m for under in finer.values() for m in under})
        rows = _cut(rows, finer).distinct().withColumn("value", value)
        if cuts == MAX_CUTS:
            break
        rows = written(rows, "simhash-rows")
        large = written(rows.groupBy("mask", "value").count().where(f"count > {SHARD_ROWS}").drop("count"), "simhash-large")
        if large.isEmpty():
            break
        small = rows.join(large, ["mask", "value"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, ["mask", "value"], "left_semi")
    return rows if done is None else done.unionByName(rows)


class Trees:
    """BK-trees over distinct points, one for each run of equal values of ``shard``."""

    def __init__(self, points: np.ndarray, shard: np.ndarray):
        self.points = points
        heads = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        self.root = np.repeat(heads, np.diff(np.append(heads, len(points))))
        slot, parent = np.full(len(points), -1), self.root.copy()
        moving = np.setdiff1d(np.arange(len(points)), heads)
        while len(moving):  # one level further down: the first point at each distance becomes the child there
            place = parent[moving] * 65 + np.bitwise_count(points[moving] ^ points[parent[moving]])
            _, first, child = np.unique(place, return_index=True, return_inverse=True)
            slot[moving[first]] = place[first]
            parent[moving] = moving[first][child]
            moving = np.delete(moving, first)
        children = np.flatnonzero(slot >= 0)
        self.children = children[np.argsort(slot[children])]
        self.slots = slot[self.children]

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each query (a point's index) with the earlier points of its shard within the radius."""
        found, query, node = [], queries, self.root[queries]
        while len(query):
            distance = np.bitwise_count(self.points[query] ^ self.points[node]).astype(np.int64)
            hit = (distance <= radius) & (node < query)
            found.append((query[hit], node[hit]))
            lo = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0))
            hi = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), side="right")
            query, node = np.repeat(query, hi - lo), self.children[spread(lo, hi - lo)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _links(points: np.ndarray, shard: np.ndarray, radius: int) -> pa.RecordBatch:
    """Each point that others of its shard connect to an earlier one, with the first so connected."""
    trees, least = Trees(points, shard), np.arange(len(points))
    step = max(1, _PAIRS_AT_ONCE // int(np.bincount(trees.root).max()))
    for lo in range(0, len(points), step):
        a, b = trees.near(np.arange(lo, min(lo + step, len(points))), radius)
        while (least[a] != least[b]).any():
            low = np.minimum(least[a], least[b])
            for end in (least[a], least[b], a, b):
                np.minimum.at(least, end, low)
            while (least[least] != least).any():
                least = least[least]
    linked = np.flatnonzero(least != np.arange(len(points)))
    return pa.RecordBatch.from_arrays([pa.array(points[linked].view(np.int64)), pa.array(points[least[linked]].view(np.int64))], names=["a", "b"])


def fingerprint_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other, directly or over others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            if new.any():  # the last shard may go on in the next batch
                end = int(np.flatnonzero(new)[-1]) + 1
                yield _links(rows[2, :end].view(np.uint64), np.append(0, np.cumsum(new))[:end], radius)
                rows = rows[:, end:]
        if rows.shape[1]:
            yield _links(rows[2].copy().view(np.uint64), np.zeros(rows.shape[1], np.int64), radius)

    placed = shards(points, radius).select("mask", "value", "fingerprint")
    return placed.repartition("mask", "value").sortWithinPartitions("mask", "value", "fingerprint").mapInArrow(run, "a long, b long")


def fingerprint_groups(docs: DataFrame, *, radius: int = RADIUS) -> DataFrame:
    """Connect documents whose fingerprints differ in at most ``radius`` bits.

    Words are cut at ASCII white space, with A-Z in lower case; fewer than three are
    one shingle. A null, empty or wordless text has fingerprint 0 and is linked like any
    other. Returns (doc_id, fingerprint, component_id) for every row, repeated ones too;
    component_id is the smallest doc_id reachable over links, the document's own included
    (null only if no reachable row has a doc_id).
    """
    docs = written(with_fingerprint(docs, ["doc_id"]), "simhashes")
    points = written(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-points")
    components = connected_components(fingerprint_links(points, radius))
    own: Column = F.coalesce("component", "fingerprint")
    placed = written(points.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", own.alias("component")), "simhash-places")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return join_groups(docs, join_groups(placed, least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
