"""Documents that share most of their word n-grams: a grouped prefix join.

A document is the set of its distinct five-word shingles. Two sets whose Jaccard
similarity reaches the threshold must share one of their first few shingles in
any fixed order, so only those prefixes are joined. Rare shingles come first:
a shingle's order is its corpus frequency (in powers of two, counted over all
documents and kept in a table of fixed size), then its hash. Shingles known to
occur once need no join at all.

1. Documents with equal sets are one node.
2. Nodes with identical prefixes and size are one group; only groups are joined.
3. Every group is first compared with one hub of the buckets that it is in, which
   joins up large sets of near copies with one comparison each.
4. Group pairs that still lie in different components and pass the size and
   position filters are expanded to their members and verified on whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.llm.blocks import Block, add_columns, byte_blocks, fold_ascii, scramble, spaced_word_bytes
from searchcredit.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Frequencies are kept for 2 ** CELL_BITS cells of hashes (half a byte each), however large the corpus.
CELL_BITS = 25
KEY_BYTES = 6
#: The hash range is counted in this many parts.
RANGE_BITS = 11
_COUNT_AT_ONCE = 2_000_000
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA5A3564E27F8865B, 0xC2B2AE3D27D4EB4F, 0x9FB21C651E98DF25, 0x8CB92BA72F3D8DD7], np.uint64)


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a block."""
    block = Block(fold_ascii()[block.symbols], block.bounds)
    start, end, bounds = block.words(spaced_word_bytes())
    words = np.append(block.hashes(start, end), np.zeros(SHINGLE_WORDS, np.uint64))
    n = len(start)
    sums = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += words[k : k + n] * _STEPS[k]
    shingles = scramble(sums)
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(shingles[lo : hi - SHINGLE_WORDS + 1])
        elif hi > lo:  # the whole sequence as one, apart from any longer one
            short = (words[lo:hi] * _STEPS[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            yield scramble(np.array([short], np.uint64))
        else:
            yield shingles[:0]


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """The frequency of shingles over all documents, as a power of four, by hash cell (two to a byte).

    0: every shingle of the cell occurs in one document. The table has a fixed
    size; cells that several shingles share hold the most frequent one's level,
    which changes the order of shingles but never the result of the join.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for block in byte_blocks(batch.column(0)):
                for found in shingle_sets(block):
                    sets.append(found)
                    size += len(found)
                    if size >= _COUNT_AT_ONCE:
                        yield packed(sets)
                        sets, size = [], 0
        if size:
            yield packed(sets)

    def packed(sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        edges = np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS)
        at = [0, *np.searchsorted(tokens, edges).tolist(), len(tokens)]
        rest = (tokens >> np.uint64(32 - RANGE_BITS)).astype(np.uint32)
        often = counts > 1
        rows = []
        for part, (lo, hi) in enumerate(zip(at[:-1], at[1:], strict=True)):
            if hi > lo:
                more = often[lo:hi]
                rows.append((part, rest[lo:hi].tobytes(), np.flatnonzero(more).astype(np.uint32).tobytes(), counts[lo:hi][more].astype(np.int64).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)], names=["part", "tokens", "often", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        tokens, counts = [], []
        for t, o, c in zip(*(table.column(k).to_pylist() for k in ("tokens", "often", "counts")), strict=True):
            tokens.append(np.frombuffer(t, np.uint32))
            each = np.ones(len(tokens[-1]), np.int64)
            each[np.frombuffer(o, np.uint32)] = np.frombuffer(c, np.int64)
            counts.append(each)
        tokens, counts = np.concatenate(tokens), np.concatenate(counts)
        order = np.argsort(tokens)
        tokens, counts = tokens[order], counts[order]
        first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        total = np.add.reduceat(counts, first)
        level = np.minimum((np.floor(np.log2(total)) + 1) // 2, 15).astype(np.uint8)
        levels = np.zeros(1 << (CELL_BITS - RANGE_BITS), np.uint8)
        np.maximum.at(levels, tokens[first] >> np.uint32(32 - CELL_BITS + RANGE_BITS), level)
        return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()), "levels": pa.array([(levels[::2] | levels[1::2] << 4).tobytes()], pa.binary())})

    parts = (
        docs.select("text")
        .mapInArrow(count, "part int, tokens binary, often binary, counts binary")
        .groupBy("part")
        .applyInArrow(merge, "part int, levels binary")
    )
    levels = np.zeros((1 << RANGE_BITS, 1 << (CELL_BITS - RANGE_BITS - 1)), np.uint8)
    for row in parts.toLocalIterator():  # 2 ** (CELL_BITS - 1) bytes in all
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1)


def _prefix(n: int | np.ndarray) -> int | np.ndarray:
    """How many first shingles of a set of n hold one of any similar set's."""
    return n - (PERCENT * n + 99) // 100 + 1


def _ordered(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as sorted keys: the frequency level in the top bits, then the hash."""
    cell = found >> np.uint64(64 - CELL_BITS)
    level = (levels[cell >> np.uint64(1)] >> ((cell & np.uint64(1)) * np.uint64(4)).astype(np.uint8)) & 15
    return np.sort((level.astype(np.uint64) << np.uint64(60)) | (found >> np.uint64(4)))


def _packed(keys: np.ndarray) -> bytes:
    """The first KEY_BYTES of each key; two shingles of a pair of sets are confused about once in 10 million pairs."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES :].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    part = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(part), 8), np.uint8)
    keys[:, 8 - KEY_BYTES :] = part
    return keys.view("<u8").reshape(-1)


def profiles(docs: DataFrame, levels: Broadcast, keep: list[str]) -> DataFrame:
    """The columns to keep with (n, node, shingles): node stands for the set; shingles, in join order, are
    null where the prefix has no shingle that another document could share."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, nodes, kept = [], [], []
        for block in byte_blocks(texts):
            for found in shingle_sets(block):
                ordered = _ordered(found, levels.value)
                n = len(ordered)
                sizes.append(n)
                shared = n > 0 and ordered[_prefix(n) - 1] >> np.uint64(60) > 0
                digest = hashlib.blake2b(ordered.tobytes(), digest_size=8).digest() if shared else b""
                nodes.append(int.from_bytes(digest, "little", signed=True) if shared else None)
                kept.append(_packed(ordered) if shared else None)
        return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(kept, pa.binary())]

    return add_columns(docs, compute, "n long, node long, shingles binary", keep=keep)


def _bucket_rows(groups: DataFrame) -> DataFrame:
    """One row for each shingle of a group's prefix that other groups have too, with the
    bucket's hub: the member with the fewest shingles of its own (an original has fewer
    than its edited copies)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, n, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                tokens = _unpacked(data)
                unique = int(np.searchsorted(tokens, np.uint64(1 << 60)))
                m = len(tokens) - unique
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens[unique:].view(np.int64)),
                        pa.array(np.full(m, group, np.int64)),
                        pa.array(np.full(m, n, np.int64)),
                        pa.array(np.arange(unique, unique + m)),
                        pa.array(np.full(m, unique, np.int64)),
                    ],
                    names=["token", "grp", "n", "pos", "alone"],
                )

    rows = groups.select("grp", "n", "first").mapInArrow(run, "token long, grp long, n long, pos long, alone long")
    rows = written(rows, "shingle-rows")
    hubs = rows.groupBy("token").agg(F.min_by("grp", "alone").alias("hub"), F.min("alone").alias("hub_alone"), F.count("*").alias("size"))
    return rows.join(hubs.where("size > 1").drop("size"), "token")


def _verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The (a, b) pairs of nodes whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            good = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = _unpacked(left[i].as_buffer()), _unpacked(right[i].as_buffer())
                if len(x) > len(y):
                    x, y = y, x
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                good[i] = 100 * both >= PERCENT * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    a = nodes.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = nodes.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _hub_pairs(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Each group with the best hub of its buckets, and each further member of a group with the group's first."""
    best = buckets.groupBy("grp").agg(F.min_by("hub", "hub_alone").alias("b")).withColumnRenamed("grp", "a")
    return best.unionAll(members.select(F.col("node").alias("a"), F.col("grp").alias("b"))).where("a != b")


def _open_pairs(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of nodes that share a bucket, pass the filters and are not connected yet."""
    groups = members.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    # A group is settled in one component, or (-) its members are in several.
    groups = groups.select("grp", F.when(F.col("low") == F.col("high"), F.col("low")).alias("home"))
    placed = buckets.join(groups, "grp")
    main = placed.groupBy("token").agg(
        F.max(F.when(F.col("grp") == F.col("hub"), F.col("home"))).alias("main"),
        F.min("home").alias("low"),
        F.max("home").alias("high"),
        F.count("*").alias("size"),
        F.count("home").alias("settled"),
    )
    mixed = main.where("settled < size or low != high").select("token", "main")
    placed = placed.join(mixed, "token").withColumn("outside", ~F.coalesce(F.col("home") == F.col("main"), F.lit(False)))
    x = placed.where("outside").select("token", *[F.col(c).alias(f"{c}1") for c in ("grp", "n", "pos", "home")])
    y = placed.select("token", "outside", *[F.col(c).alias(f"{c}2") for c in ("grp", "n", "pos", "home")])
    # Similar sets of n1 and n2 shingles share at least PERCENT / (100 + PERCENT) of n1 + n2, and the
    # first that they share leaves at least as many from its place on in both.
    needed = f"{PERCENT} * (n1 + n2)"
    similar = x.join(y, "token").where(
        f"""grp1 != grp2 and (not outside or grp1 < grp2) and not (home1 <=> home2 and home1 is not null)
        and 100 * least(n1, n2) >= {PERCENT} * greatest(n1, n2)
        and {100 + PERCENT} * (n1 - pos1) >= {needed} and {100 + PERCENT} * (n2 - pos2) >= {needed}"""
    )
    pairs = similar.select("grp1", "grp2").distinct()
    inside = groups.where("home is null").select(F.col("grp").alias("grp1"), F.col("grp").alias("grp2"))
    a = members.select(F.col("grp").alias("grp1"), F.col("node").alias("a"), F.col("component").alias("of_a"))
    b = members.select(F.col("grp").alias("grp2"), F.col("node").alias("b"), F.col("component").alias("of_b"))
    expanded = pairs.unionAll(inside).join(a, "grp1").join(b, "grp2")
    return expanded.where("of_a != of_b and (grp1 != grp2 or a < b)").select("a", "b")


def _with_chosen(docs: DataFrame, keep: list[str], choice: Column) -> DataFrame:
    """Every row's columns to keep with n (its number of shingles) and ``chosen``, an aggregate of
    these columns over its group; null for a row that has no shingle in common with others."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(shingle_levels(docs))
    all_docs = written(profiles(docs, levels, keep), "shingle-profiles")
    levels.destroy()
    joined = all_docs.where("node is not null")
    nodes = joined.groupBy("node").agg(F.first("shingles").alias("shingles"))
    size = F.length("shingles") / KEY_BYTES
    first = F.substring("shingles", 1, (KEY_BYTES * (size - F.ceil(size * PERCENT / 100) + 1)).cast("int"))
    nodes = written(nodes.withColumns({"n": size.cast("long"), "first": first}), "shingle-nodes")
    keyed = nodes.select("node", "n", "first", F.xxhash64("n", "first").alias("prefix"))
    groups = written(keyed.groupBy("prefix").agg(F.min("node").alias("grp"), F.first("n").alias("n"), F.first("first").alias("first")), "shingle-groups")
    members = written(keyed.select("node", "prefix").join(groups.select("prefix", "grp"), "prefix").select("node", "grp"), "shingle-members")
    buckets = written(_bucket_rows(groups), "shingle-buckets")

    links = written(_verified(_hub_pairs(buckets, members), nodes), "similar-pairs")
    components = connected_components(links)
    located = written(
        members.join(components, "node", "left").select("node", "grp", F.coalesce("component", "node").alias("component")),
        "shingle-places",
    )
    more = _verified(_open_pairs(buckets, located), nodes)
    components = connected_components(
        more.unionAll(located.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )
    placed = joined.select(*keep, "node").join(components, "node", "left")
    placed = placed.select(*keep, "node", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(choice.alias("chosen"))
    by_node = placed.select("node", "component").distinct().join(least, "component").select("node", "chosen")
    # Documents that share no shingle have no node: most of a corpus, which a join would send to one task.
    alone = F.lit(None).cast(by_node.schema["chosen"].dataType).alias("chosen")
    others = all_docs.where("node is null").select(*keep, "n", alone)
    return joined.join(by_node, "node").select(*keep, "n", "chosen").unionAll(others)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Connect documents whose sets of five-word shingles are similar (Jaccard 0.8 or more).

    Words are cut at ASCII white space, with A-Z in lower case. A text of fewer than
    five words is one shingle; a null or wordless one has none and links with nothing.
    Returns (doc_id, n_shingles, component_id) for every row; component_id is the
    smallest doc_id reachable over links, the document's own included. Repeated rows
    have equal sets and so one component; a null doc_id is never a component_id
    unless nothing else is reachable.
    """
    return _with_chosen(docs, ["doc_id"], F.min("doc_id")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("chosen", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group of similar ones; one without a doc_id only if none has any.

    Rows are told apart by doc_id and text, so different texts under one doc_id are judged
    each on its own. Rows that share both are one document. Rows with neither a doc_id nor a word stay.
    """
    key = ["doc_id", "__hash"]
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    choice = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), *key))
    rows = written(_with_chosen(hashed, key, choice), "similar-rows")
    gone = rows.where("chosen is not null and not (doc_id <=> chosen.doc_id and __hash = chosen.__hash)").select(*key).distinct()
    repeated = rows.where("doc_id is not null or chosen is not null").groupBy(*key).count().where("count > 1").select(*key)

    def matched(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.toDF("__id", "__other")
        return left.join(right, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__other")), how)

    kept = matched(hashed, gone, "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = matched(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matched(kept, repeated, "left_anti").select(*docs.columns).unionAll(once.select(*docs.columns))
