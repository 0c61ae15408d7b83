"""Find benchmark passages in training documents with suffix arrays.

Each block of training documents is one shard. Its words are numbered by the
benchmark's vocabulary, and the starts from which enough known words follow are
sorted into a word-level suffix array (other suffixes cannot match). Every
benchmark suffix is then looked up by binary search, which gives the range of
places where its first ``window`` words occur verbatim. Places that follow each other
in text and item are one longer match, of which only the first and the last place are
listed: words that repeat many times would otherwise give every pair of places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.llm.blocks import Block, add_columns, alphanumeric_bytes, byte_blocks, fold_ascii, spread

WINDOW = 10
#: Benchmark text that is held by every task at once; a larger benchmark is searched in parts.
MAX_BENCHMARK_BYTES = 32_000_000

FIELDS = """n_words long, n_hit long, items array<string>,
    longest struct<item_id: string, n_words: int, doc_word: int, item_word: int>,
    passages array<struct<first: long, after: long>>"""


def _folded(block: Block) -> Block:
    return Block(fold_ascii()[block.symbols], block.bounds)


@dataclass
class Benchmark:
    """Benchmark suffixes as numbers of the benchmark's own vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes
    suffixes: np.ndarray  # one row per suffix: its first `window` word numbers, 0 after the item's end
    lengths: np.ndarray  # words of the suffix that have to match
    item: np.ndarray  # index into names
    offset: np.ndarray  # the suffix's first word within its item
    names: list[str]


def benchmark_parts(benchmark: DataFrame, max_bytes: int = MAX_BENCHMARK_BYTES) -> list[DataFrame]:
    """The benchmark's items in parts that have at most ``max_bytes`` of text besides their longest item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= max_bytes:
        return [items]
    items, n_parts = items.distinct(), 2 * -(-size // max_bytes)
    while True:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        length = F.octet_length("text")
        besides = items.groupBy(part.alias("part")).agg((F.sum(length) - F.max(length)).alias("bytes"))
        if (besides.agg(F.max("bytes")).first()[0] or 0) <= max_bytes:
            return [items.where(part == i) for i in range(n_parts)]
        n_parts *= 2


def index_benchmark(items: DataFrame, window: int = WINDOW) -> Benchmark:
    """Read one of the ``benchmark_parts`` into the form that tasks search with."""
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null").collect()
    hashes, bounds = [np.zeros(0, np.uint64)], [0]
    for block in byte_blocks(pa.array([r.text for r in rows], pa.string())):
        block = _folded(block)
        start, end, per_doc = block.words(alphanumeric_bytes())
        hashes.append(block.hashes(start, end))
        bounds.extend(per_doc[1:] + bounds[-1])
    words, bounds = np.concatenate(hashes), np.array(bounds)
    vocabulary, number = np.unique(words, return_inverse=True)
    number = np.append(number + 1, np.zeros(window, np.int64)).astype(np.int32)
    counts = np.diff(bounds)
    starts = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)  # suffixes of at least a window, or the item
    item = np.repeat(np.arange(len(counts)), starts)
    at = spread(bounds[:-1], starts)
    lengths = np.minimum(counts[item], window)
    suffixes = number[at[:, None] + np.arange(window)]
    suffixes[np.arange(window) >= lengths[:, None]] = 0
    return Benchmark(vocabulary, suffixes, lengths, item, at - bounds[:-1][item], [r.item_id or "" for r in rows])


def _suffix_array(words: np.ndarray, word_end: np.ndarray, shortest: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts followed by at least ``shortest`` known words of their document, sorted by
    their first ``window`` words; and those words."""
    unknown = np.append(np.flatnonzero(words == 0), len(words))
    stop = np.minimum(unknown[np.searchsorted(unknown, np.arange(len(words)))], word_end)
    start = np.flatnonzero(stop - np.arange(len(words)) >= shortest)
    first = np.append(words, np.zeros(window, np.int32))[start[:, None] + np.arange(window)]
    first[np.arange(window) >= (stop[start] - start)[:, None]] = 0
    order = np.lexsort(first.T[::-1])
    return start[order], first[order]


def _search(keys: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray, upper: bool) -> np.ndarray:
    """For every benchmark suffix, binary-search the sorted keys for the first one
    that is not before it (upper: that is after all that start with it)."""
    lo, hi = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(keys))
    ignored = np.arange(keys.shape[1]) >= lengths[:, None]
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        differs = keys[np.minimum(mid, len(keys) - 1)] - suffixes
        differs[ignored] = 0
        sign = differs[np.arange(len(mid)), (differs != 0).argmax(axis=1)]
        right = open_ & ((sign <= 0) if upper else (sign < 0))
        lo, hi = np.where(right, mid + 1, lo), np.where(open_ & ~right, mid, hi)
    return lo


def _covered(starts: np.ndarray, lo: np.ndarray, hi: np.ndarray, lengths: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in a passage, if suffixes with these lengths occur at starts[lo:hi]."""
    cover = np.zeros(n_words + 1, np.int64)
    for length in np.unique(lengths):
        some = lengths == length
        found = np.zeros(len(starts) + 1, np.int64)
        np.add.at(found, lo[some], 1)
        np.add.at(found, hi[some], -1)
        place = starts[np.cumsum(found[:-1]) > 0]
        cover[place] += 1
        cover[place + length] -= 1
    return np.cumsum(cover[:-1]) > 0


def _match_ends(
    starts: np.ndarray, window: np.ndarray, beside: np.ndarray, lo: np.ndarray, hi: np.ndarray, suffix_beside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (suffix, place) of equal words whose neighbours on one side do not match each other.

    ``window`` numbers the words at each of the sorted ``starts``, and ``beside`` those one place further to that
    side; ``suffix_beside`` is the same for the suffixes, which occur at starts[lo:hi].
    """
    order = np.lexsort((beside, window))
    key = window[order] * (len(starts) + 2) + beside[order] + 2
    same = lo * (len(starts) + 2) + suffix_beside + 2
    skip, resume = np.searchsorted(key, same), np.searchsorted(key, same, side="right")
    alone = suffix_beside < 0
    skip, resume = np.where(alone, lo, skip), np.where(alone, lo, resume)
    suffix = np.concatenate([np.repeat(np.arange(len(lo)), skip - lo), np.repeat(np.arange(len(lo)), hi - resume)])
    return suffix, starts[order[np.concatenate([spread(lo, skip - lo), spread(resume, hi - resume)])]]


def _passages(hit: np.ndarray, doc: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
    """The runs of hit words of each document."""
    same = np.concatenate([[False], hit[1:] & hit[:-1] & (doc[1:] == doc[:-1]), [False]])
    first, last = np.flatnonzero(hit & ~same[:-1]), np.flatnonzero(hit & ~same[1:])
    runs = [[] for _ in range(len(bounds) - 1)]
    for d, i, j in zip(doc[first].tolist(), first - bounds[doc[first]], last - bounds[doc[last]], strict=True):
        runs[d].append({"first": int(i), "after": int(j) + 1})
    return runs


def match_block(block: Block, bench: Benchmark) -> tuple[np.ndarray, np.ndarray, list, list, list]:
    """Words, hit words, matched items, the longest match and the passages of each document."""
    block = _folded(block)
    start, end, bounds = block.words(alphanumeric_bytes())
    n_docs, n_words = len(bounds) - 1, np.diff(bounds)
    items, longest, hit = [[] for _ in range(n_docs)], [None] * n_docs, np.zeros(n_docs, np.int64)
    passages = [[] for _ in range(n_docs)]
    if not len(bench.item) or not len(start):
        return n_words, hit, items, longest, passages
    hashes = block.hashes(start, end)
    at = np.minimum(np.searchsorted(bench.vocabulary, hashes), len(bench.vocabulary) - 1)
    words = np.where(bench.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)
    doc = np.repeat(np.arange(n_docs), n_words)
    starts, keys = _suffix_array(words, bounds[1:][doc], int(bench.lengths.min()), bench.suffixes.shape[1])
    # Only suffixes that begin with a word of this block can occur in it.
    here = np.zeros(len(bench.vocabulary) + 1, bool)
    here[keys[:, 0]] = True
    suffix = np.flatnonzero(here[bench.suffixes[:, 0]])
    lo, hi = (_search(keys, bench.suffixes[suffix], bench.lengths[suffix], upper) for upper in (False, True))
    suffix, lo, hi = suffix[hi > lo], lo[hi > lo], hi[hi > lo]
    if not len(suffix):
        return n_words, hit, items, longest, passages
    in_passage = _covered(starts, lo, hi, bench.lengths[suffix], len(words))
    passages = _passages(in_passage, doc, bounds)
    covered = np.append(0, np.cumsum(in_passage))
    hit = covered[bounds[1:]] - covered[bounds[:-1]]

    # Equal windows have one number: the first place in the sorted keys that has them.
    new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
    window = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    at_word = np.full(len(words) + 2, -1)
    at_word[starts + 1] = window
    of_suffix = np.full(len(bench.item) + 2, -2)
    of_suffix[suffix + 1] = lo
    owner, source = np.concatenate([[-1], doc, [-1]]), np.concatenate([[-1], bench.item, [-1]])
    ends = []
    for side in (0, 2):
        beside = np.where(owner[starts + side] == doc[starts], at_word[starts + side], -1)
        suffix_beside = np.where(source[suffix + side] == bench.item[suffix], of_suffix[suffix + side], -2)
        which, place = _match_ends(starts, window, beside, lo, hi, suffix_beside)
        which = suffix[which]
        item, diagonal = bench.item[which], place - bench.offset[which]
        order = np.lexsort((place, diagonal, item, doc[place]))
        ends.append((item[order], diagonal[order], place[order], bench.lengths[which][order]))
    (item, diagonal, head, _), (_, _, tail, length) = ends
    size, owner = tail + length - head, doc[head]
    best = np.lexsort((head, -size, owner))
    for i in best[np.append(True, np.diff(owner[best]) != 0)]:
        d = owner[i]
        longest[d] = (bench.names[item[i]], int(size[i]), int(head[i] - bounds[d]), int(head[i] - diagonal[i]))
    for d, i in np.unique(np.stack([owner, item]), axis=1).T:
        items[d].append(bench.names[i])
    return n_words, hit, [sorted(set(x)) for x in items], longest, passages


def _marked(docs: DataFrame, items: DataFrame, window: int, keep: list[str] | None, prefix: str) -> DataFrame:
    """``docs`` with FIELDS for the items of one part of the benchmark."""
    bench = docs.sparkSession.sparkContext.broadcast(index_benchmark(items, window))
    kind = pa.struct(
        [("item_id", pa.string()), ("n_words", pa.int32()), ("doc_word", pa.int32()), ("item_word", pa.int32())]
    )
    run = pa.struct([("first", pa.int64()), ("after", pa.int64())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [match_block(b, bench.value) for b in byte_blocks(texts)]
        found = [x and dict(zip(kind.names, x, strict=True)) for p in parts for x in p[3]]
        return [
            pa.array(np.concatenate([p[0] for p in parts]), pa.int64()),
            pa.array(np.concatenate([p[1] for p in parts]), pa.int64()),
            pa.array([x for p in parts for x in p[2]], pa.list_(pa.string())),
            pa.array(found, kind),
            pa.array([x for p in parts for x in p[4]], pa.list_(run)),
        ]

    return add_columns(docs, compute, FIELDS, keep=keep, prefix=prefix)


def _united(runs: Column) -> Column:
    """Sorted runs of words with those that touch or overlap made one."""

    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["after"], run["after"]).alias("after"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(run["first"] <= last["after"], joined).otherwise(F.concat(done, F.array(run)))

    runs = F.array_sort(runs)
    return F.when(F.size(runs) > 0, F.aggregate(runs, F.slice(runs, 1, 1), add)).otherwise(runs)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    keep: list[str] | None = None,
    prefix: str = "",
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Mark benchmark passages in the whole text of every document.

    Words are runs of ASCII letters (in lower case), ASCII digits and non-ASCII
    characters. A passage is ``window`` consecutive words of an item, or a whole
    item of fewer words. Adds ``n_words``, ``n_hit`` (words inside any passage),
    ``items`` (sorted ids of the items with passages), ``longest`` (the longest
    verbatim match: item, length, and its first word in document and item) and ``passages``
    (runs of hit words: the first, and the one after the last, from 0).

    A null or wordless text has no words and no hits. Null and wordless items match
    nothing; an item without an id is named ''. Repeated rows are each marked.

    A benchmark with more than ``max_bytes`` of text is searched part by part, with the same result. The
    documents are then written to the checkpoint folder once for each part.
    """
    parts = benchmark_parts(benchmark, max_bytes)
    if len(parts) == 1:
        return _marked(docs, parts[0], window, keep, prefix)
    found = docs
    for i, items in enumerate(parts):
        found = written(_marked(found, items, window, None, f"__part{i}_"), "benchmark-part")

    def each(name: str) -> Column:
        return F.array(*[F.col(f"__part{i}_{name}") for i in range(len(parts))])

    ranked = F.transform(F.array_compact(each("longest")), lambda m: F.struct(m["n_words"], -m["doc_word"], m.alias("match")))
    passages = _united(F.flatten(each("passages")))
    added = {
        "n_words": F.col("__part0_n_words"),
        "n_hit": F.aggregate(passages, F.lit(0).cast("long"), lambda n, run: n + run["after"] - run["first"]),
        "items": F.array_sort(F.array_distinct(F.flatten(each("items")))),
        "longest": F.array_max(ranked)["match"],
        "passages": passages,
    }
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {prefix + name for name in added}]
    return found.select(*kept, *[column.alias(prefix + name) for name, column in added.items()])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """The documents, with their own columns, that hold no benchmark passage."""
    marked = benchmark_matches(docs, benchmark, window=window, prefix="__")
    return marked.where("__n_hit = 0").select(*docs.columns)
