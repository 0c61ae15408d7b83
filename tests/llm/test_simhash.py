"""SimHash fingerprints and groups against plain versions, on texts and numbers made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from searchcredit.llm import simhash
from searchcredit.operators.joins import join_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, radius=3):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((d for d, h in zip(ids, group, strict=True) if h == g and d is not None), default=None) for g in group]


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "ÄÖ a\x0bb\x1cc d e", "x y z " * 50, "word " * 3 + "\t end"])
def test_fingerprint_equals_plain_version(text, monkeypatch):
    for piece in (1, 7, 1_000_000):
        monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
        assert simhash.simhash(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_all_pairs(rows):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    docs = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 30, 300]))]
        for copy in range(rng.randrange(1, 4)):
            docs.append((1000 - 10 * i - copy, " ".join(text)))
            text[rng.randrange(len(text))] = "Changed"
    docs += [(5000, None), (4999, ""), (4998, " "), (None, docs[0][1]), (None, "nothing like it at all"), docs[3], (2000, "long words " * 100_000)]
    got = simhash.fingerprint_groups(rows([(*d, "x") for d in docs], "doc_id long, text string, component string")).collect()
    prints = [plain_fingerprint(t) for _, t in docs]
    expected = zip([d for d, _ in docs], prints, plain_groups([d for d, _ in docs], prints), strict=True)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=key) == sorted(expected, key=key)
    assert simhash.fingerprint_groups(rows([])).count() == 0


@pytest.mark.parametrize("shard_rows", [2, 512])
def test_links_in_dense_shards(spark, monkeypatch, shard_rows):
    """Many fingerprints around a few centres, so that shards are cut again and again."""
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    rng = random.Random(7)
    points = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for _ in range(60)}
    points = sorted(points)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in points], "fingerprint long")
    found = {p: p for p in points}

    def root(p):
        return p if found[p] == p else root(found[p])

    for a, b in simhash.fingerprint_links(df).collect():
        found[max(root(a % (1 << 64)), root(b % (1 << 64)))] = min(root(a % (1 << 64)), root(b % (1 << 64)))
    assert [root(p) for p in points] == plain_groups(points, points)


def test_tree_search_equals_all_distances():
    rng = np.random.default_rng(8)
    points = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    rng.shuffle(points)
    shard = np.sort(rng.integers(0, 3, len(points)))
    query, node = simhash.Trees(points, shard).near(np.arange(len(points)), 2)
    near = (np.bitwise_count(points[:, None] ^ points[None]) <= 2) & (shard[:, None] == shard[None])
    assert sorted(zip(query.tolist(), node.tolist(), strict=True)) == [(i, j) for i in range(len(points)) for j in range(i) if near[i, j]]


def test_join_of_frequent_keys(spark):
    table = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id) as key")
    groups = table.select("key").distinct().selectExpr("key", "key * 2 as twice")
    got = join_groups(table, groups, "key").collect()
    assert len(got) == 5000 and all(r.twice == 2 * r.key for r in got)
