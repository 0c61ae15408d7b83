"""Mixing, quality rules and host lists against plain Python, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchcredit.llm.mixing import mix_report, mixed_documents
from searchcredit.llm.quality_rules import apply_rules
from searchcredit.llm.url_lists import judge_captures

WORDS = re.compile("[^\x20\x09-\x0d]+")
SOURCES = "doc_id long, text string, source string"


def targets(sizes):
    """Share out by weight again and again until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, full = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in open_}
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]
        open_ -= over
    return full


def test_mix(rows):
    rng = random.Random(2)
    docs = [(i, "w " * rng.choice([1, 5, 40, 400]), rng.choice(["a", "a", "a", "B", "é", "b", None])) for i in range(600)]
    docs += [(900, None, "a"), (901, "", None), (902, "only\x0bthis one", "solo"), (None, "x y", "b"), (5, "x y", "b")] + docs[:3]
    got = mix_report(rows(docs, SOURCES)).collect()
    assert len(got) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for d in docs:
        sizes[d[2]] += len(WORDS.findall(d[1] or ""))
    expected = targets(sizes)
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 3 for s in sizes)
    again = mix_report(rows(docs[::-1], SOURCES).repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))

    mixed = mixed_documents(rows(docs, SOURCES).withColumn("size", F.lit("x")))
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(WORDS.findall(r.text or ""))
    assert all(abs(words[s] - expected[s]) <= 201 for s in sizes)


def test_mix_without_words(rows):
    assert [tuple(r) for r in mix_report(rows([(1, None, None)], SOURCES)).collect()] == [(1, None, 0, 0, 0.0, 0)]
    assert mix_report(rows([], SOURCES)).count() == 0


def statistics(text):
    text = text or ""
    w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
    grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def test_rules(rows):
    rng = random.Random(6)
    piece = lambda: rng.choice(["ab", "c", "É#", "日本", "x|y", "\x0b"]) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\xa0"])
    texts = ["".join(piece() for _ in range(rng.randrange(150))) for _ in range(60)]
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    texts += [None, "", " \n ", clean, clean.upper(), clean.replace(" ", "!! "), clean.replace(" ", " | "), "go " * 5000, clean * 40]
    docs = rows([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        stats = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert stats == statistics(text), text
        assert r.base_failed == (stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        assert not (r.kept and r.base_failed)
    assert [got[60 + i].kept for i in range(9)] == [False, False, False, True, False, False, False, False, False]
    assert apply_rules(docs.limit(0)).count() == 0


def test_lists_in_force(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    rng = random.Random(9)
    hosts = ["bad.example", "a.bad.example", "ok.example", "example"]
    entries = [(rng.choice(hosts), day(rng.randrange(400)), rng.random() < 0.6) for _ in range(60)]
    entries += [(None, day(3), True), ("ok.example", None, True), ("ok.example", day(5), None), entries[0]]
    urls = ["http://a.bad.example/x", "https://u:p@B.A.bad.example:80?q", "http://ok.example.", "http://notbad.example#a", "bad.example/x", None]
    captures = [(i, rng.choice(urls), dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(9600))) for i in range(300)]
    captures += [(900, urls[0], None), captures[0]]
    readable = {urls[0]: "a.bad.example", urls[1]: "b.a.bad.example", urls[2]: "ok.example", urls[3]: "notbad.example"}

    def blocked(url, at):
        labels = readable.get(url, "").split(".")
        for i in range(len(labels)) if at and url in readable else ():
            host = ".".join(labels[i:])
            past = [(d, b) for h, d, b in entries if h == host and d and b is not None and d <= at.date()]
            if past:
                return max(past)[1]
        return False

    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(entries, "host string, listed_on date, blocked boolean")
    got = judge_captures(table, listed).collect()
    assert Counter((r.page_id, r.blocked) for r in got) == Counter((i, blocked(u, at)) for i, u, at in captures)
    assert not any(r.blocked for r in judge_captures(table, listed.limit(0)).collect())
    assert judge_captures(table.limit(0), listed).count() == 0


def test_captures_keep_columns_with_any_name(spark):
    table = spark.createDataFrame(
        [("http://a.example/", dt.datetime(2026, 1, 5), 1, 2, 3, 4)],
        "url string, fetched_at timestamp, by int, host int, month int, valid_from int",
    )
    listed = spark.createDataFrame([("example", dt.date(2026, 1, 1), True)], "host string, listed_on date, blocked boolean")
    [row] = judge_captures(table, listed).collect()
    assert (row.by, row.host, row.month, row.valid_from, row.blocked, row.listed_host) == (1, 2, 3, 4, True, "example")
