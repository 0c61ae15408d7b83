"""People, topics and baskets against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import model as M
import pytest

from searchcredit.operators import baskets, topics
from searchcredit.operators.people import people
from searchcredit.plans import insights
from searchcredit.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def table(spark, data_dir, name):
    return [r.asDict() for r in read_table(spark, data_dir, name).collect()]


def plain_people(rows):
    """Hit -> smallest linked id, by merging groups."""
    group = {}

    def root(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for _, cookie, account in rows:
        ids = [(k, v) for k, v in (("c", cookie), ("a", account)) if v is not None]
        for x in ids:
            group[root(x)] = root(ids[0])
    return {h: root(("c", c) if c is not None else ("a", a)) for h, c, a in rows if c is not None or a is not None}


def test_long_chains_are_one_person(spark):
    rng = random.Random(3)
    rows = [(i, i // 2, (i + 1) // 2) for i in range(300)]  # one chain over 300 hits
    rows += [(1000 + i, 1000 + rng.randrange(60), rng.choice([None, 1000 + rng.randrange(60)])) for i in range(60)]
    rows += [(2000, None, 7), (2001, None, 5000), (2002, 5000, None), (2003, None, None)]
    got = {r.hit_id: r.person for r in people(spark.createDataFrame(rows, "hit_id long, cookie_id long, account_id long")).collect()}
    expected = plain_people(rows)
    assert got.keys() == expected.keys()
    assert len(set(got.values())) == len(set(expected.values())) == len({(got[h], expected[h]) for h in got})


def test_person_report_equals_plain_model(spark, data_dir):
    who = plain_people([(r["hit_id"], r["cookie_id"], r["account_id"]) for r in table(spark, data_dir, "hit_visitors")])
    hits = table(spark, data_dir, "hit_log")
    for h in hits:
        h["ip"] = str(who[h["hit_id"]]) if h["hit_id"] in who else h["ip"] and "ip " + h["ip"]
    rules = [r["rule"] for r in table(spark, data_dir, "suffix_rules")]
    expected, _ = M.report(hits, table(spark, data_dir, "search_engines"), rules)
    got = insights.person_revenue_report(spark, data_dir).collect()
    assert {(r.search_engine_domain, r.search_keyword): r.revenue for r in got} == {k: float(v) for k, v in expected.items()}


def plain_topics(searched):
    found = {}
    for words in searched:
        inside = [s for s in searched if s <= words]
        found[words] = " ".join(sorted(min(inside, key=lambda s: (len(s), -searched[s], " ".join(sorted(s))))))
    return found


def test_topics_equal_all_pairs(spark):
    rng = random.Random(4)
    letters = "abcdefghijkl"
    searched = Counter({frozenset(rng.sample(letters, rng.choice([1, 2, 2, 3, 4, 6]))): rng.randrange(1, 4) for _ in range(150)})
    searched = Counter({s: n for s, n in searched.items() if len(s) > 1 or min(s) < "c"})
    df = spark.createDataFrame([(sorted(s), n) for s, n in searched.items()], "words array<string>, searches long")
    got = {frozenset(r.words): r.topic for r in topics.broadest_searches(df).collect()}
    assert got == plain_topics(searched)


def test_words_of_texts():
    assert topics.text_words("Café café été 2x-٥ 中文 ½ a_b") == ["2x", "Cafe", "a", "b", "cafe", "ete", "٥", "中文"]
    assert topics.text_words(" !? ") == []


def test_topic_report_adds_up(spark, data_dir):
    keywords = {r.search_keyword: r for r in insights.keyword_totals(insights.load_inputs(spark, data_dir)).collect()}
    words = {k: frozenset(topics.text_words(k)) for k in keywords if k != "<error>"}
    searched = Counter()
    for k, w in words.items():
        if w:
            searched[w] += keywords[k].searches
    names = plain_topics(searched) | {frozenset(): ""}
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for k, r in keywords.items():
        row = expected["<error>" if k == "<error>" else names[words[k]]]
        row[0], row[1], row[2] = row[0] + 1, row[1] + r.searches, row[2] + r.value
    got = {r.topic: [r.keywords, r.searches, r.revenue] for r in insights.keyword_topic_revenue(spark, data_dir).collect()}
    assert got == {k: [a, b, float(c)] for k, (a, b, c) in expected.items()}


@pytest.mark.parametrize("block", [1, 3, 50])
def test_pairs_of_baskets_of_any_size(spark, block):
    rng = random.Random(5)
    bought = [sorted(rng.sample([f"p{i}" for i in range(40)], n)) for n in (1, 2, 3, 5, 30, 40, 2)]
    df = spark.createDataFrame(list(enumerate(bought)), "hit_id long, products array<string>")
    expected = Counter(p for b in bought for p in permutations(b, 2) if p[0] < p[1])
    assert {(r.a, r.b): r.baskets for r in baskets.pair_counts(df, block=block).collect()} == expected


def test_products_bought_together(spark, data_dir):
    seen, bought = set(), []
    for h in sorted(table(spark, data_dir, "hit_log"), key=lambda h: h["hit_id"]):
        copy = tuple(h[c] for c in M.EXPORT)
        if copy in seen or not M.is_purchase(h["event_list"]):
            seen.add(copy)
            continue
        seen.add(copy)
        items = [i for i in (h["product_list"] or "").split(",") if i and not M.item_revenue(i)[1]]
        bought.append({i.split(";")[1] for i in items} - {""})
    bought = [b for b in bought if b]
    sold, both = Counter(p for b in bought for p in b), Counter(p for b in bought for p in permutations(b, 2))
    got = {(r.product, r.other_product): r for r in insights.products_bought_together(spark, data_dir).collect()}
    assert got.keys() == both.keys()
    for (a, b), n in both.items():
        r = got[a, b]
        assert (r.baskets, r.confidence) == (n, n / sold[a])
        assert r.lift == pytest.approx(n / sold[a] / (sold[b] / len(bought)), rel=1e-12)
