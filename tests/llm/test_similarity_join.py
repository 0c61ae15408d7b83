"""Components against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random
import re

from searchcredit.operators.components import connected_components
from searchcredit.llm.similarity_join import keep_one_of_each, similar_groups


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall("[^\x20\x09-\x0d]+", text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((d, len(s), least.get(find(i), d)) for i, (d, s) in enumerate(sets) if d is not None)


def corpus(seed=3):
    """Random texts with copies, chains of edited copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    common = " ".join(rng.choice(vocabulary) for _ in range(25))
    texts = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 20, 60, 150]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4, 9])):
            edited = base[:]
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
            if rng.random() < 0.5:
                base = edited
        if rng.random() < 0.5:
            texts.append(common + " " + " ".join(rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 30]))))
    texts += ["", " \n", None, "One two", "one TWO", "one two three", "ß é", "one two " * 3000]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_components_equal_all_pairs(rows):
    docs = corpus()
    docs += docs[:5]
    got = sorted(tuple(r) for r in similar_groups(rows(docs)).collect())
    assert got == expected(docs)


def test_null_ids_and_empty_table(rows):
    docs = [(None, "a b c d e f g"), (4, "a b c d e f g"), (9, "A b c d e f g"), (None, None)]
    got = {(r.doc_id, r.component_id) for r in similar_groups(rows(docs)).collect()}
    assert got == {(None, 4), (4, 4), (9, 4), (None, None)}
    assert similar_groups(rows([])).count() == 0


def test_one_of_each_stays(rows):
    docs = corpus(8)
    keep = {d for d, _, c in expected(docs) if d == c}
    kept = keep_one_of_each(rows([(d, t, "x") for d, t in docs + docs[:9]], "doc_id long, text string, n string"))
    assert kept.columns == ["doc_id", "text", "n"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(keep)


def test_rows_with_shared_or_missing_ids_are_judged_each(rows):
    x, y, z, w = ("a b c d e f g", "h i j k l m n", "o p q r s t u", "v w x y z 1 2")
    docs = [(5, x), (5, y), (3, y), (None, z), (None, z), (None, w), (7, w), (None, "alone"), (None, None), (None, None), (8, ""), (8, "")]
    kept = [tuple(r) for r in keep_one_of_each(rows(docs)).collect()]
    expected = [(5, x), (3, y), (None, z), (7, w), (None, "alone"), (None, None), (None, None), (8, "")]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 1 for i in range(2, 201)}, 500: 400}
