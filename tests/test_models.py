"""Modelled queries: bot filtering against the model, keyword topics, the
Markov chain against solved chains, and the propensity model on later journeys."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from searchcredit.operators.graph import page_rank
from searchcredit.operators.markov import CONVERSION, NULL_STATE, START, removal_effects


def _topic(keyword):
    if keyword == "<error>":
        return keyword
    words = "".join(c if c.isalnum() else " " for c in keyword).split()
    return " ".join(sorted({w[:-1] if len(w) > 3 and w.endswith("s") and not w.endswith("ss") else w for w in words}))


def count_transitions(spark, journeys):
    """Journeys, each the list of its states and whether it converted, as transition counts."""
    counts = Counter()
    for states, converted in journeys:
        path = [START, *states, CONVERSION if converted else NULL_STATE]
        counts.update(zip(path, path[1:]))
    return counts, spark.createDataFrame([(*pair, n) for pair, n in counts.items()], "src string, dst string, n long")


def test_markov_removal_effects_on_worked_example(spark):
    journeys = [(["google.com"], True), (["bing.com"], False), (["google.com", "bing.com"], True)]
    _, transitions = count_transitions(spark, journeys)
    effects = {r.state: r.effect for r in removal_effects(transitions).collect()}
    assert effects == pytest.approx({"google.com": 0.75, "bing.com": 0.5})


def test_markov_removal_effects_equal_solved_chains(spark):
    rng = random.Random(6)
    names = [f"engine{i}.example" for i in range(7)]
    journeys = [(rng.choices(names, range(1, 8), k=rng.randrange(6)), rng.random() < 0.3) for _ in range(300)]
    journeys.append((["never.example"], False))
    counts, transitions = count_transitions(spark, journeys)
    states = [START, *names, "never.example"]

    def converts(removed):
        """Chance to convert if the removed state ends every journey that reaches it."""
        out = {s: sum(n for (a, _), n in counts.items() if a == s) for s in states}
        share = lambda a, b: 0.0 if removed in (a, b) else counts[a, b] / out[a]
        inner = np.array([[share(a, b) for b in states] for a in states])
        return np.linalg.solve(np.eye(len(states)) - inner, [share(a, CONVERSION) for a in states])[0]

    expected = {s: 1 - converts(s) / converts(None) for s in states[1:]}
    assert {r.state: r.effect for r in removal_effects(transitions).collect()} == pytest.approx(expected, abs=1e-10)


def test_page_rank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(weight):
        computed.add(1)
        return weight

    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("b", "c", 1)], "src string, dst string, weight long")
    edges = edges.select("src", "dst", counted.asNondeterministic()("weight").alias("weight"))
    scores = page_rank(spark.createDataFrame([("a",), ("b",), ("c",)], "page string"), edges, tolerance=1.0)
    assert scores.count() == 3
    assert computed.value == 3
