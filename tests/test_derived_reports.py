"""Report variants and report-derived views against the plain-Python model."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import model
from searchcredit.plans import analytics

DATASETS = ["sf0.001", "odd"]


def load(root, name):
    d = os.path.join(root, name)
    rows = pq.read_table(os.path.join(d, "hit_log.parquet")).to_pylist()
    engines = pq.read_table(os.path.join(d, "search_engines.parquet")).to_pylist()
    rules = [r["rule"] for r in pq.read_table(os.path.join(d, "suffix_rules.parquet")).to_pylist()]
    return d, rows, engines, rules


@pytest.mark.parametrize("name", DATASETS)
def test_first_search_report_and_diff(spark, data_root, name):
    d, rows, engines, rules = load(data_root, name)
    first, _ = model.report(rows, engines, rules, first=True)
    last, _ = model.report(rows, engines, rules)
    got = {(r[0], r[1]): r[2] for r in analytics.first_search_report(spark, d).collect()}
    assert got == {k: float(v) for k, v in first.items()}
    diff = {(r[0], r[1]): tuple(r[2:]) for r in analytics.attribution_model_diff(spark, d).collect()}
    assert diff == {
        k: (float(last.get(k, 0)), float(first.get(k, 0)), float(last.get(k, 0) - first.get(k, 0)))
        for k in set(first) | set(last)
    }


@pytest.mark.parametrize("name", DATASETS)
def test_rollup_pivot_and_zero_keywords(spark, data_root, name):
    d, rows, engines, rules = load(data_root, name)
    last, _ = model.report(rows, engines, rules)
    roll = {(r.level, r.search_engine_domain, r.search_keyword): r.revenue
            for r in analytics.engine_revenue_rollup(spark, d).collect()}
    assert roll[("total", None, None)] == float(sum(last.values()))
    for dom in {k[0] for k in last}:
        assert roll[("domain", dom, None)] == float(sum(v for k, v in last.items() if k[0] == dom))
    assert len([k for k in roll if k[0] == "keyword"]) == len(last)
    registered = [e["domain"] for e in engines]
    piv = {r.search_keyword: r for r in analytics.keyword_engine_pivot(spark, d).collect()}
    for kw in {k[1] for k in last}:
        row = piv[kw]
        assert row.total == float(sum(v for k, v in last.items() if k[1] == kw))
        assert row.google_com == float(last.get(("google.com", kw), Decimal(0)))
        other = sum(v for k, v in last.items() if k[1] == kw and k[0] not in registered)
        assert row.other_domains == float(other)
    zero = {(r[0], r[1]) for r in analytics.zero_revenue_keywords(spark, d).collect()}
    assert zero == {k for k, v in last.items() if v == 0}
