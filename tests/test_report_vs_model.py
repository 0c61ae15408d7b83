"""The Spark jobs against the plain-Python model, over the shared tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import model
from searchcredit.plans import report as R

DATASETS = ["sf0.001", "odd"]


def _load(root, name):
    d = os.path.join(root, name)
    if not os.path.exists(os.path.join(d, "hit_log.parquet")):
        pytest.skip(f"{d} has no hit_log")
    rows = pq.read_table(os.path.join(d, "hit_log.parquet")).to_pylist()
    engines = pq.read_table(os.path.join(d, "search_engines.parquet")).to_pylist()
    rules = [r["rule"] for r in pq.read_table(os.path.join(d, "suffix_rules.parquet")).to_pylist()]
    return d, rows, engines, rules


@pytest.mark.parametrize("name", DATASETS)
def test_report_matches_model(spark, data_root, name):
    d, rows, engines, rules = _load(data_root, name)
    expected, bad = model.report(rows, engines, rules)
    got = R.search_revenue_report(spark, d).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: float(v) for k, v in expected.items()}
    exact = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
    assert [(r[0], r[1]) for r in got] == [k for k, _ in exact]
    got_bad = sorted(tuple(r) for r in R.malformed_credited_items(spark, d).collect())
    assert got_bad == sorted(bad)


@pytest.mark.parametrize("name", DATASETS)
def test_journey_tables_match_model(spark, data_root, name):
    d, rows, engines, _ = _load(data_root, name)
    js = model.journeys(rows, [e["domain"] for e in engines])
    nj = {r.hit_id: (r.ip, r.journey_num) for r in R.number_journeys(spark, d).collect()}
    assert nj == {h: (v["ip"], v["journey_num"]) for h, v in js.items()}
    rk = {r.hit_id: r.event_seq_no for r in R.rank_in_journey(spark, d).collect()}
    assert rk == {h: v["event_seq_no"] for h, v in js.items()}
    ms = {r.hit_id: r.journey_num for r in R.mark_superseded(spark, d).collect()}
    assert ms == {h: v["final_journey"] for h, v in js.items()}
    kp = {r.hit_id: r.keep for r in R.journey_endpoints(spark, d).collect()}
    assert kp == {h: v["keep"] for h, v in js.items()}
    bj = {r.hit_id: tuple(r)[1:] for r in R.build_journeys(spark, d).collect()}
    assert bj == {
        h: (v["ip"], v["final_journey"], v["is_search"], v["is_purchase"], v["referrer"], v["product_list"])
        for h, v in js.items()
        if v["keep"]
    }


@pytest.mark.parametrize("name", DATASETS)
def test_attribution_matches_model(spark, data_root, name):
    d, rows, engines, _ = _load(data_root, name)
    js, credit = model.attribution(rows, [e["domain"] for e in engines])
    got = {r.hit_id: (r.purchase_hit_id, r.product_list) for r in R.attribute_last_search(spark, d).collect()}
    assert got == {s: ((p["hit_id"], p["product_list"]) if p else (None, None)) for s, p in credit.items()}


@pytest.mark.parametrize("name", DATASETS)
def test_keywords_and_domains_match_model(spark, data_root, name):
    d, rows, engines, rules = _load(data_root, name)
    params = {e["domain"]: e["query_param"] for e in engines}
    rx = model.search_regex(list(params))
    dom = {r.hit_id: (r.host, r.registrable_domain) for r in R.referrer_domains(spark, d).collect()}
    exp = {}
    for r in rows:
        if r["referrer"]:
            h = model.host_of(r["referrer"])
            exp[r["hit_id"]] = (h, model.registrable(h, rules))
    assert dom == exp
    kw = {r.hit_id: (r.search_engine_domain, r.search_keyword) for r in R.search_keywords(spark, d).collect()}
    exp_kw = {}
    for r in rows:
        if model.is_search(r["referrer"], rx):
            dm = model.registrable(model.host_of(r["referrer"]), rules)
            exp_kw[r["hit_id"]] = (dm, model.keyword(r["referrer"], params.get(dm, "q")))
    assert kw == exp_kw


@pytest.mark.parametrize("name", DATASETS)
def test_line_revenue_matches_model(spark, data_root, name):
    d, rows, _, _ = _load(data_root, name)
    got = {(r.hit_id, r.item_no): (r.revenue, r.is_malformed) for r in R.line_revenue(spark, d).collect()}
    exp = {}
    for r in rows:
        if model.is_purchase(r["event_list"]):
            pl = model.blank(r["product_list"])
            items = [None] if pl is None else pl.split(",")
            for i, it in enumerate(items):
                rev, bad = model.item_revenue(it)
                exp[(r["hit_id"], i + 1)] = (None if rev is None else float(rev), bad)
    assert got == exp


def _model_lines(rows, engines, rules):
    """(search hit_id, item_no) -> referrer, item, domain, keyword, exact revenue, malformed."""
    params = {e["domain"]: e["query_param"] for e in engines}
    js, credit = model.attribution(rows, list(params))
    out = {}
    for search, purchase in credit.items():
        referrer = js[search]["referrer"]
        domain = model.registrable(model.host_of(referrer), rules)
        word = model.keyword(referrer, params.get(domain, "q"))
        listed = purchase["product_list"] if purchase else None
        for i, item in enumerate([None] if listed is None else listed.split(",")):
            revenue, malformed = model.item_revenue(item)
            out[(search, i + 1)] = (referrer, item, domain, word, revenue or Decimal(0), malformed)
    return out


@pytest.mark.parametrize("name", DATASETS)
def test_attributed_products_and_keyword_lines_match_model(spark, data_root, name):
    d, rows, engines, rules = _load(data_root, name)
    lines = _model_lines(rows, engines, rules)
    products = R.attributed_products(spark, d).collect()
    assert len(products) == len(lines)
    assert {(r.hit_id, r.item_no): (r.referrer, r.product) for r in products} == {k: v[:2] for k, v in lines.items()}
    got = R.keyword_lines(spark, d).collect()
    assert len(got) == len(lines)
    assert {
        (r.hit_id, r.item_no): (r.search_engine_domain, r.search_keyword, r.revenue, r.is_malformed) for r in got
    } == {k: (v[2], v[3], float(v[4]), v[5]) for k, v in lines.items()}


@pytest.mark.parametrize("name", DATASETS)
def test_keyword_revenue_matches_model(spark, data_root, name):
    d, rows, engines, rules = _load(data_root, name)
    expected, _ = model.report(rows, engines, rules)
    got = R.keyword_revenue(spark, d).collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): r[2] for r in got} == {k: float(v) for k, v in expected.items()}


@pytest.mark.parametrize("name", DATASETS)
def test_engine_params_match_model(spark, data_root, name):
    d, rows, engines, rules = _load(data_root, name)
    params = {e["domain"]: e["query_param"] for e in engines}
    rx = model.search_regex(list(params))
    expected = {}
    for r in rows:
        if model.is_search(r["referrer"], rx):
            domain = model.registrable(model.host_of(r["referrer"]), rules)
            expected[r["hit_id"]] = (domain, params.get(domain, "q"))
    got = R.engine_params(spark, d).collect()
    assert len(got) == len(expected)
    assert {r.hit_id: (r.search_engine_domain, r.query_param) for r in got} == expected
