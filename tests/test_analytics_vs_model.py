"""Analytics without SQL, each against a brute-force version built on the
plain-Python model of the report's rules (sf0.001 tables)."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

import model
from searchcredit.plans import analytics as A

EPOCH = dt.date(1970, 1, 1)


def day_of(t):
    if t is None:
        return None
    d = t // 86400
    return EPOCH + dt.timedelta(days=d) if -719162 <= d <= 2932896 else None


@pytest.fixture(scope="module")
def facts(data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(d, "hit_log.parquet")).to_pylist()
    engines = pq.read_table(os.path.join(d, "search_engines.parquet")).to_pylist()
    rules = [r["rule"] for r in pq.read_table(os.path.join(d, "suffix_rules.parquet")).to_pylist()]
    params = {e["domain"]: e["query_param"] for e in engines}
    js, credit = model.attribution(rows, list(params))
    searches = {}
    for sid in credit:
        h = js[sid]
        dom = model.registrable(model.host_of(h["referrer"]), rules)
        raw = model.keyword_raw(h["referrer"], params.get(dom, "q"))
        searches[sid] = dict(h, dom=dom, kw=model.keyword(h["referrer"], params.get(dom, "q")), raw=raw)

    def items(p):
        return [None] if p["product_list"] is None else p["product_list"].split(",")

    def value(p):
        return sum(((model.item_revenue(i)[0] or Decimal(0)) for i in items(p)), Decimal(0))

    return dict(d=d, rows=rows, js=js, credit=credit, searches=searches, items=items, value=value, rules=rules)


def test_engine_conversion_rates(spark, facts):
    exp = defaultdict(lambda: [0, 0, Decimal(0)])
    for sid, p in facts["credit"].items():
        e = exp[facts["searches"][sid]["dom"]]
        e[0] += 1
        if p is not None:
            e[1] += 1
            e[2] += facts["value"](p)
    got = {r[0]: tuple(r[1:]) for r in A.engine_conversion_rates(spark, facts["d"]).collect()}
    assert got == {k: (a, b, b / a, float(c)) for k, (a, b, c) in exp.items()}


def test_time_to_purchase(spark, facts):
    delays = defaultdict(list)
    for sid, p in facts["credit"].items():
        s = facts["searches"][sid]
        if p is not None and s["hit_time_gmt"] is not None and p["hit_time_gmt"] is not None:
            delays[s["dom"]].append(p["hit_time_gmt"] - s["hit_time_gmt"])
    got = {r[0]: tuple(r[1:]) for r in A.time_to_purchase(spark, facts["d"]).collect()}
    assert got == {k: (len(v), float(statistics.median(v)), max(v)) for k, v in delays.items()}


def test_basket_geo_and_product_views(spark, facts):
    baskets = defaultdict(lambda: [0, 0, Decimal(0)])
    geo = defaultdict(lambda: [set(), Decimal(0)])
    products = defaultdict(lambda: [Decimal(0), Decimal(0), set()])
    for sid, p in facts["credit"].items():
        if p is None:
            continue
        dom = facts["searches"][sid]["dom"]
        b = baskets[dom]
        b[0] += 1
        b[1] += len(facts["items"](p))
        b[2] += facts["value"](p)
        g = geo[(p["geo_country"], p["geo_region"], dom)]
        g[0].add(p["hit_id"])
        g[1] += facts["value"](p)
        for it in facts["items"](p):
            rev, bad = model.item_revenue(it)
            if bad or not it:
                continue
            f = it.split(";")
            e = products[(dom, f[0], f[1])]
            e[0] += Decimal(f[2].strip(model.WS))
            e[1] += rev
            e[2].add(p["hit_id"])
    got = {r[0]: tuple(r[1:]) for r in A.basket_stats_by_engine(spark, facts["d"]).collect()}
    assert got == {k: (a, b, b / a, float(c), float(c / a)) for k, (a, b, c) in baskets.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in A.geo_revenue_report(spark, facts["d"]).collect()}
    assert got == {k: (len(a), float(b)) for k, (a, b) in geo.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in A.product_revenue_by_engine(spark, facts["d"]).collect()}
    assert got == {k: (float(q), float(v), len(s)) for k, (q, v, s) in products.items()}


def test_daily_new_and_variant_keywords(spark, facts):
    daily = defaultdict(Decimal)
    first = {}
    per_day = Counter()
    variants = defaultdict(lambda: [0, set()])
    for sid, p in facts["credit"].items():
        s = facts["searches"][sid]
        key = (s["dom"], s["kw"])
        daily[(day_of(s["hit_time_gmt"]), *key)] += facts["value"](p) if p is not None else Decimal(0)
        v = variants[key]
        v[0] += 1
        if s["raw"] is not None:
            v[1].add(s["raw"])
        if s["hit_time_gmt"] is not None:
            per_day[(key, day_of(s["hit_time_gmt"]))] += 1
            cand = (s["hit_time_gmt"], sid)
            first[key] = min(first.get(key, cand), cand)
    got = {tuple(r[:3]): r[3] for r in A.daily_keyword_revenue(spark, facts["d"]).collect()}
    assert got == {k: float(v) for k, v in daily.items()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in A.new_keywords_by_day(spark, facts["d"]).collect()}
    assert got == {k: (day_of(t), sid, per_day[(k, day_of(t))]) for k, (t, sid) in first.items()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in A.keyword_variants(spark, facts["d"]).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in variants.items()}


def test_referrer_profile_and_heavy_hitters(spark, facts):
    prof = defaultdict(lambda: [0, 0, set()])
    for h in facts["js"].values():
        if h["referrer"] is None:
            continue
        e = prof[model.registrable(model.host_of(h["referrer"]), facts["rules"])]
        e[0] += 1
        e[1] += h["is_search"] is True
        if h["ip"] is not None:
            e[2].add(h["ip"])
    got = {r[0]: tuple(r[1:]) for r in A.referrer_domain_profile(spark, facts["d"]).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in prof.items()}
    counts = Counter(s["kw"] for s in facts["searches"].values())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in A.heavy_hitter_keywords(spark, facts["d"]).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())


def test_sketches(spark, facts):
    visitors = defaultdict(set)
    values = defaultdict(list)
    for sid, p in facts["credit"].items():
        s = facts["searches"][sid]
        if s["ip"] is not None and day_of(s["hit_time_gmt"]) is not None:
            visitors[(day_of(s["hit_time_gmt"]), s["dom"])].add(s["ip"])
        if p is not None:
            values[s["dom"]].append(float(facts["value"](p)))
    got = {tuple(r[:2]): r[2] for r in A.approx_distinct_visitors(spark, facts["d"]).collect()}
    assert set(got) == set(visitors)
    for k, ips in visitors.items():
        exact = len(ips)
        assert got[k] == exact if exact < 100 else abs(got[k] - exact) <= 0.05 * exact
    for r in A.approx_revenue_quantiles(spark, facts["d"]).collect():
        vals = sorted(values[r.search_engine_domain])
        assert r.purchases == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[max(0, int(np.ceil(q * len(vals))) - 1)]
            rank = sum(x <= v for x in vals)
            assert abs(v - exact) <= 0.05 * abs(exact) or abs(rank - q * len(vals)) <= 0.005 * len(vals) + 1


def test_stratified_sample(spark, facts):
    by_dom = Counter(s["dom"] for s in facts["searches"].values())
    a = [tuple(r) for r in A.stratified_search_sample(spark, facts["d"]).collect()]
    b = [tuple(r) for r in A.stratified_search_sample(spark, facts["d"]).collect()]
    assert sorted(a) == sorted(b)
    assert Counter(r[1] for r in a) == {k: min(100, n) for k, n in by_dom.items()}
    for hid, dom, kw, ref in a:
        s = facts["searches"][hid]
        assert (dom, kw, ref) == (s["dom"], s["kw"], s["referrer"])
    other = {r[0] for r in A.stratified_search_sample(spark, facts["d"], seed=7).collect()}
    assert other != {r[0] for r in a} or all(n <= 100 for n in by_dom.values())


def test_cart_abandonment(spark, facts):
    hits = [h for h in facts["js"].values() if h["ip"] is not None and h["hit_time_gmt"] is not None]
    by_ip = defaultdict(list)
    for h in sorted(hits, key=lambda h: (h["hit_time_gmt"], h["hit_id"])):
        by_ip[h["ip"]].append(h)
    stats = defaultdict(lambda: [0, 0])
    for seq in by_ip.values():
        sessions, prev = [], None
        for h in seq:
            if prev is None or h["hit_time_gmt"] - prev > 1800:
                sessions.append([])
            sessions[-1].append(h)
            prev = h["hit_time_gmt"]
        for s in sessions:
            codes = lambda h: [c.strip(model.WS) for c in (h["event_list"] or "").split(",")] if h["event_list"] else []
            if not any("12" in codes(h) for h in s):
                continue
            first = s[0]
            entry = model.registrable(model.host_of(first["referrer"]), facts["rules"]) if first["is_search"] else None
            stats[entry][0] += 1
            stats[entry][1] += not any(h["is_purchase"] for h in s)
    got = {r[0]: tuple(r[1:]) for r in A.cart_abandonment(spark, facts["d"]).collect()}
    assert got == {k: (a, b, b / a) for k, (a, b) in stats.items()}


def test_page_rank_matches_power_iteration(spark, facts):
    hits = model.typed(facts["rows"])
    nodes = sorted({h["page_url"] for h in hits if h["page_url"] is not None})
    idx = {u: i for i, u in enumerate(nodes)}
    by_ip = defaultdict(list)
    for h in hits:
        if h["ip"] is not None:
            by_ip[h["ip"]].append(h)
    w = np.zeros((len(nodes), len(nodes)))
    for seq in by_ip.values():
        seq.sort(key=lambda h: (h["hit_time_gmt"] is not None, h["hit_time_gmt"] or 0, h["hit_id"]))
        for a, b in zip(seq, seq[1:]):
            if a["page_url"] and b["page_url"] and a["page_url"] != b["page_url"]:
                w[idx[a["page_url"]], idx[b["page_url"]]] += 1
    n, out = len(nodes), w.sum(1)
    p = np.where(out[:, None] > 0, w / np.maximum(out[:, None], 1), 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * r @ p
    got = {x.page_url: (x.score, x.out_weight) for x in A.page_transition_rank(spark, facts["d"]).collect()}
    assert set(got) == set(nodes)
    for u in nodes:
        assert got[u][0] == pytest.approx(r[idx[u]], abs=1e-9)
        assert got[u][1] == int(out[idx[u]])


def exact_report(facts):
    out = defaultdict(Decimal)
    for sid, p in facts["credit"].items():
        s = facts["searches"][sid]
        out[(s["dom"], s["kw"])] += facts["value"](p) if p is not None else Decimal(0)
    return out


def test_rank_and_top_keywords(spark, facts):
    from searchcredit.plans import report as R

    rep = exact_report(facts)
    order = sorted(rep, key=lambda k: (-rep[k], k[0], k[1]))
    expected = [(i + 1, *k, float(rep[k])) for i, k in enumerate(order)]
    assert [tuple(r) for r in R.rank_report(spark, facts["d"]).orderBy("rank_no").collect()] == expected
    assert [tuple(r) for r in R.top_keywords(spark, facts["d"]).orderBy("rank_no").collect()] == expected[:20]
    per = defaultdict(list)
    for k in sorted(rep, key=lambda k: (-rep[k], k[1])):
        per[k[0]].append(k)
    want = {(dom, i + 1): (k[1], float(rep[k])) for dom, ks in per.items() for i, k in enumerate(ks[:5])}
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.top_keywords_per_engine(spark, facts["d"]).collect()}
    assert got == want


def test_rank_without_checkpoint_folder_matches(spark, facts, monkeypatch):
    from searchcredit import config
    from searchcredit.plans import report as R

    with_ckpt = [tuple(r) for r in R.rank_report(spark, facts["d"]).orderBy("rank_no").collect()]
    monkeypatch.setattr(config, "has_checkpoint_dir", lambda s: False)
    without = [tuple(r) for r in R.rank_report(spark, facts["d"]).orderBy("rank_no").collect()]
    assert with_ckpt == without


def test_engine_daily_trend(spark, facts):
    searches, revenue = Counter(), defaultdict(Decimal)
    for sid, p in facts["credit"].items():
        s = facts["searches"][sid]
        day = day_of(s["hit_time_gmt"])
        if day is None:
            continue
        searches[(day, s["dom"])] += 1
        revenue[(day, s["dom"])] += facts["value"](p) if p is not None else Decimal(0)
    want = {}
    for (day, dom), n in searches.items():
        week = sum((v for (d2, o), v in revenue.items() if o == dom and 0 <= (day - d2).days <= 6), Decimal(0))
        want[(day, dom)] = (n, float(revenue[(day, dom)]), float(week))
    got = {(r[0], r[1]): tuple(r[2:]) for r in A.engine_daily_trend(spark, facts["d"]).collect()}
    assert got == want
