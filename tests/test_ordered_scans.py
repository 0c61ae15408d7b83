"""The bucketed ordered scans give the same answer for every bucket width,
including widths that split each visitor into many buckets."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
import pytest

import model
from searchcredit.operators import journeys as J
from searchcredit.operators.attribution import credit_pairs
from searchcredit.sources.tables import scan_hits

DOMAINS = ["google.com", "bing.com", "yahoo.com"]


def synthetic_hits(n=600, seed=7):
    """Made-up hits: three visitors (one very busy), a blank ip, shared
    seconds, unreadable times and repeated rows."""
    rnd = random.Random(seed)
    refs = ["http://www.google.com/?q=a", "http://www.bing.com/?q=b", None, "", "https://shop.example.com/"]
    events = ["1", "2", "12", None, "", "01", "1,200"]
    rows = []
    for i in range(n):
        ip = rnd.choice(["10.0.0.1"] * 6 + ["10.0.0.2", "10.0.0.3", "", None])
        t = str(1772323200 + rnd.randrange(0, 7200)) if rnd.random() > 0.05 else rnd.choice([None, "", "-"])
        rows.append(
            {
                "hit_id": i + 1,
                "source_file": "input/a.tsv",
                **{c: None for c in model.EXPORT},
                "hit_time_gmt": t,
                "ip": ip,
                "event_list": rnd.choice(events),
                "referrer": rnd.choice(refs),
                "product_list": "Home;Mug;1;2.50;",
            }
        )
    rows.append(dict(rows[10], hit_id=n + 1))
    return rows


def to_df(spark, rows):
    cols = ["hit_id", "source_file"] + model.EXPORT
    schema = "hit_id long, source_file string, " + ", ".join(f"{c} string" for c in model.EXPORT)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


@pytest.mark.parametrize("width", [1, 7, 600, 10**12])
def test_journeys_and_ranks_for_any_bucket_width(spark, width):
    rows = synthetic_hits()
    expected = model.journeys(rows, DOMAINS)
    vh = J.visitor_hits(scan_hits(to_df(spark, rows)), DOMAINS, "referrer", "product_list")
    got = {r.hit_id: (r.journey_num, r.event_seq_no) for r in J.rank_in_journey(vh, width=width).collect()}
    assert got == {h: (v["journey_num"], v["event_seq_no"]) for h, v in expected.items()}


@pytest.mark.parametrize("width", [1, 13, 600])
def test_credit_for_any_bucket_width(spark, width):
    rows = synthetic_hits(seed=11)
    _, credit = model.attribution(rows, DOMAINS)
    vh = J.visitor_hits(scan_hits(to_df(spark, rows)), DOMAINS, "referrer", "product_list")
    got = {r.search_hit_id: r.purchase_hit_id for r in credit_pairs(vh, width=width).collect()}
    assert got == {s: p["hit_id"] for s, p in credit.items() if p is not None}


def test_busy_visitor_of_shared_tables_is_split_across_buckets(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(d, "hit_log.parquet")).to_pylist()
    expected = model.journeys(rows, DOMAINS)
    vh = J.visitor_hits(scan_hits(to_df(spark, rows)), DOMAINS)
    got = {r.hit_id: r.journey_num for r in J.number_journeys(vh, width=5).collect()}
    assert got == {h: v["journey_num"] for h, v in expected.items()}


@pytest.mark.parametrize("width", [1, 600, 10**12])
def test_touch_only_credit_equals_join_form(spark, width):
    """The touch-only journeys and credit agree with the journeys table joined
    to the previous-touch credit pairs, for any bucket width."""
    from searchcredit.operators.attribution import attribute_last_search

    rows = synthetic_hits(seed=5)
    vh = J.visitor_hits(scan_hits(to_df(spark, rows)), DOMAINS, "referrer", "product_list")
    touch = J.touch_journeys(vh, width=width)
    fast = {tuple(r) for r in touch.where("is_search").select(
        "hit_id", "ip", "journey_num", "referrer", "purchase_hit_id", "credited_product_list").collect()}
    joined = attribute_last_search(J.search_touches(J.build_journeys(vh, width=width)), credit_pairs(vh, width=width))
    assert fast == {tuple(r) for r in joined.collect()}
    _, credit = model.attribution(rows, DOMAINS)
    assert {r[0]: r[4] for r in fast} == {s: (p["hit_id"] if p else None) for s, p in credit.items()}


@pytest.mark.parametrize("width", [1, 600, 10**12])
def test_last_of_class_equals_rank_one(spark, width):
    rows = synthetic_hits(seed=9)
    vh = J.visitor_hits(scan_hits(to_df(spark, rows)), DOMAINS)
    ranked = {r.hit_id: (r.journey_num, r.event_seq_no == 1) for r in J.rank_in_journey(vh, width=width).collect()}
    last = {r.hit_id: (r.journey_num, r.last_of_class) for r in J.last_of_class(vh, width=width).collect()}
    assert last == ranked


def test_journey_numbers_sort_whole_rows_once(spark):
    rows = spark.createDataFrame([("a", 1, 1, True)], "visitor string, t long, hit_id long, is_purchase boolean")
    plan = J.number_journeys(rows)._jdf.queryExecution().optimizedPlan().toString()
    # One window over the rows, one over the table of time buckets.
    assert plan.count("Window [") == 2


@pytest.mark.parametrize("scan", [J.rank_in_journey, J.last_of_class])
def test_journey_ranks_sort_whole_rows_in_one_order(spark, scan):
    rows = spark.createDataFrame([("a", 1, 1, True, None)], "visitor string, t long, hit_id long, is_purchase boolean, is_search boolean")
    plan = scan(rows)._jdf.queryExecution().optimizedPlan().toString()
    orders = {re.sub(r"#\d+L?", "", o) for o in re.findall(r"Window \[.*\], \[[^\]]*\], (\[[^\]]*hit_id[^\]]*\])", plan)}
    assert orders == {"[t DESC NULLS LAST, hit_id DESC NULLS LAST]"}
