"""The running report against the batch report, over made-up hits that arrive in random order."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from test_streaming import B, G, hit, land, lookups

from searchcredit.operators.credit_changes import credit_changes, neighbourhood, report_touches
from searchcredit.operators.journeys import visitor_hits
from searchcredit.operators.report import keyword_revenue_exact, report_lines
from searchcredit.sources.tables import scan_hits
from searchcredit.streaming import running_report

DOMAINS = ["google.com", "bing.com", "yahoo.com"]
DAY = 86_400


def made_up_hits(n, files, seed):
    """Few visitors and times, so that files interleave; odd times, lists and visitors included."""
    rng = random.Random(seed)
    referrers = [G, B, "http://search.yahoo.com/?p=mug", "https://shop.example.com/", None, ""]
    times = [*range(0, 6 * DAY, DAY // 3), "", "x", 1772323200000, 1772323209000]
    items = ["Home;Tent;1;10.25;", "A;B;1;0.123456789012345678;", "A;B;2;3;,A;C;1;0.5;", "A;B;x;3;", None, ""]
    return [
        hit(i, f"input/{rng.randrange(files)}.tsv", rng.choice(times), rng.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", ""]),
            rng.choice(["1", "2", "", "1"]), rng.choice(referrers), rng.choice(items))
        for i in range(n)
    ]


def batch_report(spark, landing, engines, rules):
    vhits = visitor_hits(scan_hits(spark.read.parquet(landing)), DOMAINS, "referrer", "product_list")
    rows = keyword_revenue_exact(report_lines(vhits, engines, rules)[0])
    return {tuple(r) for r in rows.select("search_engine_domain", "search_keyword", "_exact").collect()}


def test_every_arrival_gives_the_batch_report(spark, scratch_dir):
    engines, rules = lookups(spark)
    landing, state, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "state", "ckpt"))
    rows = made_up_hits(160, 4, seed=5)
    for i in range(4):
        land(spark, [r for r in rows if r[1] == f"input/{i}.tsv"], landing)
        running_report.continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
        got = {tuple(r) for r in spark.read.parquet(f"{state}/report").collect()}
        assert got == batch_report(spark, landing, engines, rules)


def test_a_batch_cut_short_counts_once(spark, scratch_dir, monkeypatch):
    engines, rules = lookups(spark)
    landing, state, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "state", "ckpt"))
    rows = made_up_hits(60, 2, seed=6)
    land(spark, [r for r in rows if r[1] == "input/0.tsv"], landing)
    running_report.continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    land(spark, [r for r in rows if r[1] == "input/1.tsv"], landing)
    run = running_report.run_stream

    def stopped_at_the_end(stream, handler, *args):
        def handle(batch, batch_id):
            handler(batch, batch_id)
            raise RuntimeError("stopped")

        run(stream, handle, *args)

    monkeypatch.setattr(running_report, "run_stream", stopped_at_the_end)
    with pytest.raises(Exception, match="stopped"):
        running_report.continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    monkeypatch.undo()
    running_report.continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    assert {tuple(r) for r in spark.read.parquet(f"{state}/report").collect()} == batch_report(spark, landing, engines, rules)


def test_a_small_batch_reads_little_of_a_long_history(spark):
    engines, rules = lookups(spark)
    history = [hit(i, "f", 600 * i, "10.0.0.1", "1" if i % 2 else "", None if i % 2 else G, "A;B;1;1;") for i in range(1440)]
    history += [hit(5000 + i, "f", 600 * i, "10.0.0.2", "", B) for i in range(1440)]
    late = [hit(9000, "g", 4 * DAY + 10, "10.0.0.1", "", B)]
    schema = spark.createDataFrame([], "hit_id long, source_file string").schema
    for name in ("hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "geo_city", "geo_region", "geo_country",
                 "pagename", "page_url", "product_list", "referrer"):
        schema = schema.add(name, "string")
    known, new = (
        report_touches(visitor_hits(scan_hits(spark.createDataFrame(x, schema)), DOMAINS, "referrer", "product_list"), engines, rules)
        for x in (history, late)
    )
    near = neighbourhood(known, new, [4])
    # One visitor's 144 rows of day 4, two rows for each of the nine other days, and the new one.
    assert near.count() == 144 + 2 * 9 + 1
    # The new search takes over the credit of the purchase after it.
    changes = credit_changes(near).groupBy("search_engine_domain").agg(F.sum("revenue").cast("int")).collect()
    assert {tuple(r) for r in changes} == {("google.com", -1), ("bing.com", 1)}
