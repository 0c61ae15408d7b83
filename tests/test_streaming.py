"""Stream jobs over small landed files: per-file reports, restarts, the
continuous report, hourly counts and clean landing, against worked-out results."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from searchcredit.streaming.running_report import continuous_revenue_report

ENGINES = [("google.com", "q"), ("bing.com", "q"), ("yahoo.com", "p")]
RULES = ["com", "au", "com.au"]
COLS = ["hit_id", "source_file", "hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "geo_city",
        "geo_region", "geo_country", "pagename", "page_url", "product_list", "referrer"]


def hit(i, f, t, ip, ev, ref, pl=None):
    row = dict.fromkeys(COLS)
    row.update(hit_id=i, source_file=f, hit_time_gmt=str(t), ip=ip, event_list=ev, referrer=ref, product_list=pl)
    return tuple(row[c] for c in COLS)


def lookups(spark):
    engines = spark.createDataFrame(ENGINES, "domain string, query_param string")
    rules = spark.createDataFrame([(r, "ICANN") for r in RULES], "rule string, section string")
    return engines, rules


# Made-up hits in three export files; a journey spans files 1 and 2, and
# file 3 is not an export file (upper-case suffix).
FILE1 = "input/e/hits_01.tsv"
FILE2 = "input/e/hits_02.tsv"
OTHER = "input/e/hits_03.TSV"
G = "http://www.google.com/search?q=Tent"
B = "http://www.bing.com/search?q=lamp"
ROWS = [
    hit(1, FILE1, 1000, "10.0.0.1", "2", G),
    hit(2, FILE1, 1010, "10.0.0.1", "1", "https://shop.example.com/", "Home;Tent;2;10.00;"),
    hit(3, FILE1, 1020, "10.0.0.2", "", B),
    hit(4, FILE2, 2000, "10.0.0.2", "1", None, "Home;Lamp;1;5.50;"),
    hit(5, FILE2, 2010, "10.0.0.3", "1", G, "Home;Tent;1;;,Home;Mug;1;2;"),
    hit(6, OTHER, 3000, "10.0.0.4", "1", G, "Home;Tent;1;99;"),
    hit(7, FILE2, 1000, "10.0.0.1", "2", G),
]


def land(spark, rows, path):
    schema = ", ".join(f"{c} {'long' if c == 'hit_id' else 'string'}" for c in COLS)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_continuous_report_spans_files(spark, scratch_dir):
    engines, rules = lookups(spark)
    landing, state, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "state", "ckpt"))
    # Files arrive out of time order: the late file holds an earlier search.
    land(spark, [r for r in ROWS if r[1] == FILE2], landing)
    continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    land(spark, [r for r in ROWS if r[1] != FILE2], landing)
    continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    continuous_revenue_report(spark, landing, engines, rules, state, ckpt)
    got = {tuple(r[:2]): float(r[2]) for r in spark.read.parquet(f"{state}/report").collect()}
    # Across files: 10.0.0.1 searches at 1000 (twice: hits 1 and 7) and buys
    # at 1010, so the later of the two tied-time searches (hit 7) earns 20;
    # bing's search at 1020 earns hit 4's 5.50; hit 5 credits itself 2; the
    # file outside input/*.tsv still feeds the continuous report.
    assert got == {("google.com", "tent"): 20.0 + 2.0 + 99.0, ("bing.com", "lamp"): 5.5}
