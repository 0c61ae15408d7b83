"""The report's history against one full report per day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from urllib.parse import unquote_plus

import model as M
import pytest

from searchcredit.operators.history import credit_periods
from searchcredit.plans import history
from searchcredit.plans.inputs import load_inputs
from searchcredit.sources.tables import read_table

DAYS = 11
HITS = "visitor string, ip string, t long, hit_id long, is_search boolean, is_purchase boolean, arrived int"


def plain_credit(rows, day):
    """Purchase -> search, over the rows that have arrived by ``day``."""
    visitors = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[6] <= day and (r[4] or r[5]):
            visitors[r[0]].append(r)
    credit = {}
    for touches in visitors.values():
        touches.sort(key=lambda r: (r[2] is not None, r[2] or 0, r[3]))
        for previous, r in zip([None, *touches], touches):
            if r[5] and r[4]:
                credit[r[3]] = r[3]
            elif r[5] and previous and previous[4] and not previous[5]:
                credit[r[3]] = previous[3]
    return credit


@pytest.mark.parametrize("width", [50, 100_000])
def test_credit_on_every_day_equals_a_fresh_computation(spark, width):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        ip = rng.choice(["busy", "busy", "b", "c", None])
        t = rng.choice([None, *range(0, 400, 7)])
        # Visitor c's hits arrive in order; the others' in any order.
        day = rng.randrange(DAYS) if ip != "c" else (t or 0) * DAYS // 400
        rows.append((ip or "", ip, t, i, rng.choice([True, True, False, None]), rng.random() < 0.4, day))
    periods = credit_periods(spark.createDataFrame(rows, HITS), DAYS, width=width).collect()
    for day in range(DAYS):
        valid = [(r.purchase_hit_id, r.search_hit_id) for r in periods if r.since <= day and (r.until is None or day < r.until)]
        assert len(valid) == len(dict(valid))
        assert dict(valid) == plain_credit(rows, day)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_valid_on_a_day_are_its_report(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    hits, engines, rules, notices = (
        [r.asDict() for r in read_table(spark, data_dir, name).collect()]
        for name in ("hit_log", "search_engines", "suffix_rules", "file_arrivals")
    )
    arrived = {}
    for n in notices:
        if (n["event_name"] or "").startswith("ObjectCreated:") and n["event_time"] and n["object_key"]:
            key = unquote_plus(n["object_key"])
            arrived[key] = min(arrived.get(key, dt.date.max), n["event_time"].date())
    periods = history.revenue_periods(load_inputs(spark, data_dir), read_table(spark, data_dir, "file_arrivals")).collect()

    first, last = min(arrived.values()), max(arrived.values())
    for day in (first + dt.timedelta(n) for n in range((last - first).days + 1)):
        present = [h for h in hits if arrived.get(h["source_file"], dt.date.max) <= day]
        expected, _ = M.report(present, engines, [r["rule"] for r in rules])
        valid = [r for r in periods if r.valid_from <= day and (r.valid_to is None or day <= r.valid_to)]
        assert {(r.search_engine_domain, r.search_keyword): r.revenue for r in valid} == expected
        assert len(valid) == len(expected)

    runs = defaultdict(list)
    for r in sorted(periods, key=lambda r: r.valid_from):
        runs[r.search_engine_domain, r.search_keyword].append(r)
    for run in runs.values():
        assert run[-1].valid_to is None
        for a, b in zip(run, run[1:]):
            assert a.valid_to + dt.timedelta(1) == b.valid_from and a.revenue != b.revenue


def test_without_notices_there_is_no_history(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    none = read_table(spark, data_dir, "file_arrivals").limit(0)
    assert history.revenue_periods(load_inputs(spark, data_dir), none).count() == 0
