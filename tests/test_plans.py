"""Shape of the physical plans: no Python evaluation, pruned scans, visitor
windows keyed by time bucket, and per-task limits for top-k queries."""

from __future__ import annotations

import os
import re

import pytest

from searchcredit.plans import analytics, report


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "query", [report.search_revenue_report, report.build_journeys, report.attribute_last_search, report.keyword_lines]
)
def test_report_path_runs_without_python(spark, sf, query):
    plan = plan_of(query(spark, sf))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_flagship_reads_only_needed_columns(spark, sf):
    plan = plan_of(report.search_revenue_report(spark, sf))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    hit_scans = [s for s in schemas if "referrer" in s or "ip:" in s]
    assert hit_scans
    for cols in hit_scans:
        for unused in ("user_agent", "geo_city", "pagename", "page_url", "date_time"):
            assert unused not in cols


def test_hit_level_windows_are_keyed_by_time_bucket(spark, sf):
    plan = plan_of(report.number_journeys(spark, sf))
    hit_windows = [w for w in re.findall(r"windowspecdefinition\(([^)]*)\)", plan) if "hit_id" in w]
    assert hit_windows
    assert all("_b" in w for w in hit_windows)


@pytest.mark.parametrize("query", [analytics.top_keywords_per_engine, analytics.stratified_search_sample])
def test_per_group_top_k_is_limited_per_task(spark, sf, query):
    assert "WindowGroupLimit" in plan_of(query(spark, sf))


def test_top_keywords_is_a_distributed_take_ordered(spark, sf):
    assert "TakeOrderedAndProject" in plan_of(report.top_keywords(spark, sf))
