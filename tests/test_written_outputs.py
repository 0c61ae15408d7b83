"""Queries that also write what they find."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from searchcredit.functions.text import parse_epoch_seconds
from searchcredit.plans import jobs, report


def test_report_run_writes_its_outputs(spark, data_root, scratch_dir, capfd):
    folder = os.path.join(data_root, "odd")
    rows = jobs.search_revenue_report(spark, folder, scratch_dir, dt.date(2026, 4, 1)).collect()
    assert rows == report.search_revenue_report(spark, folder).collect()
    with open(f"{scratch_dir}/output/2026-04-01_search_revenue.tab", encoding="utf-8") as file:
        assert file.readline() == "search_engine_domain\tsearch_keyword\trevenue\n"
    [bad] = glob.glob(f"{scratch_dir}/quarantine/2026-04-01_search_revenue/run-*")
    assert spark.read.parquet(bad).count() == report.malformed_credited_items(spark, folder).count()


@pytest.mark.parametrize(
    "text, expected", [("12", 12), (" 12\n", 12), ("-5", -5), ("\x0112", None), ("12\x00", None), ("+1", None), ("1\n2", None), ("١", None), ("-", None)]
)
def test_a_time_is_digits_only(spark, text, expected):
    assert spark.range(1).select(parse_epoch_seconds(F.lit(text))).first()[0] == expected
