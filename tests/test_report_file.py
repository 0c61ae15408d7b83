"""The dated report file: quoting, rounding, replacement and the empty report."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from searchcredit.sources.report_file import read_report_file, write_report_file

SCHEMA = "search_engine_domain string, search_keyword string, _exact decimal(38,12)"


def test_round_trip_with_awkward_fields(spark, scratch_dir):
    # Keywords made up for the test: a tab, quotes, a line break, an empty one.
    rows = [
        ("google.com", "tab\there", Decimal("10.005")),
        ("google.com", 'say "hi"', Decimal("2.004")),
        ("bing.com", "two\nlines", Decimal("-1.005")),
        ("", "", Decimal("0")),
        ("yahoo.com", "  spaced  ", Decimal("12345678.995")),
    ]
    df = spark.createDataFrame(rows, SCHEMA).orderBy("_exact")
    path = write_report_file(df.orderBy(df["_exact"].desc()), scratch_dir, dt.date(2026, 4, 1), "kw")
    assert path.endswith("/output/2026-04-01_kw.tab")
    text = open(path, encoding="utf-8").read()
    assert text.startswith("search_engine_domain\tsearch_keyword\trevenue\n")
    assert '"say ""hi"""' in text and '"tab\there"' in text
    back = [tuple(r) for r in read_report_file(spark, path).collect()]
    assert back == [
        (1, "yahoo.com", "  spaced  ", "12345679.00"),
        (2, "google.com", "tab\there", "10.01"),
        (3, "google.com", 'say "hi"', "2.00"),
        (4, "", "", "0.00"),
        (5, "bing.com", "two\nlines", "-1.01"),
    ]


def test_rerun_replaces_and_empty_report_has_header(spark, scratch_dir):
    day = dt.date(2026, 4, 2)
    full = spark.createDataFrame([("google.com", "a", Decimal(1))], SCHEMA)
    write_report_file(full, scratch_dir, day, "kw")
    path = write_report_file(spark.createDataFrame([], SCHEMA), scratch_dir, day, "kw")
    assert open(path).read() == "search_engine_domain\tsearch_keyword\trevenue\n"
    assert read_report_file(spark, path).count() == 0
    assert sorted(os.listdir(os.path.join(scratch_dir, "output"))) in (
        ["2026-04-02_kw.tab"],
        [".2026-04-02_kw.tab.crc", "2026-04-02_kw.tab"],
    )
