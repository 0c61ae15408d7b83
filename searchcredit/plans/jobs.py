"""Batch jobs that write their results, runnable with spark-submit.

``search_revenue_job`` is the report run end to end: read the hits by column
name (failing if a required column is missing), set aside malformed credited
items with their hit ids, write the ordered report as one dated
tab-separated file under ``output/``, and show the first 20 rows.

    spark-submit --py-files searchcredit.zip searchcredit/plans/jobs.py --hits <hit_log path> \\
        --engines <search_engines path> --rules <suffix_rules path> \\
        --root <output root> --run-date 2026-04-01
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import materialize, scratch_path
from searchcredit.operators import quality as Q
from searchcredit.operators.report import keyword_revenue_exact, report_lines, revenue_order
from searchcredit.plans.inputs import ReportInputs, load_inputs
from searchcredit.plans.quality import SPAN_END, SPAN_START
from searchcredit.sources.report_file import read_report_file, write_report_file
from searchcredit.sources.tables import holds_tsv, read_hit_tsv

DEFAULT_REPORT_NAME = "search_revenue"


def run_report(
    inp: ReportInputs, root: str, run_date: dt.date, report_name: str = DEFAULT_REPORT_NAME, *, preview: int = 20
) -> tuple[str, DataFrame]:
    """Run the report and write its outputs under ``root``; return the report file path and the ordered report."""
    lines, items = report_lines(inp.visitors("referrer", "product_list"), inp.engines, inp.rules)
    malformed = items.where(F.col("is_malformed")).select(
        "purchase_hit_id", "item_no", "product", "search_hit_id"
    )
    # Each run adds its own quarantine folder; nothing earlier is removed.
    malformed.write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/quarantine/{run_date:%Y-%m-%d}_{report_name}/run-{uuid.uuid4().hex[:12]}"
    )
    ordered = materialize(keyword_revenue_exact(lines)).orderBy(*revenue_order())
    path = write_report_file(ordered, root, run_date, report_name)
    report = ordered.select("search_engine_domain", "search_keyword", "revenue")
    report.show(preview, truncate=False)
    return path, report


def search_revenue_job(
    inp: ReportInputs, root: str, run_date: dt.date, report_name: str = DEFAULT_REPORT_NAME, *, preview: int = 20
) -> str:
    """Run the report and write its outputs under ``root``; return the report file path."""
    return run_report(inp, root, run_date, report_name, preview=preview)[0]


def search_revenue_report(
    spark: SparkSession, data_dir: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """The whole report run: malformed credited items set aside, the dated file written, its first rows shown.

    Returns the ordered report. Without ``root``, the outputs go to a fresh folder under ``spark.checkpoint.dir``.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    return run_report(load_inputs(spark, data_dir), root or scratch_path(spark, "report"), run_date)[1]


def write_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: dt.date | None = None,
    report_name: str = DEFAULT_REPORT_NAME,
) -> DataFrame:
    """Write the report file for ``run_date`` (default: today, UTC) and return its lines.

    Without ``root`` the file goes to a fresh folder under the session's
    checkpoint folder (``spark.checkpoint.dir``), which must then be set.
    """
    root = root or scratch_path(spark, "report")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    inp = load_inputs(spark, data_dir)
    lines, _ = report_lines(inp.visitors("referrer", "product_list"), inp.engines, inp.rules)
    ordered = keyword_revenue_exact(lines).orderBy(*revenue_order())
    path = write_report_file(ordered, root, run_date, report_name)
    return read_report_file(spark, path)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Search keyword revenue report")
    ap.add_argument("--hits", required=True, help="hit log: Parquet table or headered TSV files")
    ap.add_argument("--engines", required=True, help="search engine registry (Parquet)")
    ap.add_argument("--rules", required=True, help="public-suffix rules (Parquet)")
    ap.add_argument("--root", required=True, help="output root; the report goes to <root>/output/")
    ap.add_argument("--run-date", default=None, help="yyyy-MM-dd (default: today, UTC)")
    ap.add_argument("--report-name", default=DEFAULT_REPORT_NAME)
    ap.add_argument("--multi-line", action="store_true", help="TSV fields may hold quoted line breaks")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName("search-revenue-report").getOrCreate()
    if holds_tsv(spark, a.hits):
        hits = read_hit_tsv(spark, a.hits, multi_line=a.multi_line)
    else:
        hits = spark.read.parquet(a.hits)
    inp = ReportInputs(hits=hits, engines=spark.read.parquet(a.engines), rules=spark.read.parquet(a.rules))
    run_date = dt.date.fromisoformat(a.run_date) if a.run_date else dt.datetime.now(dt.timezone.utc).date()
    print(search_revenue_job(inp, a.root, run_date, a.report_name))


def quarantine_job(
    hits: DataFrame, root: str, run_name: str, span: tuple[dt.date, dt.date] | None = None
) -> tuple[str, str]:
    """Split raw hits into a quarantine table (every failed check, with all the
    hit's columns and the check name) and a clean table of hits failing
    nothing; return both paths. Each run writes its own folders."""
    start, end = span or (SPAN_START, SPAN_END)
    flags = Q.check_flags(hits, start, end)
    base = f"{root.rstrip('/')}/{run_name}-{uuid.uuid4().hex[:12]}"
    quarantine, clean = f"{base}/quarantine", f"{base}/clean"
    Q.quarantine_rows(flags).write.mode("errorifexists").partitionBy("check_name").parquet(quarantine)
    Q.clean_rows(flags).write.mode("errorifexists").parquet(clean)
    return quarantine, clean


def quarantine_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the quarantine and clean hits tables, and return one row per (hit, failed check) of the former.

    Without ``root``, they go to a fresh folder under ``spark.checkpoint.dir``.
    """
    quarantine, _ = quarantine_job(load_inputs(spark, data_dir).hits, root or scratch_path(spark, "hit-checks"), "hits")
    schema = "hit_id bigint, source_file string, check_name string"
    return spark.read.schema(schema).parquet(quarantine).select("hit_id", "check_name", "source_file")


if __name__ == "__main__":
    main()
