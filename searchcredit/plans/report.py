"""Queries of the search keyword revenue report and its stages.

Each function takes a SparkSession and a folder of Parquet tables
(``hit_log``, ``search_engines``, ``suffix_rules``) and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.text import blank_to_null
from searchcredit.operators import journeys as J
from searchcredit.operators.attribution import credit_pairs
from searchcredit.operators.domains import with_query_param, with_registrable_domain
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.products import explode_items, with_item_revenue
from searchcredit.operators.report import (
    REPORT_KEYS,
    attributed_products as _attributed_products,
    keyword_lines as _op_keyword_lines,
    keyword_revenue_exact,
    ordered_report,
    rank_report as _rank_report,
    report_lines,
    search_rows,
    top_keywords as _top_keywords,
)
from searchcredit.operators.sessions import number_sessions
from searchcredit.plans.inputs import ReportInputs, load_inputs
from searchcredit.sources.tables import scan_hits as _scan


# ----------------------------------------------------------------- scan and flags


def scan_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hit rows as typed hits ('' as NULL, hit time as bigint)."""
    return _scan(load_inputs(spark, data_dir).hits)


def flag_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, is_purchase for every hit."""
    return J.flag_purchases(load_inputs(spark, data_dir).hits)


def flag_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, is_search (three-valued) for every hit."""
    inp = load_inputs(spark, data_dir)
    return J.flag_searches(inp.hits, inp.domains)


# ----------------------------------------------------------------- journeys


def number_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, ip, journey_num for every hit."""
    inp = load_inputs(spark, data_dir)
    return J.number_journeys(inp.visitors()).select("hit_id", "ip", "journey_num")


def rank_in_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, event_seq_no (newest first within journey and search class)."""
    inp = load_inputs(spark, data_dir)
    return J.rank_in_journey(inp.visitors()).select("hit_id", "event_seq_no")


def mark_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, journey_num with -1 for every search but the journey's last."""
    inp = load_inputs(spark, data_dir)
    return J.mark_superseded(J.last_of_class(inp.visitors())).select("hit_id", "journey_num")


def journey_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, keep: whether the hit survives into the journeys table."""
    inp = load_inputs(spark, data_dir)
    return J.last_of_class(inp.visitors()).select("hit_id", J.endpoint_flag().alias("keep"))


def _journeys(inp: ReportInputs) -> DataFrame:
    return J.build_journeys(inp.visitors("referrer", "product_list"))


def build_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The journeys table of kept hits."""
    return _journeys(load_inputs(spark, data_dir))


def _touches(inp: ReportInputs) -> DataFrame:
    return J.touch_journeys(inp.visitors("referrer", "product_list"))


def search_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search of the journeys table, superseded ones included."""
    return J.search_touches(_touches(load_inputs(spark, data_dir)))


def purchase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase of the journeys table."""
    return J.purchase_hits(_touches(load_inputs(spark, data_dir)))


# ----------------------------------------------------------------- attribution


def attribute_last_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search touch with the purchase credited to it (or NULLs)."""
    t = _touches(load_inputs(spark, data_dir)).where(F.col("is_search"))
    return t.select(
        "hit_id", "ip", "journey_num", "referrer", "purchase_hit_id",
        F.col("credited_product_list").alias("product_list"),
    )


def _attributed(inp: ReportInputs) -> DataFrame:
    vh = inp.visitors("referrer", "product_list")
    searches = search_rows(vh.withColumn("referrer", blank_to_null("referrer")))
    return _attributed_products(searches, credit_pairs(vh))


def attributed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search with the items of its credited purchase, or one NULL item."""
    return _attributed(load_inputs(spark, data_dir)).select("hit_id", "item_no", "referrer", "product")


# ----------------------------------------------------------------- referrer parsing


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, host, registrable_domain of every non-blank referrer."""
    inp = load_inputs(spark, data_dir)
    hits = inp.hits.where(F.col("referrer").isNotNull() & (F.col("referrer") != "")).select("hit_id", "referrer")
    return with_registrable_domain(hits, "referrer", inp.rules).select("hit_id", "host", "registrable_domain")


def engine_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, search_engine_domain, query_param of every search."""
    inp = load_inputs(spark, data_dir)
    s = search_rows(inp.visitors("referrer"))
    d = with_registrable_domain(s, "referrer", inp.rules, host_out="_h", domain_out="search_engine_domain")
    return with_query_param(d, inp.engines).select("hit_id", "search_engine_domain", "query_param")


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, search_engine_domain, search_keyword of every search."""
    inp = load_inputs(spark, data_dir)
    s = search_rows(inp.visitors("referrer"))
    return with_engine_and_keyword(s, inp.engines, inp.rules).select(
        "hit_id", "search_engine_domain", "search_keyword"
    )


# ----------------------------------------------------------------- products and lines


def _purchases(inp: ReportInputs) -> DataFrame:
    return inp.visitors("product_list").where(F.col("is_purchase"))


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, item_no, product for every purchase's product list."""
    inp = load_inputs(spark, data_dir)
    return explode_items(_purchases(inp).select("hit_id", "product_list")).select("hit_id", "item_no", "product")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """hit_id, item_no, revenue (NULL when malformed), is_malformed per purchased item."""
    inp = load_inputs(spark, data_dir)
    items = explode_items(_purchases(inp).select("hit_id", "product_list"))
    return with_item_revenue(items, "product", lenient=False).select(
        "hit_id", "item_no", F.col("revenue").cast("double").alias("revenue"), "is_malformed"
    )


def _keyword_lines_of(inp: ReportInputs) -> DataFrame:
    return _op_keyword_lines(_attributed(inp), inp.engines, inp.rules)


def keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per attributed product: domain, keyword, revenue, is_malformed."""
    lines = _keyword_lines_of(load_inputs(spark, data_dir))
    return lines.select(
        "hit_id", "item_no", *REPORT_KEYS, F.col("revenue").cast("double").alias("revenue"), "is_malformed"
    )


# ----------------------------------------------------------------- the report


def report_exact(inp: ReportInputs) -> DataFrame:
    """Report rows with their exact decimal sum in ``_exact``."""
    lines, _ = report_lines(inp.visitors("referrer", "product_list"), inp.engines, inp.rules)
    return keyword_revenue_exact(lines)


def keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per engine domain and keyword (unordered)."""
    return report_exact(load_inputs(spark, data_dir)).select(*REPORT_KEYS, "revenue")


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with rank_no in report order."""
    return _rank_report(report_exact(load_inputs(spark, data_dir)))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best report rows, as the report preview shows them."""
    return _top_keywords(report_exact(load_inputs(spark, data_dir)), 20)


def search_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: revenue per engine domain and keyword, ordered for the report."""
    return ordered_report(report_exact(load_inputs(spark, data_dir)))


def session_revenue(inp: ReportInputs) -> DataFrame:
    """Exact revenue per engine domain and keyword when only searches of the purchase's own session earn it.

    Sessions are stretches of a visitor's timeline, so a purchase's previous
    search or purchase within its session is the one that the whole timeline
    has, or none.
    """
    vh = inp.visitors("referrer", "product_list")
    sessions = number_sessions(vh.where(F.col("ip").isNotNull()))
    sessions = sessions.withColumn("visitor", F.struct("visitor", "session_no"))
    lines, _ = report_lines(sessions, inp.engines, inp.rules, searches=vh)
    return keyword_revenue_exact(lines)


def session_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with credit only for searches in the same session as the purchase.

    A session ends after 30 minutes without a hit. Hits without a readable time
    are in none: their searches are listed with revenue 0.
    """
    return ordered_report(session_revenue(load_inputs(spark, data_dir)))


def malformed_credited_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited purchase items that cannot be read."""
    inp = load_inputs(spark, data_dir)
    _, items = report_lines(inp.visitors("referrer", "product_list"), inp.engines, inp.rules)
    return items.where(F.col("is_malformed")).select("purchase_hit_id", "item_no", "product", "search_hit_id")

