"""Derived per-search, per-purchase and per-journey frames shared by the
analytics queries. Each is a lazy DataFrame built from ``ReportInputs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.products import list_items, list_malformed_items, list_revenue
from searchcredit.functions.text import blank_to_null
from searchcredit.operators.attribution import credit_pairs, first_search_pairs
from searchcredit.operators.journeys import number_journeys
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.ordered import order_key
from searchcredit.operators.products import explode_items, with_item_revenue
from searchcredit.plans.inputs import ReportInputs


def searches(inp: ReportInputs, *, keep_raw: bool = False) -> DataFrame:
    """One row per search hit: hit_id, visitor, ip, t, referrer, domain, keyword."""
    s = inp.visitors("referrer").where(F.col("is_search"))
    s = s.select("hit_id", "visitor", "ip", "t", "is_purchase", "referrer")
    return with_engine_and_keyword(s, inp.engines, inp.rules, keep_raw=keep_raw)


def purchases(inp: ReportInputs, *extra: str) -> DataFrame:
    """One row per purchase hit with its exact value and item counts."""
    p = inp.visitors("product_list", *extra).where(F.col("is_purchase"))
    return p.select(
        "hit_id",
        "visitor",
        "ip",
        "t",
        blank_to_null("product_list").alias("product_list"),
        list_revenue("product_list").alias("value"),
        F.size(list_items("product_list")).alias("items"),
        list_malformed_items("product_list").alias("malformed_items"),
        *extra,
    )


def pairs(inp: ReportInputs, *, first: bool = False) -> DataFrame:
    """Credited (search, purchase) pairs under last-search (default) or first-search credit."""
    vh = inp.visitors("referrer", "product_list")
    return first_search_pairs(vh) if first else credit_pairs(vh)


def credited_purchases(inp: ReportInputs, *, first: bool = False) -> DataFrame:
    """Credited pairs with the search's domain and keyword and the purchase's value."""
    p = pairs(inp, first=first)
    p = with_engine_and_keyword(p, inp.engines, inp.rules)
    return p.select(
        "search_hit_id",
        "search_time",
        "purchase_hit_id",
        "purchase_time",
        "search_engine_domain",
        "search_keyword",
        "product_list",
        list_revenue("product_list").alias("value"),
        F.size(list_items("product_list")).alias("items"),
    )


def credited_items(inp: ReportInputs) -> DataFrame:
    """One row per item of a credited purchase, with the search's domain and keyword."""
    p = pairs(inp)
    items = explode_items(p, "product_list")
    items = with_item_revenue(items, "product", lenient=True)
    return with_engine_and_keyword(items, inp.engines, inp.rules)


def lines(inp: ReportInputs, *, first: bool = False) -> DataFrame:
    """Report lines: a 0 line per search and a revenue line per credited item.

    Sums per key equal the per-search lines of the report; carries the
    search's hit_id and time so lines can be dated.
    """
    s = searches(inp).select(
        F.col("hit_id").alias("search_hit_id"),
        F.col("t").alias("search_time"),
        "search_engine_domain",
        "search_keyword",
        F.lit(0).cast("decimal(38,18)").alias("revenue"),
    )
    c = credited_purchases(inp, first=first).select(
        "search_hit_id", "search_time", "search_engine_domain", "search_keyword",
        F.col("value").alias("revenue"),
    )
    return s.unionByName(c)


def journeys(inp: ReportInputs, *keep: str) -> DataFrame:
    """Every hit of a non-blank visitor with its journey_num."""
    vh = inp.visitors(*keep).where(F.col("ip").isNotNull())
    return number_journeys(vh)


def journey_rows(inp: ReportInputs) -> DataFrame:
    """One row per journey of a non-blank visitor (combined map-side)."""
    j = journeys(inp)
    return j.groupBy("visitor", "journey_num").agg(
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_search")).alias("searches"),
        F.max_by(F.when(F.col("is_purchase"), F.col("hit_id")), F.when(F.col("is_purchase"), order_key())).alias(
            "purchase_hit_id"
        ),
    )
