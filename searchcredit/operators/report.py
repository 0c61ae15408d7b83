"""The search keyword revenue report and its stages.

Lines: every search yields lines. A search credited with a purchase yields one
line per item of that purchase with the item's revenue; any other search
yields one line of revenue 0. The report sums lines per (engine domain,
keyword) exactly in decimal and casts to double once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.products import REVENUE_TYPE
from searchcredit.operators.attribution import credit_pairs, touch_sequence
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.ordered import DEFAULT_BUCKET_SECONDS
from searchcredit.operators.products import explode_items, with_item_revenue
from searchcredit.operators.ranking import global_row_number, top_n

REPORT_KEYS = ["search_engine_domain", "search_keyword"]


def search_rows(vhits: DataFrame, *keep: str) -> DataFrame:
    """Hits whose search flag is true."""
    return vhits.where(F.col("is_search")).select("hit_id", "referrer", *keep)


def attributed_products(searches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each search with the items of its credited purchase, or one NULL item.

    ``searches``: hit_id, referrer (plus any extra columns, carried along).
    ``pairs``: ``credit_pairs`` output. Joined on the unique search hit id.
    """
    p = pairs.select(F.col("search_hit_id").alias("hit_id"), "purchase_hit_id", "product_list")
    joined = searches.join(p, "hit_id", "left")
    return explode_items(joined, "product_list")


def keyword_lines(products: DataFrame, engines: DataFrame, rules: DataFrame) -> DataFrame:
    """Attributed products -> engine domain, keyword, exact revenue, is_malformed.

    A malformed item gets revenue 0 and is_malformed true.
    """
    d = with_engine_and_keyword(products, engines, rules)
    return with_item_revenue(d, "product", lenient=True)


def sum_revenue(lines: DataFrame, keys: list[str] = REPORT_KEYS, *, exact_out: str | None = None) -> DataFrame:
    """Exact decimal sum of line revenue per key, cast to double once."""
    agg = lines.groupBy(*keys).agg(F.sum("revenue").alias("_exact"))
    out = agg.withColumn("revenue", F.col("_exact").cast("double"))
    return out.withColumnRenamed("_exact", exact_out) if exact_out else out.drop("_exact")


def report_lines(
    vhits: DataFrame,
    engines: DataFrame,
    rules: DataFrame,
    *,
    width: int = DEFAULT_BUCKET_SECONDS,
    scope: tuple[str, ...] = (),
    searches: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(lines, credited_items) for the report, without joining searches back.

    Every search contributes a 0 line and every credited item a revenue line;
    sums per key equal those of ``keyword_lines``. ``credited_items`` holds
    purchase_hit_id, item_no, product, search_hit_id, revenue, is_malformed.
    ``scope`` columns (kept in ``vhits``) are carried onto every line. Where
    ``vhits`` holds only the hits that may give or get credit, ``searches`` are
    the hits whose searches are all listed.
    """
    sequence = touch_sequence(vhits, width=width, columns=scope)
    pairs = credit_pairs(vhits, sequence=sequence, purchase_columns=scope)
    items = explode_items(
        pairs.select("search_hit_id", "referrer", "purchase_hit_id", "product_list", *scope)
    )
    items = with_item_revenue(items, "product", lenient=True)
    zero = search_rows(vhits if searches is None else searches, *scope).select(
        "referrer", *scope, F.lit(0).cast(REVENUE_TYPE).alias("revenue")
    )
    lines = zero.unionByName(items.select("referrer", *scope, "revenue"))
    lines = with_engine_and_keyword(lines, engines, rules)
    return lines, items


def revenue_order() -> list[Column]:
    """Report order: exact revenue descending, then domain and keyword by code point."""
    return [F.col("_exact").desc(), F.col("search_engine_domain").asc(), F.col("search_keyword").asc()]


def keyword_revenue_exact(lines: DataFrame) -> DataFrame:
    return sum_revenue(lines, exact_out="_exact")


def rank_report(revenue_exact: DataFrame) -> DataFrame:
    """keyword revenue (with its exact sum ``_exact``) -> rank_no, domain, keyword, revenue."""
    ranked = global_row_number(revenue_exact, revenue_order(), "rank_no")
    return ranked.select("rank_no", *REPORT_KEYS, "revenue")


def top_keywords(revenue_exact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best report rows, numbered."""
    return top_n(revenue_exact, revenue_order(), n, "rank_no").select("rank_no", *REPORT_KEYS, "revenue")


def ordered_report(revenue_exact: DataFrame) -> DataFrame:
    """The report rows sorted in report order (a distributed sort)."""
    return revenue_exact.orderBy(*revenue_order()).select(*REPORT_KEYS, "revenue")
