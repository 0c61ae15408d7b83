"""Visitors, journeys and the journeys table.

A visitor is the exact ``ip`` string (blank ip is one group of its own). Hits
are in visitor order: hit time, unreadable times first, then hit_id. A journey
runs up to and including a purchase; the next starts after it, with no
time-out. Within a journey, hits fall in three search classes (true, false,
NULL) and are ranked newest first; only the last search of a journey may earn
revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.events import is_purchase, is_search
from searchcredit.functions.text import blank_to_null
from searchcredit.operators.ordered import DEFAULT_BUCKET_SECONDS, count_before, next_in_order, rank_from_end


def flag_purchases(hits: DataFrame) -> DataFrame:
    """hit_id, is_purchase (never NULL) for every hit."""
    return hits.select("hit_id", is_purchase("event_list").alias("is_purchase"))


def flag_searches(hits: DataFrame, engine_domains: list[str]) -> DataFrame:
    """hit_id, is_search (NULL for a blank referrer) for every hit."""
    return hits.select("hit_id", is_search("referrer", engine_domains).alias("is_search"))


def visitor_hits(
    typed_hits: DataFrame, engine_domains: list[str], *keep: str, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Typed hits -> hit_id, visitor, t, is_search, is_purchase and ``keep`` columns.

    ``visitor`` is the ip with blank mapped to '' so it can be a join and
    partition key; ``ip`` is kept with blank as NULL. With ``scope`` columns
    (for example ``source_file``) the visitor key also includes them, so
    journeys never cross scopes.
    """
    ip_key = F.coalesce(F.col("ip"), F.lit(""))
    visitor = F.struct(*[F.col(c) for c in scope], ip_key.alias("ip")) if scope else ip_key
    return typed_hits.select(
        "hit_id",
        visitor.alias("visitor"),
        blank_to_null("ip").alias("ip"),
        F.col("hit_time_gmt").alias("t"),
        is_search("referrer", engine_domains).alias("is_search"),
        is_purchase("event_list").alias("is_purchase"),
        *[c for c in dict.fromkeys([*keep, *scope]) if c != "ip"],
    )


def number_journeys(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add journey_num: purchases strictly before the hit in visitor order."""
    return count_before(vhits, "is_purchase", "journey_num", width=width)


def rank_in_journey(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add journey_num and event_seq_no (newest first within journey and search class)."""
    return rank_from_end(vhits, "is_purchase", "is_search", "journey_num", "event_seq_no", width=width)


def last_of_class(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add journey_num and ``last_of_class``: whether no later hit of the same
    search class falls in the same journey (the hit ranks first, newest first).
    """
    ranked = rank_in_journey(vhits, width=width)
    return ranked.withColumn("last_of_class", F.col("event_seq_no") == 1).drop("event_seq_no")


def mark_superseded(ranked: DataFrame) -> DataFrame:
    """Every search but the last of its journey gets journey_num -1.

    ``ranked`` carries ``last_of_class`` (or ``event_seq_no``)."""
    first = F.col("last_of_class") if "last_of_class" in ranked.columns else F.col("event_seq_no") == 1
    superseded = F.coalesce(F.col("is_search"), F.lit(False)) & ~first
    return ranked.withColumn(
        "journey_num", F.when(superseded, F.lit(-1).cast("bigint")).otherwise(F.col("journey_num"))
    )


def endpoint_flag(first: F.Column | None = None) -> F.Column:
    """Kept hits: all searches, and the last hit of every other class per journey."""
    first = F.col("last_of_class") if first is None else first
    return F.coalesce(F.col("is_search"), F.lit(False)) | first


def build_journeys(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The journeys table: kept hits with ip, journey_num (-1 if superseded),
    both flags, referrer and product_list ('' as NULL)."""
    ranked = mark_superseded(last_of_class(vhits, width=width))
    return ranked.where(endpoint_flag()).select(
        "hit_id",
        "ip",
        "journey_num",
        "is_search",
        "is_purchase",
        blank_to_null("referrer").alias("referrer"),
        blank_to_null("product_list").alias("product_list"),
    )


def search_touches(journeys: DataFrame) -> DataFrame:
    """Every search of the journeys table, superseded ones included."""
    return journeys.where(F.col("is_search")).select("hit_id", "ip", "journey_num", "referrer")


def purchase_hits(journeys: DataFrame) -> DataFrame:
    """Every purchase of the journeys table."""
    return journeys.where(F.col("is_purchase")).select("hit_id", "ip", "journey_num", "product_list")


def touch_journeys(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Searches and purchases only, each with its journeys-table journey_num
    (-1 for a superseded search) and the purchase credited to it.

    Among a visitor's searches and purchases in order, a search is superseded
    exactly when the next such row is a search; a search that is not
    superseded is credited with itself when it is a purchase, else with the
    next row when that is a purchase. Purchases are never superseded. This
    needs a prefix count and one "next row" scan over these rows alone.
    Columns: hit_id, ip, journey_num, is_search, is_purchase, referrer,
    product_list, purchase_hit_id, credited_product_list.
    """
    is_s = F.coalesce(F.col("is_search"), F.lit(False))
    rows = vhits.where(is_s | F.col("is_purchase")).select(
        "visitor", "ip", "t", "hit_id", "is_search", "is_purchase",
        blank_to_null("referrer").alias("referrer"), blank_to_null("product_list").alias("product_list"),
    )
    numbered = count_before(rows, "is_purchase", "journey_num", width=width, keep_bucket=True)
    nxt = F.struct(
        F.col("hit_id").alias("hit_id"),
        is_s.alias("is_search"),
        F.col("is_purchase").alias("is_purchase"),
        F.col("product_list").alias("product_list"),
    )
    d = next_in_order(numbered, nxt, "next_touch", width=width)
    superseded = is_s & ~F.col("is_purchase") & F.coalesce(F.col("next_touch.is_search"), F.lit(False))
    next_buys = F.coalesce(F.col("next_touch.is_purchase") & ~F.col("next_touch.is_search"), F.lit(False))
    creditable = is_s & ~superseded & F.col("ip").isNotNull()
    purchase_id = (
        F.when(creditable & F.col("is_purchase"), F.col("hit_id"))
        .when(creditable & next_buys, F.col("next_touch.hit_id"))
    )
    credited_list = (
        F.when(creditable & F.col("is_purchase"), F.col("product_list"))
        .when(creditable & next_buys, F.col("next_touch.product_list"))
    )
    return d.select(
        "hit_id",
        "ip",
        F.when(superseded, F.lit(-1).cast("bigint")).otherwise(F.col("journey_num")).alias("journey_num"),
        "is_search",
        "is_purchase",
        "referrer",
        "product_list",
        purchase_id.alias("purchase_hit_id"),
        credited_list.alias("credited_product_list"),
    )
