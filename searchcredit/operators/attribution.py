"""Crediting purchases to searches.

Last-search credit, as the report defines it: a purchase is credited to the
last search of the journey it ends. Among a visitor's searches and purchases
in visitor order, that search is either the purchase itself (when the purchase
hit is also a search) or the row right before it, if that row is a search and
not itself a purchase. Anything else means the journey had no search. This
needs one ordered "previous row" lookup and no self-join, and a hit with a
blank ip never earns credit.

First-search credit groups the same rows by journey and takes the earliest
search instead; the grouping combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.text import blank_to_null
from searchcredit.operators.ordered import (
    DEFAULT_BUCKET_SECONDS,
    count_before,
    order_key,
    previous_in_order,
)


def touch_rows(vhits: DataFrame) -> DataFrame:
    """Searches and purchases of visitors with a non-blank ip."""
    return vhits.where(
        F.col("ip").isNotNull() & (F.coalesce(F.col("is_search"), F.lit(False)) | F.col("is_purchase"))
    )


def touch_sequence(
    vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Searches and purchases of non-blank visitors, each with
    ``prev_touch``: the visitor's previous such row."""
    is_s = F.coalesce(F.col("is_search"), F.lit(False))
    rows = touch_rows(vhits).select(
        "visitor",
        "ip",
        "t",
        "hit_id",
        "is_search",
        "is_purchase",
        blank_to_null("referrer").alias("referrer"),
        blank_to_null("product_list").alias("product_list"),
        *columns,
    )
    prev = F.struct(
        F.col("hit_id").alias("hit_id"),
        F.col("t").alias("t"),
        is_s.alias("is_search"),
        F.col("is_purchase").alias("is_purchase"),
        F.col("referrer").alias("referrer"),
    )
    return previous_in_order(rows, prev, "prev_touch", width=width)


def credit_pairs(
    vhits: DataFrame,
    *,
    width: int = DEFAULT_BUCKET_SECONDS,
    purchase_columns: tuple[str, ...] = (),
    sequence: DataFrame | None = None,
) -> DataFrame:
    """One row per credited purchase.

    Input: ``visitor_hits`` with ``referrer`` and ``product_list`` kept (or a
    ready ``touch_sequence``). Output: search_hit_id, search_time, referrer,
    purchase_hit_id, purchase_time, product_list ('' as NULL), plus
    ``purchase_columns`` of the purchase hit.
    """
    if sequence is None:
        sequence = touch_sequence(vhits, width=width, columns=purchase_columns)
    withprev = sequence.where(F.col("is_purchase"))
    self_search = F.coalesce(F.col("is_search"), F.lit(False))
    prev_ok = F.col("prev_touch.is_search") & ~F.col("prev_touch.is_purchase")
    credited = withprev.where(self_search | F.coalesce(prev_ok, F.lit(False)))
    return credited.select(
        F.when(self_search, F.col("hit_id")).otherwise(F.col("prev_touch.hit_id")).alias("search_hit_id"),
        F.when(self_search, F.col("t")).otherwise(F.col("prev_touch.t")).alias("search_time"),
        F.when(self_search, F.col("referrer")).otherwise(F.col("prev_touch.referrer")).alias("referrer"),
        F.col("hit_id").alias("purchase_hit_id"),
        F.col("t").alias("purchase_time"),
        F.col("product_list"),
        *purchase_columns,
    )


def attribute_last_search(touches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each search touch with the purchase credited to it, or NULLs.

    ``touches`` is ``search_touches``; the join is on the unique search hit id.
    """
    p = pairs.select(
        F.col("search_hit_id").alias("hit_id"), "purchase_hit_id", "product_list"
    )
    return touches.join(p, "hit_id", "left").select(
        "hit_id", "ip", "journey_num", "referrer", "purchase_hit_id", "product_list"
    )


def first_search_pairs(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per purchase whose journey holds a search, credited to the
    journey's earliest search. Same columns as ``credit_pairs``."""
    rows = touch_rows(vhits).select(
        "visitor",
        "t",
        "hit_id",
        "is_search",
        "is_purchase",
        blank_to_null("referrer").alias("referrer"),
        blank_to_null("product_list").alias("product_list"),
    )
    numbered = count_before(rows, "is_purchase", "journey_num", width=width)
    is_s = F.coalesce(F.col("is_search"), F.lit(False))
    search = F.struct(F.col("hit_id").alias("hit_id"), F.col("t").alias("t"), F.col("referrer").alias("referrer"))
    purchase = F.struct(
        F.col("hit_id").alias("hit_id"), F.col("t").alias("t"), F.col("product_list").alias("product_list")
    )
    journeys = numbered.groupBy("visitor", "journey_num").agg(
        F.min_by(F.when(is_s, search), F.when(is_s, order_key())).alias("s"),
        F.max_by(F.when(F.col("is_purchase"), purchase), F.when(F.col("is_purchase"), order_key())).alias("p"),
    )
    return journeys.where(F.col("s").isNotNull() & F.col("p").isNotNull()).select(
        F.col("s.hit_id").alias("search_hit_id"),
        F.col("s.t").alias("search_time"),
        F.col("s.referrer").alias("referrer"),
        F.col("p.hit_id").alias("purchase_hit_id"),
        F.col("p.t").alias("purchase_time"),
        F.col("p.product_list").alias("product_list"),
    )
