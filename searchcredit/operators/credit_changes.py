"""What newly arrived searches and purchases change in the search revenue report.

A purchase is credited to the search right before it among its visitor's searches
and purchases. So a new one changes the credit of two purchases at most: itself
and the next one after it. Both are found among the visitor's rows of the same day
and the first and last rows of the visitor's other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.products import REVENUE_TYPE, list_revenue
from searchcredit.operators.attribution import touch_rows
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.ordered import DEFAULT_BUCKET_SECONDS, nearest_in_order, order_key, previous_in_order
from searchcredit.operators.report import REPORT_KEYS, search_rows

DAY_SECONDS = 86_400
# Times after year 9999 (mostly milliseconds) share one day, and unreadable times another.
LAST_DAY = 2_932_896
UNTIMED_DAY = -1


def report_touches(vhits: DataFrame, engines: DataFrame, rules: DataFrame) -> DataFrame:
    """The searches and purchases of ``visitor_hits``, with all that the report needs of them.

    Columns: visitor, t, hit_id, is_search, is_purchase, search_engine_domain, search_keyword, revenue (exact, of
    all items), day and edge: whether the row is its visitor's first or last of the day.
    """
    day = F.least(F.floor(F.col("t") / DAY_SECONDS), F.lit(LAST_DAY))
    touches = touch_rows(vhits).withColumn("day", F.when(F.col("t").isNull(), UNTIMED_DAY).otherwise(day).cast("bigint"))
    ends = touches.groupBy("visitor", "day").agg(F.min(order_key()).alias("first"), F.max(order_key()).alias("last"))
    ends = ends.select(F.explode(F.array_distinct(F.array("first.hit_id", "last.hit_id"))).alias("hit_id"), F.lit(True).alias("edge"))
    return with_engine_and_keyword(touches, engines, rules).join(ends, "hit_id", "left").select(
        "visitor",
        "t",
        "hit_id",
        F.coalesce("is_search", F.lit(False)).alias("is_search"),
        "is_purchase",
        *REPORT_KEYS,
        F.when(F.col("is_purchase"), list_revenue("product_list")).alias("revenue"),
        "day",
        F.coalesce("edge", F.lit(False)).alias("edge"),
    )


def searched_keywords(vhits: DataFrame, engines: DataFrame, rules: DataFrame) -> DataFrame:
    """Report keys of all searches, those of unknown visitors too, each with revenue 0."""
    keys = with_engine_and_keyword(search_rows(vhits), engines, rules).select(*REPORT_KEYS).distinct()
    return keys.withColumn("revenue", F.lit(0).cast(REVENUE_TYPE))


def neighbourhood(known: DataFrame, new: DataFrame, days: list[int]) -> DataFrame:
    """New touches and the known ones that can be next to them, with ``is_new``.

    ``days`` are the days of the new touches. Of other days only each visitor's edge rows are read.
    """
    near = known.where(F.col("edge") | F.col("day").isin(days)).join(new.select("visitor").distinct(), "visitor", "left_semi")
    return new.withColumn("is_new", F.lit(True)).unionByName(near.withColumn("is_new", F.lit(False)))


def credit_changes(touches: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Report keys and the revenue that they gain or lose by the new rows of a ``neighbourhood``."""
    value = F.struct("is_new", (F.col("is_search") & ~F.col("is_purchase")).alias("earns"), *REPORT_KEYS)
    placed = previous_in_order(touches, value, "now", width=width, keep_bucket=True)
    placed = nearest_in_order(placed, F.when(~F.col("is_new"), value), "was", "next", width=width)

    def credit(before: str, revenue: Column) -> Column:
        own, earlier = (F.struct(*[F.col(f"{at}{k}").alias(k) for k in REPORT_KEYS], revenue.alias("revenue")) for at in ("", f"{before}."))
        return F.when(F.col("is_search"), own).when(F.col(f"{before}.earns"), earlier)

    changed = placed.where("is_purchase and (is_new or now.is_new)")
    both = F.array_compact(F.array(credit("now", F.col("revenue")), F.when(~F.col("is_new"), credit("was", -F.col("revenue")))))
    return changed.select(F.inline(both))
