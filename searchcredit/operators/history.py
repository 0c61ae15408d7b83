"""How purchase credit moves while late files fill gaps in visitors' timelines.

On any day, a purchase is credited to the search right before it among the
searches and purchases that have arrived. A hit that arrives later can step in
between, but it only changes the credit of one purchase: the next row after it
that was there already. So there are at most two credit changes per hit, however many days
pass, and they are found without computing any day's report.

Both neighbours of a hit "among those arrived by its own day" come from one
ordered scan. Days are cut into ranges whose lengths are powers of two; every row
is listed in each range that holds its day, and asks the few ranges that
together cover all days up to its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.operators.attribution import touch_rows
from searchcredit.operators.ordered import DEFAULT_BUCKET_SECONDS, nearest_in_order, order_key, previous_in_order


def _day_ranges(day: Column, levels: int) -> Column:
    """The ranges (level, number) that hold ``day`` or help to cover all days from 0 to it."""
    ranges = []
    for level in range(levels):
        length = 2**level
        covered = F.floor((day + 1) / length)
        asks, number = covered % 2 == 1, F.floor(day / length)
        asks_own = asks & (covered - 1 == number)
        ranges.append(F.struct(F.lit(level).alias("level"), number.alias("number"), F.lit(True).alias("holds"), asks_own.alias("asks")))
        other = F.struct(F.lit(level).alias("level"), (covered - 1).alias("number"), F.lit(False).alias("holds"), F.lit(True).alias("asks"))
        ranges.append(F.when(asks & ~asks_own, other))
    return F.array_compact(F.array(*ranges))


def arrived_neighbours(rows: DataFrame, value: Column, days: int, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``before`` and ``after``: ``value`` of the nearest earlier and later row that arrived by the row's own day.

    ``rows``: visitor, t, hit_id and ``arrived``, a day number from 0 to ``days`` - 1.
    ``value`` is a struct that begins with the row's ``order_key``.
    """
    listed = rows.withColumn("value", value).withColumn("range", F.explode(_day_ranges(F.col("arrived"), days.bit_length())))
    listed = listed.withColumn("visitor", F.struct("visitor", "range.level", "range.number"))
    found = nearest_in_order(listed, F.when(F.col("range.holds"), F.col("value")), "before", "after", width=width)
    return found.where("range.asks").groupBy("hit_id").agg(
        F.first("value").alias("value"), F.max("before").alias("before"), F.min("after").alias("after")
    )


def credit_periods(vhits: DataFrame, days: int, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """purchase_hit_id, search_hit_id, since, until: the days on which a search has a purchase's credit.

    ``vhits`` are ``visitor_hits`` with ``arrived``, a day number from 0 to ``days`` - 1. ``until`` is the first
    day without the credit, or NULL if it stays. Purchases without credit have no row.
    """
    searched = F.coalesce("is_search", F.lit(False))
    value = F.struct(
        order_key().alias("place"),
        "arrived",
        (searched & ~F.col("is_purchase")).alias("earns"),
        (F.col("is_purchase") & ~searched).alias("gives"),
    )
    touches = touch_rows(vhits).select("visitor", "t", "hit_id", "arrived", "is_search", "is_purchase")
    touches = written(previous_in_order(touches, value, "before", width=width), "arrived-touches")
    # Only visitors with a row that arrived after its successor need the wider search.
    overtaken = touches.where("before.arrived > arrived").select("visitor").distinct()
    settled = touches.join(overtaken, "visitor", "left_anti").select(
        "hit_id", value.alias("value"), "before", F.lit(None).cast(touches.schema["before"].dataType).alias("after")
    )
    moved = arrived_neighbours(touches.drop("before").join(overtaken, "visitor", "left_semi"), value, days, width=width)
    rows = written(settled.unionByName(moved), "arrived-neighbours")

    def credit(purchase: str, search: str, since: str, earns: str) -> list[Column]:
        return [F.col(purchase).alias("purchase_hit_id"), F.when(F.col(earns), F.col(search)).alias("search_hit_id"), F.col(since).alias("since")]

    first = rows.where("value.gives").select(*credit("hit_id", "before.place.hit_id", "value.arrived", "before.earns"))
    later = rows.where("after.gives and after.arrived < value.arrived").select(
        *credit("after.place.hit_id", "hit_id", "value.arrived", "value.earns")
    )
    # A purchase that came from a search itself always credits that search.
    own = touches.where("is_search and is_purchase").select(
        F.col("hit_id").alias("purchase_hit_id"), F.col("hit_id").alias("search_hit_id"), F.col("arrived").alias("since")
    )
    by_day = Window.partitionBy("purchase_hit_id").orderBy("since")
    changes = first.unionByName(later).unionByName(own).withColumn("until", F.lead("since").over(by_day))
    return changes.where("search_hit_id is not null")


def value_periods(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Daily changes (keys, day, revenue) -> one row per run of days with the same total.

    Adds valid_from and valid_to, the run's first and last day; valid_to is NULL for the run that still holds.
    """
    daily = changes.groupBy(*keys, "day").agg(F.sum("revenue").alias("change"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    totals = daily.withColumn("revenue", F.sum("change").over(by_day)).withColumn("first", F.row_number().over(by_day) == 1)
    runs = totals.where("first or change != 0")
    return runs.select(*keys, F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"), "revenue")
