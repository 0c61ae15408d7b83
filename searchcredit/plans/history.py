"""Every past state of the search revenue report, for auditing published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.functions.products import REVENUE_TYPE
from searchcredit.functions.text import blank_to_null
from searchcredit.operators.history import credit_periods, value_periods
from searchcredit.operators.journeys import visitor_hits
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.products import explode_items, with_item_revenue
from searchcredit.operators.report import REPORT_KEYS
from searchcredit.plans.inputs import NOTICE_TABLE, ReportInputs, load_inputs
from searchcredit.plans.quality import file_arrival_times
from searchcredit.sources.tables import read_table


def revenue_periods(inp: ReportInputs, notices: DataFrame) -> DataFrame:
    """Exact revenue per engine domain and keyword, with the days on which the report showed it.

    A day's report covers the files that had arrived by its end (UTC); files without a notice are in none.
    """
    arrivals = file_arrival_times(notices).select("source_file", F.to_date("arrival").alias("day"))
    first, last = arrivals.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 1
    hits = inp.typed.join(arrivals, "source_file").withColumn("arrived", F.date_diff("day", F.lit(first)))
    vhits = visitor_hits(hits, inp.domains, "referrer", "product_list", "arrived")

    searches = vhits.where("is_search").select("hit_id", "referrer", "arrived")
    purchases = vhits.where("is_purchase").select(
        F.col("hit_id").alias("purchase_hit_id"), blank_to_null("product_list").alias("product_list")
    )
    credit = credit_periods(vhits, days).join(purchases, "purchase_hit_id")
    credit = credit.join(searches.select(F.col("hit_id").alias("search_hit_id"), "referrer"), "search_hit_id")
    sold = with_item_revenue(explode_items(credit), "product", lenient=True)
    # Every search puts its keyword in the report from its arrival on, earning or not.
    listed = searches.select(
        "referrer", F.col("arrived").alias("since"), F.lit(None).cast("int").alias("until"), F.lit(0).cast(REVENUE_TYPE).alias("revenue")
    )
    lines = with_engine_and_keyword(listed.unionByName(sold.select("referrer", "since", "until", "revenue")), inp.engines, inp.rules)
    gained = F.struct(F.col("since").alias("day"), F.col("revenue").alias("revenue"))
    lost = F.struct(F.col("until").alias("day"), (-F.col("revenue")).alias("revenue"))
    changes = lines.select(*REPORT_KEYS, F.inline(F.array_compact(F.array(gained, F.when(F.col("until").isNotNull(), lost)))))
    return value_periods(changes.withColumn("day", F.date_add(F.lit(first), F.col("day"))), REPORT_KEYS)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's rows with the days on which they were valid; those valid on a day are that day's report."""
    periods = revenue_periods(load_inputs(spark, data_dir), read_table(spark, data_dir, NOTICE_TABLE))
    return periods.withColumn("revenue", F.col("revenue").cast("double"))
