"""The search revenue report kept current while hit files arrive in any order.

Every batch stores its searches and purchases and adds to the report only what they
change. Older rows are read for the days that the batch touches; of all
other days, each visitor's first and last row are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.operators.credit_changes import credit_changes, neighbourhood, report_touches, searched_keywords
from searchcredit.operators.domains import engine_domains
from searchcredit.operators.journeys import visitor_hits
from searchcredit.operators.report import REPORT_KEYS
from searchcredit.sources.tables import scan_hits
from searchcredit.streaming.arrivals import dynamic_overwrite, hit_stream, run_stream

TOUCHES = """visitor string, t bigint, hit_id bigint, is_search boolean, is_purchase boolean, search_engine_domain string,
    search_keyword string, revenue decimal(38,18), edge boolean, day bigint, batch_id bigint"""
REPORT = "search_engine_domain string, search_keyword string, revenue decimal(38,18)"


def continuous_revenue_report(
    spark: SparkSession,
    landing_dir: str,
    engines: DataFrame,
    rules: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Keep ``state_dir/report`` current as files arrive, with journeys spanning files.

    ``state_dir`` and ``checkpoint_dir`` belong together: begin a new report with two new folders. A batch
    that is replayed after a stop replaces what it wrote: its own touches, and the one of two
    versions of the totals that does not hold the batch before it.
    """
    domains = engine_domains(engines)
    touches_dir = f"{state_dir}/touches"

    def totals_dir(batch_id: int) -> str:
        return f"{state_dir}/totals-{batch_id % 2}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = visitor_hits(scan_hits(batch), domains, "referrer", "product_list")
        touches = report_touches(hits, engines, rules).withColumn("batch_id", F.lit(batch_id))
        dynamic_overwrite(touches, touches_dir, "edge", "day", "batch_id")
        stored = spark.read.schema(TOUCHES).parquet(touches_dir)
        new, known = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]
        changes = credit_changes(neighbourhood(known, new, days)).unionByName(searched_keywords(hits, engines, rules))
        if batch_id:
            changes = changes.unionByName(spark.read.schema(REPORT).parquet(totals_dir(batch_id - 1)))
        totals = changes.groupBy(*REPORT_KEYS).agg(F.sum("revenue").cast("decimal(38,18)").alias("revenue"))
        totals.write.mode("overwrite").parquet(totals_dir(batch_id))
        spark.read.schema(REPORT).parquet(totals_dir(batch_id)).write.mode("overwrite").parquet(f"{state_dir}/report")

    run_stream(hit_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint_dir, trigger)
