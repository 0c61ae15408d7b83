"""Reports that look past single hits: people, topics and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import scratch_path, written
from searchcredit.operators.baskets import bought_together
from searchcredit.operators.people import with_people
from searchcredit.operators.quality import dedupe_hits
from searchcredit.operators.report import keyword_revenue_exact, ordered_report, report_lines
from searchcredit.operators.topics import broadest_searches, words
from searchcredit.plans import facts
from searchcredit.plans.inputs import ReportInputs, load_inputs
from searchcredit.sources.tables import read_table

NO_KEYWORD = "<error>"


def person_revenue(inp: ReportInputs, identities: DataFrame, table: str) -> DataFrame:
    """Exact report revenue with journeys that follow people; writes every hit with its visitor to ``table``."""
    with_people(inp.visitors("referrer", "product_list"), identities).write.parquet(table)
    lines, _ = report_lines(inp.hits.sparkSession.read.parquet(table), inp.engines, inp.rules)
    return keyword_revenue_exact(lines)


def person_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search revenue report with people as visitors, across their devices and behind shared addresses."""
    identities = read_table(spark, data_dir, "hit_visitors")
    return ordered_report(person_revenue(load_inputs(spark, data_dir), identities, scratch_path(spark, "hit-visitors")))


def keyword_totals(inp: ReportInputs) -> DataFrame:
    """search_keyword, its searches and its exact revenue, over all engine domains."""
    searched = facts.searches(inp).select("search_keyword", F.lit(1).alias("searches"), F.lit(0).cast("decimal(38,18)").alias("value"))
    bought = facts.credited_purchases(inp).select("search_keyword", F.lit(0).alias("searches"), "value")
    return searched.unionByName(bought).groupBy("search_keyword").agg(F.sum("searches").alias("searches"), F.sum("value").alias("value"))


def keyword_topic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per topic: spellings and narrower searches count for the broadest search that they contain."""
    keywords = keyword_totals(load_inputs(spark, data_dir)).withColumn("words", words("search_keyword"))
    keywords = written(keywords, "keyword-words")
    own = F.when(F.col("search_keyword") == NO_KEYWORD, NO_KEYWORD).when(F.size("words") == 0, "")
    sets = keywords.where(own.isNull()).groupBy("words").agg(F.sum("searches").alias("searches"))
    topics = broadest_searches(written(sets, "searched-words"))
    named = keywords.join(topics, "words", "left").select(F.coalesce(own, "topic").alias("topic"), "searches", "value")
    return named.groupBy("topic").agg(
        F.count("*").alias("keywords"), F.sum("searches").alias("searches"), F.sum("value").cast("double").alias("revenue")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share baskets, with confidence and lift, over purchases counted once."""
    return bought_together(dedupe_hits(load_inputs(spark, data_dir).hits))
