"""Search engine domain and keyword of search referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.urls import keyword_from_query, normalise_keyword, query_string
from searchcredit.operators.domains import with_query_param, with_registrable_domain


def with_engine_and_keyword(
    df: DataFrame,
    engines: DataFrame,
    rules: DataFrame,
    *,
    referrer: str = "referrer",
    keep_raw: bool = False,
) -> DataFrame:
    """Add search_engine_domain, query_param and search_keyword for a referrer column.

    The keyword is the decoded value of the last non-empty pair named by the
    engine's query parameter, lower-cased and stripped, or '<error>'. With
    ``keep_raw`` the decoded value before lower-casing (``raw_keyword``) is
    kept as well.
    """
    d = with_registrable_domain(df, referrer, rules, host_out="_host", domain_out="search_engine_domain")
    d = with_query_param(d, engines)
    # The query string is cut once and reused by the pair decoding.
    d = d.withColumn("_query", query_string(referrer))
    d = d.withColumn("raw_keyword", keyword_from_query("_query", "query_param"))
    d = d.withColumn("search_keyword", normalise_keyword(F.col("raw_keyword"))).drop("_host", "_query")
    return d if keep_raw else d.drop("raw_keyword")
