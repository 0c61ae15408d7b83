"""Analytics over journeys, searches and credited purchases.

Each function takes a SparkSession and a folder of Parquet tables and returns
a lazy DataFrame. Sums of money are exact decimals cast to double once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.config import collect_small
from searchcredit.functions.events import (
    CART_CODE,
    CHECKOUT_CODE,
    PRODUCT_VIEW_CODE,
    has_event_code,
    is_purchase,
)
from searchcredit.functions.products import item_fields, item_quantity, list_revenue
from searchcredit.functions.text import blank_to_null, utc_day
from searchcredit.operators.attribution import credit_pairs
from searchcredit.operators.domains import with_registrable_domain
from searchcredit.operators.graph import page_rank, transitions
from searchcredit.operators.keywords import with_engine_and_keyword
from searchcredit.operators.ranking import top_n
from searchcredit.operators.ordered import order_key
from searchcredit.operators.report import REPORT_KEYS
from searchcredit.operators.sessions import DEFAULT_GAP_SECONDS, number_sessions, session_rows
from searchcredit.plans import facts
from searchcredit.plans.inputs import ReportInputs, load_inputs
from searchcredit.plans.report import report_exact
from searchcredit.sources.tables import read_table


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(38,18)"))


# ----------------------------------------------------------------- journeys


def _purchase_facts(inp: ReportInputs) -> DataFrame:
    """Purchases with value and the search credited with them (if any)."""
    credited = facts.pairs(inp).select(
        F.col("purchase_hit_id").alias("hit_id"), F.col("search_hit_id").alias("credited_search_hit_id")
    )
    return facts.purchases(inp).join(credited, "hit_id", "left")


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per journey of a non-blank visitor: span, size, searches, purchase, credit, revenue."""
    inp = load_inputs(spark, data_dir)
    p = _purchase_facts(inp).select(
        F.col("hit_id").alias("purchase_hit_id"), "credited_search_hit_id", "value"
    )
    # Open journeys have no purchase; a key of their own keeps them from meeting in one task.
    key = F.coalesce(F.col("purchase_hit_id"), -1 - F.abs(F.xxhash64("visitor", "journey_num") % (1 << 62)))
    j = facts.journey_rows(inp).withColumn("_key", key).join(p.withColumnRenamed("purchase_hit_id", "_key"), "_key", "left")
    return j.select(
        F.col("visitor").alias("ip"),
        "journey_num",
        "start_time",
        "end_time",
        "hits",
        "searches",
        "purchase_hit_id",
        "credited_search_hit_id",
        F.coalesce(_dbl("value"), F.lit(0.0)).alias("revenue"),
    )


def journey_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys counted by length in hits and by whether they end in a purchase."""
    j = facts.journey_rows(load_inputs(spark, data_dir))
    return j.groupBy("hits", F.col("purchase_hit_id").isNotNull().alias("purchased")).agg(
        F.count(F.lit(1)).alias("journeys")
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys reaching product view, cart, checkout and purchase, with their share."""
    inp = load_inputs(spark, data_dir)
    j = facts.journeys(inp, "event_list")
    per_journey = j.groupBy("visitor", "journey_num").agg(
        F.bool_or(has_event_code("event_list", PRODUCT_VIEW_CODE)).alias("view"),
        F.bool_or(has_event_code("event_list", CART_CODE)).alias("cart"),
        F.bool_or(has_event_code("event_list", CHECKOUT_CODE)).alias("checkout"),
        F.bool_or("is_purchase").alias("purchase"),
    )
    stages = ["view", "cart", "checkout", "purchase"]
    totals = per_journey.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(s).alias(s) for s in stages])
    stacked = ", ".join(f"'{s}', `{s}`" for s in stages)
    out = totals.selectExpr(f"stack(4, {stacked}) as (stage, journeys)", "_all")
    return out.select(
        "stage",
        "journeys",
        F.when(F.col("_all") > 0, F.col("journeys") / F.col("_all")).otherwise(F.lit(0.0)).alias("share"),
    )


# ----------------------------------------------------------------- engines and keywords


def engine_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine domain: searches, credited searches, rate and credited revenue."""
    inp = load_inputs(spark, data_dir)
    s = facts.searches(inp).groupBy("search_engine_domain").agg(F.count(F.lit(1)).alias("searches"))
    c = facts.credited_purchases(inp).groupBy("search_engine_domain").agg(
        F.count(F.lit(1)).alias("credited"), _exact_sum("value").alias("_rev")
    )
    j = s.join(c, "search_engine_domain", "left")
    credited = F.coalesce(F.col("credited"), F.lit(0))
    return j.select(
        "search_engine_domain",
        "searches",
        credited.alias("credited"),
        (credited / F.col("searches")).alias("rate"),
        F.coalesce(_dbl("_rev"), F.lit(0.0)).alias("revenue"),
    )


def _report_from_lines(lines: DataFrame, keys: list) -> DataFrame:
    return lines.groupBy(*keys).agg(F.sum("revenue").alias("_exact")).withColumn("revenue", _dbl("_exact"))


def first_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with each purchase credited to the first search of its journey."""
    r = _report_from_lines(facts.lines(load_inputs(spark, data_dir), first=True), REPORT_KEYS)
    return r.orderBy(F.col("_exact").desc(), *REPORT_KEYS).select(*REPORT_KEYS, "revenue")


def daily_keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report per UTC day of the search (NULL day for unreadable times)."""
    lines = facts.lines(load_inputs(spark, data_dir)).withColumn("day", utc_day("search_time"))
    return _report_from_lines(lines, ["day", *REPORT_KEYS]).select("day", *REPORT_KEYS, "revenue")


def engine_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows plus a subtotal per engine domain and a grand total."""
    inp = load_inputs(spark, data_dir)
    rep = report_exact(inp)
    rolled = rep.rollup(*REPORT_KEYS).agg(F.sum("_exact").alias("_sum"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "keyword").when(F.col("_g") == 1, "domain").otherwise("total")
    return rolled.select(level.alias("level"), *REPORT_KEYS, F.coalesce(_dbl("_sum"), F.lit(0.0)).alias("revenue"))


# Column order of the pivot; further registered engines follow by name.
PIVOT_FIRST = ("google.com", "bing.com", "yahoo.com")


def keyword_engine_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword with revenue per registered engine, other domains and total."""
    inp = load_inputs(spark, data_dir)
    listed = {r["domain"] for r in collect_small(inp.engines.select("domain"))}
    registered = [d for d in PIVOT_FIRST if d in listed] + sorted(listed - set(PIVOT_FIRST))
    rep = report_exact(inp)
    zero = F.lit(0).cast("decimal(38,18)")
    cols = [
        F.coalesce(F.sum(F.when(F.col("search_engine_domain") == d, F.col("_exact"))), zero).alias(
            d.replace(".", "_")
        )
        for d in registered
    ]
    other = F.coalesce(
        F.sum(F.when(~F.col("search_engine_domain").isin(registered), F.col("_exact"))), zero
    ).alias("other_domains")
    total = F.coalesce(F.sum("_exact"), zero).alias("total")
    piv = rep.groupBy("search_keyword").agg(*cols, other, total)
    return piv.select("search_keyword", *[_dbl(c).alias(c) for c in piv.columns[1:]])


def top_keywords_per_engine(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue keywords of each engine domain.

    ``row_number() <= n`` lets Spark keep only each task's best n rows per
    domain before the shuffle, so a domain with many keywords stays cheap.
    """
    rep = report_exact(load_inputs(spark, data_dir))
    w = Window.partitionBy("search_engine_domain").orderBy(F.col("_exact").desc(), F.col("search_keyword"))
    ranked = rep.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= n)
    return ranked.select("search_engine_domain", F.col("rank_no").cast("int"), "search_keyword", "revenue")


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine domain and keyword: searches and distinct raw spellings."""
    s = facts.searches(load_inputs(spark, data_dir), keep_raw=True)
    return s.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("raw_keyword").alias("spellings")
    )


def zero_revenue_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine-keyword pairs with searches but no revenue, with their search counts."""
    inp = load_inputs(spark, data_dir)
    counts = facts.searches(inp).groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("searches"))
    zero = report_exact(inp).where(F.col("_exact") == 0).select(*REPORT_KEYS)
    return zero.join(counts, REPORT_KEYS).orderBy(F.col("searches").desc(), *REPORT_KEYS)


def new_keywords_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each engine-keyword pair was first searched, and its searches that day."""
    s = facts.searches(load_inputs(spark, data_dir)).where(F.col("t").isNotNull())
    s = s.withColumn("day", F.floor(F.col("t") / 86400))
    first = s.groupBy(*REPORT_KEYS).agg(F.min_by(F.struct("hit_id", "t"), order_key()).alias("f"))
    first = first.select(
        *REPORT_KEYS,
        F.col("f.hit_id").alias("first_hit_id"),
        utc_day("f.t").alias("first_day"),
        F.floor(F.col("f.t") / 86400).alias("first_day_no"),
    )
    per_day = s.groupBy(*[F.col(k).alias(f"_{k}") for k in REPORT_KEYS], F.col("day").alias("_day")).agg(
        F.count(F.lit(1)).alias("searches_first_day")
    )
    # Days are matched by number, as dates outside the date type's range are all NULL.
    cond = [first[k] == per_day[f"_{k}"] for k in REPORT_KEYS] + [first["first_day_no"] == per_day["_day"]]
    j = first.join(per_day, cond)
    return j.select(*REPORT_KEYS, "first_day", "first_hit_id", "searches_first_day")


def engine_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily searches and revenue per engine domain with a trailing 7-day revenue."""
    inp = load_inputs(spark, data_dir)
    # Times beyond the date type's range count under day NULL.
    lines = facts.lines(inp).where(F.col("search_time").isNotNull()).withColumn("day", utc_day("search_time"))
    searches = facts.searches(inp).where(F.col("t").isNotNull()).withColumn("day", utc_day("t"))
    s = searches.groupBy("day", "search_engine_domain").agg(F.count(F.lit(1)).alias("searches"))
    r = lines.groupBy(F.col("day").alias("_day"), F.col("search_engine_domain").alias("_domain")).agg(
        F.sum("revenue").alias("_rev")
    )
    same = F.col("day").eqNullSafe(F.col("_day")) & (F.col("search_engine_domain") == F.col("_domain"))
    d = s.join(r, same, "left").withColumn("_dn", F.unix_date("day"))
    w = Window.partitionBy("search_engine_domain").orderBy("_dn").rangeBetween(-6, 0)
    return d.select(
        "day",
        "search_engine_domain",
        "searches",
        _dbl("_rev").alias("revenue"),
        F.when(F.col("day").isNotNull(), _dbl(F.sum("_rev").over(w))).alias("revenue_7d"),
    )


# ----------------------------------------------------------------- credited purchases


def geo_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited revenue by buyer country, region and engine domain."""
    inp = load_inputs(spark, data_dir)
    vh = inp.visitors("referrer", "product_list", "geo_country", "geo_region")
    p = credit_pairs(vh, purchase_columns=("geo_country", "geo_region"))
    p = with_engine_and_keyword(p, inp.engines, inp.rules)
    return p.groupBy(
        blank_to_null("geo_country").alias("geo_country"),
        blank_to_null("geo_region").alias("geo_region"),
        "search_engine_domain",
    ).agg(
        F.count_distinct("purchase_hit_id").alias("purchases"),
        _dbl(F.sum(list_revenue("product_list"))).alias("revenue"),
    )


def product_revenue_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and revenue per product among items credited to each engine domain."""
    items = facts.credited_items(load_inputs(spark, data_dir))
    good = items.where(~F.col("is_malformed") & F.col("product").isNotNull() & (F.col("product") != ""))
    fields = item_fields("product")
    good = good.select(
        "search_engine_domain",
        F.get(fields, 0).alias("category"),
        F.get(fields, 1).alias("product_name"),
        item_quantity("product").alias("q"),
        "revenue",
        "purchase_hit_id",
    )
    return good.groupBy("search_engine_domain", "category", "product_name").agg(
        _dbl(F.sum("q")).alias("quantity"),
        _dbl(F.sum("revenue")).alias("revenue"),
        F.count_distinct("purchase_hit_id").alias("purchases"),
    )


def basket_stats_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket size and value of the purchases credited to each engine domain."""
    c = facts.credited_purchases(load_inputs(spark, data_dir))
    g = c.groupBy("search_engine_domain").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("items").alias("items"), _exact_sum("value").alias("_rev")
    )
    return g.select(
        "search_engine_domain",
        "purchases",
        F.col("items").cast("bigint").alias("items"),
        (F.col("items") / F.col("purchases")).alias("avg_items"),
        _dbl("_rev").alias("revenue"),
        # Divide as decimals and round to double once.
        _dbl(F.col("_rev") / F.col("purchases").cast("decimal(20,0)")).alias("avg_revenue"),
    )


def attribution_model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-search and first-search revenue side by side per engine-keyword pair."""
    inp = load_inputs(spark, data_dir)
    last = _report_from_lines(facts.lines(inp), REPORT_KEYS).select(*REPORT_KEYS, F.col("_exact").alias("_l"))
    first = _report_from_lines(facts.lines(inp, first=True), REPORT_KEYS).select(
        *REPORT_KEYS, F.col("_exact").alias("_f")
    )
    zero = F.lit(0).cast("decimal(38,18)")
    j = last.join(first, REPORT_KEYS, "full")
    lv, fv = F.coalesce("_l", zero), F.coalesce("_f", zero)
    return j.select(
        *REPORT_KEYS,
        _dbl(lv).alias("last_revenue"),
        _dbl(fv).alias("first_revenue"),
        _dbl(lv - fv).alias("difference"),
    )


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from credited search to purchase per engine domain: count, median, max.

    The exact median comes from a table of (domain, delay) counts with a
    running total, so no group's values are ever gathered in one place.
    """
    c = facts.credited_purchases(load_inputs(spark, data_dir)).where(
        F.col("search_time").isNotNull() & F.col("purchase_time").isNotNull()
    )
    c = c.withColumn("delay", F.col("purchase_time") - F.col("search_time"))
    counts = c.groupBy("search_engine_domain", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("search_engine_domain").orderBy("delay")
    counts = counts.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "pairs", F.sum("n").over(Window.partitionBy("search_engine_domain"))
    )
    lo = F.floor((F.col("pairs") + 1) / 2)
    hi = F.floor(F.col("pairs") / 2) + 1
    g = counts.groupBy("search_engine_domain").agg(
        F.first("pairs").alias("pairs"),
        F.min(F.when(F.col("cum") >= lo, F.col("delay"))).alias("_lo"),
        F.min(F.when(F.col("cum") >= hi, F.col("delay"))).alias("_hi"),
        F.max("delay").alias("max_seconds"),
    )
    return g.select(
        "search_engine_domain",
        F.col("pairs").cast("bigint").alias("pairs"),
        ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median_seconds"),
        "max_seconds",
    )


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with two or more purchases: spend and credited purchases."""
    p = _purchase_facts(load_inputs(spark, data_dir)).where(F.col("ip").isNotNull())
    g = p.groupBy("visitor").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("t").alias("first_purchase"),
        F.max("t").alias("last_purchase"),
        _exact_sum("value").alias("_rev"),
        F.count("credited_search_hit_id").alias("credited_purchases"),
    )
    return g.where(F.col("purchases") >= 2).select(
        F.col("visitor").alias("ip"), "purchases", "first_purchase", "last_purchase",
        _dbl("_rev").alias("revenue"), "credited_purchases",
    )


def unattributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that earn no search credit, with the reason and their revenue."""
    p = _purchase_facts(load_inputs(spark, data_dir)).where(F.col("credited_search_hit_id").isNull())
    return p.select(
        "hit_id",
        "ip",
        F.when(F.col("ip").isNull(), "no_visitor").otherwise("no_search_in_journey").alias("reason"),
        _dbl("value").alias("revenue"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of purchase: purchases, total and credited revenue, malformed items."""
    p = _purchase_facts(load_inputs(spark, data_dir)).withColumn("day", utc_day("t"))
    zero = F.lit(0).cast("decimal(38,18)")
    g = p.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        _exact_sum("value").alias("_tot"),
        F.coalesce(F.sum(F.when(F.col("credited_search_hit_id").isNotNull(), F.col("value"))), zero).alias("_cr"),
        F.sum("malformed_items").cast("bigint").alias("malformed_items"),
    )
    return g.select(
        "day", "purchases", _dbl("_tot").alias("total_revenue"), _dbl("_cr").alias("credited_revenue"),
        "malformed_items",
    )


# ----------------------------------------------------------------- visitors and traffic


def busiest_visitors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` visitors with most hits, with purchases and share of all hits."""
    hits = load_inputs(spark, data_dir).hits
    total = hits.select(F.count(F.lit(1))).scalar()
    per = hits.where(F.col("ip").isNotNull() & (F.col("ip") != "")).groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_purchase("event_list")).alias("purchases")
    )
    best = top_n(per, [F.col("hits").desc(), F.col("ip").asc()], n, "rank_no")
    return best.select("rank_no", "ip", "hits", "purchases", (F.col("hits") / total).alias("share"))


def referrer_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, searches and distinct visitors per referring registrable domain."""
    inp = load_inputs(spark, data_dir)
    vh = inp.visitors("referrer").where(F.col("referrer").isNotNull() & (F.col("referrer") != ""))
    d = with_registrable_domain(vh, "referrer", inp.rules)
    return d.groupBy("registrable_domain").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_search")).alias("searches"),
        F.count_distinct("ip").alias("visitors"),
    )


def page_url_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and registrable domain of every page URL of the shared pages table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = read_table(spark, data_dir, "suffix_rules")
    return with_registrable_domain(pages, "url", rules).select("page_id", "host", "registrable_domain")


def visitor_sessions(spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions of each visitor split by ``gap`` seconds of inactivity."""
    inp = load_inputs(spark, data_dir)
    vh = inp.visitors().where(F.col("ip").isNotNull())
    return session_rows(number_sessions(vh, gap))


def cart_abandonment(spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Share of cart sessions without a purchase, by the engine that started the session."""
    inp = load_inputs(spark, data_dir)
    vh = inp.visitors("referrer", "event_list").where(F.col("ip").isNotNull())
    vh = vh.withColumn("search_referrer", F.when(F.col("is_search"), F.col("referrer")))
    vh = with_registrable_domain(vh, "search_referrer", inp.rules, host_out="search_host", domain_out="search_domain")
    s = number_sessions(vh, gap)
    per = s.groupBy("visitor", "session_no").agg(
        F.bool_or(has_event_code("event_list", CART_CODE)).alias("cart"),
        F.bool_or("is_purchase").alias("bought"),
        F.min_by(F.struct(F.col("search_domain").alias("d")), order_key()).alias("first"),
    )
    carts = per.where(F.col("cart"))
    g = carts.groupBy(F.col("first.d").alias("entry_domain")).agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("bought")).alias("abandoned")
    )
    return g.withColumn("rate", F.col("abandoned") / F.col("cart_sessions"))


# ----------------------------------------------------------------- sketches and samples


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per UTC day and engine domain (HLL sketches).

    Small groups are counted exactly by the sketch's list mode; large ones are
    within about 0.4% (lgConfigK 16). Sketches merge, so daily counts can be
    rolled up without rescanning. Times beyond the date type's range count under day NULL.
    """
    s = facts.searches(load_inputs(spark, data_dir)).where(F.col("ip").isNotNull())
    s = s.where(F.col("t").isNotNull()).withColumn("day", utc_day("t"))
    g = s.groupBy("day", "search_engine_domain").agg(F.hll_sketch_agg("visitor", 16).alias("_sk"))
    return g.select("day", "search_engine_domain", F.round(F.hll_sketch_estimate("_sk")).cast("bigint").alias("visitors"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of credited purchase value per engine domain."""
    c = facts.credited_purchases(load_inputs(spark, data_dir))
    g = c.groupBy("search_engine_domain").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx(_dbl("value"), [0.5, 0.9, 0.99], 10000).alias("_q"),
    )
    return g.select(
        "search_engine_domain", "purchases",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_keywords(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Keywords (all engines together) making up at least ``share`` of all searches.

    Counts come from one hash aggregate that combines map-side, so the scan of
    searches happens once; the total is a scalar over the same aggregate.
    """
    s = facts.searches(load_inputs(spark, data_dir))
    counts = s.groupBy("search_keyword").agg(F.count(F.lit(1)).alias("searches"))
    total = counts.select(F.sum("searches")).scalar()
    return counts.where(F.col("searches") >= F.lit(share) * total)


def stratified_search_sample(
    spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42
) -> DataFrame:
    """Up to ``k`` searches per engine domain drawn uniformly without replacement.

    Each search gets a pseudo-random key from a hash of (seed, hit_id); the
    ``k`` smallest keys per domain form the sample. ``row_number() <= k``
    lets every task keep only k rows per domain before the shuffle.
    """
    s = facts.searches(load_inputs(spark, data_dir))
    s = s.withColumn("_key", F.xxhash64(F.lit(seed), F.col("hit_id")))
    w = Window.partitionBy("search_engine_domain").orderBy("_key", "hit_id")
    picked = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return picked.select("hit_id", "search_engine_domain", "search_keyword", blank_to_null("referrer").alias("referrer"))


# ----------------------------------------------------------------- navigation graph


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of shop pages over visitors' page-to-page transitions."""
    inp = load_inputs(spark, data_dir)
    nodes = inp.typed.where(F.col("page_url").isNotNull()).select(F.col("page_url").alias("page")).distinct()
    vh = inp.visitors("page_url").where(F.col("ip").isNotNull())
    ranked = page_rank(nodes, transitions(vh))
    return ranked.select(F.col("page").alias("page_url"), "score", "out_weight")
