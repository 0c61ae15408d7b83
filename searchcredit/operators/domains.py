"""Registrable domains of URLs and the engine registry lookup.

The registrable domain is the public suffix of the URL's host plus one more
label, so ``search.yahoo.com`` groups under ``yahoo.com`` and
``www.google.com.au`` under ``google.com.au``. The suffix follows the usual
public-suffix algorithm over a rule table: the matching rule with the most
labels wins, ``*`` matches any one label, and a matching ``!`` exception rule
wins outright with its first label removed. Labels compare case-insensitively.

The rule table is a bounded lookup. For each suffix length k up to the longest
rule, every row looks up its last-k-label suffix with a broadcast hash join,
so no row is shuffled.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import collect_small
from searchcredit.functions.text import col_of
from searchcredit.functions.urls import url_host

# Largest suffix rule table accepted (the full public-suffix list has under 10,000 rules).
MAX_RULES = 100_000

# Query-string parameter used for any domain missing from the engine registry.
DEFAULT_QUERY_PARAM = "q"

_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$"


_LOOKUPS: weakref.WeakKeyDictionary[DataFrame, dict] = weakref.WeakKeyDictionary()


def _memo(kind: str, source: DataFrame, build):
    """Build a lookup once per DataFrame object of its small source table, so that a
    table that is read again is looked up anew."""
    built = _LOOKUPS.setdefault(source, {})
    if kind not in built:
        built[kind] = build()
    return built[kind]


def rule_lookup(rules: DataFrame) -> tuple[DataFrame, int]:
    """Suffix rules -> a lookup keyed by suffix, and the most labels of any rule.

    Columns: ``pattern`` (a lower-case suffix), ``is_rule`` (a plain rule),
    ``is_exception`` (a ``!`` rule) and ``wild_parent`` (a ``*.`` rule sits
    right under it, so any one label in front of it is a public suffix).
    """
    return _memo("rules", rules, lambda: _rule_lookup(rules))


def _rule_lookup(rules: DataFrame) -> tuple[DataFrame, int]:
    r = F.lower(F.trim(F.col("rule")))
    exc = r.startswith("!")
    wild = r.startswith("*.")
    table = (
        rules.select(
            F.when(exc, F.substring(r, 2, 1 << 20))
            .when(wild, F.substring(r, 3, 1 << 20))
            .otherwise(r)
            .alias("pattern"),
            (~exc & ~wild).alias("is_rule"),
            exc.alias("is_exception"),
            wild.alias("wild_parent"),
        )
        .where(F.col("pattern") != "")
        .groupBy("pattern")
        .agg(
            F.bool_or("is_rule").alias("is_rule"),
            F.bool_or("is_exception").alias("is_exception"),
            F.bool_or("wild_parent").alias("wild_parent"),
        )
    )
    # The rule table is a bounded lookup: bring it to the driver once (size
    # checked) so every suffix-length join broadcasts the same local table
    # instead of rescanning and re-aggregating the source.
    rows = collect_small(table, MAX_RULES)
    widest = max(
        (len(r["pattern"].split(".")) + (1 if r["wild_parent"] else 0) for r in rows), default=0
    )
    local = rules.sparkSession.createDataFrame(rows, table.schema)
    return local, widest


def with_registrable_domain(
    df: DataFrame,
    url: str | Column,
    rules: DataFrame,
    *,
    host_out: str = "host",
    domain_out: str = "registrable_domain",
) -> DataFrame:
    """Add ``host_out`` and ``domain_out`` for the URL column.

    A NULL or '' URL gives NULL for both. The domain is '' when the host is
    empty, bracketed, an IPv4 address, has an empty label, matches no rule,
    or is itself a public suffix.

    For every suffix length k the host's last k labels are looked up once:
    a plain or exception rule there matches at length k, and a wildcard
    parent there means a wildcard rule matches at length k + 1.
    """
    url_c = col_of(url)
    table, widest = rule_lookup(rules)
    table = F.broadcast(table)
    d = df.withColumn(host_out, F.when(url_c.isNotNull() & (url_c != ""), url_host(url_c)))
    # Split once into helper columns; every suffix below reuses them.
    d = d.withColumn("_labels", F.split(F.col(host_out), r"\.", -1))
    d = d.withColumn("_lower", F.split(F.lower(F.col(host_out)), r"\.", -1)).withColumn("_n", F.size("_lower"))
    labels, n = F.col("_lower"), F.col("_n")
    lengths = list(range(1, widest + 1))
    for k in lengths:
        d = d.withColumn(f"_s{k}", F.when(n >= k, F.array_join(F.slice(labels, -k, k), ".")))
        hit = table.select(
            F.col("pattern").alias(f"_s{k}"),
            F.col("is_rule").alias(f"_r{k}"),
            F.col("is_exception").alias(f"_x{k}"),
            F.col("wild_parent").alias(f"_p{k}"),
        )
        d = d.join(hit, f"_s{k}", "left")

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    def best(cols: list[Column]) -> Column:
        return F.greatest(*cols) if len(cols) > 1 else cols[0]

    matched = [F.when(flag(f"_r{k}"), F.lit(k)) for k in lengths]
    matched += [F.when(flag(f"_p{k}") & (n > k), F.lit(k + 1)) for k in lengths]
    excepted = [F.when(flag(f"_x{k}"), F.lit(k - 1)) for k in lengths]
    d = d.withColumn("_len", F.coalesce(best(excepted), best(matched)) if lengths else F.lit(None).cast("int"))
    suffix_len = F.col("_len")

    host = F.col(host_out)
    original = F.col("_labels")
    unusable = (
        (host == "")
        | host.contains("[")
        | host.contains("]")
        | host.rlike(_IPV4)
        | F.array_contains(original, "")
    )
    domain = (
        F.when(host.isNull(), F.lit(None).cast("string"))
        .when(unusable | suffix_len.isNull() | (n <= suffix_len), F.lit(""))
        .otherwise(F.array_join(F.slice(original, -(suffix_len + 1), suffix_len + 1), "."))
    )
    d = d.withColumn(domain_out, domain)
    helpers = {f"_{c}{k}" for k in lengths for c in "srxp"} | {"_labels", "_lower", "_n", "_len"}
    return d.drop(*[c for c in d.columns if c in helpers])


def with_query_param(
    df: DataFrame, engines: DataFrame, *, domain_col: str = "search_engine_domain", out: str = "query_param"
) -> DataFrame:
    """Add the registry's keyword parameter for the domain (exact match), else 'q'."""
    reg = F.broadcast(registry_lookup(engines))
    d = df.join(reg, df[domain_col] == reg["_reg_domain"], "left")
    return d.withColumn(out, F.coalesce(F.col("_reg_param"), F.lit(DEFAULT_QUERY_PARAM))).drop(
        "_reg_domain", "_reg_param"
    )


def registry_lookup(engines: DataFrame) -> DataFrame:
    """The engine registry as a small local table (_reg_domain, _reg_param)."""

    def build() -> DataFrame:
        table = (
            engines.select(F.col("domain").alias("_reg_domain"), F.col("query_param").alias("_reg_param"))
            .groupBy("_reg_domain")
            .agg(F.max("_reg_param").alias("_reg_param"))
        )
        return engines.sparkSession.createDataFrame(collect_small(table), table.schema)

    return _memo("registry", engines, build)


def engine_domains(engines: DataFrame) -> list[str]:
    """Registry domains as a list, for the search-flag pattern."""
    return _memo(
        "domains",
        engines,
        lambda: sorted({r["domain"] for r in collect_small(engines.select("domain")) if r["domain"]}),
    )
