"""Judge captures of web pages by the host lists that were in force when they were fetched.

List entries carry dates. Each entry holds until the next one for the same host, which
turns the list into validity intervals; an as-of join finds the one interval that was
active on a capture's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-cased host of a URL with a scheme, without user, port and trailing dot; else null."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(host, listed_on, blocked) -> (host, blocked, valid_from, valid_until), the end excluded.

    Of several entries on one day a blocking one wins. Entries without host, day or verdict
    say nothing.
    """
    daily = (
        entries.where("host is not null and listed_on is not null and blocked is not null")
        .groupBy(F.lower("host").alias("host"), F.to_date("listed_on").alias("valid_from"))
        .agg(F.max("blocked").alias("blocked"))
    )
    following = Window.partitionBy("host").orderBy("valid_from")
    return daily.withColumn("valid_until", F.lead("valid_from").over(following))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to captures (url, fetched_at, ...) ``blocked``, and ``listed_host`` and ``listed_since``
    of the entry that decided.

    An entry covers its host and all hosts below it; the longest host with an active entry
    decides. Captures without a readable host or a time, or without an active entry, are not
    blocked. Repeated captures are each judged; input columns with the new names are replaced.

    Verdicts are found once for each host and day, so a host that fills much of the crawl
    costs no more than another, and intervals meet days month by month, so that a host with
    a long history is not compared with all of it.
    """
    dated = captures.withColumns({"__host": url_host(F.col("url")), "__day": F.to_date("fetched_at")})
    days = dated.where("__host is not null and __day is not null").select("__host", "__day").distinct()
    labels = F.split("__host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = days.select("__host", "__day", F.trunc("__day", "month").alias("month"), F.explode(above).alias("host"))

    span = days.agg(F.min("__day").alias("first"), F.max("__day").alias("last")).first()
    active = list_intervals(entries).where(
        (F.col("valid_from") <= F.lit(span["last"])) & F.coalesce(F.col("valid_until") > F.lit(span["first"]), F.lit(True))
    )
    first = F.greatest("valid_from", F.lit(span["first"]))
    last = F.least(F.date_sub("valid_until", 1), F.lit(span["last"]))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    active = active.withColumn("month", F.explode(months))

    found = asked.join(active, ["host", "month"]).where("__day >= valid_from and (valid_until is null or __day < valid_until)")
    decided = found.groupBy("__host", "__day").agg(
        F.max(F.struct(F.length("host").alias("size"), "blocked", "host", "valid_from")).alias("__by")
    )
    judged = dated.join(decided, ["__host", "__day"], "left")
    return judged.withColumns(
        {
            "blocked": F.coalesce("__by.blocked", F.lit(False)),
            "listed_host": F.col("__by.host"),
            "listed_since": F.col("__by.valid_from"),
        }
    ).drop("__host", "__day", "__by")
