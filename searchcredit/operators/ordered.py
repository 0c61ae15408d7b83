"""Ordered scans over each visitor's hits that do not put a visitor in one task.

Journeys, ranks and sessions are running computations in visitor order
(hit time, NULL first, then hit_id). The plain way is a window partitioned by
visitor, but one carrier-NAT address can hold a large share of all hits and
would then be sorted by a single task.

Here every visitor's timeline is cut into fixed time buckets. The heavy work
(one shuffle by (visitor, bucket), a sort and local windows) runs per bucket,
so a busy visitor spreads over many tasks. What a bucket needs from earlier or
later buckets is carried by a small table with one row per (visitor, bucket);
its own window by visitor holds at most one row per bucket, and it is joined
back on (visitor, bucket), which the bucketed hits are already partitioned by.

Input columns: ``visitor`` (non-NULL key: a string, or a struct when the
sequence is scoped, for example by file or journey), ``t`` (bigint, may be NULL)
and ``hit_id`` (unique). Helper columns start with ``_`` and are dropped; with
``keep_bucket`` the bucket column ``_b`` stays, so a following ordered scan of
the same width reuses the partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Default width of a time bucket in seconds.
DEFAULT_BUCKET_SECONDS = 600

# First bucket of hits whose time is unreadable. They are bucketed by hit_id, the
# order that they are in; all these buckets sort before every real one, as NULL
# times come first in visitor order.
NULL_TIME_BUCKET = -(2**63)
NULL_TIME_IDS = 1_000_000

# Class codes for the three-valued search flag.
_CLASS_FALSE, _CLASS_TRUE, _CLASS_NULL = 0, 1, 2


def time_bucket(t: Column, hit_id: Column, width: int) -> Column:
    untimed = F.lit(NULL_TIME_BUCKET) + F.floor(hit_id / F.lit(NULL_TIME_IDS))
    return F.when(t.isNull(), untimed).otherwise(F.floor(t / F.lit(width)))


def order_key(t: str = "t", hit_id: str = "hit_id") -> Column:
    """A struct that compares in visitor order (NULL time first, then hit_id)."""
    return F.struct(
        F.coalesce(F.col(t), F.lit(NULL_TIME_BUCKET)).alias("t"), F.col(hit_id).alias("hit_id")
    )


def _forward() -> list[Column]:
    return [F.col("t").asc_nulls_first(), F.col("hit_id").asc()]


def _backward() -> list[Column]:
    return [F.col("t").desc_nulls_last(), F.col("hit_id").desc()]


def _bucketed(df: DataFrame, width: int) -> DataFrame:
    """Add the time bucket ``_b`` unless an earlier ordered scan left it in place,
    in which case the rows are still partitioned by it and need no new shuffle."""
    return df if "_b" in df.columns else df.withColumn("_b", time_bucket(F.col("t"), F.col("hit_id"), width))


def _drop_helpers(df: DataFrame, keep_bucket: bool) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_") and not (keep_bucket and c == "_b")])


def class_code(flag: Column) -> Column:
    return (
        F.when(flag, F.lit(_CLASS_TRUE))
        .when(~flag, F.lit(_CLASS_FALSE))
        .otherwise(F.lit(_CLASS_NULL))
    )


def count_before(
    df: DataFrame, flag: str, out: str, *, width: int = DEFAULT_BUCKET_SECONDS, keep_bucket: bool = False
) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true strictly before each row
    in its visitor's order.

    Rows with equal ``out`` form a segment (a journey when ``flag`` marks
    purchases: it runs up to and including the flagged row).
    """
    local = Window.partitionBy("visitor", "_b").orderBy(*_forward())
    d = _bucketed(df, width).withColumn("_f", F.col(flag).cast("int"))
    # Flagged rows in all earlier buckets of the visitor, from the flags alone: rows need no order for it.
    per_bucket = d.groupBy("visitor", "_b").agg(F.sum("_f").alias("_nf"))
    by_bucket = Window.partitionBy("visitor").orderBy("_b")
    offsets = per_bucket.select(
        "visitor",
        "_b",
        F.coalesce(
            F.sum("_nf").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # Flagged rows before this one inside the bucket.
    d = d.withColumn("_ls", F.sum("_f").over(local.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_f"))
    # Every (visitor, bucket) has a row in ``offsets``; a left join keeps the
    # bucketed rows free of inferred filters, so every branch reuses one shuffle.
    d = d.join(offsets, ["visitor", "_b"], "left").withColumn(out, F.col("_off") + F.col("_ls"))
    return _drop_helpers(d, keep_bucket)


def _since_flag(counts: dict[str, Column], own: dict[str, Column], flagged: Column, so_far: WindowSpec) -> dict[str, Column]:
    """Running counts that start again at every flagged row. They never fall, so what they
    had reached just before the last flagged row is the largest such value."""
    return {c: n - F.coalesce(F.max(F.when(flagged, n - own[c])).over(so_far), F.lit(0)) for c, n in counts.items()}


def rank_from_end(
    df: DataFrame, flag: str, rank_class: str, out: str, rank_out: str, *, width: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out`` as ``count_before`` does, and ``rank_out``: the row number, from 1, of
    each row within (visitor, segment, class) counted from the segment's end.

    The class is the three-valued boolean column ``rank_class``. Rows are read
    newest first, so that counts and ranks come from one sort.
    """
    classes = {f"_n{c}": c for c in (_CLASS_FALSE, _CLASS_TRUE, _CLASS_NULL)}
    d = _bucketed(df, width).withColumn("_f", F.col(flag).cast("int")).withColumn("_c", class_code(F.col(rank_class)))
    so_far = Window.partitionBy("visitor", "_b").orderBy(*_backward()).rowsBetween(Window.unboundedPreceding, 0)
    own = {n: (F.col("_c") == c).cast("int") for n, c in classes.items()}
    d = d.withColumns({"_lf": F.sum("_f").over(so_far), **{n: F.sum(one).over(so_far) for n, one in own.items()}})
    d = d.withColumns(_since_flag({n: F.col(n) for n in classes}, own, F.col("_f") == 1, so_far))

    # A bucket's first row has its number of flagged rows, and the rows of each class up to the first of them.
    heads = d.groupBy("visitor", "_b").agg(F.min_by(F.struct("_lf", *classes), order_key()).alias("_h"))
    heads = heads.select("visitor", "_b", F.col("_h._lf").alias("_nf"), *[F.col(f"_h.{n}").alias(n) for n in classes])
    newest_first = Window.partitionBy("visitor").orderBy(F.col("_b").desc())
    later = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    own = {f"_t{n}": F.col(n) for n in classes}
    heads = heads.withColumns({t: F.sum(n).over(later) for t, n in own.items()})
    heads = heads.withColumns(_since_flag({t: F.col(t) for t in own}, own, F.col("_nf") > 0, later))
    # What the segment still open at a bucket's end has in later buckets, and the flagged rows up to that end.
    fix = heads.select(
        "visitor",
        "_b",
        (F.sum("_nf").over(Window.partitionBy("visitor")) - F.sum("_nf").over(later) + F.col("_nf")).alias("_off"),
        *[F.coalesce(F.lag(f"_t{n}").over(newest_first), F.lit(0)).alias(f"_l{n}") for n in classes],
    )
    d = d.join(fix, ["visitor", "_b"], "left").withColumn(out, F.col("_off") - F.col("_lf"))
    still_open = F.col("_lf") == 0
    ranks = [F.when(F.col("_c") == c, F.col(n) + F.when(still_open, F.col(f"_l{n}")).otherwise(0)) for n, c in classes.items()]
    return _drop_helpers(d.withColumn(rank_out, F.coalesce(*ranks).cast("int")), False)


def previous_in_order(
    df: DataFrame, value: Column, out: str, *, width: int = DEFAULT_BUCKET_SECONDS, keep_bucket: bool = False
) -> DataFrame:
    """Add ``out``: ``value`` evaluated on the previous row in visitor order,
    NULL for the visitor's first row.

    ``value`` must not be NULL itself (wrap it in a struct), so NULL can only
    mean "no previous row". The last row of every bucket comes from a
    (visitor, bucket) aggregate that combines map-side before its shuffle, and
    is handed to the first row of the visitor's next bucket.
    """
    local = Window.partitionBy("visitor", "_b").orderBy(*_forward())
    d = _bucketed(df, width).withColumn("_v", value)
    d = d.withColumn("_p", F.lag("_v").over(local))
    last = d.groupBy("visitor", "_b").agg(F.max_by("_v", order_key()).alias("_last"))
    by_bucket = Window.partitionBy("visitor").orderBy("_b")
    handoff = last.select("visitor", "_b", F.lag("_last").over(by_bucket).alias("_pb"))
    d = d.join(handoff, ["visitor", "_b"], "left").withColumn(out, F.coalesce("_p", "_pb"))
    return _drop_helpers(d, keep_bucket)


def next_in_order(
    df: DataFrame, value: Column, out: str, *, width: int = DEFAULT_BUCKET_SECONDS, keep_bucket: bool = False
) -> DataFrame:
    """Add ``out``: ``value`` evaluated on the next row in visitor order, NULL
    for the visitor's last row. The mirror of ``previous_in_order``: the first
    row of every bucket is handed to the last row of the visitor's previous
    bucket."""
    local = Window.partitionBy("visitor", "_b").orderBy(*_forward())
    d = _bucketed(df, width).withColumn("_v", value)
    d = d.withColumn("_n", F.lead("_v").over(local))
    first = d.groupBy("visitor", "_b").agg(F.min_by("_v", order_key()).alias("_first"))
    by_bucket = Window.partitionBy("visitor").orderBy("_b")
    handoff = first.select("visitor", "_b", F.lead("_first").over(by_bucket).alias("_nb"))
    d = d.join(handoff, ["visitor", "_b"], "left").withColumn(out, F.coalesce("_n", "_nb"))
    return _drop_helpers(d, keep_bucket)


def nearest_in_order(
    df: DataFrame, value: Column, before: str, after: str, *, width: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-NULL ``value`` among the visitor's earlier and later rows.

    Unlike the two scans above, rows whose ``value`` is NULL are looked past.
    """
    d = _bucketed(df, width).withColumn("_v", value)
    present = F.when(F.col("_v").isNotNull(), order_key())
    ends = d.groupBy("visitor", "_b").agg(F.min_by("_v", present).alias("_first"), F.max_by("_v", present).alias("_last"))

    def nearest(column: str, keys: list[str], order: list[Column]) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(earlier)

    handoff = ends.select(
        "visitor",
        "_b",
        nearest("_last", ["visitor"], [F.col("_b").asc()]).alias("_pb"),
        nearest("_first", ["visitor"], [F.col("_b").desc()]).alias("_nb"),
    )
    d = d.withColumn("_p", nearest("_v", ["visitor", "_b"], _forward()))
    d = d.withColumn("_n", nearest("_v", ["visitor", "_b"], _backward()))
    d = d.join(handoff, ["visitor", "_b"], "left")
    return _drop_helpers(d.withColumn(before, F.coalesce("_p", "_pb")).withColumn(after, F.coalesce("_n", "_nb")), False)
