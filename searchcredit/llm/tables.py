"""Training samples and joins shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by the hash of their key."""
    share = rows / max(1, df.count())
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))


def hashed_sample_of_each(df: DataFrame, rows: int, least: int, key: Column, group: str) -> DataFrame:
    """About ``rows`` rows chosen by the hash of their key, and more of small groups: about ``least`` of each (all, if it has fewer)."""
    sizes = df.groupBy(group).agg(F.count("*").alias("__size")).toArrow()
    total = max(1, sum(sizes.column("__size").to_pylist()))
    share = F.greatest(F.lit(rows / total), F.lit(float(least)) / F.col("__size"))
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(17)), 11) / F.lit(float(1 << 53))
    sizes = F.broadcast(df.sparkSession.createDataFrame(sizes))
    return df.join(sizes, group).where(place < share).select(*df.columns)


def broadcast_if_small(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Ask for a broadcast join of a written table if it has few rows; a larger one is
    left to the optimizer, which shuffles both sides and splits hot keys."""
    return F.broadcast(df) if df.count() <= most_rows else df
