"""Joins that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import materialize

#: A key is frequent if more than this share of all rows has it. There can be only 1 / FREQUENT such keys.
FREQUENT = 1e-4


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join a written table to one that has one row for each of its keys.

    The groups of frequent keys, which are few, go to all tasks, so that no task gets
    all rows of one key; only the other rows are shuffled.
    """
    least = max(1000, int(rows.count() * FREQUENT))
    frequent = F.broadcast(rows.groupBy(key).count().where(F.col("count") > least).select(key))
    there = rows.join(F.broadcast(groups.join(frequent, key, "left_semi")), key)
    return there.unionByName(rows.join(frequent, key, "left_anti").join(groups, key))


#: Lists of up to so many ids are sent to every executor.
BROADCAST_IDS = 5_000_000


def with_broadcast(ids: DataFrame) -> DataFrame:
    """Compute a list of ids once; joins broadcast it unless it is long, so that the wide side stays in place."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids
