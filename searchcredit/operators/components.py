"""Connected components of a link table, by alternating star contractions.

Every step is a group-by and a join on node ids, so no component is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written


def _toward_smallest(edges: DataFrame, *, larger: bool) -> DataFrame:
    """Link neighbours (larger: only those with larger ids than the node itself) to
    the smallest id that the node sees."""
    if larger:
        seen = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = seen.where("b > a") if larger else seen
    links = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        links = links.unionAll(smallest.select("a", F.col("m").alias("b")))
    return links.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links between long ids -> (node, component), the component's smallest id.

    Nodes without links to other nodes have no row.
    """
    edges = written(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = written(_toward_smallest(_toward_smallest(edges, larger=True), larger=False), "links")
