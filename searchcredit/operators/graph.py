"""Page-to-page navigation graph and its random-surfer ranking (PageRank).

Edges come from consecutive hits of each visitor (a bucketed ordered scan),
weighted by how often the transition happens. Ranking is a power iteration
over DataFrames: every step joins the current scores to the out-edges,
sums contributions per target page and adds the teleport and dangling mass.
Scores live in a table with one row per page, cached between steps and
written (reliable checkpoint) every few steps so plans stay shallow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import materialize
from searchcredit.operators.ordered import DEFAULT_BUCKET_SECONDS, previous_in_order

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 200
CHECKPOINT_EVERY = 10


def transitions(vhits: DataFrame, *, width: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """(src, dst, weight): consecutive hits of a visitor whose non-blank URLs differ.

    Input: visitor hits of non-blank visitors with ``page_url`` ('' as NULL).
    """
    prev = previous_in_order(vhits, F.struct(F.col("page_url").alias("url")), "prev_page", width=width)
    moves = prev.select(F.col("prev_page.url").alias("src"), F.col("page_url").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Stationary scores of the random surfer: page, score, out_weight.

    ``nodes``: one column ``page``. ``edges``: src, dst, weight. From a page
    without out-edges the surfer jumps uniformly; scores are positive and sum
    to 1. Stops when the L1 change of a step is below ``tolerance``, and fails
    if that takes more than ``max_iterations`` steps.
    """
    # The edges are small, but come from a scan of all hits; they are used several times.
    edges = materialize(edges)
    out_w = edges.groupBy(F.col("src").alias("page")).agg(F.sum("weight").alias("out_weight"))
    pages = nodes.join(out_w, "page", "left").select(
        "page", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight")
    )
    pages = materialize(pages)
    n = pages.count()
    if n == 0:
        return pages.withColumn("score", F.lit(0.0)).select("page", "score", "out_weight")
    links = (
        edges.join(out_w.withColumnRenamed("page", "src"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    links = materialize(links)
    scores = materialize(pages.select("page", F.lit(1.0 / n).alias("score"), "out_weight"))
    dangling = scores.where(F.col("out_weight") == 0).select(F.sum("score")).first()[0] or 0.0
    step, cached = 0, None
    for _ in range(max_iterations):
        flow = (
            scores.select(F.col("page").alias("src"), "score")
            .join(links, "src")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        base = F.lit((1.0 - damping) / n + damping * dangling / n)
        new = pages.join(flow, "page", "left").select(
            "page", (base + damping * F.coalesce("inflow", F.lit(0.0))).alias("score"), "out_weight"
        )
        # Each step reads the previous scores once, so caching keeps a step
        # cheap; a reliable checkpoint every few steps cuts the lineage.
        step += 1
        if step % CHECKPOINT_EVERY == 0:
            new = materialize(new)
        else:
            new = new.cache()
        change, dangling = (
            new.join(scores.select("page", F.col("score").alias("old")), "page")
            .select(
                F.sum(F.abs(F.col("score") - F.col("old"))),
                F.sum(F.when(F.col("out_weight") == 0, F.col("score")).otherwise(F.lit(0.0))),
            )
            .first()
        )
        if cached is not None:
            cached.unpersist()
        cached = new if step % CHECKPOINT_EVERY else None
        scores, dangling = new, dangling or 0.0
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"page scores have not settled within {tolerance} after {max_iterations} steps")
    total = scores.select(F.sum("score")).first()[0]
    return scores.select("page", (F.col("score") / F.lit(total)).alias("score"), "out_weight")
