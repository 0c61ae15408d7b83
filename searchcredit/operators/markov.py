"""What conversions would be lost without each state of a journey model (Markov removal effect).

The model is an absorbing chain estimated from counted transitions, so two
of its quantities are plain counts: how often a journey visits a state, and how
often it converts. By its last visit to a state, every converting journey through it
is counted once. The removal effect is therefore

    visits of the state * chance to convert from it without coming back / conversions

and only that chance needs the chain. It is found for all states together, by walking
from each of them in a table of (origin, current state) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written

START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"

#: Walks stop when less than this chance is still under way from every state.
TOLERANCE = 1e-12
#: Steps between two written tables.
STEPS_PER_TABLE = 6


def _step(walks: DataFrame, moves: DataFrame) -> DataFrame:
    """Move every walk on; those that come back to their origin or end without a conversion are dropped."""
    moved = walks.join(moves, "state").where(F.col("to") != F.col("origin"))
    return moved.groupBy("origin", F.col("to").alias("state")).agg(F.sum(F.col("chance") * F.col("share")).alias("chance"))


def conversion_without_return(transitions: DataFrame) -> DataFrame:
    """(src, dst, n) -> state, chance: that a journey in the state converts before it visits the state again."""
    totals = transitions.groupBy("src").agg(F.sum("n").alias("total"))
    moves = transitions.where(F.col("dst") != NULL_STATE).join(totals, "src")
    moves = moves.select(F.col("src").alias("state"), F.col("dst").alias("to"), (F.col("n") / F.col("total")).alias("share"))
    stay = moves.sparkSession.range(1).select(F.lit(CONVERSION).alias("state"), F.lit(CONVERSION).alias("to"), F.lit(1.0).alias("share"))
    moves = written(moves.unionByName(stay), "state-moves")
    walks = moves.where(~F.col("state").isin(START, CONVERSION) & (F.col("state") != F.col("to"))).select(
        F.col("state").alias("origin"), F.col("to").alias("state"), F.col("share").alias("chance")
    )
    while True:
        for _ in range(STEPS_PER_TABLE):
            walks = _step(walks, moves)
        walks = written(walks, "walks")
        under_way = walks.where(F.col("state") != CONVERSION).groupBy("origin").agg(F.sum("chance").alias("left"))
        if (under_way.agg(F.max("left")).first()[0] or 0.0) < TOLERANCE:
            return walks.where(F.col("state") == CONVERSION).select(F.col("origin").alias("state"), "chance")


def removal_effects(transitions: DataFrame) -> DataFrame:
    """(src, dst, n) -> state, effect: the share of conversions that is lost if journeys end at the state.

    ``transitions`` count whole journeys from ``START`` to ``CONVERSION`` or ``NULL_STATE``.
    """
    conversions = transitions.where(F.col("dst") == CONVERSION).agg(F.sum("n")).first()[0]
    visits = transitions.where(F.col("src") != START).groupBy(F.col("src").alias("state")).agg(F.sum("n").alias("visits"))
    effect = F.col("visits") * F.col("chance") / F.lit(conversions)
    return visits.join(conversion_without_return(transitions), "state", "left").select("state", F.coalesce(effect, F.lit(0.0)).alias("effect"))
