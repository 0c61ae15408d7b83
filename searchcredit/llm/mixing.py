"""Mix a corpus from its sources to target weights.

Every document gets a random key by hash. Within its source, documents are taken
in key order until the source's budget of words is used up, starting over for
further epochs. The place of the cut comes from distributed prefix sums: words
are summed by ranges of keys, and only the one range of each source in which the
budget ends is looked at row by row. The large table is never sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.llm.tables import broadcast_if_small

#: Relative weights of the sources in name order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of all words.
SHARE = 1.5
#: No source is taken more often than this.
MAX_EPOCHS = 2
#: Keys are summed in 2 ** RANGE_BITS ranges per source.
RANGE_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def _sized(docs: DataFrame, seed: int) -> dict[str, Column]:
    return {
        "__size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "__key": F.xxhash64("doc_id", "text", F.lit(seed)),
    }


def source_targets(sizes: DataFrame, *, weights=WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to (source, source_size): its weight's part of ``share``
    of all words. A target stops at ``max_epochs`` times the source, and what is left
    over goes to the others by weight."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    rank = (F.row_number().over(by_name) - 1) % len(weights)
    cap = max_epochs * F.col("source_size")
    listed = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), rank + 1).cast("double").alias("weight")
    )
    # Full sources come first by cap / weight. Without the first k, the others share what is left
    # at some level per weight; the highest of these levels is the one at which the shares add up.
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return listed.withColumn("level", level).select(
        "source", "source_size", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def source_cuts(sized: DataFrame, **mix) -> DataFrame:
    """Where each source's budget ends: ``epochs`` whole rounds, then the documents before
    ``cut_key`` once more, and ``cut_words`` of the one there."""
    ranged = sized.withColumn("part", F.shiftrightunsigned("__key", 64 - RANGE_BITS))
    sums = written(ranged.groupBy("source", "part").agg(F.sum("__size").alias("words")), "mix-ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = targets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    targets = written(targets, "mix-targets")

    same = targets.source.eqNullSafe(sums.source)
    so_far = Window.partitionBy(targets.source).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    reached = sums.join(targets, same).select(targets.source, "part", "words", "rest", F.sum("words").over(so_far).alias("end"))
    last = reached.where("end >= rest and end - words < rest").select(
        F.col("source").alias("in_source"), F.col("part").alias("in_part"), (F.col("rest") - F.col("end") + F.col("words")).alias("open")
    )
    near = ranged.join(last, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
    # Repeated rows share a key; they share the words at the cut evenly.
    keys = near.groupBy("source", "open", "__key").agg(F.sum("__size").alias("words"), F.count("*").alias("rows"))
    ordered = Window.partitionBy("source").orderBy("__key").rowsBetween(Window.unboundedPreceding, 0)
    cut = keys.withColumn("end", F.sum("words").over(ordered)).where("end >= open and end - words < open")
    cut = cut.select(
        F.col("source").alias("of"),
        F.col("__key").alias("cut_key"),
        F.floor((F.col("open") - F.col("end") + F.col("words")) / F.col("rows")).alias("cut_words"),
    )
    return written(targets.join(cut, targets.source.eqNullSafe(cut["of"]), "left").drop("of", "rest"), "mix-cuts")


def _taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the cuts' columns and ``__taken``, the words that the mix takes of each document."""
    cuts = cuts.select(*[F.col(c).alias(f"__{c}") for c in cuts.columns])
    part, cut_part = (F.shiftrightunsigned(c, 64 - RANGE_BITS) for c in ("__key", "__cut_key"))
    before = (part < cut_part) | ((part == cut_part) & (F.col("__key") < F.col("__cut_key")))
    extra = F.when(before, F.col("__size")).when(F.col("__key") == F.col("__cut_key"), F.col("__cut_words")).otherwise(0)
    joined = rows.join(broadcast_if_small(cuts), rows.source.eqNullSafe(cuts["__source"]))
    return joined.withColumn("__taken", (F.col("__epochs") * F.col("__size") + extra).cast("long"))


def mix_report(docs: DataFrame, *, seed: int = 0, **mix) -> DataFrame:
    """What the mix takes of every document: doc_id, source, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken`` (words, repeats counted).

    A null text has no words; a null source is a source of its own. Repeated rows count
    each. The same rows and seed give the same mix, however they are partitioned.
    """
    sized = written(docs.select("doc_id", "source", *[c.alias(n) for n, c in _sized(docs, seed).items()]), "mix-sizes")
    return _taken(sized, source_cuts(sized, **mix)).select(
        "doc_id",
        "source",
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        F.col("__taken").alias("taken"),
    )


def mixed_documents(docs: DataFrame, *, seed: int = 0, **mix) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns and whole text.

    The document at a source's cut is in if at least half of its words are. Documents
    without words are taken as often as their source as a whole.
    """
    rows = docs.withColumns(_sized(docs, seed))
    sized = written(rows.select("source", "__size", "__key"), "mix-sizes")
    share = F.when(F.col("__size") > 0, F.col("__taken") / F.col("__size")).otherwise(F.col("__epochs"))
    taken = _taken(rows, source_cuts(sized, **mix)).withColumn("__times", F.round(share).cast("int"))
    copies = taken.where("__times > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times")))
    return copies.select(*[rows[c] for c in docs.columns])
