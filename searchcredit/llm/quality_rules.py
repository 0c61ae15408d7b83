"""Quality rules as a short-circuit cascade.

A document that fails one rule needs no other. So the rules are timed on a small
sample, and those that reject the most documents for their cost go first. The
order changes the time that the rules take, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the rules are timed on.
SAMPLE_ROWS = 1000
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none of anything.

    n_words and word_chars (code points) of words between ASCII white space,
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words inside three-word windows found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def repeated(windows: Column) -> Column:
        """Words covered by the windows whose hash is there again."""
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def covered(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, i: F.coalesce(x.w == F.get(s, i - 1).w, F.lit(False)) | F.coalesce(x.w == F.get(s, i + 1).w, F.lit(False)),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, covered))

    def of_words(w: Column) -> Column:
        windows = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return F.struct(F.size(w).cast("long").alias("n_words"), _let(windows, repeated).cast("long").alias("n_repeat_words"))

    return {
        "__words": _let(words, of_words),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(
            F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h))
        ).cast("long"),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Documents with their text statistics and ``base_failed``: fewer than 50 words, or more
    than half of them in repeated windows."""
    counted = docs.withColumns(text_statistics(F.col("text")))
    counted = counted.withColumns({c: F.col("__words")[c] for c in ("n_words", "n_repeat_words")}).drop("__words")
    return counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for documents to reject; null counts as false."""

    name: str
    fails: Column


def default_rules() -> list[Rule]:
    """Rules over the text and its statistics."""
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    return [
        Rule("symbols", F.expr("10 * n_symbols > n_words")),
        Rule("word_length", F.expr("word_chars < 2 * n_words or word_chars > 15 * n_words")),
        Rule("repeated_lines", 3 * F.col("n_dup_lines") > F.size(F.split("text", "\n"))),
        Rule("capitals", count(r"\p{Lu}") > count(r"\p{Ll}")),
        Rule("exclamations", 10 * count("[!?]") > F.col("n_words")),
        Rule("digits", 3 * count("[0-9]") > F.col("word_chars")),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], *, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by documents rejected per second on the first ``sample_rows`` documents at hand."""
    first = docs.sparkSession.createDataFrame(docs.take(sample_rows), docs.schema)  # reads a few files only
    sample = with_statistics(first).where("not base_failed").cache()
    sample.count()
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.fails).count()
        worth[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, *, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every document: adds the statistics, ``base_failed``, ``rejected_by`` (the first
    rule that it failed; null if none) and ``kept``.

    Documents that fail the base go through no rule. Null, empty and wordless texts fail
    the base. Repeated rows are each judged. Input columns with the new names are replaced.
    """
    counted = with_statistics(docs)
    rules = order_rules(docs, rules or default_rules(), sample_rows=sample_rows)
    verdict = F.when(F.col("base_failed"), "base")
    for rule in rules:  # later conditions are not evaluated once one holds
        verdict = verdict.when(rule.fails, rule.name)
    judged = counted.withColumn("rejected_by", verdict)
    return judged.withColumn("kept", F.col("rejected_by").isNull())
