"""Sets of words: which ones contain which, and the broadest search within a search.

Whether one set contains another is found over an inverted index: a set can only hold
another if it has that one's rarest word, so only sets that share it are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import written

_ACCENTS = regex.compile("[̀-ͯ]")
_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def text_words(text: str) -> list[str]:
    """The distinct words of a text without accents, sorted by code point."""
    bare = unicodedata.normalize("NFC", _ACCENTS.sub("", unicodedata.normalize("NFD", text)))
    return sorted(set(_WORD.findall(bare)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def words(texts: pd.Series) -> pd.Series:
    """``text_words`` as a column. Spark has no Unicode normalization of its own."""
    return texts.map(text_words, na_action="ignore")


def contained_sets(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """(words, subset) for every set of ``sets`` and every non-empty one of ``candidates`` within it.

    Both have distinct arrays of distinct ``words``. A candidate is looked up by its rarest word only.
    """
    entries = sets.select("words", F.explode("words").alias("word"))
    frequency = entries.groupBy("word").count()
    listed = candidates.select(F.col("words").alias("subset"), F.explode("words").alias("word")).join(frequency, "word", "left")
    rarest = listed.groupBy("subset").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    found = entries.join(rarest, "word")
    return found.where(F.size(F.array_intersect("words", "subset")) == F.size("subset")).select("words", "subset")


def broadest_searches(searched: DataFrame) -> DataFrame:
    """(words, searches) of distinct non-empty sets -> words and ``topic``, the broadest set within.

    That is the one with the fewest words, then the most searches, then the first by code
    point, joined by spaces. Most searches hold a word that is searched on its own, which settles them
    without comparing sets.
    """
    single = searched.where(F.size("words") == 1).select(F.col("words")[0].alias("word"), "searches")
    hits = searched.select("words", F.explode("words").alias("word")).join(single, "word")
    settled = written(hits.groupBy("words").agg(F.min_by("word", F.struct(-F.col("searches"), "word")).alias("topic")), "topics-of-one-word")
    rest = written(searched.join(settled, "words", "left_anti"), "longer-topics")
    named = rest.select(F.col("words").alias("subset"), "searches", F.array_join("words", " ").alias("topic"))
    order = F.struct(F.size("subset"), -F.col("searches"), "topic")
    longer = contained_sets(rest, rest).join(named, "subset").groupBy("words").agg(F.min_by("topic", order).alias("topic"))
    return settled.unionByName(longer)
