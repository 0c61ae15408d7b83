"""Language identification by known words first, then by shorter and shorter n-grams.

A word seen in training adds its log frequency in every language. A word never
seen is judged by its four-letter sequences; if none of them was seen either, by
its three-letter ones, and so on down to single letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.blocks import Block, add_columns, code_blocks, letters, spread
from searchcredit.llm.tables import hashed_sample_of_each

#: The model is fitted on about so many labelled documents, chosen by hash.
TRAIN_DOCUMENTS = 3000
#: Of a language with a smaller part in them, it takes about so many (all, if there are fewer).
LEAST_DOCUMENTS = 300
NGRAMS = (4, 3, 2, 1)
UNDETERMINED = "und"


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct units and their counts, from those of parts of a corpus."""
    keys, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([p[1] for p in parts]), len(keys))


@dataclass
class Frequencies:
    """Log frequency per language of hashed units; rare units are left to the back-off.

    Only the languages that a unit was seen in are listed, so that the size does not
    grow with units times languages.
    """

    keys: np.ndarray
    first: np.ndarray  # where each unit's languages start, and the end of the last
    language: np.ndarray
    gain: np.ndarray  # what the log frequency there is above that of an unseen unit
    unseen: np.ndarray  # for each language

    @classmethod
    def merge(cls, parts: list[tuple[np.ndarray, np.ndarray]], least: int) -> Frequencies:
        """From the distinct units and their counts of each language."""
        units = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
        counts = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
        language = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        keys, at = np.unique(units, return_inverse=True)
        unseen = np.log(0.5 / (np.array([p[1].sum() for p in parts]) + 0.5 * len(keys) + 1))
        often = np.bincount(at, counts, len(keys)) >= least
        order = np.argsort(at, kind="stable")
        order = order[often[at[order]]]
        first = np.append(0, np.cumsum(np.bincount(at, minlength=len(keys))[often]))
        return cls(keys[often], first, language[order], np.log(2 * counts[order] + 1), unseen)

    def find(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which units are known, and the places of those."""
        if not len(self.keys):
            return np.zeros(len(units), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, units), len(self.keys) - 1)
        known = self.keys[at] == units
        return known, at[known]

    def totals(self, at: np.ndarray, weight: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Weighted sums of the log frequencies of known units, for each of n owners and each language."""
        k, count = len(self.unseen), self.first[at + 1] - self.first[at]
        entry = spread(self.first[at], count)
        gains = np.bincount(np.repeat(owner * k, count) + self.language[entry], self.gain[entry] * np.repeat(weight, count), n * k)
        return gains.reshape(n, k) + np.bincount(owner, weight, n)[:, None] * self.unseen


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    ngrams: dict[int, Frequencies]


def _ngrams(block: Block, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside words, and the word that each is in."""
    count = np.maximum(end - start - n + 1, 0)
    at = spread(start, count)
    return block.hashes(at, at + n), np.repeat(np.arange(len(start)), count)


def fit(
    docs: DataFrame, *, train_documents: int = TRAIN_DOCUMENTS, least_documents: int = LEAST_DOCUMENTS
) -> LanguageModel:
    """Learn word and n-gram frequencies from (doc_id, text, lang) rows; nulls are left out.

    Every language among the labels is learned, however small its part of the corpus.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = hashed_sample_of_each(labelled, train_documents, least_documents, key, "lang").select("text", "lang").toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    tables: dict[int, list] = {n: [] for n in (0, *NGRAMS)}
    for language in languages:
        units: dict[int, list] = {n: [] for n in tables}
        for block in code_blocks(rows.filter(pc.equal(rows.column("lang"), language)).column("text").combine_chunks()):
            start, end, _ = block.words(letters())
            for n in tables:
                hashes = _ngrams(block, start, end, n)[0] if n else block.hashes(start, end)
                units[n].append(np.unique(hashes, return_counts=True))
        for n, parts in units.items():
            tables[n].append(_summed(parts))
    merged = {n: Frequencies.merge(parts, 2 if n else 3) for n, parts in tables.items()}
    return LanguageModel(languages, merged.pop(0), merged)


def score_block(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The best language's number (-1: no letter) and its probability, for each document."""
    start, end, bounds = block.words(letters())
    n_docs, k = len(bounds) - 1, len(model.languages)
    if not k or not len(start):
        return np.full(n_docs, -1), np.zeros(n_docs)
    doc = np.repeat(np.arange(n_docs), np.diff(bounds))
    known, at = model.words.find(block.hashes(start, end))
    total = model.words.totals(at, np.ones(len(at)), doc[known], n_docs)
    open_ = np.flatnonzero(~known)
    for n in NGRAMS:
        hashes, word = _ngrams(block, start[open_], end[open_], n)
        known, at = model.ngrams[n].find(hashes)
        seen = np.bincount(word[known], minlength=len(open_))
        weight = 1 / np.maximum(seen, 1)[word[known]]
        total += model.ngrams[n].totals(at, weight, doc[open_[word[known]]], n_docs)
        open_ = open_[seen == 0]
    best = total.argmax(axis=1)
    share = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
    wordless = np.diff(bounds) == 0
    return np.where(wordless, -1, best), np.where(wordless, 0, share)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, keep: list[str] | None = None, prefix: str = ""
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language) for whole texts.

    A null text, and one without a letter, is ``und`` with score 0. So is every text
    under a model that has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        parts = [score_block(b, shared.value) for b in code_blocks(texts)]
        return [
            pa.array(names[np.concatenate([p[0] for p in parts])], pa.string()),
            pa.array(np.concatenate([p[1] for p in parts]), pa.float64()),
        ]

    return add_columns(docs, compute, "lang_pred string, score double", keep=keep, prefix=prefix)


def keep_identified(docs: DataFrame, *, least_score: float = 0.5) -> DataFrame:
    """The documents in a language that can be told, learned from their own ``lang`` labels."""
    marked = identify_language(docs, fit(docs), prefix="__")
    return marked.where((F.col("__lang_pred") != UNDETERMINED) & (F.col("__score") >= least_score)).select(*docs.columns)
