"""Toxicity from a learned lexicon, misspellings of its terms, and their surroundings.

The lexicon's terms form a trie. Intersecting it with the Levenshtein automaton of
one edit gives one finite automaton, which reads all words of a block side by
side and drops a word as soon as no term can be near it. Each hit is then weighed
by its context: quotation marks around it, and neighbouring words that were seen
around hits in toxic or in harmless documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.blocks import Block, add_columns, code_blocks, letters, spaces, spread
from searchcredit.llm.fitting import fit_logistic, logistic
from searchcredit.llm.tables import hashed_sample

#: The model is fitted on about so many labelled documents, chosen by hash.
TRAIN_DOCUMENTS = 8000
#: How much likelier (as a natural log) a term's uses must be under its own toxic share.
#: The lexicon holds every such term; the number of training documents limits how many there are.
LEAST_EVIDENCE = 14.0
#: Shorter terms have to match exactly.
FUZZY_LENGTH = 5
CONTEXT_WORDS = 5
QUOTES = "\"“”„«»‹›‟"


@dataclass
class Automaton:
    """``moves[state, symbol]``; state 0 is dead, 1 the start. ``accepts``: 2 exact, 1 one edit away."""

    symbols: dict[str, int]
    moves: np.ndarray
    accepts: np.ndarray


def term_automaton(terms: list[str]) -> Automaton:
    """All words within one edit of a term (short terms: the terms themselves)."""
    children: list[dict[str, int]] = [{}, {}]
    final = [False, False]
    for term in terms:
        node = 0 if len(term) >= FUZZY_LENGTH else 1
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                final.append(False)
            node = children[node][c]
        final[node] = True
    symbols = {c: i + 1 for i, c in enumerate(sorted({c for t in terms for c in t}))}

    # A position is (trie node, edits left); the short terms' trie starts with none left.
    def step(state: frozenset, c: str) -> frozenset:
        after = set()
        for node, left in state:
            if c in children[node]:
                after.add((children[node][c], left))
            if left:
                after.add((node, 0))
                for child in children[node].values():
                    after.add((child, 0))
                    if c in children[child]:
                        after.add((children[child][c], 0))
        return frozenset(p for p in after if p[1] or (p[0], 1) not in after)

    exact_only = {1}
    for node in range(len(children)):
        if node in exact_only:
            exact_only |= set(children[node].values())

    def accepts(state: frozenset) -> int:
        if any(final[n] and (left or n in exact_only) for n, left in state):
            return 2
        return int(any(final[n] or (left and any(final[c] for c in children[n].values())) for n, left in state))

    start = frozenset([(0, 1), (1, 0)])
    numbers, queue, moves = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for state in queue:
        other = step(state, "")
        row = [other] * (len(symbols) + 1)
        near = {c for n, left in state for c in children[n]}
        near |= {c for n, left in state if left for child in children[n].values() for c in children[child]}
        for c in near:
            row[symbols[c]] = step(state, c)
        for target in row:
            if target not in numbers:
                numbers[target] = len(queue)
                queue.append(target)
        moves.append([numbers[t] for t in row])
    return Automaton(symbols, np.array(moves, np.int32), np.array([accepts(s) for s in queue], np.int8))


class Matcher:
    """Runs the automaton over code points."""

    def __init__(self, automaton: Automaton):
        self.moves, self.accepts = automaton.moves, automaton.accepts
        self.symbol = np.zeros(0x110000, np.uint16)
        for c, i in automaton.symbols.items():
            self.symbol[ord(c)] = i

    def match(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """2 for each word that is a term, 1 for a near one, else 0."""
        result = np.zeros(len(start), np.int8)
        alive, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start
        while len(alive):
            state = self.moves[state, self.symbol[codes[at]]]
            at = at + 1
            ended = at == end[alive]
            result[alive[ended]] = self.accepts[state[ended]]
            stay = ~ended & (state > 0)
            alive, state, at = alive[stay], state[stay], at[stay]
        return result


@dataclass
class ToxicityModel:
    terms: list[str]
    automaton: Automaton
    cues: np.ndarray  # sorted hashes of words around hits
    cue_weights: np.ndarray
    weights: np.ndarray


def _split_words(block: Block, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words that only one digit or symbol parts from the next word of the document.

    A term with one edit has at most one such character inside, so these pairs are all that can be near a term.
    """
    close = np.flatnonzero(start[1:] - end[:-1] == 1)
    close = close[~spaces()[block.symbols[end[close]]]]
    return close[~np.isin(close + 1, bounds)]


def _hits(block: Block, matcher: Matcher) -> tuple[np.ndarray, ...]:
    """For each hit: its document, kind, whether it is quoted, and the context words with their hits; the bounds of each document's words."""
    start, end, bounds = block.words(letters())
    kind = matcher.match(block.symbols, start, end)
    split = _split_words(block, start, end, bounds)
    split = split[(kind[split] == 0) & (kind[split + 1] == 0)]
    split = split[matcher.match(block.symbols, start[split], end[split + 1]) > 0]
    kind[split] = 1
    hit = np.flatnonzero(kind)
    last = hit + np.isin(hit, split)
    doc = np.searchsorted(bounds, hit, side="right") - 1
    lo, hi = np.maximum(hit - CONTEXT_WORDS, bounds[doc]), np.minimum(last + CONTEXT_WORDS + 1, bounds[doc + 1])
    quotes = np.append(0, np.cumsum(np.isin(block.symbols, [ord(c) for c in QUOTES])))
    before, after = quotes[start[hit]] - quotes[end[lo]], quotes[start[hi - 1]] - quotes[end[last]]
    around = spread(lo, hi - lo)
    owner = np.repeat(np.arange(len(hit)), hi - lo)
    outside = (around < hit[owner]) | (around > last[owner])
    around, owner = around[outside], owner[outside]
    return doc, kind[hit], (before > 0) & (after > 0), block.hashes(start[around], end[around]), owner, bounds


def _features(block: Block, matcher: Matcher, cues: np.ndarray, cue_weights: np.ndarray) -> np.ndarray:
    """For each document: exact, near and quoted hits (as logs), their share of the words, the mean context."""
    doc, kind, quoted, around, owner, bounds = _hits(block, matcher)
    n = len(bounds) - 1
    context = np.zeros(len(doc))
    if len(cues) and len(around):
        at = np.minimum(np.searchsorted(cues, around), len(cues) - 1)
        weight = np.where(cues[at] == around, cue_weights[at], 0)
        context = np.bincount(owner, weight, len(doc)) / np.maximum(np.bincount(owner, minlength=len(doc)), 1)
    count = lambda mask: np.bincount(doc[mask], minlength=n)
    exact, near, cited = count((kind == 2) & ~quoted), count((kind == 1) & ~quoted), count(quoted)
    hits = np.bincount(doc, minlength=n)
    words = np.maximum(np.diff(bounds), 1)
    mean = np.bincount(doc, context, n) / np.maximum(hits, 1)
    return np.column_stack([np.log1p(exact), exact > 0, np.log1p(near), np.log1p(cited), 10 * exact / words, 10 * near / words, mean])


def _learn_terms(texts: pa.Array, toxic: np.ndarray) -> list[str]:
    """Words whose uses fall in toxic documents far more often than chance.

    A use is a word with its two neighbours, so that copies of a passage count once.
    """
    words, uses, labels = [], [], []
    done = 0
    for block in code_blocks(texts):
        start, end, bounds = block.words(letters())
        hashes = block.hashes(start, end)
        beside = np.concatenate([[0], hashes, [0]]).astype(np.uint64)
        words.append(hashes)
        uses.append(hashes * np.uint64(3) + beside[:-2] * np.uint64(5) + beside[2:] * np.uint64(7))
        labels.append(np.repeat(toxic[done : done + len(bounds) - 1], np.diff(bounds)))
        done += len(bounds) - 1
    if not words:
        return []
    words, uses, labels = map(np.concatenate, (words, uses, labels))
    if not len(words) or not 0 < labels.sum() < len(labels):
        return []
    _, first = np.unique(uses, return_index=True)
    words, labels = words[first], labels[first]
    known, at = np.unique(words, return_inverse=True)
    bad, all_ = np.bincount(at, labels), np.bincount(at)
    base, share = labels.mean(), np.clip(bad / all_, 1e-9, 1 - 1e-9)
    evidence = bad * np.log(share / base) + (all_ - bad) * np.log((1 - share) / (1 - base))
    evidence[share < max(0.5, 2 * base)] = 0
    chosen, spelled = known[evidence >= LEAST_EVIDENCE], {}
    for block in code_blocks(texts):
        start, end, _ = block.words(letters())
        hashes = block.hashes(start, end)
        for i in np.flatnonzero(np.isin(hashes, chosen)):
            spelled.setdefault(hashes[i], block.symbols[start[i] : end[i]])
    return sorted("".join(map(chr, codes)) for codes in spelled.values())


def fit(docs: DataFrame, labels: DataFrame, *, train_documents: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Learn terms, context cues and weights from labelled documents; null labels and texts are left out."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic").where("toxic is not null"), "doc_id")
    rows = hashed_sample(labelled, train_documents, F.col("doc_id")).where("text is not null").select("text", "toxic").toArrow()
    toxic = np.array(rows.column("toxic").to_pylist(), float)
    texts = rows.column("text").combine_chunks()
    terms = _learn_terms(texts, toxic)
    automaton = term_automaton(terms)
    matcher = Matcher(automaton)
    done, cues, cue_labels = 0, [np.zeros(0, np.uint64)], [np.zeros(0)]
    for block in code_blocks(texts):
        doc, _, _, around, owner, bounds = _hits(block, matcher)
        cues.append(around)
        cue_labels.append(toxic[done + doc[owner]])
        done += len(bounds) - 1
    cues, at = np.unique(np.concatenate(cues), return_inverse=True)
    bad, all_ = np.bincount(at, np.concatenate(cue_labels), len(cues)), np.bincount(at, minlength=len(cues))
    base = bad.sum() / max(1, all_.sum())
    weight = np.log((bad + 5 * base + 0.1) / (all_ - bad + 5 * (1 - base) + 0.1)) - np.log((base + 0.02) / (1 - base + 0.02))
    often = all_ >= 5
    cues, weight = cues[often], weight[often]
    if not len(toxic):
        return ToxicityModel(terms, automaton, cues, weight, np.zeros(8))
    features = np.concatenate([_features(b, matcher, cues, weight) for b in code_blocks(texts)])
    return ToxicityModel(terms, automaton, cues, weight, fit_logistic(features, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) of whole texts; a null or empty text scores as one without hits."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready: list[Matcher] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        m = shared.value
        if not ready:
            ready.append(Matcher(m.automaton))
        scores = [logistic(_features(b, ready[0], m.cues, m.cue_weights), m.weights) for b in code_blocks(texts)]
        return [pa.array(np.concatenate(scores), pa.float64())]

    return add_columns(docs, compute, "toxicity double", keep=keep)
