"""Text quality from a linear-chain conditional random field over a document's lines.

Every line is good or bad. Its features (and those of the lines before and after
it) speak for one of the two, and neighbouring lines tend to agree. The chance
that a line is good comes from the forward-backward algorithm, and a document's
quality from the average over its lines, weighted by their length.

Both passes are prefix products of 2x2 matrices over all lines of a block, so a
text of very many lines takes no longer per line than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.blocks import Block, add_columns, byte_blocks, fold_ascii, spaced_word_bytes
from searchcredit.llm.fitting import fit_logistic, logistic
from searchcredit.llm.tables import hashed_sample

#: The model is fitted on about so many labelled documents, chosen by hash.
TRAIN_DOCUMENTS = 4000
TRAIN_STEPS = 100


@dataclass
class LineModel:
    emission: np.ndarray  # weights for "good" of a line's and its neighbours' features
    transition: np.ndarray  # log weight of (state, next state); 0 bad, 1 good
    document: np.ndarray  # from line marginals to the document's score


def _class_sums(block: Block, members: str | np.ndarray, edges: np.ndarray) -> np.ndarray:
    table = members
    if isinstance(members, str):
        table = np.zeros(256, bool)
        table[list(members.encode())] = True
    return np.diff(np.append(0, np.cumsum(table[block.symbols]))[edges])


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the bounds of each document's lines.

    Each document has a line, if only an empty one.
    """
    breaks = np.flatnonzero(block.symbols == 10) + 1  # one at a text's end opens a last, empty line
    starts = np.concatenate([block.bounds[:-1], breaks])
    owner = np.concatenate([np.arange(len(block.bounds) - 1), np.searchsorted(block.bounds, breaks, side="left") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    edges = np.append(starts, len(block.symbols))
    bounds = np.searchsorted(owner, np.arange(len(block.bounds)))

    length = np.diff(edges)
    size = np.maximum(length, 1)
    upper = np.zeros(256, bool)
    upper[65:91] = True
    lower = np.zeros(256, bool)
    lower[97:123] = True
    n_upper, n_lower = _class_sums(block, upper, edges), _class_sums(block, lower, edges)
    folded = Block(fold_ascii()[block.symbols], block.bounds)
    start, end, _ = folded.words(spaced_word_bytes())
    words = folded.hashes(start, end)
    line = np.searchsorted(starts, start, side="right") - 1
    per_line = np.bincount(line, minlength=len(starts))
    n_words = np.maximum(per_line, 1)
    same = lambda k: np.bincount(line[k:][(words[k:] == words[:-k]) & (line[k:] == line[:-k])], minlength=len(starts))
    pairs = np.unique(np.column_stack([line.astype(np.uint64), words]), axis=0)[:, 0].astype(np.int64) if len(words) else line
    distinct = np.bincount(pairs, minlength=len(starts))
    features = np.column_stack(
        [
            np.minimum(_class_sums(block, "#*$%&<>{}=~^", edges) / n_words, 3),
            np.minimum(_class_sums(block, "|", edges) / n_words, 1),
            np.minimum(_class_sums(block, "!?", edges) / n_words, 2),
            n_upper / np.maximum(n_upper + n_lower, 1),
            _class_sums(block, "0123456789", edges) / size,
            _class_sums(block, ".,;:", edges) / n_words,
            np.where(n_words > 1, same(1) / n_words, 0),
            np.where(per_line > 3, 1 - distinct / n_words, 0),
            np.minimum((length - n_words) / n_words, 30) / 10,
            np.log1p(length) / 5,
            length == 0,
        ]
    )
    return features, length, bounds


def _with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and after it (0 beyond the document)."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def _running_products(m: np.ndarray, longest: int) -> np.ndarray:
    """m[0], m[0] m[1], m[0] m[1] m[2], ... up to scale, by doubling.

    No document has more than ``longest`` lines, and each one's first matrix
    forgets what came before, so that longer products need not be finished.
    """
    a, b, c, d = (np.ascontiguousarray(m[:, i, j]) for i in (0, 1) for j in (0, 1))
    step = 1
    while step < min(longest, len(a)):
        e, f, g, h = a[step:], b[step:], c[step:], d[step:]
        p, q, r, s = a[:-step], b[:-step], c[:-step], d[:-step]
        new = p * e + q * g, p * f + q * h, r * e + s * g, r * f + s * h
        scale = 1 / np.maximum(np.maximum(new[0], new[1]), np.maximum(new[2], new[3]))
        for old, value in zip((a, b, c, d), new, strict=True):
            old[step:] = value * scale
        step *= 2
    return np.stack([a, b, c, d], axis=1).reshape(-1, 2, 2)


def marginals(scores: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the chances of (bad, good), and of each pair of states with the line before."""
    weight = np.exp(np.clip(np.column_stack([-scores, scores]) / 2, -15, 15))
    move = np.exp(np.clip(transition, -8, 8))
    ahead = move[None] * weight[:, None, :]
    ahead[bounds[:-1]] = weight[bounds[:-1], None, :]  # a document's first line forgets what came before
    longest = int(np.diff(bounds).max())
    forward = _running_products(ahead, longest).sum(axis=1)
    # Backwards: line t needs the product of the matrices after it, up to its document's last line.
    back = np.roll(ahead, -1, axis=0)
    back[bounds[1:] - 1] = 1
    backward = _running_products(back[::-1].transpose(0, 2, 1), longest)[::-1].transpose(0, 2, 1).sum(axis=2)
    chance = forward * backward
    chance /= chance.sum(axis=1, keepdims=True)
    pair = np.roll(forward, 1, axis=0)[:, :, None] * ahead * backward[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    pair[bounds[:-1]] = 0
    return chance, pair


def _fit_lines(x: np.ndarray, good: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient ascent with adaptive steps."""
    inner = np.ones(len(x), bool)
    inner[bounds[:-1]] = False
    seen = np.zeros((2, 2))
    state = good.astype(int)
    np.add.at(seen, (np.roll(state, 1)[inner], state[inner]), 1)
    parameters = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for i in range(1, TRAIN_STEPS + 1):
        chance, pair = marginals(x @ parameters[:-4], parameters[-4:].reshape(2, 2), bounds)
        gradient = np.append(x.T @ (good - chance[:, 1]), (seen - pair.sum(axis=0)).ravel()) / len(x) - 1e-4 * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters += 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def _document_features(good: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The length-weighted share of good text, also squared, so that a mixed text can be told from a bad one."""
    weight = length + 1.0
    share = np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])
    return np.column_stack([share, share**2])


def fit(docs: DataFrame, labels: DataFrame, *, train_documents: int = TRAIN_DOCUMENTS) -> LineModel:
    """Learn from documents labelled good (1) or bad (0); null labels and texts are left out.

    Lines have no labels of their own: a first fit takes the document's for each, a
    second one frees those lines of bad documents that look good among bad ones.
    """
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
    rows = hashed_sample(labelled, train_documents, F.col("doc_id")).where("text is not null").select("text", "quality").toArrow()
    quality = np.array(rows.column("quality").to_pylist(), float)
    parts = [line_features(b) for b in byte_blocks(rows.column("text").combine_chunks())]
    if not parts:
        return LineModel(np.zeros(34), np.zeros((2, 2)), np.zeros(3))
    x = np.concatenate([_with_neighbours(f, b) for f, _, b in parts])
    length = np.concatenate([n for _, n, _ in parts])
    shift = np.cumsum([0] + [b[-1] for _, _, b in parts])
    bounds = np.concatenate([[0]] + [b[1:] + s for (_, _, b), s in zip(parts, shift, strict=False)])
    owner = np.repeat(np.arange(len(quality)), np.diff(bounds))
    good = quality[owner]
    emission, transition = _fit_lines(x, good, bounds)
    chance = marginals(x @ emission, transition, bounds)[0][:, 1]
    worst = np.minimum.reduceat(chance, bounds[:-1])[owner]
    good = np.where((quality[owner] == 0) & (chance > 0.8) & (worst < 0.5), 1, good)
    emission, transition = _fit_lines(x, good, bounds)
    chance = marginals(x @ emission, transition, bounds)[0][:, 1]
    return LineModel(emission, transition, fit_logistic(_document_features(chance, length, bounds), quality, ridge=0.01))


def score_quality(docs: DataFrame, model: LineModel, *, keep: list[str] | None = None) -> DataFrame:
    """Add ``quality`` (0 to 1) of whole texts; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        m, scores = shared.value, []
        for block in byte_blocks(texts):
            features, length, bounds = line_features(block)
            chance = marginals(_with_neighbours(features, bounds) @ m.emission, m.transition, bounds)[0][:, 1]
            scores.append(logistic(_document_features(chance, length, bounds), m.document))
        # Rounded, since the last digits depend on which documents share a block.
        return [pa.array(np.concatenate(scores).round(9), pa.float64())]

    return add_columns(docs, compute, "quality double", keep=keep)
