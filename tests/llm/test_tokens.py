"""Token ids against plain encoding, exact round trips, and counts after edits
against counting anew. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from searchcredit.config import scratch_path
from searchcredit.llm import elias_fano
from searchcredit.llm.token_counts import CountTree, count_after_edits
from searchcredit.llm.token_files import read_token_table, write_token_table
from searchcredit.llm.tokenizing import Encoder

PARTS = ["the", " cat", " ", "  ", "\n", " \n", "\t", "'s", " it's", "ß", "日本", " ½", "2024", "...", " <|endoftext|>", "\x1c", "\xa0", "é", "🙂", "_", " x_y "]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_plain_encoding(tokenizer, name):
    with open(os.path.join(tokenizer, name), encoding="utf-8") as file:
        enc = Encoder(file.read())
    for text in ["", *texts(400)]:
        plain = enc.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(enc.encode(text), f"<u{enc.width}").tolist() == plain


@pytest.mark.parametrize("numbers", [[], [7], [0, 0, 0], [-5, -5, 2, 900], list(range(0, 90000, 17)), [-(2**63), 0, 2**63 - 1]])
def test_elias_fano_round_trip(numbers):
    packed = elias_fano.EliasFano(elias_fano.encode(np.array(numbers, np.int64)))
    assert packed.all().tolist() == numbers
    assert [packed.select(i) for i in range(0, len(numbers), 7)] == numbers[::7]


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert len(elias_fano.encode(ends)) < 50_000 * 13 / 8


def test_token_table_round_trip(spark, rows, tokenizer):
    path, made = os.path.join(tokenizer, "byte_bpe_50k.json"), texts(60)
    docs = [(i * 37 % 61 - 20, t) for i, t in enumerate(made)] + [(None, "no id"), (None, None), (500, None), (501, "long " * 50_000)]
    folder = scratch_path(spark, "token-table")
    write_token_table(rows(docs).repartition(5), folder, tokenizer=path, end_id=2)
    got = sorted(read_token_table(spark, folder).collect(), key=lambda r: r.start)
    with open(path, encoding="utf-8") as file:
        enc = Encoder(file.read()).tokenizer
    ids = {}
    for doc_id, text in docs:
        ids.setdefault(doc_id, []).append(np.array([*enc.encode(text or "", add_special_tokens=False).ids, 2], "<u4"))
    assert [r.doc_id for r in got] == [None, None] + sorted(d for d, _ in docs if d is not None)
    start = 0
    for r in got:
        assert r.start == start
        assert (r.n_tokens, r.ids_crc32) in [(len(x), zlib.crc32(x.tobytes())) for x in ids[r.doc_id]]
        start += r.n_tokens


def test_empty_token_table(spark, rows, tokenizer):
    folder = scratch_path(spark, "token-table")
    write_token_table(rows([]), folder, tokenizer=os.path.join(tokenizer, "byte_bpe_50k.json"), end_id=2)
    assert read_token_table(spark, folder).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tree_follows_edits(tokenizer, name):
    with open(os.path.join(tokenizer, name), encoding="utf-8") as file:
        enc = Encoder(file.read())
    rng = random.Random(4)
    for _ in range(12):
        text = " ".join(texts(rng.randrange(30), rng.random()))
        tree = CountTree(text, enc)
        for _ in range(40):
            start, length = rng.randrange(len(text) + 3), rng.choice([0, 1, 3, 30, 900])
            new = "".join(rng.choice(PARTS) for _ in range(rng.choice([0, 1, 5, 600])))
            text = text[:start] + new + text[start + length :]
            tree.replace(start, length, new)
            assert "".join(tree.leaves) == text and tree.chars[1] == len(text)
            assert tree.tokens[1] == len(enc.encode(text)) // enc.width


def test_counts_after_edits(rows, tokenizer):
    path = os.path.join(tokenizer, "byte_bpe_50k.json")
    docs = rows([(1, "the cat sat " * 300), (2, None), (3, "as it is"), (None, "no id")])
    edits = rows(
        [(1, 2, 0, 4, "A"), (1, 1, 4, 3, "dog"), (2, 1, 0, 0, "new text"), (9, 1, 0, 0, "x"), (None, 1, 0, 9, ""), (3, 1, None, None, None)],
        "doc_id long, edit_no int, start int, length int, replacement string",
    )
    with open(path, encoding="utf-8") as file:
        enc = Encoder(file.read())
    size = lambda t: len(enc.encode(t)) // 2
    got = {r.doc_id: r for r in count_after_edits(docs, edits, tokenizer=path).collect()}
    after = "Adog sat " + "the cat sat " * 299
    assert (got[1].n_tokens_before, got[1].n_tokens, got[1].n_edits) == (size("the cat sat " * 300), size(after), 2)
    assert got[1].n_chars_encoded < 2000
    assert (got[2].n_tokens_before, got[2].n_tokens) == (0, size("new text"))
    assert (got[3].n_tokens, got[3].n_edits) == (size("as it is"), 1)
    assert (got[None].n_tokens, got[None].n_edits) == (size("no id"), 0)
