"""Aligned tokens against a plain version from decoded bytes alone, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from searchcredit.llm import alignment
from searchcredit.llm.queries import tokenizer_alignment

PARTS = ["the", " cat", " ", "  ", "\n", " \n", "\t", "'s", "ß", "日本", "𝄞", " 𝄞", " ½", "2024", "...", "<|endoftext|>", "</s>", "<0x41>", "\x1c", "\xa0", "é", "🙂", "x_y"]


@pytest.fixture(scope="module")
def plain():
    """Token ids and bytes of whole texts."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}

    def align(text):
        data = (" " + text).encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        if not text or b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
            return 0, 0, "", Counter()
        spans = []
        for tokens in (a, b):
            end = 0
            spans.append([(i, end, end := end + len(x)) for i, x in tokens])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, lo = [], 0
        for hi in cuts:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if lo <= s < hi) for side in spans))
            lo = hi
        links = Counter()
        for i, s, e in spans[0]:
            links.update((i, j) for j, s2, e2 in spans[1] if s < e2 and s2 < e)
        return len(a), len(b), ";".join(groups), links

    return align


def texts(n):
    rng = random.Random(9)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(n)]


def test_alignment_equals_plain_version(plain, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        tokens = alignment.Aligner(first.read(), second.read())
    assert tokens.cuts
    for text in ["", " ", "a", " a ", "  a", "a  b", "a▁b", "▁", "ab" * 3000, *texts(500)]:
        for piece in (3, 200_000):
            monkeypatch.setattr(alignment, "PIECE", piece)
            n_a, n_b, n_groups, n_links, groups, *pairs = alignment.align_text(text, tokens)
            expected = plain(text)
            assert (n_a, n_b, groups) == expected[:3], text
            assert {divmod(p, tokens.width): n for p, n in zip(*(x.tolist() for x in pairs), strict=True)} == expected[3]
            assert n_links == sum(expected[3].values()) and n_groups == (groups.count(";") + 1 if groups else 0)


def test_repeated_words_are_aligned_once(plain, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        tokens = alignment.Aligner(first.read(), second.read())
    learned, learn = [], tokens.learn
    monkeypatch.setattr(tokens, "learn", lambda stretches: (learned.extend(stretches), learn(stretches)))
    found = list(alignment.align_texts(["the cat the cat " * 50, "a cat", "", "a▁b cat", "the"], tokens))
    assert sorted(learned) == sorted({"the", "cat", "a", "a▁b", "cat "})
    assert [f.groups for f in found] == [plain(t)[2] for t in ["the cat the cat " * 50, "a cat", "", "a▁b cat", "the"]]
    monkeypatch.setattr(alignment, "KNOWN", 3)  # words are forgotten and aligned again
    monkeypatch.setattr(alignment, "PIECE", 20)
    assert [f.groups for f in alignment.align_texts(texts(200), tokens)] == [plain(t)[2] for t in texts(200)]


@pytest.mark.parametrize("frequent", [4e-6, 0.01, 2])
def test_scores_of_all_documents(spark, scratch_dir, plain, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = [(i, t) for i, t in enumerate(texts(40))] + [(3, "one more"), (None, "no id"), (50, None), (51, "a▁b"), (52, "the cat " * 600)]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, pairs string")
    rows.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    aligned = [plain(t or "") for _, t in docs]
    counts = sum((a[3] for a in aligned), Counter())
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for (doc_id, _), (n_a, n_b, groups, links) in zip(docs, aligned, strict=True):
        best = sum(n for p, n in links.items() if counts[p] == most[p[1]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected.append((doc_id, n_a, n_b, groups.count(";") + bool(groups), links.total(), best, sum(n * counts[p] for p, n in links.items()), digest))
    got = [tuple(r) for r in tokenizer_alignment(spark, scratch_dir).collect()]
    assert Counter(got) == Counter(expected)


def test_empty_table(spark, scratch_dir, plain):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert tokenizer_alignment(spark, scratch_dir).count() == 0
