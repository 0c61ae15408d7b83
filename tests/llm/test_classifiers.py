"""Held-out accuracy of the classifiers on texts made up for the test, and their parts
against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from searchcredit.llm import language, line_quality, toxicity

SYLLABLES = {"en": ["the", "ing", "wh", "ou", "at", "er"], "de": ["sch", "ung", "ein", "ü", "ach", "er"]}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(n))


def test_languages(rows):
    rng = random.Random(1)
    docs = [(i, text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    model = language.fit(rows([*docs, (None, "x", None), (900, None, "fr")], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    fresh = [(i, text(rng, lang, 8), lang) for i, lang in enumerate(["en", "de"] * 40)]
    odd = [(100, None, None), (101, "", None), (102, "12 !? ~", None), (103, "einungschach " * 20000, "de"), (103, "日本", None)]
    got = language.identify_language(rows(fresh + odd, "doc_id long, text string, score string"), model).collect()
    assert [r.lang_pred for r in got[:80]] == [lang for _, _, lang in fresh]
    assert [r.lang_pred for r in got[80:84]] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got) and got[80].score == 0
    nothing = language.fit(rows([], "doc_id long, text string, lang string"))
    assert language.identify_language(rows([(1, "some text")]), nothing).first().lang_pred == "und"


def test_rare_languages_are_learned_in_a_large_corpus(rows):
    rng = random.Random(5)
    docs = [(i, text(rng, "en", 5), "en") for i in range(4000)]
    docs += [(4000 + i, "даже редкий язык", "ru") for i in range(3)] + [(None, "σπάνια γλώσσα", "el"), (4003, text(rng, "de", 5), "de")]
    table = rows(docs, "doc_id long, text string, lang string")
    model = language.fit(table, train_documents=40, least_documents=20)
    assert model.languages == ["de", "el", "en", "ru"]
    kept = language.keep_identified(table.where("lang in ('ru', 'el')").unionAll(table.where("lang = 'en'").limit(5)))
    assert kept.where("lang = 'ru'").count() == 3
    got = language.identify_language(rows([(1, "редкий язык"), (2, "γλώσσα")]), model).collect()
    assert [r.lang_pred for r in got] == ["ru", "el"] and all(r.score >= 0.5 for r in got)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["abcba", "aabbcc", "bacab", "ab", "cccc"]
    matcher = toxicity.Matcher(toxicity.term_automaton(terms))
    words = ["".join(w) for n in range(1, 8) for w in itertools.islice(itertools.product("abcx", repeat=n), 0, None, 1 + 4**n // 3000)]
    words += ["abba", "abcbaa", "xabcba", "axcba", "acbba", "aabbc", "ab", "abx", "ccccc"]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    end = np.cumsum([len(w) for w in words])
    got = matcher.match(codes, end - [len(w) for w in words], end)
    near = lambda w: any(len(t) >= toxicity.FUZZY_LENGTH and edits(w, t) == 1 for t in terms)
    assert got.tolist() == [2 if w in terms else int(near(w)) for w in words]


# Invented words stand for insults.
TERMS = ["grobnak", "splurzo", "dweffle"]


def test_digits_and_symbols_inside_terms():
    # Made-up spellings of the invented words.
    near = ["gr0bnak", "so spl*rzo!", "(dwe.ffle)", "word,gro8nak"]
    other = ["gr bnak", "gr00bnak", "gr\nbnak", "x1y", "spl*", "rzo"]
    block = next(toxicity.code_blocks(pa.array(near + other + ["grobnak's", "", "gr-", "bnak"])))
    doc, kind, _, around, owner, _ = toxicity._hits(block, toxicity.Matcher(toxicity.term_automaton(TERMS)))
    assert doc.tolist() == [0, 1, 2, 3, 10] and kind.tolist() == [1, 1, 1, 1, 2]
    assert owner.tolist() == [1, 3, 4] and len(around) == 3


def test_lexicon_holds_every_clear_term():
    rng = random.Random(6)
    # Invented words stand for insults.
    terms = ["zq" + "".join(w) for w in itertools.islice(itertools.product("abcdefg", repeat=3), 300)]
    toxic = np.arange(2000) % 5 == 0
    docs = [text(rng, "en", 30).split() for _ in toxic]
    for i, words in enumerate(docs[::5]):
        words[1::2] = [terms[(15 * i + j) % len(terms)] for j in range(15)]
    learned = toxicity._learn_terms(pa.array(map(" ".join, docs)), toxic.astype(float))
    assert set(terms) <= set(learned)


def test_toxicity(rows):
    rng = random.Random(2)
    terms = TERMS

    def doc(bad):
        words = text(rng, "en").split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(terms))
        return " ".join(words)

    docs = [(i, doc(i % 4 == 0)) for i in range(400)]
    labels = rows([*((i, int(i % 4 == 0)) for i in range(300)), (None, 1), (301, None)], "doc_id long, toxic int")
    model = toxicity.fit(rows(docs), labels)
    assert set(terms) <= set(model.terms)
    odd = [(900, None), (901, ""), (902, "GROBNAK, you Splurzo!"), (903, text(rng, "en") + " grobnaak splurz0 dwefle splurzoo")]
    plain = text(rng, "en")
    odd += [(904, plain + " grobnik"), (905, plain + " gr0bnak"), (906, plain + " gr*bnak!"), (907, plain)]
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(rows(docs + odd), model).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[900] == got[901] < 0.5 < got[902] and got[903] > got[901]
    assert got[904] == got[905] == got[906] > got[907]


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    bounds, scores, transition = np.array([0, 1, 5, 8]), rng.normal(size=8), rng.normal(size=(2, 2))
    got, _ = line_quality.marginals(scores, transition, bounds)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        total = np.zeros((hi - lo, 2))
        for states in itertools.product((0, 1), repeat=hi - lo):
            log = sum(scores[lo + i] * (s - 0.5) for i, s in enumerate(states))
            log += sum(transition[a, b] for a, b in itertools.pairwise(states))
            total[range(hi - lo), states] += np.exp(log)
        assert np.allclose(got[lo:hi], total / total.sum(axis=1, keepdims=True))


def test_quality(rows):
    rng = random.Random(4)

    def doc(good):
        lines = [text(rng, "en", 15).capitalize() + "." for _ in range(6)]
        return "\n".join(lines if good else [lines[0], *(line.replace(" ", " | ") for line in lines[1:])])

    docs = [(i, doc(i % 3 > 0)) for i in range(300)]
    labels = rows([*((i, int(i % 3 > 0)) for i in range(200)), (None, 1), (201, None)], "doc_id long, quality int")
    model = line_quality.fit(rows(docs), labels)
    odd = [(900, None), (901, ""), (902, "\n" * 3000), (903, doc(True) + "\n"), (904, "w " * 100_000)]
    got = {r.doc_id: r.quality for r in line_quality.score_quality(rows(docs + odd), model).collect()}
    assert all((got[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert got[900] == got[901] and all(0 <= s <= 1 for s in got.values()) and got[903] > 0.5
    untrained = line_quality.fit(rows(docs), labels.limit(0))
    assert line_quality.score_quality(rows(odd), untrained).count() == 5
