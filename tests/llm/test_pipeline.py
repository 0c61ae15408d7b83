"""The corpus pipeline end to end, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    text = lambda lang: " ".join(rng.choice(lang) + rng.choice(lang) for _ in range(80))
    en, de = ["the", "ing", "wh", "ou", "at"], ["sch", "ung", "ein", "ü", "ach"]
    docs = [(i, text(en if i % 3 else de), "en" if i % 3 else "de", f"s{i % 2}") for i in range(60)]
    passage = text(en)
    docs += [(100, docs[0][1], "de", "s0"), (101, docs[1][1] + " end", "en", "s1"), (102, "12 34 !", "en", "s0"), (103, None, None, None)]
    docs += [(104, text(en) + " " + passage, "en", "s0")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    tables = {"": spark.read.parquet(f"{scratch_dir}/documents.parquet")}
    for (name, stage), before in zip(corpus_pipeline.STAGES, ["", *[n for n, _ in corpus_pipeline.STAGES]], strict=False):
        tables[name] = stage(spark, tables[before], scratch_dir)
        if name != "tokens":
            assert tables[name].columns == tables[""].columns
    ids = {name: {r.doc_id for r in t.select("doc_id").collect()} for name, t in tables.items()}
    assert ids[""] - ids["language"] == {102, 103}
    assert ids["language"] - ids["near_duplicates"] == {100, 101}
    assert ids["near_duplicates"] - ids["decontamination"] == {104}
    assert tables["tokens"].count() == tables["mixing"].count() > 0
    assert corpus_pipeline.run(spark, scratch_dir).count() == tables["mixing"].count()
