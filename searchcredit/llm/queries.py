"""Queries over the corpus tables: each reads whole tables of a data folder and
reports what one of the text operators finds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.config import scratch_path, written
from searchcredit.llm import (
    alignment,
    decontaminate,
    language,
    line_quality,
    mixing,
    quality_rules,
    similarity_join,
    simhash,
    toxicity,
    whitening,
)
from searchcredit.llm.token_files import read_token_table, write_token_table
from searchcredit.sources.tables import read_table


#: The id that ends each document in token tables.
END_ID = 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from training, by the checksum of their id (false without an id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a token table, and list what the table holds of each."""
    path = scratch_path(spark, "token-table")
    write_token_table(read_table(spark, data_dir, "documents"), path, tokenizer=tokenizer_path(), end_id=END_ID)
    return read_token_table(spark, path)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return similarity_join.similar_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(4, 2)
    model = language.fit(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontaminate.benchmark_matches(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("longest.n_words").alias("longest_match"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = line_quality.fit(docs, labels.where(~_held_out(5, 0)))
    found = line_quality.score_quality(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~_held_out(5, 0)))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with how much of the variance each explains."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model, keep=["vec_id"])
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of documents with similar ones."""
    found = simhash.fingerprint_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual these links are."""
    pieces = tokenizer_path("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    found = alignment.align_tokenizers(docs, tokenizer=tokenizer_path(), pieces=pieces, keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    table = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")
    scored = alignment.with_link_scores(written(table, "aligned"), alignment.second_ids(pieces))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
