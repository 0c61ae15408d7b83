"""Prepare a training corpus: from raw documents to token files.

Each stage takes all documents that the one before kept. ``run`` writes every
stage's result to the shared checkpoint folder and rereads it, so that a stage
is never computed twice and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchcredit.config import scratch_path, written
from searchcredit.llm.decontaminate import remove_contaminated
from searchcredit.llm.language import keep_identified
from searchcredit.llm.mixing import mixed_documents
from searchcredit.llm.queries import END_ID, tokenizer_path
from searchcredit.llm.similarity_join import keep_one_of_each
from searchcredit.llm.token_files import read_token_table, write_token_table
from searchcredit.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source to its target weight, repeating them if needed."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and list the documents in them."""
    path = scratch_path(spark, "corpus-tokens")
    write_token_table(docs, path, tokenizer=tokenizer_path(), end_id=END_ID)
    return read_token_table(spark, path)


STAGES = [
    ("language", identified),
    ("near_duplicates", without_copies),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
