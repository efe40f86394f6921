"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  Its result is
written as Parquet and read back as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.decontaminate import benchmark_hits
from spendlens.llm.language import recognized
from spendlens.llm.packing import pack_documents
from spendlens.llm.secrets import redact_secrets
from spendlens.llm.shingle_join import shingle_components
from spendlens.llm.tables import read_table, staged
from spendlens.llm.tokens import definition


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language that the table's labels teach."""
    return recognized(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies (five-word shingles, similarity 0.8 or more).

    Rows that repeat one id are one document and stay or go together; documents
    without an id stay, as no group can be named for them.
    """
    groups = shingle_components(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text by a mark."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say where each piece of each document stands in the training sequences."""
    return pack_documents(docs, definition("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
