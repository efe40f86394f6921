"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the share of byte n-grams (1 to 4 bytes, hashed to
``SLOTS``) that both contain.  Kernel ridge regression, one language against
the rest, learns from a bounded number of labelled texts per language in the
space of a few landmark texts (Nyström approximation).  A text's kernels with all landmarks and
the learned weights fold into one matrix, so texts are scored in batches by a
product of their n-gram presence with that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spendlens.llm.tables import read_table

SLOTS = 1 << 14
LONGEST = 4
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which n-gram slots it fills, scaled to unit length."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for n in range(min(LONGEST, len(data))):
            code = code[:len(data) - n] * np.uint32(0x01000193) + data[n:] + np.uint32(1)
            row[(code * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
        row /= max(1.0, np.sqrt(row.sum()))
    return out


def learn(texts: list[str], labels: list[str], landmarks: int = 200, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """The languages and the scoring matrix (``SLOTS`` x languages)."""
    names = sorted(set(labels))
    target = np.array([[float(y == n) for n in names] for y in labels])
    marks = presence(texts[:max(landmarks, len(names))])
    kernel = np.concatenate([presence(texts[i:i + 100]) @ marks.T for i in range(0, len(texts), 100)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[:len(marks)])
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = kernel @ root
    weights = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]) / 100, mapped.T @ target)
    return names, (marks.T @ (root @ weights)).astype(np.float32)


def _scored(batches: Iterator[pa.RecordBatch], names: list[str], matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts) if names else 0, 64):
            values = presence(texts[start:start + 64]) @ matrix
            for i, (k, value) in enumerate(zip(values.argmax(axis=1), values.max(axis=1), strict=True), start):
                if any(map(str.isalpha, texts[i])):
                    best[i], score[i] = names[k], min(1.0, max(0.0, float(value)))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best, pa.string()), pa.array(score)], ["row", "lang", "score"])


def distinct_texts(labelled: DataFrame, label: str, most: int) -> list[Row]:
    """(text, label, turn): up to ``most`` distinct texts of each label, by a hash of the text, with the labels taking turns."""
    texts = labelled.select("text", label, F.xxhash64("text").alias("hash"))
    part = F.pmod("hash", F.lit(64))  # the first of each part, then the first of those: no task ranks all texts of a frequent label
    early = texts.select(label, "hash").distinct().withColumn("turn", F.row_number().over(Window.partitionBy(label, part).orderBy("hash"))).where(F.col("turn") <= most)
    chosen = early.withColumn("turn", F.row_number().over(Window.partitionBy(label).orderBy("hash"))).where(F.col("turn") <= most)
    rows = texts.join(F.broadcast(chosen), [label, "hash"]).groupBy(label, "hash", "turn").agg(F.min("text").alias("text"))
    return sorted(rows.select("text", label, "turn").collect(), key=lambda r: (r["turn"], r[label]))


def _judged(docs: DataFrame, labelled: DataFrame, sample: int) -> DataFrame:
    """Each row of ``docs`` as one struct, with ``lang`` and ``score``."""
    some = labelled.select("text", "lang").where("lang is not null and length(text) > 0")
    rows = distinct_texts(some, "lang", sample)
    names, matrix = learn([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else ([], np.zeros((SLOTS, 0), np.float32))
    schema = StructType([StructField("row", docs.schema), StructField("lang", StringType()), StructField("score", DoubleType())])
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").cast("string").alias("text"))
    return whole.mapInArrow(partial(_scored, names=names, matrix=matrix), schema)


def identify(docs: DataFrame, labelled: DataFrame, sample: int = 400) -> DataFrame:
    """``docs`` with ``_lang`` and ``_score`` (0 to 1), from the whole text.

    Learns from at most ``sample`` distinct texts of each language in
    ``labelled`` (``text``, ``lang``), so that rare languages and those with
    many copies are learned too; rows with a null or empty text or a null label
    teach nothing.  A null text and one without letters are ``und`` with
    score 0, and so is every text if nothing can be learned.  All columns of
    ``docs`` are kept, but for any with the two new names, and none but
    ``text`` is used.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("_lang", "_score")]
    return _judged(docs, labelled, sample).select(*kept, F.col("lang").alias("_lang"), F.col("score").alias("_score"))


def recognized(docs: DataFrame, sample: int = 400) -> DataFrame:
    """The rows of ``docs``, with any columns, whose text is in a language that their ``lang`` labels teach."""
    return _judged(docs, docs, sample).where(F.col("lang") != UNKNOWN).select("row.*")


def held_out() -> Column:
    """A quarter of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in, judged by a model that has not seen a quarter of them?"""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", held_out().alias("held_out"))
    found = identify(texts, docs.where(~held_out()))
    return found.select("doc_id", "held_out", F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))
