"""Toxicity scores from averaged subword embeddings.

A word is the bag of its character n-grams and itself, so a misspelling shares
most of its vectors with the word it comes from.  The embeddings of a window of
words are averaged into a linear softmax, and both are trained together.  A few
words can make a long text toxic, so a text counts by its highest window, in
training as in scoring.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.language import distinct_texts, held_out
from spendlens.llm.tables import read_table

SLOTS = 1 << 18
WIDTH = 8
WINDOW = 24
STEP = 12
THRESHOLD = 0.3
EVIDENCE = 5  # toxic texts that count as half the evidence for a subword
FLOOR = 1e-3  # of a step's divisor: subwords with little say hardly move
MEMORY = 500_000
_WORD = re.compile(r"\w+")


def _subwords(word: str) -> list[int]:
    """Hash slots of the word and its n-grams of 3 to 5 characters."""
    marked = f"<{word}>"
    if word.isascii():  # bytes are characters
        marked = marked.encode()
    parts = [marked, *[marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]]
    return [zlib.crc32(p) % SLOTS for p in (parts if word.isascii() else [p.encode("utf-8", "replace") for p in parts])]


def _windows(n: int) -> np.ndarray:
    """First words of the windows over n words."""
    return np.arange(0, max(1, n - WINDOW + STEP), STEP)


def _prior(texts_with: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per slot, the log-odds of toxic texts among those that hold it, drawn to 0 where few toxic texts do."""
    clean, toxic = texts_with
    odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    return np.clip(odds, 0, None) * toxic / (toxic + EVIDENCE)


def learn(texts: list[str], labels: np.ndarray, picks: int = 5, steps: int = 40, rate: float = 0.05, seed: int = 3) -> tuple[np.ndarray, float]:
    """Train on whole texts; returns each slot's share in the log-odds of a window, and the bias.

    The first dimension of the embeddings starts from how often toxic and clean
    texts hold a subword, so that the first windows picked are telling ones.
    """
    rng = np.random.default_rng(seed)
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in _WORD.findall(t.lower())], np.int64) for t in texts]
    grams = [np.array(_subwords(w)) for w in index]
    sizes = np.array([len(g) for g in grams], np.int64)
    gram, begin_of = np.concatenate([*grams, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])
    texts_with = np.zeros((2, SLOTS))
    for d, y in zip(docs, labels, strict=True):
        if len(d):
            texts_with[y, np.unique(np.concatenate([grams[w] for w in np.unique(d)]))] += 1
    vectors, softmax, bias = rng.normal(0, 0.01, (SLOTS, WIDTH)), rng.normal(0, 0.1, (WIDTH, 2)), np.array([1.0, -1.0])
    vectors[:, 0], softmax[0] = _prior(texts_with, labels), (-2.0, 2.0)
    begin, stop, owner, at = [], [], [], 0
    for i, d in enumerate(docs):
        first = _windows(len(d))
        begin.append(at + first)
        stop.append(at + np.minimum(first + WINDOW, len(d)))
        owner.append(np.full(len(first), i))
        at += len(d)
    begin, stop, owner, words = np.concatenate(begin), np.concatenate(stop), np.concatenate(owner), np.concatenate(docs)
    for _ in range(picks):
        share = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[gram], begin_of[:-1]) / sizes if len(sizes) else np.zeros(0)
        total = np.concatenate([[0], np.cumsum(share[words])])
        order = np.lexsort((total[stop] - total[begin], owner))
        top = order[np.searchsorted(owner[order], np.arange(len(docs)), side="right") - 1]  # each text's highest window
        taken = np.concatenate([words[a:b] for a, b in zip(begin[top], stop[top], strict=True)])
        row = np.repeat(np.repeat(np.arange(len(docs)), stop[top] - begin[top]), sizes[taken])
        part = np.repeat(1 / (sizes[taken] * WINDOW), sizes[taken])
        used, slot = np.unique(np.concatenate([grams[w] for w in taken] or [gram]), return_inverse=True)
        own = vectors[used]
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (own, softmax, bias)]
        for step in range(1, steps + 1):
            mean = np.stack([np.bincount(row, own[slot, k] * part, len(docs)) for k in range(WIDTH)], 1)
            z = mean @ softmax + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            error = (p - np.stack([1 - labels, labels], 1)) / len(docs)
            back = error @ softmax.T
            slopes = np.stack([np.bincount(slot, back[row, k] * part, len(used)) for k in range(WIDTH)], 1)
            for value, slope, (m, v) in zip((own, softmax, bias), (slopes, mean.T @ error, error.sum(axis=0)), state, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + FLOOR)
        vectors[used] = own
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


_known: dict[str, float] = {}
_model: list[int] = []


def score_texts(texts: list[str], table: np.ndarray, bias: float) -> np.ndarray:
    """The probability that each whole text is toxic."""
    if _model != [hash(table.tobytes())]:  # a worker may serve several models
        _known.clear()
        _model[:] = [hash(table.tobytes())]
    out = np.empty(len(texts))
    for i, text in enumerate(texts):
        words = _WORD.findall(text.lower())
        if len(_known) > MEMORY:
            _known.clear()
        if new := list(set(words).difference(_known)):
            grams = [_subwords(w) for w in new]
            sizes = np.fromiter(map(len, grams), np.int64, len(grams))
            sums = np.add.reduceat(table[np.fromiter(chain.from_iterable(grams), np.int64, sizes.sum())], np.cumsum(sizes) - sizes, dtype=np.float64)
            _known.update(zip(new, (sums / sizes).tolist(), strict=True))
        total = np.concatenate([[0.0], np.cumsum(np.fromiter(map(_known.__getitem__, words), np.float64, len(words)))])
        first = _windows(len(words))
        odds = (total[np.minimum(first + WINDOW, len(words))] - total[first]).max() / WINDOW + bias
        out[i] = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return out


def _scored(batches: Iterator[pa.RecordBatch], table: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = score_texts([t or "" for t in batch.column("text").to_pylist()], table, bias)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 1000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``, from the whole text.

    Learns from ``labelled`` (``text``, ``toxic`` 0 or 1): at most ``sample``
    distinct texts of each label, chosen by a hash of the text.  Null texts and labels
    teach nothing; without both labels every score is that of an untrained
    model, 0.5.  A null text scores like an empty one.  Other columns are
    ignored, and repeated ids are separate rows.
    """
    some = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    rows = sorted(distinct_texts(some, "toxic", sample), key=lambda r: r["toxic"])
    labels = np.array([r["toxic"] for r in rows])
    table, bias = learn([r["text"] for r in rows], labels) if len(set(labels.tolist())) == 2 else (np.zeros(SLOTS, np.float32), 0.0)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_scored, table=table, bias=bias), "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 1000) -> DataFrame:
    """(``text``, ``toxic``) of up to ``most`` distinct texts for each label of ``labels`` (``doc_id``, ``toxic``).

    Only hashes of the texts meet the labels; the texts are fetched for the few documents chosen.
    """
    hashes = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash")).join(labels.where("toxic in (0, 1)"), "doc_id")
    hashes = hashes.groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    for keys in (["toxic", F.pmod("hash", F.lit(64))], ["toxic"]):
        hashes = hashes.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(F.col("turn") <= most)
    return docs.join(F.broadcast(hashes.select("doc_id", "toxic")), "doc_id").select("text", "toxic")  # at most ``most`` for each label


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic, judged by a model that has not seen a quarter of the labels?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    scores = toxicity(docs, labelled_texts(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
