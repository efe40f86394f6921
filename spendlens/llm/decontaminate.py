"""Finding benchmark items in training text with a BM25 index and block maxima.

The items are indexed, and every passage of every document is a query: windows
of 128 words, of which each shares half with the next.  An item's score is
divided by the score it gives itself, so one threshold suits all lengths.  Each
term knows the most that it can add to any item, and to the items of each block
of eight.  As in block-max WAND, a passage whose terms cannot reach the
threshold is left at once, and only blocks that can reach it are scored.  A hit
counts if the document also has the item's question and its answer, each by its
five-word shingles, or as much of the item as a whole: one changed word breaks
five shingles, which is much of a short part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table
from spendlens.llm.words import row_chunks, shingle_hashes, text_bytes, word_hashes

HALF = 64  # words; the index cuts longer items into pieces of this length
BLOCK = 8
K1, B = 1.2, 0.75
WIDTH = 5
SLICE = 20_000  # items in one index


class Index(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    most: np.ndarray  # per term: the most it adds to any piece
    first: np.ndarray  # per term: its first entry
    block: np.ndarray  # per entry: block, most it adds there, first posting
    block_most: np.ndarray
    posting: np.ndarray
    piece: np.ndarray  # per posting: piece and what the term adds
    adds: np.ndarray
    item_of: np.ndarray  # per piece
    parts: list[tuple[int | None, np.ndarray, np.ndarray, np.ndarray]]  # per item: id, shingles of question, answer and whole
    short: list[int]  # per item: its words if they are too few for a shingle, else 0


def _hashes(text: str) -> np.ndarray:
    return word_hashes(*text_bytes(pa.array([text])))[0]


def _question_and_answer(text: str) -> tuple[str, str]:
    """The answer is the last line or, in a text of one line, the last sentence; a part too short for a shingle is not split off."""
    text = text.strip()
    cut = text.rfind("\n") if "\n" in text else text.rfind(". ") + 1
    parts = text[:max(0, cut)], text[max(0, cut):]
    return parts if min(len(_hashes(p)) for p in parts) >= WIDTH else (text, "")


def build_index(items: list[tuple[int | None, str | None]]) -> Index:
    """Index the items that have words."""
    pieces, item_of, parts, short = [], [], [], []
    for item_id, text in items:
        words = _hashes(text or "")
        if not len(words):
            continue
        cuts = np.array_split(words, -(-len(words) // HALF))
        pieces += cuts
        item_of += [len(parts)] * len(cuts)
        short.append(len(words) if len(words) < WIDTH else 0)
        parts.append((item_id, *(np.unique(shingle_hashes(_hashes(t), WIDTH)) for t in (*_question_and_answer(text), text))))
    lengths = np.array([len(p) for p in pieces], np.float64)
    words = np.concatenate([*pieces, np.zeros(0, np.uint64)])
    terms, term = np.unique(words, return_inverse=True)
    n = max(1, len(pieces))
    key, tf = np.unique(term.astype(np.int64) * n + np.repeat(np.arange(len(pieces)), lengths.astype(int)), return_counts=True)
    term, piece = key // n, key % n
    df = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
    adds = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[piece] / max(1.0, lengths.mean() if len(lengths) else 1)))
    adds = adds / np.bincount(piece, adds, n)[piece]
    starts = np.flatnonzero(np.diff(term * n + piece // BLOCK, prepend=-1)) if len(key) else np.zeros(0, np.int64)
    block_most = np.maximum.reduceat(adds, starts) if len(key) else adds
    first = np.searchsorted(term[starts], np.arange(len(terms) + 1))
    most = np.maximum.reduceat(block_most, first[:-1]) if len(key) else adds
    return Index(terms, most, first, piece[starts] // BLOCK, block_most, np.append(starts, len(key)), piece, adds, np.array(item_of, np.int64), parts, short)


def _expanded(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges [first, stop): the range of each element, and the elements."""
    sizes = stop - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]


def _sums(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their sums, and each row's place among them."""
    keys, at = np.unique(key, return_inverse=True)
    return keys, np.bincount(at, value, len(keys)), at


def _hits(words: np.ndarray, first: np.ndarray, index: Index, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, best score) for the rows of a chunk."""
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words)
    row = np.searchsorted(first, known, side="right") - 1
    windows = np.concatenate([[0], np.cumsum(-(-np.diff(first) // HALF) + 1)])  # half h lies in windows h and h + 1
    half = windows[row] + (known - first[row]) // HALF
    keys = np.unique(np.concatenate([half, half + 1]) * len(index.terms) + np.tile(at[known], 2))
    window, term = keys // len(index.terms), keys % len(index.terms)
    able = np.bincount(window, index.most[term], windows[-1] + 1) >= threshold
    window, term = window[able[window]], term[able[window]]
    owner, entry = _expanded(index.first[term], index.first[term + 1])
    blocks = int(index.block.max()) + 1
    _, most, place = _sums(window[owner] * blocks + index.block[entry], index.block_most[entry])
    opened = most[place] >= threshold
    owner, entry = owner[opened], entry[opened]
    inner, posting = _expanded(index.posting[entry], index.posting[entry + 1])
    pieces = len(index.item_of)
    found, score, _ = _sums(window[owner[inner]] * pieces + index.piece[posting], index.adds[posting])
    found, score = found[score >= threshold], score[score >= threshold]
    row = np.searchsorted(windows, found // pieces, side="right") - 1
    items = len(index.parts)
    pair, at = np.unique(row * items + index.item_of[found % pieces], return_inverse=True)
    best = np.zeros(len(pair))
    np.maximum.at(best, at, score)
    return pair // items, pair % items, best


def _searched(batches: Iterator[pa.RecordBatch], index: Index, threshold: float, overlap: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            words, first = word_hashes(*text_bytes(batch.column("text").slice(start, stop - start)))
            out, last, text, own = [], -1, None, None
            for row, item, score in zip(*_hits(words, first, index, threshold), strict=True):
                if row != last:
                    last, text = row, words[first[row]:first[row + 1]]
                    own = shingle_hashes(text, WIDTH)
                item_id, *parts = index.parts[item]
                if index.short[item]:
                    own, last = shingle_hashes(text, index.short[item]), -1
                *shares, whole = [float(np.isin(part, own).mean()) if len(part) else 1.0 for part in parts]
                if max(whole, min(shares)) >= overlap:
                    out.append((batch.column("doc_id")[start + int(row)].as_py(), item_id, float(score), *shares))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), *[pa.float64()] * 3), strict=True)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25
    score, best passage), and the shares of the question's and the answer's
    shingles in the document.  Both must reach ``overlap``, or the share of the
    whole item's shingles must.  An item whose question or
    answer has fewer than five words is taken as one part.  Items and texts that are null or without
    words match nothing.  Repeated rows match one by one; other columns are
    ignored.  A large benchmark is searched in slices of about ``SLICE`` items.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    slices = max(1, -(-items.count() // SLICE))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(slices):
        index = build_index([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()])
        if index.parts:
            found = found.union(texts.mapInArrow(partial(_searched, index=index, threshold=threshold, overlap=overlap), schema))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items?"""
    return benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
