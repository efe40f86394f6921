"""Packing token pieces into training sequences by a configuration linear program.

A configuration says how many pieces of each length share one sequence.
The program asks for the fewest sequences, fractions allowed, that hold all
pieces.  It is solved on the histogram of lengths, whose size doesn't depend on
the corpus: multiplicative weights price the lengths, and a knapsack finds the
configuration of highest price.  Whole multiples of the configurations that
fill a sequence are used, and what rounding leaves over is packed by best fit.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlens.llm.tables import numbered, read_table, staged
from spendlens.llm.tokens import definition, encoder
from spendlens.llm.words import row_chunks

ROUNDS = 300  # of multiplicative weights


def _knapsack(prices: np.ndarray) -> np.ndarray:
    """How often to take each size 1..len(prices)-1 to fill that capacity at the highest price."""
    cap = len(prices) - 1
    best, last = np.zeros(cap + 1), np.zeros(cap + 1, np.int64)
    for c in range(1, cap + 1):
        worth = best[c - 1::-1][:c] + prices[1:c + 1]
        k = int(worth.argmax())
        best[c], last[c] = worth[k], k + 1
        if best[c - 1] >= best[c]:
            best[c], last[c] = best[c - 1], 0
    taken, c = np.zeros(cap + 1, np.int64), cap
    while c > 0:
        taken[last[c]] += last[c] > 0
        c -= max(1, int(last[c]))
    return taken


def _fractional(counts: np.ndarray, rounds: int, rate: float = 8.0) -> list[tuple[np.ndarray, float]]:
    """Configurations with fractional multiples that cover ``counts`` about evenly."""
    some = counts > 0
    covered, used = np.zeros(len(counts)), []
    for _ in range(rounds):
        prices = np.where(some, np.exp(-rate * (covered - covered[some].min())) / np.maximum(counts, 1), 0)
        taken = _knapsack(prices)
        inside = taken > 0
        times = 0.1 * (counts[inside] / taken[inside]).min()
        covered[inside] += taken[inside] * times / counts[inside]
        used.append((taken, times))
        if covered[some].min() >= 1 + np.log(some.sum() + 1):
            break
    scale = 1 / max(np.average(covered[some], weights=counts[some]), 1e-9)
    return [(taken, times * scale) for taken, times in used]


def _best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Pack the pieces ``left``, largest first, many alike at a time."""
    cap = len(left) - 1
    free: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
    for size in range(cap, 0, -1):
        many = int(left[size])
        while many:
            space = next((s for s in range(size, cap) if free[s]), None)
            if space is None:
                each = min(cap // size, many)
                taken, times, space, put = np.zeros(cap + 1, np.int64), many // each, cap, each
            else:
                taken, times = free[space].pop()
                put = min(space // size, many)
                if times > many // put:
                    free[space].append((taken, times - many // put))
                    times = many // put
            more = taken.copy()
            more[size] += put
            free[space - put * size].append((more, times))
            many -= put * times
    return [x for same in free.values() for x in same]


def configurations(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Configurations and whole multiples that hold exactly ``counts[u]`` pieces of each size u; the capacity is ``len(counts) - 1``."""
    left, cap = counts.copy(), len(counts) - 1
    left[cap] = 0
    full, merged = [], defaultdict(float)
    if left.any():
        for taken, times in _fractional(left, rounds):
            merged[taken.tobytes()] += times
    for key, times in sorted(merged.items(), key=lambda x: (-x[1], x[0])):
        taken = np.frombuffer(key, np.int64)
        inside = taken > 0
        whole = int(min(np.floor(times), (left[inside] // taken[inside]).min()))
        space = cap - int(taken @ np.arange(cap + 1))
        if whole and not space:
            left -= taken * whole
            full.append((taken, whole))
    left[cap] = counts[cap]
    return full + _best_fit(left)


def _segments(packed: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one size by rank: (size << 40) + first rank, first sequence, pieces per sequence."""
    used, rows, sequence = np.zeros(len(packed[0][0]) if packed else 1, np.int64), [], 0
    for taken, times in packed:
        for size in np.flatnonzero(taken):
            rows.append(((int(size) << 40) + int(used[size]), sequence, int(taken[size])))
            used[size] += taken[size] * times
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encode, part = encoder(tokenizer), TaskContext.get().partitionId()
    end = np.array([end_id], "<u4").tobytes()
    seen: dict[int, int] = defaultdict(int)
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            rows = []
            texts = batch.column("text").slice(start, stop - start).to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").slice(start, stop - start).to_pylist(), encode([t or "" for t in texts]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    raw = ids[at:at + 4 * length]
                    size = len(raw) // 4
                    rows.append((part, seen[size], doc_id, piece, at // 4, size, zlib.crc32(raw), np.frombuffer(raw, "<u4").tolist() if with_ids else None))
                    seen[size] += 1
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "local", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def _placed(batches: Iterator[pa.RecordBatch], segments: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    first, sequence, each = segments
    for batch in batches:
        key = (batch.column("length").to_numpy() << 40) + batch.column("rank").to_numpy()
        at = np.searchsorted(first, key, side="right") - 1
        found = pa.array(sequence[at] + (key - first[at]) // each[at])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")), found], ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the method finds.

    Each document becomes its ids and ``end_id``; only longer ones are cut, into
    pieces of ``length``.  Returns per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence (gapless from 0), and ``ids`` if
    asked for.  A null text counts as empty; repeated ids are separate
    documents, a null id stays null, and other columns are ignored.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = staged(texts.mapInArrow(partial(_pieces, tokenizer=tokenizer, length=length, end_id=end_id, with_ids=with_ids), f"part int, local long, {columns}"), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for size, many in pieces.groupBy("length").count().collect():  # at most ``length`` rows
        counts[size] = many
    placed = numbered(pieces, "length", "part", "local").mapInArrow(partial(_placed, segments=_segments(configurations(counts))), f"{columns}, sequence_id long")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    out = placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
    return out if with_ids else out.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which training sequence, and where, does each piece of each document stand?"""
    return pack_documents(read_table(spark, data_dir, "documents"), definition("word_bpe_49k.json"))
