"""Token files in patched frame-of-reference blocks.

A file is a Parquet table whose rows hold consecutive documents in ascending
order of ``doc_id``.  Its ``payload`` packs their ids in blocks of 256: each
block subtracts its smallest id and stores the rest in as many bits as 95 % of
its ids need; the high bits of the others stand in an exception list.  A
payload starts with the number of ids and, per block, the smallest id, the
width, the number of exceptions and the byte where the block starts, so a
reader can decode any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlens.llm.tables import read_table
from spendlens.llm.tokens import definition, encoder
from spendlens.llm.words import row_chunks
from spendlens.storage import scratch_path

BLOCK = 256
COVERED = 0.95
SCHEMA = "part int, first long, doc_ids array<long>, counts array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """The payload of unsigned 32-bit ``ids``."""
    n = len(ids)
    if not n:
        return np.array([0], "<u4").tobytes()
    padded = np.concatenate([ids, np.full(-n % BLOCK, ids[-1], np.uint32)]).astype("<u4").reshape(-1, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    at = int(np.ceil(COVERED * BLOCK)) - 1
    widths = np.ceil(np.log2(np.partition(rest, at, axis=1)[:, at] + 1.0)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype("<u4")
    body = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")[:, :, :width]
        body[starts[rows][:, None] + np.arange(BLOCK // 8 * int(width))] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    high = rest.astype(np.uint64) >> widths[:, None]
    block, place = np.nonzero(high)
    exceptions = np.bincount(block, minlength=len(least)).astype("<u2")
    parts = (np.array([n], "<u4"), least.astype("<u4"), widths, exceptions, starts[:-1], body, place.astype(np.uint8), high[block, place].astype("<u4"))
    return b"".join(p.tobytes() for p in parts)


def unpack(payload: bytes) -> np.ndarray:
    """The ids of a payload."""
    n = int(np.frombuffer(payload, "<u4", 1)[0])
    blocks = -(-n // BLOCK)
    at = 4

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    least, widths, exceptions, starts = take("<u4", blocks), take("u1", blocks), take("<u2", blocks), take("<u4", blocks)
    body = take("u1", int(widths.astype(np.int64).sum()) * (BLOCK // 8))
    out = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        packed = body[starts[rows][:, None] + np.arange(BLOCK // 8 * int(width))]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        out[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    count = int(exceptions.sum())
    block, place, high = np.repeat(np.arange(blocks), exceptions), take("u1", count), take("<u4", count)
    out[block, place] |= high << widths[block].astype(np.uint32)
    return (out + least[:, None]).ravel()[:n]


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, part, first = encoder(tokenizer), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for start, stop in row_chunks(batch.column("text")):
            rows = batch.slice(start, stop - start)
            raw = [ids + end for ids in encode([t or "" for t in rows.column("text").to_pylist()])]
            counts = [len(r) // 4 for r in raw]
            payload = pack(np.frombuffer(b"".join(raw), "<u4"))
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "doc_ids": rows.column("doc_id").to_pylist(), "counts": counts, "payload": payload}],
                                             pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("payload", pa.binary())]))
            first += sum(counts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text, end each document with ``end_id``, and write the ids in ascending order of ``doc_id``.

    ``tokenizer`` is the tokenizer's JSON.  A null text counts as empty.  Null
    ids come first; rows with one id are ordered by a hash of their text.
    """
    text = F.col("text").cast("string")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(partial(_encoded, tokenizer=tokenizer, end_id=end_id), SCHEMA).write.option("compression", "none").parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw, counts = unpack(row["payload"]).astype("<u4").tobytes(), np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            crc = [zlib.crc32(memoryview(raw)[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(counts), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - counts), pa.array(counts), pa.array(crc, pa.int64())],
                                             ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the CRC-32 of its ids."""
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("first") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    docs = files.mapInArrow(_decoded, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(bases, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document's token sequence lie in the written corpus files, and what is its checksum?"""
    path = scratch_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, definition("byte_bpe_50k.json"))
    return read_token_index(spark, path)
