"""Shards of near-equal bytes by a k-d tree over document metadata.

Each cell of the tree is split along its widest dimension, at the point where
the bytes on both sides are in proportion to the room in the shards they will
become.  The points come from histograms counted on the cluster, each pass
refining the bin that holds the point.

Copies of one text form one unit and share a shard, unless they outweigh a whole
shard.  Units too heavy to balance by a split are put where most room is left
before the tree is built, and the tree fills the rest.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import discard, ranked, read_table, staged

HEAVY = 1 / 10  # of a shard's bytes: units above it are placed before the tree is built
BINS, PASSES = 1 << 16, 3  # 48 of a key's 62 bits
TIE = 1 << 42


def _keys(rows: DataFrame) -> Column:
    """Per dimension, a key of 20 bits for the value (source, language, log of the size) and 42 that tell units apart."""
    def code(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(1 << 20)) if name in rows.columns else F.lit(0).cast("long")

    length = F.floor(F.least(F.log2("size") / 40, F.lit(1.0)) * ((1 << 20) - 1))
    tie = F.pmod(F.xxhash64("text_key", "salt"), F.lit(TIE))
    return F.array(*[F.min(v) * TIE + F.min(tie) for v in (code("source"), code("lang"), length)]).alias("keys")


def _widest(units: DataFrame) -> dict[int, tuple[int, int]]:
    """Per cell, its dimension with the most different values (for sizes: powers of two) and its bytes."""
    value = [F.floor(F.col("keys")[i] / TIE) for i in range(3)]
    value[2] = F.floor(value[2] * 40 / (1 << 20))
    counts = units.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.array(*[F.approx_count_distinct(v) for v in value]).alias("values"))
    return {r["cell"]: (r["values"].index(max(r["values"])), r["bytes"]) for r in counts.collect()}


def _points(units: DataFrame, wanted: dict[int, tuple[int, float]]) -> DataFrame:
    """(cell, dimension, point): the key below which about ``wanted`` bytes of a cell lie; the unit across that point goes to the nearer side."""
    spark = units.sparkSession
    found = {c: (c, d, float(share), 0, 0.0) for c, (d, share) in wanted.items()}
    width = 1 << 62
    ends = {}
    for _ in range(PASSES):
        width //= BINS
        cells = F.broadcast(spark.createDataFrame(list(found.values()), "cell long, dimension int, share double, low long, before double"))  # one row per cell
        at = F.floor((F.col("keys")[F.col("dimension")] - F.col("low")) / width)
        bins = units.join(cells, "cell").withColumn("bin", at).where(F.col("bin").between(0, BINS - 1)).groupBy("cell", "share", "before", "bin").agg(F.sum("bytes").alias("bytes"))
        upto = F.col("before") + F.sum("bytes").over(Window.partitionBy("cell").orderBy("bin"))
        here = F.struct("bin", (F.col("upto") - F.col("bytes")).alias("before"), "bytes")
        chosen = bins.withColumn("upto", upto).groupBy("cell").agg(F.coalesce(F.min(F.when(F.col("upto") >= F.col("share"), here)), F.max(here)).alias("at"))
        for cell, (bin_, before, size) in chosen.collect():
            _, dimension, share, low, _ = found[cell]
            low += bin_ * width
            found[cell] = (cell, dimension, share, low, before)
            ends[cell] = low + width * (before + size / 2 <= share)
    return spark.createDataFrame([(c, d, ends[c]) for c, (d, _) in wanted.items()], "cell long, dimension int, point long")


def _place_heavy(units: DataFrame, shards: int, mean: float) -> tuple[list[tuple[int, int, int]], list[float]]:
    """Put each heavy unit into the emptiest shard, heaviest first; returns (text_key, salt, shard) and the room left per shard."""
    heavy = units.where(F.col("bytes") > mean * HEAVY).select("text_key", "salt", "bytes").collect()  # fewer than shards / HEAVY
    filled = [(0, s) for s in range(shards)]
    placed = []
    for key, salt, size in sorted(heavy, key=lambda u: (-u[2], u[0], u[1])):
        full, shard = filled[0]
        heapq.heapreplace(filled, (full + size, shard))
        placed.append((key, salt, shard))
    return placed, [max(0.0, mean - full) for full, _ in sorted(filled, key=lambda f: f[1])]


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Put each document into one of ``shards`` shards (by default as many as ``target_bytes`` asks for).

    A document's size is the UTF-8 length of its text (null: none) plus 8.
    Returns per input row: ``doc_id``, ``size``, ``text_crc32`` (null: that of
    an empty text), ``shard`` from 0 and ``slot``, gapless from 0 in the shard.
    Equal texts share a shard; only copies that together outweigh a shard are
    dealt to as few as can hold them.  ``source`` and ``lang`` are used as
    dimensions if the table has them; null is a value like any other.  Repeated
    rows are separate documents, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(c for c in ("source", "lang") if c in docs.columns), (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "sizes")
    spark = docs.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    mean = max(1.0, total / shards)
    large = rows.groupBy("text_key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > mean).select("text_key", F.ceil(F.col("bytes") / mean).alias("parts"))
    salt = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.col("parts"))).cast("long").alias("salt")
    rows = staged(rows.join(F.broadcast(large), "text_key", "left").select(*rows.columns, salt), "salted_sizes")  # fewer large texts than shards
    every = staged(rows.groupBy("text_key", "salt").agg(F.sum("size").alias("bytes"), _keys(rows)), "units")
    heavy, room = _place_heavy(every, shards, mean)
    heavy = spark.createDataFrame(heavy, "text_key long, salt long, shard int")
    units = staged(every.where(F.col("bytes") <= mean * HEAVY).withColumn("cell", F.lit(1).cast("long")), "cells")
    spans, leaves = {1: (0, shards)}, {}
    while spans:
        leaves |= {c: first for c, (first, end) in spans.items() if end - first == 1}
        spans = {c: span for c, span in spans.items() if c not in leaves}
        widest = _widest(units) if spans else {}
        wanted, halves = {}, {}
        for c, (first, end) in spans.items():
            if c in widest:  # else no unit is left for these shards
                middle = (first + end) // 2
                left, right = sum(room[first:middle]), sum(room[middle:end])
                wanted[c] = (widest[c][0], widest[c][1] * (left / (left + right) if left + right else 0.5))
                halves |= {2 * c: (first, middle), 2 * c + 1: (middle, end)}
        if wanted:
            beyond = (F.col("keys")[F.col("dimension")] >= F.col("point")).cast("long")
            cells = units.join(F.broadcast(_points(units, wanted)), "cell", "left")  # one row per cell
            moved = staged(cells.select("text_key", "salt", "bytes", "keys", F.coalesce(2 * F.col("cell") + beyond, "cell").alias("cell")), "cells")
            discard(units)
            units = moved
        spans = halves
    shard_of = spark.createDataFrame(list(leaves.items()), "cell long, shard int")
    light = units.join(F.broadcast(shard_of), "cell").select("text_key", "salt", "shard")
    placed = rows.join(light.unionByName(heavy), ["text_key", "salt"]).select("doc_id", "size", "text_crc32", "shard")
    return ranked(placed, "shard", "placed").withColumnRenamed("rank", "slot")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 24 shards of equal bytes does each document belong to?"""
    out = shard_documents(read_table(spark, data_dir, "documents"), 24)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
