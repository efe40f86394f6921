"""Phrases whose words occur together more often than apart, mined with an FM-index per shard.

Texts become shards of up to a million words of one language.  A word that is
rare in the whole corpus can't be part of a frequent phrase, so it only breaks
the text.  Each shard gets a bidirectional FM-index over the ids of its other
words, and all phrases of one length are extended by a word at once: the
Burrows-Wheeler transform of the text lists the words before the occurrences of
a phrase, that of the reversed text the words after them.  Counts are summed
over all shards, so they are exact.  Pairs are counted first: a longer phrase
can only be frequent if all its pairs are, which leaves little text for it.

Most phrases of a shard are rare, and there are about as many as words.  So they
are not shuffled as rows: each shard sends a few compressed arrays of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import FILTER_BITS, discard, ranked, read_table, staged
from spendlens.llm.words import mixed

PART_WORDS = 2_000_000  # phrases that are added up together, at most one for each word
SHARDS_AT_ONCE = 8  # that a task holds
_BREAK = b"\xff"  # not part of any UTF-8 text
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; a break stands for each of ``.,;:!?`` and each line end."""
    return text.encode().translate(_LETTERS).replace(_BREAK, b" \xff ").split()


def squeezed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: first the lowest byte of each, and so on, as the high ones are mostly alike."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def expanded(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``squeezed`` made ``data`` of."""
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


class _Shard:
    """Words of one language, as ids in order of appearance; id 0 is a break."""

    def __init__(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[_BREAK]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = words_of(text)
        words.append(_BREAK)
        self.parts.append(np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, shard: int, lang: str) -> pa.RecordBatch:
        text = np.concatenate(self.parts)
        counts = np.bincount(text, minlength=len(self.ids))[1:]
        words = pa.array(list(self.ids)[1:], pa.binary()).cast(pa.string())
        columns = [pa.array([shard]), pa.array([lang]), pa.array([len(text)]), pa.array([squeezed(text)], pa.binary()),
                   pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(counts))]
        return pa.RecordBatch.from_arrays(columns, ["shard", "lang", "size", "ids", "words", "counts"])


def _sharded(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut a task's texts into shards.  Once they hold ``most`` words together, the largest is closed."""
    number, held = TaskContext.get().partitionId() << 32, 0
    open_shards: defaultdict[str, _Shard] = defaultdict(_Shard)
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            shard = open_shards[lang]
            held -= shard.size
            shard.add(text.as_py())
            held += shard.size
            while held >= most:
                name = max(open_shards, key=lambda k: open_shards[k].size)
                full = open_shards.pop(name)
                yield full.row(number, name)
                number, held = number + 1, held - full.size
    for number, (name, full) in enumerate(open_shards.items(), number):
        yield full.row(number, name)


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of ``text``, whose suffixes are sorted by their first ``depth`` ids, and its step to the longer suffix."""
    order, reach = text.astype(np.int64), 1
    while reach < depth:
        order = order * (int(order.max(initial=0)) + 1) + np.concatenate([order[reach:], np.zeros(min(reach, len(order)), np.int64)])
        order = np.unique(order, return_inverse=True)[1]
        reach *= 2
    before = text[np.argsort(order, kind="stable") - 1]
    step = np.empty(len(text), np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(len(text))
    return before, step


def extend(near: np.ndarray, far: np.ndarray, size: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Extend phrases by every word next to them.

    A phrase is an interval of ``size`` rows that starts at ``near`` in
    ``index`` and at ``far`` in the index of the other direction.  Returns for
    each longer phrase which phrase it extends, the word, and its own ``near``,
    ``far`` and ``size``.
    """
    before, step = index
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    rows = np.arange(len(owner)) + (near - begin)[owner]
    key = owner * (int(before.max(initial=0)) + 1) + before[rows]
    order = np.argsort(key, kind="stable")
    key, rows = key[order], rows[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    owner, word = owner[order[first]], before[rows[first]]
    longer = owner, word, step[rows[first]], far[owner] + first - begin[owner], np.diff(first, append=len(key))
    return tuple(part[word > 0] for part in longer)


def phrases(text: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``depth`` ids above 0 that ``text`` holds without a 0 between: their ids and counts, by length."""
    if not len(text):
        return
    after, before = transform(text[::-1], depth), transform(text, depth) if depth > 2 else None
    counts = np.bincount(text)
    found = np.flatnonzero(counts[1:]) + 1
    size = counts[found]
    left = right = (np.cumsum(counts) - counts)[found]
    found = found[:, None]
    for length in range(2, depth + 1):
        if length % 2 == 0:
            owner, word, right, left, size = extend(right, left, size, after)
            found = np.column_stack([found[owner], word])
        else:
            owner, word, left, right, size = extend(left, right, size, before)
            found = np.column_stack([word, found[owner]])
        yield found, size


def _numbered(shard: pa.Table, known: pa.Table) -> pa.Table:
    """The text of a shard in ids of the whole corpus; the word at place ``at`` of its list is ``word``, others are breaks."""
    out = {"size": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())}
    if shard.num_rows and known.num_rows:
        row, at = shard.to_pylist()[0], known.column("at").to_numpy()
        text = expanded(row["ids"], row["size"])
        numbers = np.zeros(max(text.max(), at.max() + 1) + 1, np.int64)
        numbers[at + 1] = known.column("word").to_numpy()
        text = _single_breaks(numbers[text])
        out = {"size": pa.array([len(text)]), "ids": pa.array([squeezed(text)], pa.binary())}
    return pa.table(out)


def _single_breaks(text: np.ndarray) -> np.ndarray:
    return text[(text > 0) | (np.roll(text, 1) > 0)]


def _indexed(text: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``phrases`` of a text with any ids: the ids become small ones first, and breaks in a row become one."""
    words, text = np.unique(np.append(_single_breaks(text), 0), return_inverse=True)
    for found, size in phrases(text.astype(np.int32), depth):
        yield words[found], size


def _slot(pair: np.ndarray) -> np.ndarray:
    """The place of each pair in a bitmap of ``FILTER_BITS``."""
    return (mixed(pair.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _dealt(head: np.ndarray, tail: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """A shard's phrases and their counts as one row for each of at most ``parts`` parts, dealt by the phrase."""
    part = (mixed(head.view(np.uint64) + mixed(tail.view(np.uint64))) % np.uint64(parts)).astype(np.int64)
    order, sizes = np.argsort(part, kind="stable"), np.bincount(part, minlength=parts)
    some, ends = np.flatnonzero(sizes), np.cumsum(sizes)
    rows = [order[ends[p] - sizes[p]:ends[p]] for p in some]
    packed = ([squeezed(np.diff(head[r], prepend=0)) for r in rows], [squeezed(tail[r]) for r in rows], [squeezed(n[r]) for r in rows])
    return pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[some]), *(pa.array(c, pa.binary()) for c in packed)], ["part", "size", "head", "tail", "n"])


def _pairs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the pairs of neighbouring words of each shard; a pair is one number."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        for found, size in _indexed(expanded(row["ids"], row["size"]), 2):
            yield _dealt(found[:, 0] << 32 | found[:, 1], np.zeros(len(size), np.int64), size, parts)


def _longer(batches: Iterator[pa.RecordBatch], frequent: Broadcast[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Count phrases of 3 and 4 words in which all neighbours may be ``frequent`` pairs, by a bitmap; a phrase is two numbers."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        text = expanded(row["ids"], row["size"])
        slot = _slot(text[:-1] << 32 | text[1:])
        joined = frequent.value[slot >> 3] >> (slot & 7) & 1 > 0
        inside = np.append(joined, False) | np.insert(joined, 0, False)
        text = np.insert(np.where(inside, text, 0), np.flatnonzero(~joined) + 1, 0)
        for found, size in _indexed(text, 4):
            if found.shape[1] > 2:
                last = found[:, 3] if found.shape[1] > 3 else 0
                yield _dealt(found[:, 0] << 32 | found[:, 1], found[:, 2] << 32 | last, size, parts)


def _totals(rows: pa.Table, least: int) -> pa.Table:
    """The phrases of a part that occur at least ``least`` times in all shards together."""
    packed = rows.to_pylist()
    head = np.concatenate([np.cumsum(expanded(r["head"], r["size"])) for r in packed])
    tail, n = (np.concatenate([expanded(r[c], r["size"]) for r in packed]) for c in ("tail", "n"))
    order = np.lexsort((tail, head))
    head, tail = head[order], tail[order]
    first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
    total = np.add.reduceat(n[order], first)
    kept = first[total >= least]
    return pa.table({"head": head[kept], "tail": tail[kept], "a": total[total >= least], "slot": _slot(head[kept])})


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Which slots the ``pairs`` fill, as ``FILTER_BITS`` bits."""
    slot = F.col("slot") + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():  # at most FILTER_BITS / 8 bytes
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _part(first: int, last: int) -> list:
    """Key of the words ``first`` to ``last`` (from 0) of a phrase with the columns w0 to w3."""
    w = [F.col(f"w{i}") for i in range(first, last + 1)] + [F.lit(0).cast("long")] * 3
    return [F.shiftleft(w[0], 32).bitwiseOR(w[1]), F.shiftleft(w[2], 32).bitwiseOR(w[3])]


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, shard_words: int = 1_000_000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) by how often their parts occur together.

    A phrase has 2 to 4 words without punctuation or a line end between, and
    occurs ``a`` >= ``least`` times.  Cut in two parts that occur ``l`` and
    ``r`` times, it scores floor(2000000 a / (l + r)); its lowest-scoring cut
    counts, the earliest among equals.  A phrase is left out if a longer one
    holds it that occurs at least 0.8 times as often.  ``n`` is the language's
    number of words.  Ranks go by score, then ``a``, then the phrase in byte
    order.  A null text counts as empty, a null language as ``und``; repeated
    rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")).where("text <> ''")
    shards = staged(texts.mapInArrow(partial(_sharded, most=shard_words), "shard long, lang string, size long, ids binary, words array<string>, counts array<long>"), "word_shards")
    words = staged(shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")), "words")
    frequent = ranked(words.where(F.col("n") >= least).withColumn("all", F.lit(0)), "all", "frequent_words").select("lang", "word", "n", (F.col("rank") + 1).alias("id"))
    frequent = staged(frequent, "numbered_words")

    known = shards.select("shard", "lang", F.posexplode("words").alias("at", "word")).join(frequent, ["lang", "word"])
    known = known.select(F.col("shard").alias("held_by"), "at", F.col("id").alias("word"))
    numbered = staged(shards.select("shard", "size", "ids").groupBy("shard").cogroup(known.groupBy("held_by")).applyInArrow(_numbered, "size long, ids binary"), "numbered_shards")
    discard(shards)
    parts = 1 + (numbered.agg(F.sum("size")).first()[0] or 0) // PART_WORDS
    packed, counted = "part long, size long, head binary, tail binary, n binary", "head long, tail long, a long, slot long"

    def totals(rows: pa.Table) -> pa.Table:
        return _totals(rows, least)

    pairs = staged(numbered.mapInArrow(partial(_pairs, parts=parts), packed).groupBy("part").applyInArrow(totals, counted), "frequent_pairs", SHARDS_AT_ONCE)
    near = docs.sparkSession.sparkContext.broadcast(_bitmap(pairs))
    longer = staged(numbered.mapInArrow(partial(_longer, frequent=near, parts=parts), packed).groupBy("part").applyInArrow(totals, counted), "longer_phrases", SHARDS_AT_ONCE)
    discard(numbered)
    found = pairs.unionByName(longer).drop("slot")

    half = F.lit(0xFFFFFFFF)
    split = found.select("head", "tail", "a", F.shiftright("head", 32).alias("w0"), F.col("head").bitwiseAND(half).alias("w1"), F.shiftright("tail", 32).alias("w2"), F.col("tail").bitwiseAND(half).alias("w3"))
    split = split.withColumn("size", F.when(F.col("w2") == 0, 2).when(F.col("w3") == 0, 3).otherwise(4))
    inside = [F.struct(*[c.alias(n) for c, n in zip(_part(i, i + k - 2), ("head", "tail"), strict=True)]) for k in (3, 4) for i in (0, 1)]
    longer = split.where("size > 2").select("a", F.explode(F.when(F.col("size") == 3, F.array(*inside[:2])).otherwise(F.array(*inside[2:]))).alias("s"))
    longer = longer.groupBy("s.head", "s.tail").agg(F.max("a").alias("longer"))
    kept = split.join(longer, ["head", "tail"], "left").where("longer is null or 5 * cast(longer as decimal(20)) < 4 * cast(a as decimal(20))")

    cuts = [F.when(F.col("size") == size, F.array(*[F.struct(F.lit(k).alias("k"), *[c.alias(n) for c, n in zip(_part(0, k - 1) + _part(k, size - 1), ("lh", "lt", "rh", "rt"), strict=True)]) for k in range(1, size)])) for size in (2, 3, 4)]
    counts = found.unionByName(frequent.select(F.shiftleft("id", 32).alias("head"), F.lit(0).cast("long").alias("tail"), F.col("n").alias("a")))
    parts = kept.select("head", "tail", "a", F.inline(F.coalesce(*cuts)))
    parts = parts.join(counts.select(F.col("head").alias("lh"), F.col("tail").alias("lt"), F.col("a").alias("l")), ["lh", "lt"])
    parts = parts.join(counts.select(F.col("head").alias("rh"), F.col("tail").alias("rt"), F.col("a").alias("r")), ["rh", "rt"])
    score = F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))").alias("score")
    best = parts.groupBy("head", "tail", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    named = kept.select("head", "tail", F.posexplode(F.array("w0", "w1", "w2", "w3")).alias("at", "id")).where("id > 0").join(frequent.select("id", "lang", "word"), "id")
    named = named.groupBy("head", "tail").agg(F.min("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    result = best.join(named, ["head", "tail"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    result = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return result.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each language belong together, across all documents?"""
    return collocations(read_table(spark, data_dir, "documents"))
