"""Conversations as token trees: turns that several conversations begin with are emitted once.

Each turn becomes a segment of tokens in a chat template.  Conversations that
start alike share the segments of their common turns, so all of them together
form trees.  The trees are emitted depth first as one stream.  A segment then
comes before everything that continues it, and all of that is one interval of
the stream: a token attends to exactly those earlier tokens whose interval it
lies in.  Position ids count from the start of the conversation, not of the
stream.

Conversations are compared and sorted by 128-bit hashes of their first turns,
so texts are moved only to be encoded, once for each segment.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import staged
from spendlens.llm.tokens import encoder

# How the template opens and closes a turn.  Any other role is named in the text.
TEMPLATE = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>>\n", "\n<</SYS>>"), "assistant": ("", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]", "</s>")
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "<|startoftext|>", "<|endoftext|>"]
LEARNED = "assistant"

_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string; one that has backslashes there gets one more."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("", text)


def framed(role: str, text: str) -> tuple[str, str, str]:
    """What the template writes for a turn: its opening, the escaped text, and its end."""
    start, end = TEMPLATE.get(role) or (OTHER[0] + escape(role) + OTHER[1], OTHER[2])
    return start, escape(text), end


def parsed(turn: str) -> tuple[str, str]:
    """The role and text of a turn as the template wrote it."""
    for role, (start, end) in TEMPLATE.items():
        if start and turn.startswith(start):
            return role, unescape(turn[len(start):turn.index(end, len(start))])
    role = LEARNED
    if turn.startswith(OTHER[0]):
        role, turn = turn[len(OTHER[0]):].split(OTHER[1], 1)
    return unescape(role), unescape(turn[:turn.index(OTHER[2])])


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Token ids of each turn, and which of them are learned."""
    encode = encoder(definition)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            roles = rows.column("role").to_pylist()
            parts = [framed(role, text) for role, text in zip(roles, rows.column("text").to_pylist(), strict=True)]
            ids = encode([part for turn in parts for part in turn])
            ids = [ids[i:i + 3] for i in range(0, len(ids), 3)]
            learned = [role == LEARNED for role in roles]
            first = [len(a) // 4 if yes else 0 for (a, _, _), yes in zip(ids, learned, strict=True)]
            last = [(len(a) + len(b)) // 4 if yes else 0 for (a, b, _), yes in zip(ids, learned, strict=True)]
            tokens = [b"".join(turn) for turn in ids]
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(tokens, pa.binary()), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                             ["node", "ids", "size", "learn_from", "learn_to"])


def merge_conversations(conversations: DataFrame, definition: str) -> tuple[DataFrame, DataFrame]:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as token trees.

    ``definition`` is the JSON of a tokenizer that keeps all text.  Returns two tables:

    - segments, one for each distinct beginning of conversations, in the columns
      ``start`` (place of its first token in the stream), ``ids`` (little-endian
      unsigned 32-bit), ``size``, ``position_ids``, ``attended_until`` (the tokens
      from ``start`` up to there, this place excluded, attend to it or belong to
      it), and ``learn_from`` and ``learn_to`` (which of its tokens are learned);
    - turns: ``conv_id``, ``depth`` (from 1) and the ``start`` of their segment.

    Turns are taken in the order of ``turn``; rows that repeat one all count, in
    an order that their role and text fix.  A null role or text is empty, a null turn comes
    first, and rows without ``conv_id`` are left out, as nothing tells which of
    them belong together.  Other columns are ignored.  One task numbers the turns
    of a conversation, from their hashes.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text, F.monotonically_increasing_id().alias("row"))
    rows = staged(rows, "turns")
    said = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in ((1, "one"), (2, "two"))]
    order = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    numbered = rows.select("conv_id", "turn", "row", *said).withColumn("depth", F.row_number().over(order))
    node = F.struct(*[F.bit_xor(F.xxhash64("depth", c)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("one", "two")])
    numbered = staged(numbered.select("conv_id", "depth", "row", node.alias("node")), "numbered_turns")

    path = F.array_sort(F.collect_list(F.struct("depth", "node", "row")))
    paths = numbered.groupBy("conv_id").agg(path.alias("path")).groupBy(F.element_at("path", -1)["node"].alias("last")).agg(F.min("path").alias("path"))
    paths = paths.withColumn("nodes", F.col("path.node")).repartitionByRange("nodes").sortWithinPartitions("nodes")
    paths = staged(paths.select(F.monotonically_increasing_id().alias("place"), "path"), "paths")
    each = paths.select("place", F.explode("path").alias("p")).select("place", "p.depth", "p.node", "p.row")
    nodes = staged(each.groupBy("node").agg(F.min(F.struct("place", "depth", "row")).alias("first"), F.max("place").alias("last")).select("node", "first.*", "last"), "segment_places")

    spoken = rows.select("row", "role", "text").join(nodes.select("row", "node"), "row").select("node", "role", "text")
    encoded = staged(spoken.mapInArrow(partial(_encoded, definition=definition), "node struct<one: long, two: long>, ids binary, size long, learn_from int, learn_to int"), "segment_tokens")

    sizes = nodes.join(encoded.select("node", "size"), "node").withColumn("part", F.shiftright("place", 33))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("all"))
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("base"))
    along = Window.partitionBy("part").orderBy("place", "depth")
    laid = sizes.join(parts, "part").withColumn("start", F.col("base") + F.sum("size").over(along) - F.col("size"))
    laid = staged(laid.select("node", "place", "last", "start", "size"), "segment_starts")
    ends = laid.groupBy(F.col("place").alias("last")).agg(F.max(F.col("start") + F.col("size")).alias("attended_until"))
    back = Window.partitionBy("place").orderBy("depth")
    position = each.join(laid.select("node", "size", F.col("place").alias("owner")), "node").withColumn("position", F.sum("size").over(back) - F.col("size"))
    laid = laid.join(ends, "last").join(position.where("place = owner").select("node", "position"), "node")
    ids = F.when(F.col("size") > 0, F.sequence("position", F.col("position") + F.col("size") - 1)).otherwise(F.array().cast("array<long>"))
    segments = encoded.join(laid.drop("size"), "node").select("start", "ids", "size", ids.alias("position_ids"), "attended_until", "learn_from", "learn_to")
    return staged(segments, "segments"), numbered.join(laid.select("node", "start"), "node").select("conv_id", "depth", "start")


@lru_cache(maxsize=1)
def _decoder(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _read(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    library = _decoder(definition)
    for batch in batches:
        ids = [np.frombuffer(i, "<u4").tolist() for i in batch.column("ids").to_pylist()]
        turns = library.decode_batch(ids, skip_special_tokens=False)
        learned = library.decode_batch([i[a:b] for i, a, b in zip(ids, batch.column("learn_from").to_pylist(), batch.column("learn_to").to_pylist(), strict=True)], skip_special_tokens=False)
        roles, texts = zip(*map(parsed, turns), strict=True) if turns else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("start"), pa.array(roles, pa.string()), pa.array(texts, pa.string()), pa.array([unescape(t) for t in learned], pa.string()), pa.array([len(t) for t in turns], pa.int64())],
                                         ["start", "role", "text", "learned", "formatted_chars"])


def read_conversations(segments: DataFrame, turns: DataFrame, definition: str) -> DataFrame:
    """Get all turns back from the tokens: ``conv_id``, ``depth``, ``role``, ``text``, ``learned`` (text under the loss mask), ``formatted_chars``."""
    read = segments.select("start", "ids", "learn_from", "learn_to").mapInArrow(partial(_read, definition=definition), "start long, role string, text string, learned string, formatted_chars long")
    return turns.join(read, "start").select("conv_id", "depth", "role", "text", "learned", "formatted_chars")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns arrive in order; only one conversation is open at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, turns, learned, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def closed() -> list:
        return [current, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]]

    for batch in batches:
        done = []
        for conv, role, text, loss, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "formatted_chars")), strict=True):
            if conv != current:
                if counts[0]:
                    done.append(closed())
                current, turns, learned, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{role}\n{text}\n".encode())
            learned.update(loss.encode())
            counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + chars]
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done])
    if counts[0]:
        yield pa.RecordBatch.from_pylist([dict(zip(names, closed(), strict=True))])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the conversations that ``read_conversations`` returns, to hold against those of the source.

    ``turns_sha256`` covers role, line end, text and line end of each turn, and
    ``loss_sha256`` the learned texts one after the other.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return ordered.mapInArrow(_summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
