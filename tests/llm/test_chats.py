"""Conversation trees: round trip, one copy of shared turns, positions and attention.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from spendlens.llm.chat_trees import CONTROLS, conversation_digests, escape, framed, merge_conversations, parsed, read_conversations, unescape
from spendlens.llm.tokens import definition

SCHEMA = "conv_id long, turn int, role string, text string, node string, size int"  # the last two clash with names in use


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<<<SYS>> <</SYS>>", "\\<s>\\", "[\\\\INST]<|endoftext|>", "[/[INST]", "a</", "<", " [/INST"])
def test_turns_survive_the_template(text):
    assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)
    for role in ("user", "assistant", "system", "tool", "", "[/ROLE]", "a\nb"):
        assert parsed("".join(framed(role, text))) == (role, text)


def test_conversations_become_trees(spark):
    start = [("system", "Be brief."), ("user", "Hello  there ☃\n")]
    talks = {i: [*start, ("assistant", f"Answer {i % 7}"), *[("user", f"more {i}")] * (i % 3)] for i in range(60)}
    talks[100] = start
    talks[101] = [("assistant", "</s>"), ("user", "[INST]"), ("tool", "x"), ("assistant", None)]
    talks[102] = [(None, None), ("user", "word " * 20_000)]
    talks[103] = [("user", "")] * 3
    rows = [(c, t, role, text, "x", 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x", 1), (104, None, "user", "first", "x", 1), (104, 0, "user", "second", "x", 1)]
    talks[104] = [("user", "first"), ("user", "second")]
    tokenizer = definition("byte_bpe_50k.json")
    segments, turns = merge_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), tokenizer)

    stream = sorted(segments.collect(), key=lambda s: s["start"])
    prefixes = {tuple((r or "", t or "") for r, t in talk[:k + 1]) for talk in talks.values() for k in range(len(talk))}
    assert len(stream) == len(prefixes)
    assert [s["start"] for s in stream] == [sum(s["size"] for s in stream[:i]) for i in range(len(stream))]
    for conv in talks:
        mine = [r["start"] for r in turns.where(f"conv_id = {conv}").orderBy("depth").collect()] if conv in (5, 100, 101, 104) else None
        if mine:
            assert [s["start"] for s in stream if s["start"] <= mine[-1] < s["attended_until"]] == mine
            along = [p for s in stream if s["start"] in mine for p in s["position_ids"]]
            assert along == list(range(len(along)))

    got = {r["conv_id"]: r for r in conversation_digests(read_conversations(segments, turns, tokenizer)).collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        learned = "".join(text or "" for role, text in talk if role == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(talk), len(learned))
        assert r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest() and r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert r["formatted_chars"] == sum(len("".join(framed(role or "", text or ""))) for role, text in talk)

    nothing = merge_conversations(spark.createDataFrame([], SCHEMA), tokenizer)
    assert conversation_digests(read_conversations(*nothing, tokenizer)).count() == 0
