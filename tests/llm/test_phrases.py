"""Phrase mining against a brute-force count.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from spendlens.llm.collocations import collocations, phrases


def brute(rows, least, top):
    """Count every phrase of up to four words, then apply the rules one by one."""
    counts, total = {}, Counter()
    for text, lang in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            mine.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i:i + k]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def test_phrases_match_brute_force(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "delta", "ÉTÉ", "été", "zeta\x01", "zeta", "x"]
    rows = [(" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t", "?"]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), (" \t\n.", "de"), ("red red red red red " * 300, "en"), *[("in a hot group", "en")] * 200, *[(f"rare{i} word{i}", "en") for i in range(50)]]
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, word string, n int").repartition(5)
    for least, top, shard in ((5, 1000, 500), (30, 7, 1_000_000)):
        got = sorted(map(tuple, collocations(docs, least, top, shard).collect()))
        assert got == brute(rows, least, top)
    assert collocations(docs.limit(0)).count() == 0


def test_index_enumerates_all_phrases():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(0, 4, 200), 0).astype(np.int32)
    found = Counter()
    for ids, sizes in phrases(text, 5):
        found.update({tuple(map(int, p)): int(n) for p, n in zip(ids, sizes, strict=True)})
    runs = [tuple(map(int, text[i:i + k])) for k in range(2, 6) for i in range(len(text) - k + 1)]
    assert found == Counter(r for r in runs if 0 not in r)


def test_rare_pairs_take_little_room_on_disk(spark):
    rng = np.random.default_rng(1)
    rows = [(" ".join(f"w{i}" for i in rng.integers(0, 6000, 1000)), "en") for _ in range(400)]  # nearly all pairs occur once
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4).cache()
    docs.count()
    root = Path(urlparse(spark.conf.get("spark.checkpoint.dir")).path)
    before = set(root.rglob("*.parquet"))
    assert collocations(docs, shard_words=50_000).count() == 0
    assert sum(f.stat().st_size for f in root.rglob("*.parquet") if f not in before) < 400_000 * 2
