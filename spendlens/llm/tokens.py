"""Token ids of whole texts, from a public tokenizer's JSON file.

Both supported tokenizers cut a text into pieces by a pattern and then encode
each piece on its own.  Texts repeat their words, so each task keeps the ids of
pieces it has seen and asks the tokenizers library only for new ones.  Texts
with characters for which Unicode versions or casing rules may differ are
encoded by the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

MEMORY = 1_000_000  # pieces a task remembers
_PLAIN = re.compile("[\t\n\r\x20-\x7E\xA1-\xAC\xAE-\xB1\xB4-\xB8\xBA\xBB\xBF-\u012F\u0132-\u01C3\u2013\u2014\u2018-\u201E\u2026\u20AC]*")
# The letters among these characters and their lower-case forms; words come first in the patterns, as most pieces are words.
_LETTER = "[A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u02AF]"
_BYTE_LEVEL = re.compile(rf" ?{_LETTER}+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_WORD_LEVEL = re.compile(rf"{_LETTER}+|'s|'t|'re|'ve|'m|'ll|'d|\d|(?:[^\s\w]|_)+")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers, without special tokens.

    ``definition`` is the tokenizer's JSON.  The string of a special token in a
    text becomes that token, as the library does by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]) or r"(?!)", re.IGNORECASE)
    lower = json.loads(definition)["normalizer"] is not None
    pieces = (_WORD_LEVEL if lower else _BYTE_LEVEL).findall
    known: dict[str, bytes] = {}

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(texts: list[str]) -> list[bytes]:
        plain = [_PLAIN.fullmatch(t) is not None and special.search(t) is None for t in texts]
        other = iter(whole([t for t, p in zip(texts, plain, strict=True) if not p]))
        cut = [pieces(unicodedata.normalize("NFC", t).lower() if lower else t) if p else None for t, p in zip(texts, plain, strict=True)]
        new = set().union(*(c for c in cut if c)).difference(known)
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = set().union(*(c for c in cut if c))
        new = list(new)
        known.update(zip(new, whole(new), strict=True))
        return [next(other) if c is None else b"".join(map(known.__getitem__, c)) for c in cut]

    return encode


def definition(name: str, folder: str | None = None) -> str:
    """The JSON of the tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
