"""Secret scanning with Spark SQL functions only.

Fixed patterns find assignments of credentials, access keys and long hex
strings.  Beside them, long candidate strings are judged by the Shannon entropy
of a sliding window: the sum of c log2 c over its character counts changes only
for the character that enters and the one that leaves.  The entropy needed
depends on the candidate's character class.  An allow-list spares strings that
look random but are not secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table

#: Letters match in either case as Unicode pairs them: a Kelvin sign is a k, a long s an s.
ASSIGN = r"""(?iu:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
HEX_ENTROPY = 3.0  # bits per character; a window of 20 has at most 4 for hex digits and 4.32 otherwise
OTHER_ENTROPY = 3.7
#: UUIDs, dates and times, numbers, and placeholders.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9/_=+-]+$|(?i:example|sample|placeholder)")


def _spans(found: str, kind: int, keep: Column) -> Column:
    """The (start, kind, end) of the matches that ``keep`` marks; the text between matches gives their places."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))
    size = F.size(F.col(f"{found}.texts"))

    def step(state: Column, i: Column) -> Column:
        begin = state["at"] + F.length(F.get(F.col(f"{found}.gaps"), i))
        end = begin + F.length(F.get(F.col(f"{found}.texts"), i))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.get(keep, i), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(F.sequence(F.lit(0), size - 1), start, step, lambda s: s["spans"])
    return F.when(size > 0, walked).otherwise(start["spans"])


def _matches(pattern: str, values: int = 0) -> Column:
    texts = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    parts = F.struct(texts.alias("texts"), F.split("text", pattern, -1).alias("gaps"), (F.regexp_extract_all("text", F.lit(pattern), F.lit(values)) if values else texts).alias("values"))
    return F.when(F.regexp_like("text", F.lit(pattern)), parts).otherwise(F.struct(*(F.array().cast("array<string>").alias(c) for c in ("texts", "gaps", "values"))))


def _term(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def _highest_entropy(text: Column) -> Column:
    """The highest entropy of any window of the string.  The window moves on by one character a step, so the time is linear."""
    def count(window: Column, char: Column) -> Column:
        return F.size(F.filter(window, lambda c: c == char))

    def step(state: Column, char: Column) -> Column:
        full, moves = state["window"], F.size(state["window"]) == WINDOW
        rest = F.when(moves, F.slice(full, 2, WINDOW - 1)).otherwise(full)
        leaving, entering = count(full, F.get(full, F.lit(0))), count(rest, char)
        total = state["total"] + F.when(moves, _term(leaving - 1) - _term(leaving)).otherwise(0.0) + _term(entering + 1) - _term(entering)
        here = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(F.array_append(rest, char).alias("window"), total.alias("total"), F.when(F.size(rest) == WINDOW - 1, F.greatest(state["best"], here)).otherwise(state["best"]).alias("best"))

    start = F.struct(F.array().cast("array<string>").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(text, ""), start, step, lambda s: s["best"])


def _random(text: Column) -> Column:
    least = F.when(text.rlike("^[0-9a-fA-F=_-]+$"), HEX_ENTROPY).otherwise(OTHER_ENTROPY)
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & ~text.rlike(ALLOWED)
    return F.when(mixed, _highest_entropy(text) >= least).otherwise(False)


def find_secrets(docs: DataFrame, base_name: str = "base", spans_name: str = "spans") -> DataFrame:
    """``docs`` with ``base`` and ``spans`` (or other names given), arrays of (start, kind, end) in code points, by start and then kind.

    ``base`` has the matches of the fixed patterns (kinds 0 to 2 of ``KINDS``),
    leftmost and without overlaps per kind.  ``spans`` adds random-looking
    strings that touch none of them.  A null text has no spans.  Columns of
    ``docs`` with one of the two names are replaced; repeated rows all stay.
    """
    kept = [F.col(c).alias(f"_own{i}") for i, c in enumerate(f"`{c}`" for c in docs.columns)]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("row", _matches(ASSIGN, 2).alias("assign"), _matches(ACCESS).alias("access"), _matches(HEX).alias("hex"), _matches(CANDIDATE).alias("entropy"))
    long = F.transform("assign.values", lambda v: F.length(v) >= 12)
    every = [F.transform(f"{c}.texts", lambda v: F.lit(True)) for c in ("access", "hex")]
    base = F.array_sort(F.concat(_spans("assign", 0, long), _spans("access", 1, every[0]), _spans("hex", 2, every[1])))
    rows = rows.select("row", base.alias("base"), _spans("entropy", 3, F.transform("entropy.texts", _random)).alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rows = rows.select("row", F.struct("base", F.array_sort(F.concat("base", free)).alias("spans")).alias("found"))
    own = [F.col(f"row._own{i}").alias(c) for i, c in enumerate(docs.columns) if c not in (base_name, spans_name)]
    return rows.select(*own, F.col("found.base").alias(base_name), F.col("found.spans").alias(spans_name))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and, if there is one, ``n_chars`` updated.

    All rows and columns stay, whatever the columns are called.
    """
    base, spans = (next(n for i in range(len(docs.columns) + 1) if (n := f"_{kind}{i}") not in docs.columns) for kind in ("base", "spans"))
    found = find_secrets(docs, base, spans)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        clear = F.concat(state["text"], F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], clear).otherwise(state["text"]).alias("text"))

    clean = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    hit = F.size(spans) > 0
    out = found.withColumn("text", F.when(hit, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text").cast(dict(docs.dtypes)["n_chars"])).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def _joined(spans: str) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold credentials, by pattern and by randomness?"""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s, k=k: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
