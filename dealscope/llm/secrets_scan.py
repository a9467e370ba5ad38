"""Secrets in texts: fixed patterns, and random strings told apart by two Markov models.

Everything here is built from Spark's own column functions. A span's place is the sum of
the lengths of what stands before it: the pieces that the pattern splits a text into and
the matches between them.

The Markov models give each character a probability after the one before it. One learns
from random strings in the usual encodings (hexadecimal, base 64, mixed letters and
digits), the other from the words and identifiers of ordinary documents; a long token is
reported when the first explains it much better than the second.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table, whole_texts

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is too short fails as a whole, so the least length can stand in these two patterns.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
MIN_RANDOM = 20
RANDOM = f"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}"
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED = 12
# Labelled samples of the Markov models: documents whose tokens count as ordinary, and random strings.
ORDINARY_DOCS = 2_000
RANDOM_STRINGS = 3_000
# Log-likelihood ratio, in nats per character, from which a token counts as random.
MIN_RATIO = 1.0
BACKOFF = 5.0
_FIRST, _SYMBOLS = ord("+"), ord("z") - ord("+") + 1


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Places of all matches: structs of ``start``, ``kind`` (its place in KINDS) and ``end``.

    ``keep`` takes the match's text and its second group and says whether the span stays.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if "(" in pattern else found
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))
    kept = keep or (lambda match, value: F.lit(True))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        added = F.when(piece["match"].isNotNull() & kept(piece["match"], piece["value"]), F.array(span(begin, end)))
        return F.struct(end.alias("at"), F.when(added.isNull(), state["spans"]).otherwise(F.concat(state["spans"], added)).alias("spans"))

    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(nothing)


def random_strings(spark: SparkSession, n: int) -> DataFrame:
    """``n`` strings of each usual encoding of random bytes, the same ones at every call."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    mixed = F.regexp_replace(encoded, "[+/=]", "")
    kinds = [digest, encoded, mixed, F.regexp_replace(mixed, "[a-z]", "")]
    return spark.range(n).select(F.explode(F.array(*kinds)).alias("token"))


def transition_counts(tokens: DataFrame, name: str) -> DataFrame:
    """How often each character follows another inside the tokens."""
    chars = F.split("token", "")
    pairs = F.transform(F.sequence(F.lit(1), F.char_length("token") - 1), lambda i: F.struct(F.get(chars, i - 1).alias("a"), F.get(chars, i).alias("b")))
    pairs = tokens.where(F.char_length("token") > 1).select(F.explode(pairs).alias("pair"))
    return pairs.groupBy(F.ascii("pair.a").alias("a"), F.ascii("pair.b").alias("b")).agg(F.count("*").alias(name))


def fit_ratios(docs: DataFrame, ordinary_docs: int = ORDINARY_DOCS, n_random: int = RANDOM_STRINGS) -> list[float]:
    """Log ratio of the two models' probability for each pair of neighbouring characters."""
    chance = ordinary_docs / max(1, docs.count())
    some = whole_texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000)
    for pattern in (ASSIGN, ACCESS, HEX):
        some = some.withColumn("text", F.regexp_replace("text", pattern, " "))
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{2,}"), F.lit(0))).alias("token"))
    # Tokens too short to be reported are the safe sample: no random string is among them.
    words = words.where(F.char_length("token") < MIN_RANDOM)
    counts = transition_counts(words, "ordinary").join(transition_counts(random_strings(docs.sparkSession, n_random), "random"), ["a", "b"], "full")
    seen = {(r.a - _FIRST, r.b - _FIRST): (r.random or 0, r.ordinary or 0) for r in counts.collect()}
    after, alone = [Counter(), Counter()], [Counter(), Counter()]
    for (a, b), counted in seen.items():
        for side, n in enumerate(counted):
            after[side][a] += n
            alone[side][b] += n

    def log_p(side: int, a: int, b: int) -> float:
        # Where a pair is rare, the second character's own frequency stands in.
        own = (alone[side][b] + 0.5) / (sum(alone[side].values()) + 0.5 * _SYMBOLS)
        return math.log((seen.get((a, b), (0, 0))[side] + BACKOFF * own) / (after[side][a] + BACKOFF))

    return [log_p(0, a, b) - log_p(1, a, b) for a in range(_SYMBOLS) for b in range(_SYMBOLS)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, in nats per character."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, char: Column) -> Column:
        code = F.ascii(char) - _FIRST
        gain = F.when(state["last"] < 0, 0.0).otherwise(F.get(table, state["last"] * _SYMBOLS + code))
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(F.split(token, ""), start, step, lambda s: s["sum"]) / F.char_length(token)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document with its secrets as an array ``found`` of ``start``, ``kind`` and ``end``.

    Places count code points and ends are exclusive. Kinds are numbered as in KINDS: the
    value assigned to a password, token or key; access keys; hexadecimal runs; and random
    strings, which are reported where they touch no span of the other kinds. A null text
    is read as empty and holds nothing; repeated rows are scanned one by one.
    """
    ratios = fit_ratios(docs)
    text = F.col("text")
    base = F.concat(
        spans(text, ASSIGN, "assign", lambda match, value: F.char_length(value) >= MIN_ASSIGNED),
        spans(text, ACCESS, "access"), spans(text, HEX, "hex"),
    )
    long = spans(text, RANDOM, "random", lambda match, value: randomness(match, ratios) >= MIN_RATIO)
    scanned = whole_texts(docs).select("doc_id", base.alias("base"), long.alias("long"))
    apart = F.filter("long", lambda new: ~F.exists("base", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
    return scanned.select("doc_id", F.array_sort(F.concat("base", apart)).alias("found"))


def secrets_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, the spans as text, and a hash of those found by fixed patterns."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(name))).cast("long").alias(f"n_{name}")
    fixed = F.filter("found", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id", *[count(name) for name in KINDS], F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("found")).alias("spans")
    )


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all stored documents."""
    return secrets_digest(find_secrets(read_table(spark, data_dir, "documents")))
