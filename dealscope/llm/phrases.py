"""Phrases whose words stand together far more often than chance, by Rabin-Karp fingerprints.

Prefix polynomials over the words of many texts give the fingerprint of every run of words
without a loop over them. Fingerprints are counted in passes of growing length: a phrase can
only be frequent if both phrases that it consists of but for one word are. Which ones are
frequent is kept in a bit table of fixed size, so its memory does not grow with the corpus. A
bit that two fingerprints share lets a phrase through that is counted in vain; none is lost.

The last pass reads frequent phrases from the text. Every task keeps a pointer to one
occurrence of each fingerprint and compares the others with it word for word, so phrases
whose fingerprints collide are counted apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.bit_table import bit_table, holds
from dealscope.llm.shingles import inverse_powers, mix, powers, slices
from dealscope.llm.tables import read_table
from dealscope.session import new_run_dir

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
# Phrases of more words than this are counted in the last pass, once all shorter ones are known.
COUNTED_BEFORE = 3
BYTES_AT_A_TIME = 1_000_000
# Fingerprints that a task gathers before it counts them.
HELD = 2_000_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


class Words:
    """The words of some texts in order, and the fingerprints of all their runs."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.raw = (b"\n".join(texts) + b"\n").translate(_LOWER)
        flat = np.frombuffer(self.raw, dtype=np.uint8)
        kind = _KIND[flat]
        edges = np.flatnonzero(np.diff(kind == _WORD, prepend=False))
        self.flat, self.starts, self.ends = flat, edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == _BREAK, dtype=np.int32)[self.starts]
        power, inverse = powers(len(flat)), inverse_powers(len(flat))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power)])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * power[: len(self.hashes)])])
        self.inverse = inverse[: len(self.hashes)]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        self.lang = np.array([seeds[lang] for lang in langs], dtype=np.uint64)[self.text]

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the runs of ``n`` words from each word on, and whether they lie in one piece."""
        m = max(0, len(self.hashes) - n + 1)
        prints = mix((self.sums[n:] - self.sums[:m]) * self.inverse[:m] + self.lang[:m] + np.uint64(n))
        return prints, self.piece[n - 1 :] == self.piece[:m]

    def frequent(self, n: int, tables: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of ``n`` words, and which of them may be frequent given the shorter ones."""
        prints, hope = self.runs(n)
        known = min(n, len(tables))
        if known == n:
            return prints, hope & holds(tables[n - 1].value, prints)
        if known:
            parts = holds(tables[known - 1].value, self.runs(known)[0])
            for i in range(n - known + 1):
                hope = hope & parts[i : i + len(hope)]
        return prints, hope

    def same_words(self) -> np.ndarray:
        """A number for each word that only equal words share."""
        _, first, number = np.unique(self.hashes, return_index=True, return_inverse=True)
        leader = first[number]
        sizes = self.ends - self.starts
        shift = np.repeat(self.starts[leader] - self.starts, sizes)
        inside = np.flatnonzero(_KIND[self.flat] == _WORD)
        last = len(self.flat) - 1
        differs = self.flat[inside] != self.flat[np.minimum(inside + shift, last)]
        wrong = sizes != sizes[leader]
        wrong[np.repeat(np.arange(len(sizes)), sizes)[differs]] = True
        # Words whose hashes collide get numbers of their own.
        number[wrong] = len(first) + np.flatnonzero(wrong)
        return number


def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[int | None], list[str]]]:
    """The words of a few texts at a time, with the ids and languages of their documents."""
    for batch in batches:
        texts, ids, langs = (batch[name].to_pylist() for name in ("text", "doc_id", "lang"))
        for part in slices(texts, BYTES_AT_A_TIME):
            yield Words(texts[part], langs[part]), ids[part], langs[part]


def count_runs(n: int, tables: list[Broadcast]) -> Callable:
    """A function over batches: how often each fingerprint of ``n`` words that may be frequent occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            prints, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(times)], ["fingerprint", "n"])

        for words, *_ in words_in(batches):
            prints, hope = words.frequent(n, tables)
            held.append(prints[hope])
            if sum(map(len, held)) > HELD:
                yield counted()
        if held:
            yield counted()

    return count


def read_phrases(tables: list[Broadcast], longest: int) -> Callable:
    """A function over batches: phrases that may be frequent, as text, with their occurrences and
    a document that holds one. An empty phrase counts all words of a language."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, ids, langs in words_in(batches):
            if not len(words.starts):
                continue
            same = words.same_words()
            # Of each phrase, the word it starts with, its number of words, and its occurrences.
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for n in range(1, longest + 1):
                prints, hope = words.frequent(n, tables)
                at = np.flatnonzero(hope)
                _, first, which, times = np.unique(prints[at], return_index=True, return_inverse=True, return_counts=True)
                pointer = at[first]
                wrong = np.zeros(len(at), dtype=bool)
                for i in range(n):
                    wrong |= same[at + i] != same[pointer[which] + i]
                times -= np.bincount(which[wrong], minlength=len(times))
                pointer, times = np.r_[pointer, at[wrong]], np.r_[times, np.ones(int(wrong.sum()), dtype=times.dtype)]
                found.append((pointer, np.full(len(pointer), n), times))
            start, size, times = (np.concatenate(c) for c in zip(*found))
            raw, text = words.raw, words.text[start].tolist()
            spans = zip(words.starts[start].tolist(), words.ends[start + size - 1].tolist())
            phrases = [b" ".join(raw[a:b].split()) for a, b in spans]
            totals = np.bincount(words.text, minlength=len(langs)).tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([*(langs[t] for t in text), *langs], pa.string()),
                pa.array([*phrases, *[b""] * len(langs)], pa.binary()).cast(pa.string()),
                pa.array([*size.tolist(), *[0] * len(langs)], pa.int32()), pa.array([*times.tolist(), *totals], pa.int64()),
                pa.array([*(ids[t] for t in text), *ids], pa.int64()),
            ], ["lang", "phrase", "n_words", "n", "doc_id"])

    return read


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language:
    ``lang``, ``phrase``, ``n_words``, ``n`` and ``doc_id``, the first document that holds it.

    An empty phrase per language counts all its words.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrases")
    text, lang = F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")
    texts, tables = docs.select("doc_id", text, lang), []
    for n in range(1, min(COUNTED_BEFORE, longest) + 1):
        counts = texts.mapInArrow(count_runs(n, tables), "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
        counts.where(F.col("n") >= min_count).select("fingerprint").write.parquet(f"{path}/{n}")
        tables.append(bit_table(spark.read.parquet(f"{path}/{n}"), "fingerprint"))
    read = texts.mapInArrow(read_phrases(tables, longest), "lang string, phrase string, n_words int, n long, doc_id long")
    counts = read.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    counts.where((F.col("n") >= min_count) | (F.col("n_words") == 0)).write.parquet(f"{path}/frequent")
    return spark.read.parquet(f"{path}/frequent")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words most belong together.

    Texts are read in lower case (A-Z) and cut at punctuation and line ends; words stand
    between spaces and tabs. A phrase of 2 to ``longest`` words that occurs ``a`` times, at
    least ``min_count``, is cut where its parts, which occur ``l`` and ``r`` times, make it
    least surprising: its ``score`` is 1000 * a * n / (l * r), rounded down, for the ``n``
    words of the language. Phrases that occur only inside a longer one are left out. ``rank``
    orders by score, then by ``a``, then by the phrase; ``doc_id`` is the first document with it.

    A null language is read as ``und`` and a null text as empty. Repeated rows count each.
    Without frequent phrases the result is empty.
    """
    found = frequent_phrases(docs, min_count, longest)
    phrases = found.where(F.col("n_words") > 0)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    # A phrase that occurs as often inside any longer one does so inside one that is a word longer.
    inner = F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))
    longer = phrases.where(F.col("n_words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    candidates = phrases.where(F.col("n_words") > 1).join(longer, ["lang", "phrase"], "left")
    candidates = candidates.where(F.col("within").isNull() | (F.col("within") < F.col("n")))

    cuts = F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("n_words") - k).alias("rest")
    ))
    cut = candidates.select("lang", "phrase", "doc_id", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*")
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    total = found.where(F.col("n_words") == 0).select("lang", F.col("n").alias("n"))
    parts = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(total, "lang")
    # Products of counts may pass 64 bits.
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    parts = parts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n")).withColumn("below", exact("l") * exact("r"))
    scored = parts.withColumn("score", F.expr("above DIV below"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n", "doc_id")).alias("cut")).select("lang", "phrase", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "doc_id")


def run_mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of all stored documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
