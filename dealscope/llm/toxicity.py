"""Toxicity scores from two class-conditional Kneser-Ney models of how words are spelled.

One model learns the words of documents labelled toxic, the other those of ordinary ones.
Both predict each letter from the five before it. Where a class has seen an expression
rarely, its discounted counts fall back to counts that both classes share, so a spelling
that neither knows tells nothing, and an unseen ending of a toxic stem still tells much.

A document mixes a few telling words with many neutral ones. Its evidence is the
log-likelihood ratio of "a small share of its words comes from the toxic model" against
"all are ordinary", taken over distinct words and normalised for their number. A logistic
curve fitted on labelled documents outside the counts turns it into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import DOCUMENT_COLUMNS, read_table, whole_texts
from dealscope.session import checked_broadcast, new_run_dir

ORDER = 6
DISCOUNT = 0.75
TOXIC_SHARE = 0.001
LENGTH_POWER = 0.25
THRESHOLD = 0.7
# Labels that are broadcast at most, and documents that fit the logistic curve at most.
MAX_BROADCAST_LABELS = 2_000_000
MAX_CALIBRATION_DOCS = 5_000
MAX_HELD_GRAMS = 1_000_000
# Texts that are scored at a time, and words that are looked up at a time.
TEXTS_AT_A_TIME = 1_000
WORDS_AT_A_TIME = 20_000
_WORD = re.compile(r"[^\W\d_]+")
_PAD = "^" * (ORDER - 1)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def spellings(word: str) -> list[str]:
    """The letter sequences of length ORDER that predict each letter of a word and its end."""
    padded = f"{_PAD}{word}$"
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def held_out(doc_id):
    """Whether the label of a document is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def _keys(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of letters as texts, and the place of each row among them."""
    return np.unique(np.ascontiguousarray(letters).view(f"U{letters.shape[1]}").ravel(), return_inverse=True)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted text among sorted keys, 0 where it is missing, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0.0), found


class SpellingModels:
    """Log-likelihood ratios of words under the toxic and the ordinary model.

    Both are kept as sorted arrays and searched as such: every worker holds them, and
    dictionaries of the same sequences would take several times their memory."""

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        """``grams``: distinct letter sequences, with their occurrences in toxic and in ordinary documents."""
        grams = np.asarray(grams, dtype=f"U{ORDER}")
        order = np.argsort(grams)
        self.grams, toxic, ordinary = grams[order], np.asarray(toxic, dtype=float)[order], np.asarray(ordinary, dtype=float)[order]
        letters = self.grams.view("U1").reshape(-1, ORDER)
        shared = self._shared_probability(letters)
        self.contexts, at = _keys(letters[:, :-1])
        p_toxic, left_toxic = self._probability(toxic, at, len(self.contexts), shared)
        p_ordinary, left_ordinary = self._probability(ordinary, at, len(self.contexts), shared)
        self.known, self.unseen = np.log(p_toxic / p_ordinary), np.log(left_toxic / left_ordinary)

    @staticmethod
    def _probability(counts: np.ndarray, at: np.ndarray, contexts: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each sequence's last letter in one class, and what each context leaves
        to the shared counts."""
        total = np.bincount(at, weights=counts, minlength=contexts)
        kinds = np.bincount(at, weights=counts > 0, minlength=contexts)
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[at] + left[at] * shared, left

    @staticmethod
    def _shared_probability(letters: np.ndarray) -> np.ndarray:
        """Kneser-Ney probability of each sequence's last letter from the continuations of both classes."""
        levels = []
        for size in range(ORDER - 1, 0, -1):
            tails, tail_of = _keys(letters[:, 1:])
            letters = tails.view("U1").reshape(-1, size)
            levels.append((letters, tail_of))
        p = np.full(1, 1 / max(1, len(letters)))
        shorter = np.zeros(len(letters), dtype=np.int64)
        for letters, tail_of in reversed(levels):
            counts = np.bincount(tail_of, minlength=len(letters))
            # Single letters have the empty context in common.
            at = _keys(letters[:, :-1])[1] if letters.shape[1] > 1 else np.zeros(len(letters), dtype=np.int64)
            total, kinds = np.bincount(at, weights=counts), np.bincount(at)
            p = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds[at] * p[shorter]) / total[at]
            shorter = tail_of
        return p[shorter]

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """The ratio of each word: the sum over its letters and its end."""
        if not words:
            return np.zeros(0)
        letters = np.frombuffer("".join(f"{_PAD}{word}$" for word in words).encode("utf-32-le"), dtype="<u4")
        rows = np.lib.stride_tricks.sliding_window_view(letters, ORDER)
        # What ends in padding lies between two words.
        rows = rows[rows[:, -1] != ord("^")]
        ratios, found = _look_up(self.grams, self.known, rows.view(f"<U{ORDER}").ravel())
        contexts = np.ascontiguousarray(rows[~found, :-1]).view(f"<U{ORDER - 1}").ravel()
        ratios[~found] = _look_up(self.contexts, self.unseen, contexts)[0]
        return np.add.reduceat(ratios, np.cumsum([0, *(len(word) + 1 for word in words[:-1])]))

    def evidence(self, texts: list[str]) -> list[float]:
        """Length-normalised evidence of each text."""
        found = [set(words_of(text)) for text in texts]
        # Sorted, since neighbours then share sequences, which are found faster.
        words, value = sorted(set().union(*found)), {}
        for at in range(0, len(words), WORDS_AT_A_TIME):
            part = words[at : at + WORDS_AT_A_TIME]
            value.update(zip(part, np.log1p(TOXIC_SHARE * np.expm1(np.minimum(self.word_ratios(part), 50.0))).tolist()))
        return [math.fsum(map(value.__getitem__, own)) / max(1, len(own)) ** LENGTH_POWER for own in found]


def fit_logistic(evidence: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Intercept and slope of the toxic share given the evidence; both classes weigh the same."""
    if toxic.min(initial=1) == toxic.max(initial=0) or not len(toxic):
        return -3.0, 3.0
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    x, beta = np.column_stack([np.ones(len(evidence)), np.clip(evidence, -5, 5)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (p - toxic)) + penalty * np.array([0, 0.1]) * beta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty * np.diag([1e-3, 0.1])
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def count_spellings(labelled: DataFrame) -> DataFrame:
    """Occurrences of every letter sequence in toxic and in ordinary texts, counted per task
    before they are shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def grams() -> Iterator[pd.DataFrame]:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for label, counts in words.items():
                for word, n in counts.items():
                    for gram in spellings(word):
                        found[label][gram] += n
                counts.clear()
            keys = list(found[0].keys() | found[1].keys())
            # Many tasks hold no labelled document; a table without rows has no type for its texts.
            if keys:
                yield pd.DataFrame({"gram": keys, "toxic": [found[1][k] for k in keys], "ordinary": [found[0][k] for k in keys]})

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words[int(toxic)].update(words_of(text))
            if len(words[0]) + len(words[1]) > MAX_HELD_GRAMS:
                yield from grams()
        yield from grams()

    counted = labelled.select("text", "toxic").mapInPandas(count, "gram string, toxic long, ordinary long")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _spelling_arrays(counted: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter sequences and both their counts as plain arrays. One batch at a time becomes Python
    texts: as rows of objects, they would take several times the memory of the models."""
    grams = np.empty(len(counted), dtype=f"<U{ORDER}")
    at = 0
    for part in counted["gram"].chunks:
        for start in range(0, len(part), WORDS_AT_A_TIME):
            texts = part.slice(start, WORDS_AT_A_TIME).to_pylist()
            grams[at : at + len(texts)] = texts
            at += len(texts)
    return grams, counted["toxic"].to_numpy(), counted["ordinary"].to_numpy()


def fit_models(docs: DataFrame, labels: DataFrame) -> tuple[SpellingModels, tuple[float, float]]:
    """Both spelling models and the logistic curve, from labels outside the held-out third.

    Counts cover every labelled document but a tenth, of which at most
    MAX_CALIBRATION_DOCS documents fit the curve.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = checked_broadcast(usable, MAX_BROADCAST_LABELS, bound_by=labels)
    labelled = whole_texts(docs).join(usable, "doc_id")
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    path = new_run_dir(spark, "spellings")
    count_spellings(labelled.where(~tenth)).write.parquet(path)
    # Every spelling counts: toxic expressions are often among the rarest.
    models = SpellingModels(*_spelling_arrays(spark.read.parquet(path).toArrow()))
    # Toxic documents are rare: take both kinds in equal numbers, as far as there are any.
    some = labelled.where(tenth)
    shares = {row["toxic"]: row["count"] for row in usable.where(tenth).groupBy("toxic").count().collect()}
    chance = F.when(F.col("toxic") == 1, MAX_CALIBRATION_DOCS / 2 / max(1, shares.get(1, 0)))
    chance = chance.otherwise(MAX_CALIBRATION_DOCS / 2 / max(1, shares.get(0, 0)))
    some = some.where(F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(1_000_000)) < chance * 1_000_000)
    scored = some.select("toxic", evidence_udf(spark, models)("text").alias("evidence")).toPandas()
    return models, fit_logistic(scored["evidence"].to_numpy(float), scored["toxic"].to_numpy(int))


def evidence_udf(spark: SparkSession, models: SpellingModels):
    """A column function: text to its evidence under ``models``."""
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (texts.slice(at, TEXTS_AT_A_TIME).to_pylist() for at in range(0, len(texts), TEXTS_AT_A_TIME))
            yield pa.array([value for part in parts for value in shared.value.evidence(part)], pa.float64())

    return evidence


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, higher is likelier toxic).

    A null or empty text has no toxic words and gets the score of neutral evidence. Labels
    that are null or neither 0 nor 1 are ignored, and of repeated labels the highest
    counts. Without any toxic or ordinary label, every score rests on the default curve.
    """
    spark = docs.sparkSession
    models, (intercept, slope) = fit_models(docs, labels)
    evidence = evidence_udf(spark, models)(F.coalesce(F.col("text"), F.lit("")))
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.greatest(F.least(evidence, F.lit(5.0)), F.lit(-5.0))))))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    scored = with_toxicity(docs.select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below ``threshold``, with the columns of a document table."""
    return with_toxicity(docs, labels).where(F.col("toxicity") < threshold).select(*DOCUMENT_COLUMNS)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all stored documents."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
