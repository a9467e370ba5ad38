"""Exact byte-level BPE token counts by rank-synchronous merging of ragged arrays.

All words that a task has not met before are laid end to end in one numpy array of
symbols. Each round finds every word's lowest-ranked neighbouring pair and merges it in
all words at once; words without a pair left drop out with their number of symbols.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.pretokens import END_OF_TEXT, PRETOKEN, pretokens, simple_units, unit_text
from dealscope.llm.tables import read_table, tokenizer_path, whole_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Words a Python worker remembers before it starts afresh, and texts it cuts at a time.
MAX_CACHED_WORDS = 1_500_000
TEXTS_AT_A_TIME = 256
WORDS_AT_A_TIME = 50_000
_NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level BPE vocabulary, looked up for arrays of pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.byte_ids = np.array([ids[s] for s in byte_symbols()], dtype=np.int64)
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the largest integer where the pair never merges."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_PAIR)


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of tokens of each word after all merges; 0 for an empty word."""
    counts = np.array([len(w) for w in words], dtype=np.int64)
    symbols = table.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), counts)
    while len(symbols) > 1:
        rank = np.full(len(symbols), _NO_PAIR)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = table.rank(symbols[inside], symbols[inside + 1])
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        hits = np.flatnonzero((rank == best) & (best != _NO_PAIR))
        if not len(hits):
            break
        # In a run such as "aaa" the same pair overlaps itself: take every other one.
        run_start = np.r_[True, np.diff(hits) != 1]
        run_first = np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run_first) % 2 == 0]
        symbols[hits] = table.merged[rank[hits]]
        counts -= np.bincount(word[hits], minlength=len(words))
        keep = best != _NO_PAIR
        keep[hits + 1] = False
        symbols, word = symbols[keep], word[keep]
    return counts


class TokenCounter:
    """Counts tokens of texts, remembering the count of each word it has met."""

    def __init__(self, path: str):
        self.table = merge_table(path)
        self.known: dict[str, int] = {}

    def _learn(self, units: set[str]) -> None:
        new = [u for u in units if u not in self.known]
        for at in range(0, len(new), WORDS_AT_A_TIME):
            part = new[at : at + WORDS_AT_A_TIME]
            pieces = [PRETOKEN.findall(unit_text(u)) for u in part]
            symbols = count_symbols([p.encode("utf-8") for ps in pieces for p in ps], self.table)
            owner = np.repeat(np.arange(len(part)), [len(ps) for ps in pieces])
            self.known.update(zip(part, np.bincount(owner, symbols, len(part)).astype(int).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        cut = [simple_units(t) for t in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        self._learn(set().union(*(u for u in cut if u)))
        # Texts with other white space are cut by the full pattern, outside the cache of units.
        other = {i: pretokens(t) for i, (t, u) in enumerate(zip(texts, cut)) if u is None}
        known, out = self.known, []
        if other:
            words = sorted({w for ws in other.values() for w in ws if w != END_OF_TEXT})
            sizes = dict(zip(words, count_symbols([w.encode("utf-8") for w in words], self.table).tolist()))
            sizes[END_OF_TEXT] = 1
        for i, units in enumerate(cut):
            out.append(sum(map(sizes.__getitem__, other[i])) if units is None else sum(map(known.__getitem__, units)))
        return out


def token_count_udf(path: str):
    """A column function: text to its number of tokens under the vocabulary at ``path``."""

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(path)
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), TEXTS_AT_A_TIME):
                counts += counter.count(texts.iloc[at : at + TEXTS_AT_A_TIME].tolist())
            yield pd.Series(counts, dtype="int64")

    return n_tokens


def count_tokens(docs: DataFrame, path: str, max_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``max_tokens``.

    Counts equal those of the vocabulary's own library without added special tokens; its
    special strings inside a text count as one token each. A null text counts as empty:
    0 bytes and 0 tokens. Repeated rows are counted once each, a null ``doc_id`` is kept,
    and other columns are ignored. An empty table gives an empty result.
    """
    texts = whole_texts(docs)
    counted = texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count_udf(path)("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the stored documents under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE))
