"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

Benchmark items are grouped by size, each group up to twice as large as the one before. A
document is read as overlapping windows twice as long as the items of a group, so an item
that lies in a document makes up a good part of some window. A window and an item that
share any of their MinHash values are a candidate. Items of few shingles are candidates
wherever a document holds one of these. For candidates, the share of the item's
word shingles found anywhere in the document is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.shingles import mix, shingle_hashes, shingle_sets, slices, word_hashes
from dealscope.llm.tables import DOCUMENT_COLUMNS, read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 64
SMALLEST_GROUP = 32
# Items of fewer shingles are too small a part of any window: each of their shingles is looked up.
FEW_SHINGLES = 16
# Items that are searched in one pass over the documents; more items take more passes.
ITEMS_AT_A_TIME = 50_000
LEAKS = "array<struct<item_id: long, containment: double>>"
_MASK = np.uint64(0xFFFF)
_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).reshape(2, -1)


def permuted(shingles: np.ndarray, i: int) -> np.ndarray:
    """The shingle hashes under the i-th MinHash permutation."""
    return (shingles ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint64(1))


@dataclass
class SizeGroup:
    """Items of similar size: their places in the list of items and their MinHash values."""

    doublings: int
    items: list[int] = field(default_factory=list)
    values: list[list[np.uint64]] = field(default_factory=lambda: [[] for _ in range(HASHES)])

    def tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per hash: a quick filter on low bits, the sorted values, and the items they belong to."""
        out = []
        for values in self.values:
            values = np.array(values, dtype=np.uint64)
            order = np.argsort(values)
            quick = np.zeros(65_536, dtype=bool)
            quick[(values & _MASK).astype(int)] = True
            out.append((quick, values[order], np.array(self.items)[order]))
        return out


class ContainmentIndex:
    """Benchmark items ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        sets = shingle_sets([text or "" for _, text in items], SHINGLE_WORDS)
        long_enough = [len((text or "").split()) >= SHINGLE_WORDS for _, text in items]
        self.items = [(item_id, s) for (item_id, _), s, full in zip(items, sets, long_enough) if full and len(s)]
        groups: dict[int, SizeGroup] = {}
        few = [at for at, (_, shingles) in enumerate(self.items) if len(shingles) < FEW_SHINGLES]
        found = np.concatenate([np.empty(0, dtype=np.uint64), *(self.items[at][1] for at in few)])
        order = np.argsort(found, kind="stable")
        self.few = found[order], np.repeat(few, [len(self.items[at][1]) for at in few]).astype(np.int64)[order]
        for at, (_, shingles) in enumerate(self.items):
            if len(shingles) < FEW_SHINGLES:
                continue
            doublings = max(0, int(np.ceil(np.log2(len(shingles) / SMALLEST_GROUP))))
            group = groups.setdefault(doublings, SizeGroup(doublings))
            group.items.append(at)
            for i, values in enumerate(group.values):
                values.append(permuted(shingles, i).min())
        self.groups = {doublings: group.tables() for doublings, group in sorted(groups.items())}

    def candidates(self, shingles: np.ndarray, counts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document (its place in ``counts``) and an item that share a MinHash value, or
        a shingle of an item that has few."""
        ends = np.cumsum(counts)
        found = self.with_few_shingles(shingles, ends)
        if not len(shingles) or not self.groups:
            return found
        blocks = np.concatenate([np.arange(e - n, e, SMALLEST_GROUP) for e, n in zip(ends, counts)])
        owner = np.searchsorted(ends, blocks, side="right")
        last_of_owner = np.searchsorted(owner, owner, side="right") - 1
        for i in range(HASHES):
            window = np.minimum.reduceat(permuted(shingles, i), blocks)
            width = 1
            for doublings, tables in self.groups.items():
                while width < 2 << doublings:
                    # Windows grow by joining the one that starts where they end, within the document.
                    window = np.minimum(window, window[np.minimum(np.arange(len(window)) + width, last_of_owner)])
                    width *= 2
                quick, values, items = tables[i]
                for at in np.flatnonzero(quick[(window & _MASK).astype(np.int64)]):
                    low, high = np.searchsorted(values, window[at]), np.searchsorted(values, window[at], side="right")
                    found.update((int(owner[at]), int(item)) for item in items[low:high])
        return found

    def with_few_shingles(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document and an item of few shingles that have one in common."""
        values, items = self.few
        low = np.searchsorted(values, shingles)
        hits = np.flatnonzero(values[np.minimum(low, len(values) - 1)] == shingles) if len(values) else np.empty(0, dtype=np.int64)
        many = np.searchsorted(values, shingles[hits], side="right") - low[hits]
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[hits], many)
        docs = np.repeat(np.searchsorted(ends, hits, side="right"), many)
        return set(zip(docs.tolist(), items[place].tolist()))

    def search(self, texts: list[str], min_containment: float) -> list[list[dict]]:
        """Per text the items it contains, with the share of their shingles that it holds."""
        out: list[list[dict]] = []
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        for part in slices(raw):
            shingles, counts = shingle_hashes(*word_hashes(raw[part]), SHINGLE_WORDS)
            ends, leaks = np.cumsum(counts), [[] for _ in counts]
            for doc, item in sorted(self.candidates(shingles, counts)):
                item_id, wanted = self.items[item]
                share = np.isin(wanted, shingles[ends[doc] - counts[doc] : ends[doc]]).mean()
                if share >= min_containment:
                    leaks[doc].append({"item_id": item_id, "containment": float(share)})
            out.extend(leaks)
        return out


def search_udf(spark: SparkSession, index: ContainmentIndex, min_containment: float):
    """A column function: text to the items of ``index`` that it contains."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.search(texts.tolist(), min_containment), dtype=object)

    return search


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items each text contains, and how much of them.

    An item is contained when at least ``min_containment`` of its distinct shingles of five
    words occur in the text. Items that are null or shorter than one shingle match nothing,
    and so do null and empty texts. Repeated items are reported once per row. An empty
    benchmark leaves every document without leaks.
    """
    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    items = benchmark.select("item_id", "text").toLocalIterator()
    while block := [row for _, row in zip(range(ITEMS_AT_A_TIME), items)]:
        index = ContainmentIndex([(row["item_id"], row["text"]) for row in block])
        search = search_udf(docs.sparkSession, index, min_containment)
        found = found.withColumn("leaks", F.concat("leaks", search(F.coalesce(F.col("text"), F.lit("")))))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id``, ``item_id``, ``containment``."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark, min_containment)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that contain no benchmark item, with the columns of a document table."""
    return with_leaks(docs, benchmark, min_containment).where(F.size("leaks") == 0).select(*DOCUMENT_COLUMNS)


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all stored documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
