"""Near-duplicate documents by MinHash with tensored banding.

A document has a few half keys, each made of two MinHash values. Every pair of half keys
forms the key of one table, so 12 half keys (24 hashes) serve 66 tables that would
otherwise need 264 hashes. Documents that share a key are candidates.

Copies with equal shingle sets are first folded into one representative. Within a key,
candidates are compared with the few members that share most keys with others: copies of
one original are most alike to those that changed least. This joins large groups with few
pairs.

Where a key still holds several components, its members are then compared without loss: two
sets that overlap enough must share one of their rarest shingles, so only documents that do
are paired. Long texts on one template share none, and no key ever yields all its pairs.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.shingles import mix, shingle_sets
from dealscope.llm.tables import DOCUMENT_COLUMNS, read_table, whole_texts
from dealscope.operators.components import connected_components
from dealscope.session import checked_broadcast, new_run_dir

HALF_KEYS = 12
HASHES_PER_HALF = 2
HUBS = 3
MIN_PERCENT = 80
SHINGLE_WORDS = 5
MAX_BROADCAST_ROWS = 1_000_000
TEXTS_AT_A_TIME = 500
# Shingles are told rare from common by counters that they share; sharing costs time, not links.
COUNTERS = 1 << 20


def half_keys(shingles: np.ndarray) -> list[int]:
    """The half keys of one set of shingle hashes."""
    seeds = mix(np.arange(1, 2 * HALF_KEYS * HASHES_PER_HALF + 1, dtype=np.uint64)).reshape(2, -1)
    lows = [((shingles ^ flip) * (factor | np.uint64(1))).min() for flip, factor in zip(*seeds)]
    rows = np.array(lows, dtype=np.uint64).reshape(HALF_KEYS, HASHES_PER_HALF)
    keys = np.zeros(HALF_KEYS, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(3) + column)
    return keys.view(np.int64).tolist()


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document its number of distinct shingles, a 128-bit key of the set, and its half keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                some = batch.iloc[at : at + TEXTS_AT_A_TIME]
                sets = list(shingle_sets(some["text"].tolist(), shingle_words))
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [mix(s).sum().tobytes() + np.bitwise_xor.reduce(s).tobytes() if len(s) else None for s in sets],
                    "halves": [half_keys(s) if len(s) else [] for s in sets],
                })

    texts = whole_texts(docs).where(F.col("doc_id").isNotNull())
    return texts.mapInPandas(sign, "doc_id long, n_shingles long, set_key binary, halves array<long>")


def shared_keys(representatives: DataFrame) -> DataFrame:
    """Table keys that several representatives share: ``key``, ``doc_id`` and how many share it."""
    tables = [(i, j) for i in range(HALF_KEYS) for j in range(i + 1, HALF_KEYS)]
    halves = F.col("halves")
    keys = F.array(*[F.xxhash64(F.lit(i * HALF_KEYS + j), halves[i], halves[j]) for i, j in tables])
    entries = representatives.select("doc_id", F.explode(keys).alias("key"))
    path = new_run_dir(representatives.sparkSession, "shared-keys")
    entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1).write.parquet(path)
    repeated = representatives.sparkSession.read.parquet(path)
    return entries.join(checked_broadcast(repeated, MAX_BROADCAST_ROWS), "key")


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap by at least ``min_percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    # A set cannot overlap enough with one that is much smaller; such pairs need no sets.
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    sizes = sets.select("doc_id", F.size("shingles").alias("n"))
    pairs = pairs.join(sizes.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a")), "a")
    pairs = pairs.join(sizes.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b")), "b")
    pairs = pairs.where(100 * small >= min_percent * large).select("a", "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= min_percent * union).select("a", "b")


def size_band(n: np.ndarray) -> np.ndarray:
    """Sizes of sets in bands, each about a tenth wide."""
    return np.floor(np.log(n) / np.log(1.1)).astype(np.int64)


def meeting_places(sizes: np.ndarray, places: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where sets meet smaller ones: for each shingle at one of ``places`` in a set of one of
    ``sizes``, its row again for every band of sizes that may overlap enough, and that band.

    Shingles before a set's first common one are lost to the overlap. So the later that one
    comes, the smaller the other set has to be.
    """
    least = -(-min_percent * sizes // 100)
    most = np.minimum(sizes, ((100 + min_percent) * (sizes - places) - min_percent * sizes) // min_percent)
    rows = np.flatnonzero(most >= least)
    low, high = size_band(least[rows]), size_band(most[rows])
    again = high - low + 1
    step = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
    return np.repeat(rows, again), np.repeat(low, again) + step, again


def rarest_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """The rarest shingles of each set, by which all sets that overlap enough meet.

    The first shingle that two sets have in common, in any order that all sets share, comes
    early in both if they overlap enough. Each set waits for larger ones at its own ``band``
    of sizes (``waits``) and visits the bands of smaller ones. ``place`` counts the shingles
    before. Beginning with the rarest gives the fewest pairs.
    """
    counter = F.explode(F.transform("shingles", lambda s: F.pmod(s, F.lit(COUNTERS)).cast("int")))
    path = new_run_dir(sets.sparkSession, "counters")
    sets.select(counter.alias("counter")).groupBy("counter").count().write.parquet(path)
    counts = sets.sparkSession.read.parquet(path)
    usual = counts.agg(F.coalesce(F.avg("count"), F.lit(0.0))).first()[0]
    common = counts.where(F.col("count") > 2 * usual).toPandas()
    common = common["counter"].to_numpy(dtype=np.int32), common["count"].to_numpy(dtype=np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COUNTERS, dtype=np.int64)
        seen[shared.value[0]] = shared.value[1]
        for batch in batches:
            found = []
            for shingles in batch["shingles"]:
                reach = len(shingles) + 1 + -min_percent * len(shingles) // 100
                found.append(shingles[np.lexsort((shingles, seen[shingles % COUNTERS]))[:reach]])
            if not found:
                continue
            taken = np.array([len(f) for f in found])
            at = np.repeat(np.arange(len(found)), taken)
            place = np.arange(len(at)) - np.repeat(np.cumsum(taken) - taken, taken)
            n = np.array([len(s) for s in batch["shingles"]])[at]
            waits = np.flatnonzero((100 + min_percent) * (n - place) >= 2 * min_percent * n)
            visits, band, _ = meeting_places(n, place, min_percent)
            rows = np.concatenate([waits, visits])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[at[rows]], "root": batch["root"].to_numpy()[at[rows]], "n": n[rows],
                "shingle": np.concatenate(found)[rows], "place": place[rows], "band": np.concatenate([size_band(n[waits]), band]),
                "waits": np.arange(len(rows)) < len(waits),
            })

    schema = "doc_id long, root long, n long, shingle long, place long, band long, waits boolean"
    return sets.select("doc_id", "root", "shingles").mapInPandas(rarest, schema)


def pairs_apart(keys: DataFrame, roots: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may overlap enough, among all members
    of the keys that hold more than one component."""
    spark = keys.sparkSession
    path = new_run_dir(spark, "apart")
    placed = keys.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    placed.join(split, "key", "left_semi").select("doc_id", "root").distinct().write.parquet(f"{path}/members")
    members = sets.join(spark.read.parquet(f"{path}/members"), "doc_id")
    rarest_shingles(members, min_percent).write.parquet(f"{path}/shingles")
    entries = spark.read.parquet(f"{path}/shingles")
    # The largest component at a meeting place need not be paired with itself, only with the others.
    meet = ["shingle", "band"]
    main = entries.groupBy(*meet, "root").count().groupBy(*meet)
    main = main.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    entries = entries.join(main.select(*meet, "main"), meet)
    smaller, larger = entries.where("waits").alias("x"), entries.where("NOT waits").alias("y")
    near = F.expr(
        "x.root != y.root AND (x.n < y.n OR x.n = y.n AND x.doc_id < y.doc_id) "
        f"AND {100 + min_percent} * least(x.n - x.place, y.n - y.place) >= {min_percent} * (x.n + y.n)"
    )
    same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.band") == F.col("y.band")) & near
    pairs = smaller.where("root != main").join(larger, same).union(smaller.where("root = main").join(larger.where("root != main"), same))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def link_representatives(docs: DataFrame, representatives: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Each linked representative ``id`` with the smallest one it reaches, ``root``."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")
    shared_keys(representatives).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")
    keys.groupBy("doc_id").agg(F.sum("n").alias("centrality")).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                some = batch.iloc[at : at + TEXTS_AT_A_TIME]
                sets = [s.view(np.int64) for s in shingle_sets(some["text"].tolist(), shingle_words)]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "shingles": sets})

    some = whole_texts(docs).join(checked_broadcast(members.select("doc_id"), MAX_BROADCAST_ROWS), "doc_id", "left_semi")
    some.mapInPandas(to_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    ranked = keys.select("key", "doc_id").join(members, "doc_id")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("centrality"), "doc_id"))
    hubs = ranked.withColumn("rank", rank).where(F.col("rank") <= HUBS).select("key", F.col("doc_id").alias("hub"))
    pairs = ranked.join(hubs, "key").where(F.col("doc_id") != F.col("hub"))
    pairs = pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    confirmed(pairs, sets, min_percent).write.parquet(f"{path}/links/turn=0")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links")
    apart = pairs_apart(keys.select("key", "doc_id"), connected_components(links), sets, min_percent)
    confirmed(apart, sets, min_percent).write.parquet(f"{path}/links/turn=1")
    return connected_components(spark.read.schema("a long, b long").parquet(f"{path}/links"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every document with its group: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of word shingles overlap by ``min_percent`` of
    their union; a group is what links reach, named by its smallest ``doc_id``, which alone
    is kept. A text with fewer words than a shingle is one shingle; null texts and texts
    without words are linked with nothing and kept. Rows without a ``doc_id`` are left
    out. Rows that share a ``doc_id`` are one document to the links and are all returned.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "signatures")
    signatures(docs, shingle_words).write.parquet(path)
    signed = spark.read.parquet(path)
    same = signed.where(F.col("set_key").isNotNull()).groupBy("set_key")
    same = same.agg(F.min("doc_id").alias("first_id"), F.first("halves").alias("halves"))
    roots = link_representatives(docs, same.select(F.col("first_id").alias("doc_id"), "halves"), shingle_words, min_percent)
    groups = same.join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
    groups = groups.select("set_key", F.coalesce("root", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    found = signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with the columns of a document table."""
    dropped = near_duplicates(docs, shingle_words, min_percent).where(~F.col("kept")).select("doc_id")
    path = new_run_dir(docs.sparkSession, "dropped-copies")
    dropped.write.parquet(path)
    dropped = checked_broadcast(docs.sparkSession.read.parquet(path), MAX_BROADCAST_ROWS)
    return docs.join(dropped, "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
