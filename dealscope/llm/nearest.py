"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by its own codebook. A pair
of centroids is a cell. For a query, cells are visited by the sum of the two halves'
distances, taken in order from a heap, until they hold enough entries; those entries are
then ranked by their exact distance. Entries are stored in blocks of neighbouring cells, and
each query is joined to the blocks that hold its cells. How many entries are enough depends on the data: it is measured
on a few queries whose true neighbours are found by comparing them with every entry.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import read_table
from dealscope.session import new_run_dir

CENTROIDS = 64
SAMPLE_ROWS = 20_000
CANDIDATES = 24_000
MIN_RECALL = 0.95
MEASURED_QUERIES = 100
QUERY_STEP = 100
# Entries and queries that are compared at a time, so that a task's memory is bounded.
BLOCK_ENTRIES = 4_096
BLOCK_QUERIES = 500
_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null, zero or non-finite vectors.

    Of rows that share an id, the smallest vector counts; rows without an id are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", v.alias("embedding")).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    rows = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def fit_codebook(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """At most ``k`` centroids of ``points`` by Lloyd's algorithm."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds if len(distinct) > k else 0):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


class MultiIndex:
    """The two codebooks and, once the entries are counted, the size of each cell and where it ends."""

    def __init__(self, sample: np.ndarray, k: int = CENTROIDS):
        self.cut = (sample.shape[1] + 1) // 2
        self.books = [fit_codebook(half, k) for half in self._halves(sample)]
        self.sizes = np.zeros(len(self.books[0]) * len(self.books[1]), dtype=np.int64)
        self.ends = self.sizes

    def count_entries(self, sizes: dict[int, int]) -> None:
        """Take over the number of entries of each cell that has any."""
        self.sizes[list(sizes)] = list(sizes.values())
        self.ends = self.sizes.cumsum()

    def _halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, : self.cut], points[:, self.cut :]

    def _distances(self, points: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(half, book) for half, book in zip(self._halves(points), self.books)]

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = self._distances(points)
        return first.argmin(axis=1) * len(self.books[1]) + second.argmin(axis=1)

    def visit(self, first: np.ndarray, second: np.ndarray, wanted: int) -> list[int]:
        """Cells with entries by the sum of both distances, until they hold ``wanted`` entries."""
        a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
        heap, pushed, found, cells = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, 0, []
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(b) + int(b[j])
            if self.sizes[cell]:
                cells.append(cell)
                found += self.sizes[cell]
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < len(b) and (x, y) not in pushed:
                    pushed.add((x, y))
                    heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
        return cells

    def probes(self, points: np.ndarray, wanted: int) -> list[list[int]]:
        return [self.visit(a, b, wanted) for a, b in zip(*self._distances(points))]

    def blocks(self, cells: list[int]) -> dict[int, list[int]]:
        """The blocks that hold entries of ``cells``, each with those cells. Cells lie one after the other
        in blocks of BLOCK_ENTRIES entries; a large one spreads over several."""
        found: dict[int, list[int]] = {}
        for cell in cells:
            end = int(self.ends[cell])
            for block in range((end - int(self.sizes[cell])) // BLOCK_ENTRIES, (end - 1) // BLOCK_ENTRIES + 1):
                found.setdefault(block, []).append(cell)
        return found


def search(
    vectors: DataFrame, queries: DataFrame, n_nearest: int = 10, candidates: int = CANDIDATES,
    centroids: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS, min_recall: float = MIN_RECALL,
) -> DataFrame:
    """The ``n_nearest`` rows of ``vectors`` found nearest to each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``. Distance is Euclidean, in double
    precision on the original vectors; ties go to the smaller ``vec_id``, and a row is
    never its own neighbour. Null, zero and non-finite vectors take no part, nor do those
    whose length differs from the sample's. An empty table, or one with a single vector,
    gives an empty result. ``sample_rows`` bounds the rows that fit the codebooks, and
    ``candidates`` is the least number of entries ranked exactly per query (all, if fewer).
    It is raised as far as a sample of the queries needs to find ``min_recall`` of its true
    neighbours.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    # Only n_nearest + 1 copies of one vector can ever be among a query's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= n_nearest + 1).drop("copy")
    n_usable = usable_vectors(vectors).count()
    chance = sample_rows / max(1, n_usable)
    some = usable_vectors(vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < chance * 1_000_000))
    sample = [row.embedding for row in some.toLocalIterator()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(np.median([len(v) for v in sample]))
    index = MultiIndex(np.array([v for v in sample if len(v) == size]), centroids)

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.cells(np.stack(batch.to_numpy())) if len(batch) else [], dtype="int32")

    path = new_run_dir(spark, "multi-index")
    rows.where(F.size("embedding") == size).select("vec_id", "embedding", cell_of("embedding").alias("cell")).sortWithinPartitions("cell").write.parquet(path)
    entries = spark.read.parquet(path)
    # At most centroids ** 2 rows.
    index.count_entries({row["cell"]: row["count"] for row in entries.groupBy("cell").count().collect()})

    stored = new_run_dir(spark, "vector-queries")
    usable_vectors(queries).where(F.size("embedding") == size).write.parquet(stored)
    asked = spark.read.parquet(stored)
    if candidates < index.sizes.sum():
        measured = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).collect()
        candidates = max(candidates, needed_candidates(index, entries, measured, n_nearest, min_recall))
    # A query is copied to every block it visits, so this side is far larger than its file lets Spark guess: never broadcast it.
    pairs = query_blocks(index, asked, candidates).join(entry_blocks(index, entries).hint("merge"), "block")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.mapInPandas(nearest_in_blocks(index, n_nearest), _FOUND).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= n_nearest).select("query_id", "rank", "vec_id", "score")


def entry_blocks(index: MultiIndex, entries: DataFrame) -> DataFrame:
    """One row per block of about BLOCK_ENTRIES entries: their ids, cells and vectors, end to end."""
    places = [(cell, int(end - size), int(size)) for cell, (end, size) in enumerate(zip(index.ends, index.sizes)) if size]
    # At most centroids ** 2 rows.
    places = F.broadcast(entries.sparkSession.createDataFrame(places, "cell int, start long, size long"))
    place = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    rows = entries.join(places, "cell").withColumn("block", F.floor(place / BLOCK_ENTRIES))
    rows = rows.groupBy("block").agg(F.collect_list(F.struct("vec_id", "cell", "embedding")).alias("e"))
    return rows.select("block", F.col("e.vec_id").alias("vec_ids"), F.col("e.cell").alias("cells"), F.flatten("e.embedding").alias("vectors"))


def query_blocks(index: MultiIndex, asked: DataFrame, candidates: int) -> DataFrame:
    """For each block, the queries that visit it, about BLOCK_QUERIES to a row, with the cells they visit there."""

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                some = batch.iloc[at : at + 100]
                probes = index.probes(np.stack(some["embedding"].to_numpy()), candidates)
                rows = [(b, q, v, c) for q, v, p in zip(some["vec_id"], some["embedding"], probes) for b, c in index.blocks(p).items()]
                yield pd.DataFrame(rows, columns=["block", "query_id", "embedding", "visited"])

    parts = F.lit(asked.count() // BLOCK_QUERIES + 1)
    rows = asked.select("vec_id", "embedding").mapInPandas(visits, "block long, query_id long, embedding array<double>, visited array<int>")
    rows = rows.groupBy("block", F.pmod(F.xxhash64("query_id"), parts).alias("part"))
    rows = rows.agg(F.collect_list(F.struct("query_id", "embedding", "visited")).alias("q"))
    return rows.select(
        "block", F.col("q.query_id").alias("query_ids"), F.flatten("q.embedding").alias("points"),
        F.transform("q", lambda q: F.size(q["visited"])).alias("n_visited"), F.flatten("q.visited").alias("visited"),
    )


def needed_candidates(index: MultiIndex, entries: DataFrame, queries: list[Row], n_nearest: int, min_recall: float) -> int:
    """How many entries each query must rank for ``min_recall`` of all true neighbours to be among them."""
    if not queries:
        return 0
    everything = int(index.sizes.sum())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    true = entries.mapInPandas(nearest_of_all(queries, n_nearest), _FOUND)
    true = true.withColumn("rank", rank).where(F.col("rank") <= n_nearest).select("query_id", "vec_id")
    # At most n_nearest rows per query.
    cells = entries.select("vec_id", "cell").join(F.broadcast(true), "vec_id").collect()
    before = {}
    for query, visited in zip(queries, index.probes(np.array([q.embedding for q in queries]), everything)):
        sizes = index.sizes[visited]
        before[query.vec_id] = dict(zip(visited, (np.cumsum(sizes) - sizes).tolist()))
    needed = [before[row.query_id][row.cell] + 1 for row in cells]
    return int(np.quantile(needed, min_recall, method="higher")) if needed else 0


def nearest_in_blocks(index: MultiIndex, n_nearest: int):
    """A function over joined blocks of entries and queries: each query's nearest among the
    entries whose cells it visits."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                seen = np.zeros((len(row.query_ids), len(index.sizes)), dtype=bool)
                seen[np.repeat(np.arange(len(row.query_ids)), row.n_visited), row.visited] = True
                points, vectors = row.points.reshape(len(row.query_ids), -1), row.vectors.reshape(len(row.vec_ids), -1)
                yield nearest_among(row.query_ids, points, row.vec_ids, vectors, seen[:, row.cells], n_nearest)

    return nearest


def nearest_of_all(queries: list[Row], n_nearest: int):
    """A function over batches of entries: each query's nearest in the batch, whatever their cells."""
    query_ids, points = np.array([q.vec_id for q in queries]), np.array([q.embedding for q in queries])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["embedding"].to_numpy())
                yield nearest_among(query_ids, points, batch["vec_id"].to_numpy(), vectors, True, n_nearest)

    return nearest


def nearest_among(
    query_ids: np.ndarray, points: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, seen: np.ndarray | bool, n_nearest: int
) -> pd.DataFrame:
    """The ``n_nearest`` vectors that each query sees, and those about as near as the last of them."""
    rough = np.where(seen & (query_ids[:, None] != vec_ids), squared_distances(points, vectors), np.inf)
    last = np.partition(rough, n_nearest - 1, axis=1)[:, n_nearest - 1] if len(vec_ids) > n_nearest else np.full(len(points), np.inf)
    # Rounding may swap near ties: measure exactly whatever is as near as the last one kept.
    last = last + 1e-9 * (1 + np.abs(last) + (points**2).sum(axis=1))
    query, row = np.nonzero((rough <= last[:, None]) & (rough < np.inf))
    score = np.sqrt(((points[query] - vectors[row]) ** 2).sum(axis=1))
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": vec_ids[row], "score": score})


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every stored vector whose id is divisible by QUERY_STEP."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
