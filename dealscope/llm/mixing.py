"""Temperature mixing: repeat small sources more often, within a limit.

Each source's share of all words is raised to an exponent and normalised to a weight. At 1
the sources keep their shares, at 0 all weigh the same. The exponent is found by bisection:
the flattest mix in which no source is repeated too often, or one of a wanted entropy.

The weights are then realised block by block. A hash deals the documents of a source into
blocks, and every epoch goes through the blocks in an order of its own. The last epoch of a
source ends where its word budget does, inside a block if need be.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import DOCUMENT_COLUMNS, read_table
from dealscope.session import checked_broadcast, new_run_dir

MAX_EPOCHS = 2.0
BLOCK_WORDS = 1_000_000
MAX_BROADCAST_ROWS = 1_000_000


def bisect(too_flat, low: float = 0.0, high: float = 1.0, steps: int = 60) -> float:
    """The least exponent for which ``too_flat`` no longer holds."""
    if not too_flat(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def fit_exponent(shares: list[tuple[float, int]], max_epochs: float = MAX_EPOCHS, entropy: float | None = None) -> float:
    """The exponent for sources of the given shares, each with how many sources have it.

    With ``entropy`` (in nats) the mix reaches at most that entropy. Otherwise no source is
    repeated more than ``max_epochs`` times as often as the one repeated least.
    """
    if not shares:
        return 1.0
    if entropy is None:
        spread = math.log(max(s for s, _ in shares) / min(s for s, _ in shares))
        return bisect(lambda e: (1 - e) * spread > math.log(max_epochs))

    def mixed(exponent: float) -> float:
        total = sum(n * s**exponent for s, n in shares)
        return -sum(n * s**exponent / total * math.log(s**exponent / total) for s, n in shares)

    return bisect(lambda e: mixed(e) > entropy)


def _place(name: str, *more: Column | str) -> Column:
    return F.xxhash64(F.lit(name), "doc_id", *more)


def mixing_plan(docs: DataFrame, max_epochs: float, entropy: float | None, budget_words: int | None) -> DataFrame:
    """Per source and block: how many epochs take all of it, and the ``cut`` up to which the
    last epoch takes its documents (null: none of them)."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "mixing")
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")
    docs.select("doc_id", F.coalesce("source", F.lit("")).alias("mix_source"), words.alias("words")).write.parquet(f"{path}/words")
    counted = spark.read.parquet(f"{path}/words")
    counted.groupBy("mix_source").agg(F.sum("words").alias("source_words")).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")
    total = sources.agg(F.sum("source_words")).first()[0] or 1
    share = F.col("source_words") / total
    # Shares are rounded to a thousandth of themselves, so that few values reach the driver.
    shares = sources.groupBy(F.round(F.log(share), 3).alias("log_share")).count().collect()
    exponent = fit_exponent([(math.exp(r["log_share"]), r["count"]) for r in shares], max_epochs, entropy)
    power = F.pow(share, F.lit(exponent))
    norm, least = sources.agg(F.sum(power), F.max(share / power)).first()
    # Without a budget, take the smallest one for which every document is used.
    scale = budget_words / norm if budget_words is not None else total * (least or 1.0)
    epochs = F.round(F.lit(float(scale)) * power / F.col("source_words"), 9)
    if entropy is None:
        # Rounded shares may leave a source a little above the limit, which would copy some documents once more.
        epochs = F.least(epochs, F.lit(max_epochs * scale / (total * (least or 1.0))))
    sources = sources.select(
        "mix_source", epochs.alias("epochs"), "source_words", F.ceil(F.col("source_words") / BLOCK_WORDS).alias("n_blocks")
    )
    sources = checked_broadcast(sources, MAX_BROADCAST_ROWS)
    placed = counted.join(sources, "mix_source").withColumn("block", F.pmod(_place("block"), F.col("n_blocks")))
    blocks = placed.groupBy("mix_source", "block").agg(
        F.sum("words").alias("block_words"), F.first("epochs").alias("epochs"), F.first("source_words").alias("source_words"),
        F.first("n_blocks").alias("n_blocks"),
    )
    full = F.floor("epochs").cast("int")
    turn = F.xxhash64("mix_source", "block", full)
    before = Window.partitionBy("mix_source").orderBy(turn, "block").rowsBetween(Window.unboundedPreceding, -1)
    left = (F.col("epochs") - full) * F.col("source_words") - F.coalesce(F.sum("block_words").over(before), F.lit(0))
    blocks.select("mix_source", "block", "n_blocks", full.alias("full_epochs"), "block_words", left.alias("left")).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One block per source at most is cut; its documents are taken in hash order while words are left.
    partial = blocks.where((F.col("left") > 0) & (F.col("left") < F.col("block_words"))).select("mix_source", "block", "left")
    within = placed.select("mix_source", "block", "words", _place("order").alias("order"))
    within = within.join(checked_broadcast(partial, MAX_BROADCAST_ROWS), ["mix_source", "block"])
    running = F.sum("words").over(Window.partitionBy("mix_source", "block").orderBy("order"))
    cuts = within.withColumn("running", running).where(F.col("running") <= F.col("left"))
    cuts = cuts.groupBy("mix_source", "block").agg(F.max("order").alias("cut"))
    whole = F.when((F.col("left") > 0) & (F.col("left") >= F.col("block_words")), F.lit(2**63 - 1))
    plan = blocks.join(cuts, ["mix_source", "block"], "left")
    plan.select("mix_source", "block", "n_blocks", "full_epochs", F.coalesce("cut", whole).alias("cut")).write.parquet(f"{path}/plan")
    return spark.read.parquet(f"{path}/plan")


def mix_sources(
    docs: DataFrame, max_epochs: float = MAX_EPOCHS, entropy: float | None = None, budget_words: int | None = None
) -> DataFrame:
    """``docs`` repeated to their sources' weights, with the ``epoch`` of each copy (from 1) and
    its ``block``; within an epoch, blocks come in ``block_turn`` order.

    A null source is the source with an empty name, and a text without words weighs one
    word. Without ``budget_words`` every document is used at least once; with it, sources
    may end before their first epoch does. Unless an ``entropy`` is asked for, no document is
    copied more than ``max_epochs`` times as often as those used least, rounded up. Rows that share a ``doc_id`` stay together.
    """
    plan = mixing_plan(docs, max_epochs, entropy, budget_words)
    names = plan.select("mix_source", "n_blocks").distinct()
    kept = docs.select(*DOCUMENT_COLUMNS).withColumn("mix_source", F.coalesce("source", F.lit("")))
    kept = kept.join(checked_broadcast(names, MAX_BROADCAST_ROWS), "mix_source")
    kept = kept.withColumn("block", F.pmod(_place("block"), F.col("n_blocks"))).drop("n_blocks")
    kept = kept.join(checked_broadcast(plan.drop("n_blocks"), MAX_BROADCAST_ROWS), ["mix_source", "block"])
    epochs = F.col("full_epochs") + F.when(_place("order") <= F.col("cut"), 1).otherwise(0)
    copies = kept.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1), epochs)))
    turn = F.xxhash64("mix_source", "block", F.col("epoch") - 1)
    return copies.select(*DOCUMENT_COLUMNS, "epoch", "block", turn.alias("block_turn"))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all stored documents, without their texts."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("text")
