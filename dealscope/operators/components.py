"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between ids: each linked ``id`` with the smallest id it reaches, ``root``.

    Each round first links a node's larger neighbours, then its smaller ones, to the least
    neighbour. The number of rounds grows with the logarithm of a component's size. Links
    stay distributed; only their number and a checksum reach the driver. Ids may be of any
    type that Spark can order, structs included; nulls must not occur.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "components")

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{path}/{step}")
        kept = spark.read.schema(edges.schema).parquet(f"{path}/{step}")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    # Edges run from the larger id a to the smaller id b.
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(edges, 0)
    step, before = 0, None
    while state != before:
        step, before = step + 1, state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges, state = stored(small.where(F.col("a") != F.col("b")).distinct(), step)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
