"""Whole-label stage recoding driven by the stage recode table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import checked_broadcast


def recode_map(recodes: DataFrame, map_name: str) -> DataFrame:
    """``from_label -> to_label`` pairs of one map; a label listed twice keeps its first pair."""
    return (
        recodes.filter(F.col("map_name") == F.lit(map_name))
        .groupBy("from_label")
        .agg(F.min_by("to_label", "recode_id").alias("to_label"))
    )


def recode_stages(df: DataFrame, recodes: DataFrame, map_name: str, column: str = "stage_detail") -> DataFrame:
    """Replace labels equal to a ``from_label`` of the map by its ``to_label``; other labels,
    nulls included, pass unchanged. Matching is exact, so case and spaces matter."""
    pairs = checked_broadcast(recode_map(recodes, map_name).withColumnRenamed("from_label", "_from"), bound_by=recodes)
    joined = df.join(pairs, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce(F.col("to_label"), F.col(column))).drop("_from", "to_label")
