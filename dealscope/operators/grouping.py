"""Aggregates and group-level columns.

Group counts that are attached back to rows are computed as an aggregate and
joined back on the group key instead of a window partitioned by funnel or stage:
there are few funnels and one of them may hold most rows, so a window would put
that funnel in a single task. The aggregate is combined map-side and stored; it has
one row per group, so once counted it is broadcast and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import checked_broadcast, materialize


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency table of a column without nulls."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def mean_strict(column: str | Column) -> Column:
    """Mean that is null as soon as one value of the group is null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def first_appearance(df: DataFrame, column: str, order_col: str = "export_pos") -> DataFrame:
    """Distinct non-null values with the smallest ``order_col`` at which each occurs."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.min(order_col).alias("first_pos"))


def first_per_key(df: DataFrame, key: str, columns: Sequence[str], order_col: str = "export_pos") -> DataFrame:
    """One row per key with ``columns`` taken from its first row in ``order_col`` order.

    Rows are first reduced to the least position per key and value, which hash
    aggregation combines in place; the pick is then among those few."""
    values = df.groupBy(key, *columns).agg(F.min(order_col).alias("_pos"))
    picked = F.min_by(F.struct(*columns), F.col("_pos")).alias("_first")
    return values.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])


def attach_group_aggregates(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row; null keys match each other."""
    tmp = [f"_gk{i}" for i in range(len(keys))]
    groups = materialize(df.groupBy(*keys).agg(*aggs))
    groups = checked_broadcast(groups).select(*[F.col(k).alias(t) for k, t in zip(keys, tmp)], *[c for c in groups.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(groups[t]) for k, t in zip(keys, tmp)])
    return df.join(groups, cond, "inner").drop(*tmp)


def with_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Attach the number of rows of each row's group."""
    return attach_group_aggregates(df, keys, F.count(F.lit(1)).alias(name))


def with_group_share(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Attach each row's fraction of its group's sum of ``column``.

    Meant for aggregated tables (a few rows per group), where a window is cheap.
    """
    w = Window.partitionBy(*keys)
    return df.withColumn(name, F.col(column) / F.sum(column).over(w))
