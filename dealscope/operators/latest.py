"""Picking each client's newest deals.

Both operators are a rank-one filter over a window partitioned by client. Spark
plans such a filter as a ``WindowGroupLimit`` that already keeps only the top
rows of every client inside each map task, before the shuffle, so a client that
holds a third of all rows still sends only a handful of rows across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_client(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order_col: str = "day",
    tie_col: str = "export_pos",
) -> DataFrame:
    """Exactly one newest row per key: the latest ``order_col``; on a tie the smallest
    ``tie_col`` (the first in export order) wins. Rows with a null key are dropped."""
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc(), F.col(tie_col).asc())
    return df.filter(keep).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_with_ties(df: DataFrame, keys: Sequence[str] = ("id",), order_col: str = "date_created") -> DataFrame:
    """Every row at its group's latest ``order_col``, ties all kept. Rows with a null key
    are dropped; a group without any ``order_col`` keeps all its rows.

    The latest value is an aggregate, combined before the shuffle, and joined back on key and
    value together: of a group that holds a large part of all rows, no task sees more than
    the rows of one value."""
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    rows = df.filter(keep)
    newest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(order_col).alias("_newest"))
    same = F.col(order_col).eqNullSafe(F.col("_newest"))
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return rows.join(newest, same, "left_semi")
