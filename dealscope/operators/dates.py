"""Date windows: assigning deals to every window that contains them.

The dashboard's date filters are a small parameter table. Instead of one pass over
the deals per window, a single join puts each deal in every window whose inclusive
bounds contain its creation date: a broadcast range join for a few windows, an
equi-join on the day for many. What is broadcast is counted first, and the overall
span of the windows is applied as a plain filter so the scan can skip data outside
every window.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import MAX_BROADCAST_ROWS

# Most windows a broadcast nested-loop join tests every deal against; beyond it the
# deals are joined to the windows' days on equality instead.
MAX_LOOP_WINDOWS = 64


def created_between(df: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """Bounds on the stored creation time that keep every row of the UTC days from ``first``
    to ``last``. A filter on a computed day cannot be pushed into a scan; this one can."""
    if dict(df.dtypes).get("date_created") != "timestamp":
        return df
    midnight = lambda day: F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
    if first is not None:
        df = df.filter(F.col("date_created") >= midnight(first))
    return df if last is None or last == date.max else df.filter(F.col("date_created") < midnight(last + timedelta(days=1)))


def complete_windows(windows: DataFrame) -> DataFrame:
    """Windows with both bounds; a window missing one is skipped but keeps its number."""
    return windows.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "window_no", "start_date", "end_date"
    )


def assign_date_windows(
    df: DataFrame,
    windows: DataFrame,
    day_col: str = "day",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_loop_windows: int = MAX_LOOP_WINDOWS,
) -> DataFrame:
    """One row per deal and complete window whose inclusive bounds contain ``day_col``,
    with ``window_no``. A reversed window contains nothing.

    Up to ``max_loop_windows`` windows, the window table is broadcast and every task
    tests its deals against all windows. Beyond that, each window is expanded into the
    days it covers and the deals are joined to those days on equality: one hash lookup
    per deal. The day table is broadcast when its counted size is at most
    ``max_broadcast_rows``; otherwise the join shuffles on the day, and adaptive
    execution can split a hot day."""
    wins = complete_windows(windows)
    stats = wins.agg(
        F.min("start_date").alias("lo"),
        F.max("end_date").alias("hi"),
        F.count(F.lit(1)).alias("windows"),
        F.sum(F.when(F.col("start_date") <= F.col("end_date"), F.datediff("end_date", "start_date") + 1)).alias("days"),
    ).first()
    if stats is None or stats["windows"] == 0:
        return df.limit(0).withColumn("window_no", F.lit(None).cast("int"))
    pruned = created_between(df, stats["lo"], stats["hi"]).filter(F.col(day_col).between(F.lit(stats["lo"]), F.lit(stats["hi"])))
    if stats["windows"] <= min(max_loop_windows, max_broadcast_rows):
        joined = pruned.join(F.broadcast(wins), F.col(day_col).between(F.col("start_date"), F.col("end_date")), "inner")
        return joined.drop("start_date", "end_date")
    window_days = wins.filter(F.col("start_date") <= F.col("end_date")).select(
        "window_no", F.explode(F.sequence("start_date", "end_date")).alias("_window_day")
    )
    if (stats["days"] or 0) <= max_broadcast_rows:
        window_days = F.broadcast(window_days)
    joined = pruned.join(window_days, F.col(day_col) == F.col("_window_day"), "inner")
    return joined.drop("_window_day")


def fill_missing(catalog: DataFrame, counts: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Left join from a catalog of expected keys; missing counts become 0 and counts of
    keys outside the catalog disappear."""
    return catalog.join(counts, keys, "left").withColumn(column, F.coalesce(F.col(column), F.lit(0)).cast("long"))
