"""Consecutive row numbers in a global order, without a single-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Here rows are grouped into blocks of the ordering key; rows are numbered
inside their block (one window partition per block), each block's size is counted,
and a running sum over the small table of block sizes gives every block its offset.
The offsets table has one row per block; adaptive execution measures it and
broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import checked_broadcast, materialize, new_run_dir


def file_order(name: str) -> Column:
    """Sort key of a file name: the first number in it, then the name. Part 100000 of a
    written table so follows part 99999, and page 10 follows page 9."""
    number = F.coalesce(F.regexp_extract(name, "([0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    return F.struct(number.alias("number"), F.col(name).alias("name"))


def number_rows(
    df: DataFrame, block: Column, order: Sequence[Column], name: str = "seq", start: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` following (``block``, ``order``).

    ``block`` must be non-decreasing along the order (for example an integer division
    of the leading sort key, or a file's rank); the table of block sizes is small. With
    ``within``, non-null columns, each combination of their values is numbered on its own."""
    blocked = df.withColumn("_block", block)
    keys = [*within, "_block"]
    ranked = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    sizes = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(*keys, (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    joined = ranked.join(offsets, keys, "inner")
    seq = F.col("_offset") + F.col("_rn") + F.lit(start - 1)
    return joined.withColumn(name, seq.cast("long")).drop("_block", "_rn", "_offset")


def number_file_rows(rows: DataFrame, name: str = "seq") -> DataFrame:
    """Add ``name``: consecutive numbers from 1 over the rows of some files, in the order of
    ``file_order`` and then as they stand in each file.

    ``rows`` comes straight from a reader that does not split files. It is read and parsed
    once, into the shared folder; rows are then numbered from the count of each file alone,
    without sorting them."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "file-rows")
    tagged = rows.withColumn("_file", F.col("_metadata.file_name")).withColumn("_scan", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    # Stored, so that the size check and the numbering do not each count all rows again.
    files = materialize(stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_scan").alias("_first")))
    # One row per file passes the window.
    before = F.sum("_n").over(Window.orderBy(file_order("_file")).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    offsets = files.select("_file", (before - F.col("_first") + 1).alias("_offset"))
    joined = stored.join(checked_broadcast(offsets), "_file")
    return joined.withColumn(name, F.col("_scan") + F.col("_offset")).drop("_file", "_scan", "_offset")
