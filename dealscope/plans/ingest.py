"""Resumable extract of crawled pages.

A run takes the pages that no earlier run has finished, in chunks of consecutive page
ids. Each chunk is one distributed job whose filter on the page-id range reaches the
Parquet scan. A chunk's deals and quarantined deals are written to a batch folder of
their own, and the ids of its pages only after that. A batch without page ids was
stopped half-way: its deals do not count, and the next run does its pages again. Pages
that arrive later are new wherever their ids fall, so none is lost or taken twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dealscope.plans.jobs import EXTRACT_DEALS_FROM_PAGES_SQL
from dealscope.session import checked_broadcast, new_run_dir
from dealscope.sources import pages, tables

# Width of a chunk in page ids: each chunk is one job writing about 100 deals per page.
PAGES_PER_CHUNK = 100_000


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop early (used to rehearse a crash)."""


def finished_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages whose deals are stored, with the ``batch`` that holds them."""
    schema = "page_id long, batch string"
    try:
        return spark.read.schema(schema).parquet(os.path.join(out_dir, "finished"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def resume_page_ingest(
    page_rows: DataFrame,
    out_dir: str,
    pages_per_chunk: int = PAGES_PER_CHUNK,
    max_chunks: int | None = None,
    stop_before_marker: bool = False,
) -> DataFrame:
    """Extract the crawled pages not finished yet into ``out_dir/deals`` (the normalised deal
    table) and ``out_dir/quarantine``.

    ``max_chunks`` bounds the chunks done in this run; ``stop_before_marker`` stops after
    writing a chunk's deals but before its page ids, as a crash would. Returns the deal
    table as stored so far."""
    spark = page_rows.sparkSession
    finished = finished_pages(spark, out_dir)
    chunk_of = F.floor(F.col("page_id") / F.lit(pages_per_chunk)).cast("long")
    todo = page_rows.select("page_id").join(finished, "page_id", "left_anti").select(chunk_of.alias("chunk"))
    for n, row in enumerate(todo.distinct().orderBy("chunk").toLocalIterator()):
        if max_chunks is not None and n >= max_chunks:
            break
        batch = f"{row['chunk']}-{uuid.uuid4().hex[:12]}"
        lo, hi = row["chunk"] * pages_per_chunk, (row["chunk"] + 1) * pages_per_chunk
        in_chunk = lambda df: df.filter((F.col("page_id") >= F.lit(lo)) & (F.col("page_id") < F.lit(hi)))
        new = in_chunk(page_rows).join(in_chunk(finished), "page_id", "left_anti")
        checked = pages.with_deal_checks(pages.page_deals(new)).persist(StorageLevel.MEMORY_AND_DISK)
        pages.normalised_page_deals(checked).write.parquet(os.path.join(out_dir, "deals", f"batch={batch}"))
        pages.quarantined_page_deals(checked).write.parquet(os.path.join(out_dir, "quarantine", f"batch={batch}"))
        checked.unpersist()
        if stop_before_marker:
            raise IngestStopped(f"stopped after writing the deals of batch {batch}, before its page ids")
        ids = new.select("page_id").distinct().withColumn("batch", F.lit(batch))
        ids.write.mode("append").parquet(os.path.join(out_dir, "finished"))
    return ingested_deals(spark, out_dir)


def ingested_deals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deals of all finished batches."""
    batches = finished_pages(spark, out_dir).select("batch").distinct()
    if batches.isEmpty():
        return spark.createDataFrame([], _DEAL_COLUMNS_SCHEMA)
    stored = spark.read.schema(f"{_DEAL_COLUMNS_SCHEMA}, batch string").parquet(os.path.join(out_dir, "deals"))
    return stored.join(checked_broadcast(batches), "batch", "left_semi").drop("batch")


_DEAL_COLUMNS_SCHEMA = (
    "page_id long, position int, deal_id long, stage_detail string, stage_name string, stage_number int, "
    "stage_status string, title string, date_created date, date_lost timestamp, date_won timestamp, "
    "description string, loss_reason string, id long, type string"
)

RESUME_COLUMNS = (
    "page_id", "position", "deal_id", "stage_detail", "stage_name", "stage_number", "stage_status",
    "date_created", "date_won", "id", "type",
)


def run_resume_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "page-ingest")
    return resume_page_ingest(tables.deal_pages(spark, data_dir), out).select(*RESUME_COLUMNS)


# Reference SQL (DuckDB) over the stored tables, used by the tests.
RESUME_PAGE_INGEST_SQL = f"WITH e AS ({EXTRACT_DEALS_FROM_PAGES_SQL}) SELECT {', '.join(RESUME_COLUMNS)} FROM e"
