"""Structured Streaming versions of the dashboard's live tables.

Each job reads a stream of stored rows, keeps its running state in Spark's state
store (checkpointed below ``checkpoint_dir``, so a restart resumes without
double counting), and writes to storage in a way that a replayed micro-batch
cannot duplicate:

* daily leads: a streaming count per creation day; every micro-batch writes the
  days it changed into a folder named after the batch id (overwrite), and the
  current table is the newest row per day.
* clients by funnel: per-client state of the newest open deal (a streaming
  aggregate); every micro-batch writes the clients it changed into a folder named
  after the batch id, and the table counts clients by their newest update.
* page ingest: page ids already seen are kept in state, so a page fetched twice
  adds its deals once; every micro-batch writes its deals and quarantined deals
  into folders named after the batch id (overwrite).
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope import schemas
from dealscope import vocabulary as V
from dealscope.functions.columns import clean_funnel, client_id, utc_day
from dealscope.operators.filters import drop_incomplete, exclude_label_prefixes
from dealscope.operators.recode import recode_map
from dealscope.session import checked_broadcast
from dealscope.sources import pages


def deal_row_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat export rows arriving as Parquet files in ``path``."""
    reader = spark.readStream.schema(schemas.DEAL_ROW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawled page rows arriving as Parquet files in ``path``."""
    reader = spark.readStream.schema(schemas.DEAL_PAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Daily leads ---------------------------------------------------------------


def lead_rows(rows: DataFrame, recodes: DataFrame, stage: str = V.LEADS_STAGE) -> DataFrame:
    """Open lead rows with their UTC creation day, labels recoded by map B and hidden
    funnels dropped. Works on a stream joined with the static recode table."""
    complete = drop_incomplete(rows).filter(F.col("stage_status") == F.lit(V.STATUS_OPEN))
    pairs = checked_broadcast(recode_map(recodes, "B").withColumnRenamed("from_label", "_from"), bound_by=recodes)
    recoded = complete.join(pairs, F.col("stage_detail") == F.col("_from"), "left").withColumn(
        "stage_detail", F.coalesce(F.col("to_label"), F.col("stage_detail"))
    )
    shown = exclude_label_prefixes(recoded, V.HIDDEN_STAGE_PREFIXES)
    return shown.filter(F.col("stage_detail") == F.lit(stage)).select(utc_day("date_created").alias("date_created"))


def start_daily_leads(
    rows: DataFrame, recodes: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain open lead counts per creation day; a late row updates its day."""
    counts = lead_rows(rows, recodes).groupBy("date_created").agg(F.count(F.lit(1)).alias("total_leads"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint_dir, available_now)


def read_daily_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per day: the day's row from the newest micro-batch that changed it."""
    updates = spark.read.schema("date_created date, total_leads long, batch_id long").parquet(
        os.path.join(out_dir, "updates")
    )
    newest = updates.groupBy("date_created").agg(F.max_by("total_leads", "batch_id").alias("total_leads"))
    return newest.select("date_created", F.col("total_leads").cast("long"))


# Clients by funnel ------------------------------------------------------------


def open_client_rows(rows: DataFrame) -> DataFrame:
    """Complete open rows with a client: client id, UTC day number, position, funnel."""
    complete = drop_incomplete(rows).filter(F.col("stage_status") == F.lit(V.STATUS_OPEN))
    return complete.select(
        client_id().alias("id"),
        F.unix_date(utc_day("date_created")).alias("day"),
        F.col("export_pos"),
        clean_funnel("stage_name").alias("stage_name"),
    ).filter(F.col("id").isNotNull())


def start_clients_by_funnel(
    rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain each client's newest open deal (latest day, then smallest export
    position) in the state store and write the clients it changed in each micro-batch
    to ``out_dir/clients/batch_id=N``.

    The per-client state is a streaming aggregate, combined map-side before the
    shuffle, so a client holding a large share of the rows is reduced to one row per
    task before it reaches its state partition."""
    newest_key = F.struct(F.col("day"), (-F.col("export_pos")).alias("neg_pos"))
    per_client = open_client_rows(rows).groupBy("id").agg(
        F.max_by("stage_name", newest_key).alias("stage_name"), F.max(newest_key).alias("newest")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "stage_name").write.mode("overwrite").parquet(
            os.path.join(out_dir, "clients", f"batch_id={batch_id}")
        )

    writer = per_client.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint_dir, available_now)


def read_clients_by_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current clients per funnel: every client in the funnel of its newest update."""
    updates = spark.read.schema("id long, stage_name string, batch_id long").parquet(os.path.join(out_dir, "clients"))
    current = updates.groupBy("id").agg(F.max_by("stage_name", "batch_id").alias("stage_name"))
    return current.groupBy("stage_name").agg(F.count(F.lit(1)).alias("client_count"))


# Page ingest ------------------------------------------------------------------


def start_page_ingest(
    page_rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append normalised deals of newly arrived pages to ``out_dir/deals`` and invalid
    deals to ``out_dir/quarantine``; a page id seen before adds nothing."""
    new_pages = page_rows.dropDuplicates(["page_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        exploded = batch.select("page_id", F.posexplode("data").alias("position", "deal"))
        checked_path = os.path.join(out_dir, "_checked", f"batch_id={batch_id}")
        pages.with_deal_checks(exploded).write.mode("overwrite").parquet(checked_path)
        checked = batch.sparkSession.read.parquet(checked_path)
        pages.normalised_page_deals(checked).write.mode("overwrite").parquet(
            os.path.join(out_dir, "deals", f"batch_id={batch_id}")
        )
        pages.quarantined_page_deals(checked).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch_id={batch_id}")
        )

    writer = new_pages.writeStream.outputMode("append").foreachBatch(write_batch)
    return _start(writer, checkpoint_dir, available_now)


def read_ingested_deals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deal table appended by the page ingest stream."""
    return spark.read.parquet(os.path.join(out_dir, "deals")).drop("batch_id")
