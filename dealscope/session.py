"""Session helpers: the shared work folder, size-checked broadcasts and a session
builder for command-line use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest parameter table (date windows, recode pairs) that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and job outputs below it, because every executor
    can reach it; a machine-local temporary folder would vanish with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        # The warehouse is shared storage too, so jobs still work where no folder is named.
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
        spark.sparkContext.setCheckpointDir(path)
    return str(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "dealscope", f"{job}-{uuid.uuid4().hex[:12]}")


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows`` rows.

    ``bound_by`` is a table at least as large as ``df`` (such as the stored table an
    aggregate is computed from) whose count is cheaper to take. Beyond the bound the
    table is returned unmarked, so the join falls back to a shuffle join that Spark
    plans (and adaptive execution may still broadcast). Meant for small parameter
    tables read from storage, where the count is cheap.
    """
    n = (bound_by if bound_by is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored
    copy. Used where a plan would otherwise compute an expensive intermediate (such
    as a shuffle by client) twice, once per consumer; it also cuts the lineage, so a
    lost executor does not send the job back to the scan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_session(app_name: str = "dealscope", master: str | None = None) -> SparkSession:
    """A session configured for the reports: UTC time zone, adaptive execution with
    skew-join splitting, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
