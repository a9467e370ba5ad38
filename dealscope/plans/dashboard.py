"""The dashboard's views for one user selection.

The dashboard prepares the export once (the analysis rows are written to storage),
and every time a user picks date windows and a funnel it recomputes three views
from the stored table: the stage series per window, the client table (clients by
funnel for 'Geral', else by stage of the funnel) and the stage bar chart. They are
returned together in long form, one row per plotted or listed value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.operators.filters import exclude_label_prefixes
from dealscope.operators.grouping import value_counts
from dealscope.operators.latest import latest_per_client
from dealscope.operators.ordering import with_natural_position
from dealscope.operators.recode import recode_stages
from dealscope.plans import clients, prepare, series
from dealscope.session import new_run_dir
from dealscope.sources import tables

VIEW_COLUMNS = ("view", "window_no", "label", "value", "position")
STORED_COLUMNS = ("export_pos", "stage_detail", "stage_name", "stage_status", "date_created", "day", "id", "type")


def prepare_dashboard(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the columns of the analysis rows that the views need once, and return the stored table."""
    path = os.path.join(out_dir, "analysis_rows")
    prepare.analysis_rows(rows).select(*STORED_COLUMNS).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def selection_views(analysis: DataFrame, recodes: DataFrame, windows: DataFrame, funnel: str | None) -> DataFrame:
    """The series, client table and bar chart for one selection of windows and funnel."""
    open_rows = analysis.filter(F.col("stage_status") == F.lit(V.STATUS_OPEN))
    line = exclude_label_prefixes(recode_stages(open_rows, recodes, "B"), V.HIDDEN_STAGE_PREFIXES)
    chosen = None if funnel in (None, V.ALL_FUNNELS) else funnel
    series_view = series.stage_series(line, windows, chosen).select(
        F.lit("stage_series").alias("view"), "window_no", F.col("stage_detail").alias("label"),
        F.col("total").alias("value"), "position",
    )
    if chosen is None:
        counts = clients.clients_by_funnel(open_rows)
        # The largest funnel comes first; one row per funnel passes the window.
        largest = F.row_number().over(Window.orderBy(F.desc("client_count"), "stage_name"))
        table = counts.withColumn("position", largest).select(
            F.lit("client_table").alias("view"), F.lit(None).cast("int").alias("window_no"),
            F.col("stage_name").alias("label"), F.col("client_count").alias("value"), "position",
        )
        bar_counts = value_counts(latest_per_client(open_rows), "stage_detail", "count")
        bar = with_natural_position(bar_counts)
    else:
        table = clients.clients_by_stage(open_rows, chosen).select(
            F.lit("client_table").alias("view"), F.lit(None).cast("int").alias("window_no"),
            F.col("stage_detail").alias("label"), F.col("client_count").alias("value"), "position",
        )
        bar = clients.stage_occupancy(open_rows, chosen)
    bar_view = bar.select(
        F.lit("bar_chart").alias("view"), F.lit(None).cast("int").alias("window_no"),
        F.col("stage_detail").alias("label"), F.col("count").alias("value"), "position",
    )
    return series_view.unionByName(table).unionByName(bar_view)


def run_dashboard_interactive_refresh(
    spark: SparkSession, data_dir: str, funnel: str | None = clients.COMMERCIAL_FUNNEL
) -> DataFrame:
    analysis = prepare_dashboard(tables.deal_rows(spark, data_dir), new_run_dir(spark, "dashboard-selection"))
    return selection_views(analysis, tables.stage_recodes(spark, data_dir), tables.date_windows(spark, data_dir), funnel)
