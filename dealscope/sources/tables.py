"""Readers of the stored tables: the flat deal export, crawled pages, CSV records
and the small parameter tables (date windows, stage recodes).

Readers return lazy DataFrames; Catalyst prunes their columns and pushes filters
into the Parquet scan, so a report that needs four columns reads four columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat deal export: one row per exported deal, ``export_pos`` giving input order."""
    return read_table(spark, data_dir, "deal_rows")


def deal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled deals API: one row per fetched page."""
    return read_table(spark, data_dir, "deal_pages")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of raw API responses: one row per request, failed ones included."""
    return read_table(spark, data_dir, "api_responses")


def deal_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text records of normalised CSV export files, header records included."""
    return read_table(spark, data_dir, "deal_csv_records")


def date_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date filters of the stage series: ``window_no, start_date, end_date``."""
    return read_table(spark, data_dir, "date_windows")


def stage_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-label stage replacements: ``recode_id, map_name, from_label, to_label``."""
    return read_table(spark, data_dir, "stage_recodes")
