"""Deal exports as CSV files, and reading them back.

Writers quote text with double quotes (doubling inner quotes), keep outer spaces,
and write timestamps to the microsecond with their offset, so every value reads
back as written. Readers use explicit schemas and ``multiLine`` (text may hold
newlines), which makes each file one read task; parallelism comes from files.

Row order is not stored in the flat layout, so the reader recovers it: files are
written in order (part files follow the sort), and inside an unsplit file the
scan order is the file order. The normalised layout stores the order as its index,
so its rows are written where they are, without a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope import vocabulary as V
from dealscope.operators.numbering import number_file_rows

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

# Most rows of one normalised file, which a single task reads back.
ROWS_PER_FILE = 200_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _id_from_text(c: str):
    """Client ids as written by exports: ``123`` or ``123.0``; empty is null."""
    return F.col(c).try_cast("decimal(38,1)").cast("long")


def write_flat_csv(deals: DataFrame, path: str, order_col: str = "export_pos") -> None:
    """Write the flat layout (11 columns, header, no index) in ``order_col`` order, overwriting."""
    ordered = deals.orderBy(order_col).select(*V.FLAT_COLUMNS)
    ordered.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat export back: typed columns, ``deal_seq`` numbering rows from 1 in file
    order, and a null ``loss_reason`` (the layout has none)."""
    raw = spark.read.schema(schemas.FLAT_CSV).options(**_READ_OPTIONS).csv(path)
    numbered = number_file_rows(raw, "deal_seq")
    return numbered.select(
        "deal_seq",
        "stage_detail",
        "stage_name",
        "stage_number",
        "stage_status",
        _id_from_text("person").alias("person"),
        "title",
        "date_created",
        "date_lost",
        "date_won",
        _id_from_text("organization").alias("organization"),
        "description",
        F.lit(None).cast("string").alias("loss_reason"),
    )


def write_normalised_csv(deals: DataFrame, path: str, index_col: str = "export_pos") -> None:
    """Write the normalised layout: an unnamed leading index, then 12 columns, overwriting.
    The index tells the order; the rows of the files are in the order of ``deals``."""
    out = deals.select(F.col(index_col).alias(""), *V.NORMALISED_COLUMNS)
    out.write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_normalised_csv(spark: SparkSession, path: str, index_name: str = "export_pos") -> DataFrame:
    """Read a normalised export back with its explicit schema; ids written as ``123.0``
    become 123."""
    raw = spark.read.schema(schemas.NORMALISED_CSV).options(**_READ_OPTIONS).csv(path)
    return raw.select(
        F.col("_c0").alias(index_name),
        "stage_detail",
        "stage_name",
        "stage_number",
        "stage_status",
        "title",
        "date_created",
        "date_lost",
        "date_won",
        "description",
        "loss_reason",
        _id_from_text("id").alias("id"),
        "type",
    )


def write_report_csv(report: DataFrame, path: str, columns: list[str], headers: list[str]) -> None:
    """Write a small report as one CSV file under display headers, in column order with
    nulls last, overwriting. Only for reports of bounded size (one row per label)."""
    renamed = report.select(*[F.col(c).alias(h) for c, h in zip(columns, headers)])
    order = [F.col(f"`{h}`").asc_nulls_last() for h in headers[:-1]]
    renamed.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a saved report back with ``position``, its 1-based row order in the file."""
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    numbered = number_file_rows(raw, "position")
    return numbered.withColumn("position", F.col("position").cast("int"))
