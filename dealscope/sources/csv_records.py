"""Normalised CSV exports stored as text records, parsed into typed deals.

Each record is one CSV record (quoted fields may hold newlines). Spark's own CSV
reader splits it into fields; the fields are then checked, and the record is either
typed into the normalised layout or quarantined with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.text import is_strict_int, strict_int

# Header of a normalised export: an unnamed index, then the normalised columns.
NORMALISED_HEADER = ("",) + V.NORMALISED_COLUMNS
FIELD_COUNT = len(NORMALISED_HEADER)

# Reasons a record is not a deal, in the order they are checked.
RECORD_REASONS = ("field_count", "bad_number", "bad_id", "bad_date")

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _date(text):
    return F.when(text.rlike(_DATE_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def _utc_time(text):
    zoned = F.concat(text, F.lit("Z"))
    return F.when(text.rlike(_TIME_TEXT), F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ssX")))


def csv_fields(record: str) -> Column:
    """A record as a struct of its fields as text (``f0``, ``f1``, ...; empty fields null), and
    ``malformed``: the record itself if it has too few or too many fields, else null."""
    schema = ", ".join([f"f{i} string" for i in range(FIELD_COUNT)] + ["malformed string"])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed", "escape": '"', "multiLine": "true",
               "maxCharsPerColumn": "-1"}
    return F.from_csv(record, schema, options)


def bad_header_files(records: DataFrame) -> DataFrame:
    """Export files whose header record is not the normalised header."""
    headers = records.filter(F.col("record_no") == 0).select("export_file", csv_fields("record").alias("f"))
    same = F.col("f.malformed").isNull()
    for i, name in enumerate(NORMALISED_HEADER):
        same = same & F.col(f"f.f{i}").eqNullSafe(F.lit(name or None).cast("string"))
    return headers.filter(~F.coalesce(same, F.lit(False))).select("export_file").distinct()


def checked_records(records: DataFrame) -> DataFrame:
    """Data records with their parsed fields and ``reason`` (null when the record is a deal)."""
    data = records.filter(F.col("record_no") > 0).select("export_file", "record_no", csv_fields("record").alias("f"))
    field = [F.col(f"f.f{i}") for i in range(FIELD_COUNT)]
    (index, stage_detail, stage_name, stage_number, stage_status, title, date_created,
     date_lost, date_won, description, loss_reason, client, client_type) = field
    ok_count = F.col("f").isNotNull() & F.col("f.malformed").isNull()
    ok_numbers = is_strict_int(index) & F.coalesce(strict_int(stage_number).between(-(2**31), 2**31 - 1), F.lit(False))
    ok_id = client.isNull() | is_strict_int(client, allow_point_zero=True)
    ok_dates = (
        _date(date_created).isNotNull()
        & (date_lost.isNull() | _utc_time(date_lost).isNotNull())
        & (date_won.isNull() | _utc_time(date_won).isNotNull())
    )
    reason = (
        F.when(~ok_count, F.lit("field_count"))
        .when(~ok_numbers, F.lit("bad_number"))
        .when(~ok_id, F.lit("bad_id"))
        .when(~ok_dates, F.lit("bad_date"))
    )
    typed = F.when(ok_count, F.lit(True))
    return data.select(
        "export_file",
        "record_no",
        reason.alias("reason"),
        F.when(typed, strict_int(index)).alias("row_index"),
        F.when(typed, stage_detail).alias("stage_detail"),
        F.when(typed, stage_name).alias("stage_name"),
        F.when(typed, strict_int(stage_number).try_cast("int")).alias("stage_number"),
        F.when(typed, stage_status).alias("stage_status"),
        F.when(typed, title).alias("title"),
        F.when(typed, _date(date_created)).alias("date_created"),
        F.when(typed, _utc_time(date_lost)).alias("date_lost"),
        F.when(typed, _utc_time(date_won)).alias("date_won"),
        F.when(typed, description).alias("description"),
        F.when(typed, loss_reason).alias("loss_reason"),
        F.when(typed, strict_int(client, allow_point_zero=True)).alias("id"),
        F.when(typed, client_type).alias("type"),
    )


def parsed_deals(checked: DataFrame) -> DataFrame:
    """Records that parse, as typed deals."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def quarantined_records(checked: DataFrame) -> DataFrame:
    """Records that do not parse, with the first failing check."""
    return checked.filter(F.col("reason").isNotNull()).select("export_file", "record_no", "reason")
