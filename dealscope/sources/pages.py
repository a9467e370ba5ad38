"""Crawled API pages: from page rows to deal rows, valid or quarantined.

A retried fetch can store a page twice, so pages are first reduced to one row per
``page_id``; then every page's ``data`` array is exploded with its position. Both
steps are distributed: the reduction is a shuffle by page id, the explode a
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.functions.columns import clean_funnel, utc_day
from dealscope.session import checked_broadcast
from dealscope.operators.numbering import file_order, number_rows
from dealscope.functions.text import iso_instant, strict_int

# Reasons a crawled deal cannot be normalised, in the order they are checked.
INVALID_DEAL_REASONS = (
    ("no_stage", "dealStage is null"),
    ("no_stage_name", "dealStage.name is null"),
    ("no_funnel_name", "dealStage.funnel.name is null"),
    ("no_status", "dealStatus.name is null"),
    ("bad_sequence", "dealStage.sequence is not an integer"),
    ("bad_created", "createdAt is not an ISO-8601 time"),
)


def read_pages_json(spark: SparkSession, path: str, page_per_line: bool = False) -> DataFrame:
    """Saved API pages with the explicit page schema: one page per file, or one per line.

    Pages as the API answers them hold only ``data`` and ``links``; they get a ``page_id``
    from 1 in the order of the files and of the lines in them."""
    saved = spark.read.schema(schemas.DEAL_PAGE).json(path, multiLine=not page_per_line)
    tagged = saved.withColumn("_file", F.col("_metadata.file_name")).withColumn("_scan", F.monotonically_increasing_id())
    numbered = number_rows(tagged, file_order("_file"), [F.col("_scan")], name="_page")
    return numbered.withColumn("page_id", F.coalesce("page_id", "_page")).select(*schemas.DEAL_PAGE.fieldNames())


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``; stored copies of a page are identical.

    Only the ids are counted across the table. Whole pages move for the few that are
    stored more than once."""
    repeated = pages.groupBy("page_id").count().where(F.col("count") > 1).select("page_id")
    repeated = checked_broadcast(repeated)
    once = pages.join(repeated, "page_id", "left_anti")
    return once.unionByName(pages.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"]))


def page_deals(pages: DataFrame) -> DataFrame:
    """Every deal element of every distinct page: ``page_id, position`` (0-based) and the
    nested ``deal``. Pages with null or empty data add nothing."""
    return distinct_pages(pages).select("page_id", F.posexplode("data").alias("position", "deal"))


def with_deal_checks(deals: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason``: the first failing check, null when valid."""
    d = F.col("deal")
    parsed = deals.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        d["id"].alias("deal_id"),
        d["dealStage"]["name"].alias("stage_detail"),
        d["dealStage"]["funnel"]["name"].alias("raw_stage_name"),
        strict_int(F.trim(d["dealStage"]["sequence"])).alias("_seq"),
        d["dealStatus"]["name"].alias("stage_status"),
        d["title"].alias("title"),
        d["description"].alias("description"),
        iso_instant(d["createdAt"]).alias("created_at"),
        iso_instant(d["lostAt"]).alias("date_lost"),
        iso_instant(d["wonAt"]).alias("date_won"),
        d["lossReason"]["name"].alias("loss_reason"),
        d["person"]["id"].alias("person"),
        d["organization"]["id"].alias("organization"),
        d["dealStage"].isNull().alias("_no_stage"),
    )
    in_range = F.col("_seq").between(-(2**31), 2**31 - 1)
    reason = (
        F.when(F.col("_no_stage"), F.lit("no_stage"))
        .when(F.col("stage_detail").isNull(), F.lit("no_stage_name"))
        .when(F.col("raw_stage_name").isNull(), F.lit("no_funnel_name"))
        .when(F.col("stage_status").isNull(), F.lit("no_status"))
        .when(F.col("_seq").isNull() | ~in_range, F.lit("bad_sequence"))
        .when(F.col("created_at").isNull(), F.lit("bad_created"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("stage_number", F.when(in_range, F.col("_seq").cast("int")))
        .drop("_seq", "_no_stage")
    )


def normalised_page_deals(checked: DataFrame) -> DataFrame:
    """Valid crawled deals in the normalised layout: clean funnel, UTC creation date,
    client id and type."""
    valid = checked.filter(F.col("reason").isNull())
    return valid.select(
        "page_id",
        "position",
        "deal_id",
        "stage_detail",
        clean_funnel("raw_stage_name").alias("stage_name"),
        "stage_number",
        "stage_status",
        "title",
        utc_day("created_at").alias("date_created"),
        "date_lost",
        "date_won",
        "description",
        "loss_reason",
        F.coalesce("person", "organization").alias("id"),
        F.when(F.col("person").isNotNull(), F.lit("person")).otherwise(F.lit("organization")).alias("type"),
    )


def flat_page_deals(checked: DataFrame) -> DataFrame:
    """Valid crawled deals in the flat export layout: raw funnel names, full timestamps."""
    valid = checked.filter(F.col("reason").isNull())
    return valid.select(
        "page_id",
        "position",
        "stage_detail",
        F.col("raw_stage_name").alias("stage_name"),
        "stage_number",
        "stage_status",
        "person",
        "title",
        F.col("created_at").alias("date_created"),
        "date_lost",
        "date_won",
        "organization",
        "description",
    )


def quarantined_page_deals(checked: DataFrame) -> DataFrame:
    """Invalid crawled deals with their page, position, id and first failing check."""
    return checked.filter(F.col("reason").isNotNull()).select("page_id", "position", "deal_id", "reason")
