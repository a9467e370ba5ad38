"""The analysis inputs derived from the flat deal export.

``deals`` is the normalised analysis table; ``open_deals`` its open rows; ``line``
the open rows after the dashboard's recoding and stage hiding; ``owned`` the
analysis app's input with a client and full timestamps. Each is one projection
and filter over the export, so building them never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.columns import clean_funnel, client_id, client_type, utc_day
from dealscope.operators.filters import drop_incomplete, drop_ownerless, exclude_label_prefixes, filter_status
from dealscope.operators.recode import recode_stages
from dealscope.sources import tables


def with_client(df: DataFrame) -> DataFrame:
    """Add the client ``id`` (person, else organization) and its ``type``."""
    return df.withColumn("id", client_id()).withColumn("type", client_type())


def analysis_rows(rows: DataFrame) -> DataFrame:
    """Complete export rows with clean funnel name (``stage_name``), client and ``day``
    (the UTC creation date); the raw funnel name stays in ``raw_stage_name``."""
    return (
        drop_incomplete(rows)
        .withColumn("raw_stage_name", F.col("stage_name"))
        .withColumn("stage_name", clean_funnel("stage_name"))
        .withColumn("id", client_id())
        .withColumn("type", client_type())
        .withColumn("day", utc_day("date_created"))
    )


def normalise_deals(rows: DataFrame) -> DataFrame:
    """The normalised analysis table: complete rows, clean funnel names, client id and
    type, and the creation time truncated to its UTC date."""
    return analysis_rows(rows).select(
        "export_pos",
        "deal_id",
        "stage_detail",
        "stage_name",
        "stage_number",
        "stage_status",
        "title",
        F.col("day").alias("date_created"),
        "date_lost",
        "date_won",
        "description",
        "loss_reason",
        "id",
        "type",
    )


def open_deals(rows: DataFrame, status: str = V.STATUS_OPEN) -> DataFrame:
    """Analysis rows of open deals."""
    return filter_status(analysis_rows(rows), status)


def line_deals(rows: DataFrame, recodes: DataFrame, map_name: str = "B") -> DataFrame:
    """Open deals as the dashboard shows them: unnumbered stages recoded by a map and
    stages of the hidden funnels (labels starting with 5 or 6) dropped."""
    recoded = recode_stages(open_deals(rows), recodes, map_name)
    return exclude_label_prefixes(recoded, V.HIDDEN_STAGE_PREFIXES)


def owned_deals(rows: DataFrame) -> DataFrame:
    """Complete rows with a client, clean funnel names and full timestamps, all statuses."""
    return drop_ownerless(analysis_rows(rows))


def owned_deals_table(rows: DataFrame) -> DataFrame:
    """``owned_deals`` in its published columns."""
    return owned_deals(rows).select(
        "export_pos",
        "stage_detail",
        "stage_name",
        "stage_number",
        "stage_status",
        "title",
        "date_created",
        "date_lost",
        "date_won",
        "description",
        "id",
        "type",
    )


def timestamps_to_days(df: DataFrame) -> DataFrame:
    """Every timestamp column as its UTC date, whatever its name; other columns unchanged."""
    days = {name: utc_day(name) for name, kind in df.dtypes if kind == "timestamp"}
    return df.withColumns(days) if days else df


def client_identity(rows: DataFrame) -> DataFrame:
    """Every export row with its client id and client type."""
    return rows.select("export_pos", client_id().alias("id"), client_type().alias("type"))


def run_normalise_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_deals(tables.deal_rows(spark, data_dir))


def run_owned_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return owned_deals_table(tables.deal_rows(spark, data_dir))


def run_owned_deals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamps_to_days(owned_deals_table(tables.deal_rows(spark, data_dir)))


def run_client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_identity(tables.deal_rows(spark, data_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
VALID_ROWS_SQL = """
valid AS (
  SELECT *,
         regexp_replace(stage_name, '^[0-9]+[\\s\\p{Z}]*', '') AS funnel,
         coalesce(person, organization) AS id,
         CASE WHEN person IS NOT NULL THEN 'person' ELSE 'organization' END AS type,
         CAST(timezone('UTC', date_created) AS DATE) AS day
  FROM deal_rows
  WHERE stage_detail IS NOT NULL AND stage_name IS NOT NULL
    AND stage_status IS NOT NULL AND date_created IS NOT NULL
)"""

NORMALISED_DEALS_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT export_pos, deal_id, stage_detail, funnel AS stage_name, stage_number, stage_status,
       title, day AS date_created, date_lost, date_won, description, loss_reason, id, type
FROM valid
"""

OWNED_DEALS_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT export_pos, stage_detail, funnel AS stage_name, stage_number, stage_status, title,
       date_created, date_lost, date_won, description, id, type
FROM valid WHERE id IS NOT NULL
"""

OWNED_DEALS_BY_DAY_SQL = f"""
SELECT * REPLACE (CAST(timezone('UTC', date_created) AS DATE) AS date_created, CAST(timezone('UTC', date_lost) AS DATE) AS date_lost,
                  CAST(timezone('UTC', date_won) AS DATE) AS date_won)
FROM ({OWNED_DEALS_SQL})
"""

CLIENT_IDENTITY_SQL = """
SELECT export_pos, coalesce(person, organization) AS id,
       CASE WHEN person IS NOT NULL THEN 'person' ELSE 'organization' END AS type
FROM deal_rows
"""
