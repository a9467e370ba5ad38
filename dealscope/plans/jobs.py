"""Whole jobs: extract crawled pages, export and re-read deal files, and refresh the
tables a dashboard or the batch analysis serves.

Jobs write their outputs as tables below an output folder and return what they
wrote, read back from storage. Writing cuts the lineage: later steps read the
stored table instead of recomputing the export from scratch, and a lost executor
only costs the tasks of the step that was running.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.operators.filters import exclude_label_prefixes
from dealscope.operators.grouping import with_group_share
from dealscope.operators.numbering import number_rows
from dealscope.operators.recode import recode_stages
from dealscope.plans import clients, outcomes, prepare, series
from dealscope.session import new_run_dir
from dealscope.sources import api_responses, csv_exports, csv_records, json_snapshot, pages, tables

# Pages per numbering block when deals are numbered in crawl order.
PAGES_PER_BLOCK = 1024


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def extract_deals_from_pages(page_rows: DataFrame, out_dir: str) -> DataFrame:
    """Crawled pages to the normalised deal table (``deals``) and a quarantine table of
    deals that cannot be normalised (``quarantine``); returns the stored deal table."""
    checked = pages.with_deal_checks(pages.page_deals(page_rows))
    stored = _write_table(checked, os.path.join(out_dir, "checked"))
    _write_table(pages.quarantined_page_deals(stored), os.path.join(out_dir, "quarantine"))
    return _write_table(pages.normalised_page_deals(stored), os.path.join(out_dir, "deals"))


def export_flat_deals_from_pages(page_rows: DataFrame, out_dir: str) -> DataFrame:
    """Flatten crawled pages once into the flat layout (``deals``) and write it as CSV
    (``deals_csv``: 11 columns in flat order, header, no index, overwriting); returns the
    stored flat rows with their page and position."""
    flat = pages.flat_page_deals(pages.with_deal_checks(pages.page_deals(page_rows)))
    flat = _write_table(flat, os.path.join(out_dir, "deals"))
    ordered = flat.withColumn("_order", F.struct("page_id", "position"))
    csv_exports.write_flat_csv(ordered, os.path.join(out_dir, "deals_csv"), "_order")
    return flat


def crawl_ordered_deals(page_rows: DataFrame) -> DataFrame:
    """Every crawled deal, valid or not, with ``deal_seq`` numbering them from 1 by page
    and position, and the nested deal fields at the top level."""
    deals = pages.page_deals(page_rows)
    numbered = number_rows(
        deals, F.floor(F.col("page_id") / F.lit(PAGES_PER_BLOCK)), [F.col("page_id"), F.col("position")], "deal_seq"
    )
    return numbered.select("deal_seq", "deal.*")


def snapshot_deals_json(page_rows: DataFrame, path: str) -> DataFrame:
    """Save crawled deals as a JSON Lines snapshot with ``deal_seq``; returns the snapshot
    read back."""
    deals = crawl_ordered_deals(page_rows)
    json_snapshot.write_deals_json(deals, path)
    back = json_snapshot.read_deals_json(page_rows.sparkSession, path)
    return back.withColumnRenamed("id", "deal_id")


def load_deals_json_array(page_rows: DataFrame, path: str) -> DataFrame:
    """Save crawled deals as plain JSON arrays and number the deals read back from them."""
    spark = page_rows.sparkSession
    json_snapshot.write_deals_arrays(_write_table(crawl_ordered_deals(page_rows), os.path.join(path, "ordered")), os.path.join(path, "arrays"))
    back = json_snapshot.read_deals_json(spark, os.path.join(path, "arrays"), multiline=True)
    return back.withColumnRenamed("id", "deal_id")


def extract_deals_from_saved_pages(responses: DataFrame, out_dir: str) -> DataFrame:
    """Save the pages of all crawls as they were received (``pages``), read them back and
    write the normalised deal table (``deals``) and the deals that cannot be normalised, with
    a reason (``quarantine``). Deals are placed by crawl, page number and position."""
    api_responses.save_pages(responses, os.path.join(out_dir, "pages"))
    saved = api_responses.read_saved_pages(responses.sparkSession, os.path.join(out_dir, "pages"))
    page = F.struct("crawl_id", "page_no").alias("page_id")
    checked = pages.with_deal_checks(saved.select(page, F.posexplode("data").alias("position", "deal")))
    stored = _write_table(checked, os.path.join(out_dir, "checked"))
    _write_table(pages.quarantined_page_deals(stored).select("page_id.*", "position", "deal_id", "reason"), os.path.join(out_dir, "quarantine"))
    deals = pages.normalised_page_deals(stored)
    return _write_table(deals.select("page_id.*", *[c for c in deals.columns if c != "page_id"]), os.path.join(out_dir, "deals"))


def parse_deal_csv_records(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse normalised CSV records into typed deals (``deals``) and quarantine records
    that do not parse (``quarantine``); returns both stored tables."""
    checked = _write_table(csv_records.checked_records(records), os.path.join(out_dir, "checked"))
    _write_table(csv_records.bad_header_files(records), os.path.join(out_dir, "bad_headers"))
    quarantine = _write_table(csv_records.quarantined_records(checked), os.path.join(out_dir, "quarantine"))
    deals = _write_table(csv_records.parsed_deals(checked), os.path.join(out_dir, "deals"))
    return deals, quarantine


def normalised_csv_round_trip(rows: DataFrame, path: str) -> DataFrame:
    """Write normalised deals in the normalised CSV layout and read them back."""
    csv_exports.write_normalised_csv(prepare.normalise_deals(rows), path)
    return csv_exports.read_normalised_csv(rows.sparkSession, path)


def flat_csv_round_trip(rows: DataFrame, path: str) -> DataFrame:
    """Write the export in the flat CSV layout (export order) and read it back with
    ``deal_seq`` in file order."""
    csv_exports.write_flat_csv(rows, path)
    back = csv_exports.read_flat_csv(rows.sparkSession, path)
    return back.drop("description")


def save_status_stage_report(rows: DataFrame, path: str) -> DataFrame:
    """Write the status and stage counts as one CSV file with display headers, sorted by
    status then label, nulls last; returns the file read back with row positions."""
    report = outcomes.status_stage_counts(rows)
    columns = ["stage_status", "stage_detail", "total_by_stage"]
    csv_exports.write_report_csv(report, path, columns, list(V.STATUS_STAGE_REPORT_HEADERS))
    schema = "stage_status string, stage_detail string, total_by_stage long"
    return csv_exports.read_report_csv(rows.sparkSession, path, schema)


def refresh_dashboard(rows: DataFrame, recodes: DataFrame, out_dir: str, today: date) -> DataFrame:
    """Normalise the export once, then write what the dashboard serves at start-up: the
    normalised deals, clients by funnel, the stage catalog, segment stage counts over
    open deals and the daily leads. All reports read the stored normalised deals. Returns
    the stored clients by funnel."""
    spark = rows.sparkSession
    deals = _write_table(prepare.normalise_deals(rows), os.path.join(out_dir, "normalised_deals"))
    open_rows = deals.withColumn("day", F.col("date_created")).filter(F.col("stage_status") == F.lit(V.STATUS_OPEN))
    line = exclude_label_prefixes(recode_stages(open_rows, recodes, "B"), V.HIDDEN_STAGE_PREFIXES)
    _write_table(series.stage_catalog(line), os.path.join(out_dir, "stage_catalog"))
    _write_table(clients.segment_stage_counts(open_rows), os.path.join(out_dir, "segment_stage_counts"))
    _write_table(series.daily_leads(line, today), os.path.join(out_dir, "daily_leads"))
    _write_table(clients.clients_by_funnel(open_rows), os.path.join(out_dir, "clients_by_funnel"))
    return spark.read.parquet(os.path.join(out_dir, "clients_by_funnel"))


def refresh_outcome_reports(rows: DataFrame, out_dir: str) -> DataFrame:
    """The batch analysis: write the saved status and stage report (CSV with display
    headers), stage shares by status, mean hours to win and loss rates per funnel.
    Returns the stored status and stage counts."""
    counts = _write_table(outcomes.status_stage_counts(rows), os.path.join(out_dir, "status_stage_counts"))
    csv_exports.write_report_csv(
        counts,
        os.path.join(out_dir, "status_stage_report_csv"),
        ["stage_status", "stage_detail", "total_by_stage"],
        list(V.STATUS_STAGE_REPORT_HEADERS),
    )
    shares = with_group_share(counts, ["stage_status"], "total_by_stage", "percent_by_stage")
    _write_table(shares, os.path.join(out_dir, "stage_share_by_status"))
    _write_table(outcomes.mean_hours_to_win(rows), os.path.join(out_dir, "mean_hours_to_win"))
    _write_table(outcomes.loss_rate_by_funnel(rows), os.path.join(out_dir, "loss_rate_by_funnel"))
    return counts


# Runners over a folder of stored tables; outputs go to a fresh folder below the
# shared checkpoint folder.


def run_extract_deals_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_deals_from_pages(tables.deal_pages(spark, data_dir), new_run_dir(spark, "extract"))


def run_export_flat_deals_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_flat_deals_from_pages(tables.deal_pages(spark, data_dir), new_run_dir(spark, "flat-export"))


def run_snapshot_deals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "json-snapshot"), "deals_json")
    return snapshot_deals_json(tables.deal_pages(spark, data_dir), out)


def run_load_deals_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_deals_json_array(tables.deal_pages(spark, data_dir), new_run_dir(spark, "json-arrays"))


def run_extract_deals_from_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_deals_from_saved_pages(tables.api_responses(spark, data_dir), new_run_dir(spark, "saved-pages"))


def run_parse_deal_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    deals, _ = parse_deal_csv_records(tables.deal_csv_records(spark, data_dir), new_run_dir(spark, "csv-parse"))
    return deals


def run_deal_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, quarantine = parse_deal_csv_records(tables.deal_csv_records(spark, data_dir), new_run_dir(spark, "csv-parse"))
    return quarantine


def run_normalised_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "normalised-csv"), "deals_csv")
    return normalised_csv_round_trip(tables.deal_rows(spark, data_dir), out)


def run_flat_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "flat-csv"), "deals_csv")
    return flat_csv_round_trip(tables.deal_rows(spark, data_dir), out)


def run_save_status_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "status-report"), "report_csv")
    return save_status_stage_report(tables.deal_rows(spark, data_dir), out)


def run_refresh_dashboard(spark: SparkSession, data_dir: str, today: date = series.DASHBOARD_TODAY) -> DataFrame:
    return refresh_dashboard(
        tables.deal_rows(spark, data_dir), tables.stage_recodes(spark, data_dir), new_run_dir(spark, "dashboard"), today
    )


def run_refresh_outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_outcome_reports(tables.deal_rows(spark, data_dir), new_run_dir(spark, "outcomes"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_CHECKED_PAGE_DEALS_SQL = """
pages1 AS (SELECT * FROM deal_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
el AS (SELECT page_id, unnest(data) AS d, CAST(unnest(range(len(data))) AS INT) AS position FROM pages1),
parsed AS (
  SELECT page_id, position, d.id AS deal_id, d.dealStage.name AS stage_detail,
         d.dealStage.funnel.name AS raw_stage_name,
         CASE WHEN regexp_full_match(trim(d.dealStage.sequence), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(d.dealStage.sequence) AS INTEGER) END AS stage_number,
         d.dealStatus.name AS stage_status, d.title AS title, d.description AS description,
         TRY_CAST(CASE WHEN regexp_matches(d.createdAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN d.createdAt
                       ELSE d.createdAt || 'Z' END AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(CASE WHEN regexp_matches(d.lostAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN d.lostAt
                       ELSE d.lostAt || 'Z' END AS TIMESTAMPTZ) AS date_lost,
         TRY_CAST(CASE WHEN regexp_matches(d.wonAt, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN d.wonAt
                       ELSE d.wonAt || 'Z' END AS TIMESTAMPTZ) AS date_won,
         d.lossReason.name AS loss_reason, d.person.id AS person, d.organization.id AS organization,
         d.dealStage IS NULL AS no_stage
  FROM el
),
valid AS (
  SELECT * FROM parsed
  WHERE NOT no_stage AND stage_detail IS NOT NULL AND raw_stage_name IS NOT NULL
    AND stage_status IS NOT NULL AND stage_number IS NOT NULL AND created_at IS NOT NULL
)"""

EXTRACT_DEALS_FROM_PAGES_SQL = f"""
WITH {_CHECKED_PAGE_DEALS_SQL}
SELECT page_id, position, deal_id, stage_detail,
       regexp_replace(raw_stage_name, '^[0-9]+[\\s\\p{{Z}}]*', '') AS stage_name, stage_number, stage_status,
       title, CAST(timezone('UTC', created_at) AS DATE) AS date_created, date_lost, date_won, description,
       loss_reason, coalesce(person, organization) AS id,
       CASE WHEN person IS NOT NULL THEN 'person' ELSE 'organization' END AS type
FROM valid
"""

EXPORT_FLAT_DEALS_FROM_PAGES_SQL = f"""
WITH {_CHECKED_PAGE_DEALS_SQL}
SELECT page_id, position, stage_detail, raw_stage_name AS stage_name, stage_number, stage_status, person, title,
       created_at AS date_created, date_lost, date_won, organization, description
FROM valid
"""

NORMALISED_CSV_ROUND_TRIP_SQL = f"""
WITH {prepare.VALID_ROWS_SQL}
SELECT export_pos, stage_detail, funnel AS stage_name, stage_number, stage_status,
       nullif(title, '') AS title, day AS date_created, date_lost, date_won,
       nullif(description, '') AS description, nullif(loss_reason, '') AS loss_reason, id, type
FROM valid
"""

FLAT_CSV_ROUND_TRIP_SQL = """
SELECT row_number() OVER (ORDER BY export_pos) AS deal_seq, nullif(stage_detail, '') AS stage_detail,
       nullif(stage_name, '') AS stage_name, stage_number, nullif(stage_status, '') AS stage_status, person,
       nullif(title, '') AS title, date_created, date_lost, date_won, organization,
       CAST(NULL AS VARCHAR) AS loss_reason
FROM deal_rows
"""

SAVE_STATUS_STAGE_REPORT_SQL = f"""
WITH c AS ({outcomes.STATUS_STAGE_COUNTS_SQL})
SELECT nullif(stage_status, '') AS stage_status, nullif(stage_detail, '') AS stage_detail, total_by_stage,
       CAST(row_number() OVER (ORDER BY stage_status NULLS LAST, stage_detail NULLS LAST) AS INT) AS position
FROM c
"""

SNAPSHOT_DEALS_JSON_SQL = """
WITH pages1 AS (SELECT * FROM deal_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1),
el AS (SELECT page_id, unnest(data) AS d, unnest(range(len(data))) AS position FROM pages1)
SELECT row_number() OVER (ORDER BY page_id, position) AS deal_seq, d.id AS deal_id, d.title, d.description,
       d.createdAt, d.wonAt, d.lostAt, d.dealStage, d.dealStatus, d.lossReason, d.person, d.organization
FROM el
"""

REFRESH_DASHBOARD_SQL = clients.CLIENTS_BY_FUNNEL_SQL
REFRESH_OUTCOME_REPORTS_SQL = outcomes.STATUS_STAGE_COUNTS_SQL
