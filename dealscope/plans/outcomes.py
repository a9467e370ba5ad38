"""Outcome reports of the batch analysis: deals per status and stage, each stage's
share of its status, time to win per funnel category, and loss rates per funnel.

All of them are aggregates over the whole export with map-side combining; the
shares are a window over the small aggregate, never over deal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.columns import clean_funnel, funnel_category, percent_label, rounded_hours, stage_ordinal, utc_day
from dealscope.operators.filters import exclude_labels_containing, filter_status
from dealscope.operators.grouping import count_by, mean_strict, with_group_share
from dealscope.operators.ordering import with_position
from dealscope.plans.prepare import VALID_ROWS_SQL, analysis_rows
from dealscope.sources import tables


def status_stage_counts(rows: DataFrame, excluded: tuple[str, ...] = V.UNNUMBERED_STAGES) -> DataFrame:
    """Deals per status and stage label, without labels containing an unnumbered stage;
    null statuses and labels are groups of their own."""
    kept = exclude_labels_containing(rows.select("stage_status", "stage_detail"), excluded)
    return count_by(kept, ["stage_status", "stage_detail"], "total_by_stage")


def stage_share_by_status(rows: DataFrame) -> DataFrame:
    """Each stage's fraction of the deals of its status (0 to 1, summing to 1 per status)."""
    counts = status_stage_counts(rows)
    return with_group_share(counts, ["stage_status"], "total_by_stage", "percent_by_stage")


def loss_reasons_by_funnel(rows: DataFrame) -> DataFrame:
    """Lost deals per funnel and loss reason, and their share of the funnel's lost deals.
    Losses without a reason, and those without a funnel, are groups of their own."""
    lost = filter_status(rows, V.STATUS_LOST).select(clean_funnel("stage_name").alias("stage_name"), "loss_reason")
    return with_group_share(count_by(lost, ["stage_name", "loss_reason"], "deals"), ["stage_name"], "deals", "share")


def won_deals(rows: DataFrame, status: str = V.STATUS_WON) -> DataFrame:
    """Won deals with their funnel category (from the raw funnel name) and whole hours to win."""
    won = filter_status(rows, status)
    return won.withColumn("category", funnel_category("stage_name")).withColumn(
        "hours_to_win", rounded_hours("date_created", "date_won")
    )


def hours_to_win_per_deal(rows: DataFrame) -> DataFrame:
    """Every won deal with its category and whole hours from creation to win."""
    return won_deals(rows).select("export_pos", "category", "hours_to_win")


def mean_hours_to_win(rows: DataFrame) -> DataFrame:
    """Mean rounded hours to win per category; null when any won deal lacks a time."""
    return won_deals(rows).groupBy("category").agg(mean_strict("hours_to_win").alias("mean_hours"))


def won_deal_cycle_by_month(rows: DataFrame) -> DataFrame:
    """Per funnel category and UTC creation month: won deals, those with a win time, and
    the mean and exact median of their rounded hours to win.

    The median is Spark's exact percentile, whose buffer holds one count per distinct
    value of the group; hours to win are whole numbers, so the buffer stays small for
    any number of deals and merges map-side."""
    won = won_deals(rows).filter(F.col("date_created").isNotNull())
    monthly = won.withColumn("created_month", F.trunc(utc_day("date_created"), "month"))
    return monthly.groupBy("category", "created_month").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.count("hours_to_win").alias("timed_deals"),
        F.avg("hours_to_win").alias("mean_hours"),
        F.median("hours_to_win").alias("median_hours"),
    )


def cohort_outcomes_by_month(deals: DataFrame) -> DataFrame:
    """Per clean funnel and UTC creation month: deals created, how many are still open,
    won and lost, and the win rate among the closed ones (won over won plus lost; null
    while none is closed). Rows with another status count only in ``deals``.

    One aggregate with conditional counts, combined map-side, so the shuffle carries
    one partial row per funnel and month from each task however the deals are spread."""
    monthly = deals.select("stage_name", "stage_status", F.trunc("day", "month").alias("created_month"))

    def status_count(status: str) -> Column:
        return F.count(F.when(F.col("stage_status") == F.lit(status), F.lit(1)))

    counts = monthly.groupBy("stage_name", "created_month").agg(
        F.count(F.lit(1)).alias("deals"),
        status_count(V.STATUS_OPEN).alias("open_deals"),
        status_count(V.STATUS_WON).alias("won_deals"),
        status_count(V.STATUS_LOST).alias("lost_deals"),
    )
    closed = F.col("won_deals") + F.col("lost_deals")
    return counts.withColumn("win_rate", F.when(closed > 0, F.col("won_deals") / closed))


def open_deal_age_by_stage(deals: DataFrame) -> DataFrame:
    """Per clean funnel and stage label, the open deals and how many days they have
    waited since creation: mean, exact median and maximum, measured up to the newest
    creation day of the whole export (the day the export was taken, as far as the data
    tells).

    The newest day is one scalar from a global aggregate; the ages then need one
    aggregate keyed by funnel and stage, combined map-side. The median's buffer holds
    one count per distinct age, which is bounded by the days the export spans."""
    newest = deals.agg(F.max("day").alias("newest")).first()["newest"]
    open_rows = filter_status(deals, V.STATUS_OPEN)
    if newest is None:
        aged = open_rows.select("stage_name", "stage_detail", F.lit(None).cast("int").alias("age_days"))
    else:
        aged = open_rows.select("stage_name", "stage_detail", F.datediff(F.lit(newest), "day").alias("age_days"))
    return aged.groupBy("stage_name", "stage_detail").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.avg("age_days").alias("mean_age_days"),
        F.median("age_days").alias("median_age_days"),
        F.max("age_days").alias("max_age_days"),
    )


def loss_rate_by_funnel(rows: DataFrame, lost: str = V.STATUS_LOST) -> DataFrame:
    """Lost rows over all rows per raw funnel name, for funnels with a loss, with a
    percentage label such as ``12.5%``."""
    per_funnel = rows.groupBy("stage_name").agg(
        F.count(F.when(F.col("stage_status") == F.lit(lost), F.lit(1))).alias("_lost"),
        F.count(F.lit(1)).alias("_all"),
    )
    rates = per_funnel.filter(F.col("_lost") > 0).withColumn("loss_rate", F.col("_lost") / F.col("_all"))
    return rates.select("stage_name", "loss_rate", percent_label("_lost", "_all").alias("loss_label"))


def funnel_category_counts(rows: DataFrame) -> DataFrame:
    """Deals per funnel category and exact status."""
    return count_by(rows.select(funnel_category("stage_name").alias("category"), "stage_status"),
                    ["category", "stage_status"], "deals")


def stage_ordinal_order(rows: DataFrame) -> DataFrame:
    """Distinct (raw funnel, stage label) pairs ordered by the batch report's numeric
    ordinal, nulls last, ties by the pair's first export position."""
    pairs = (
        rows.filter(F.col("stage_detail").isNotNull())
        .groupBy("stage_name", "stage_detail")
        .agg(F.min("export_pos").alias("_first"))
        .withColumn("stage_detail_number", stage_ordinal("stage_name", "stage_detail"))
    )
    ordered = with_position(pairs, [F.col("stage_detail_number").asc_nulls_last(), F.col("_first").asc()])
    return ordered.select("stage_name", "stage_detail", "stage_detail_number", "position")


def stage_status_funnel_matrix(deals: DataFrame) -> DataFrame:
    """Deals per clean funnel, stage label and status, with each cell's fraction of its
    funnel's deals: the table behind a funnel-by-status heatmap."""
    cells = count_by(deals, ["stage_name", "stage_detail", "stage_status"], "deals")
    return with_group_share(cells, ["stage_name"], "deals", "funnel_share")


def run_loss_reasons_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_reasons_by_funnel(tables.deal_rows(spark, data_dir))


def run_status_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_stage_counts(tables.deal_rows(spark, data_dir))


def run_stage_share_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_share_by_status(tables.deal_rows(spark, data_dir))


def run_hours_to_win_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours_to_win_per_deal(tables.deal_rows(spark, data_dir))


def run_mean_hours_to_win(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_hours_to_win(tables.deal_rows(spark, data_dir))


def run_won_deal_cycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return won_deal_cycle_by_month(tables.deal_rows(spark, data_dir))


def run_cohort_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_outcomes_by_month(analysis_rows(tables.deal_rows(spark, data_dir)))


def run_open_deal_age_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_deal_age_by_stage(analysis_rows(tables.deal_rows(spark, data_dir)))


def run_loss_rate_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_rate_by_funnel(tables.deal_rows(spark, data_dir))


def run_funnel_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_category_counts(tables.deal_rows(spark, data_dir))


def run_stage_status_funnel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_status_funnel_matrix(analysis_rows(tables.deal_rows(spark, data_dir)))


def run_stage_ordinal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_ordinal_order(tables.deal_rows(spark, data_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_UNNUMBERED_FILTER = """NOT (coalesce(contains(stage_detail, 'CONTRATO'), false)
        OR coalesce(contains(stage_detail, 'CONTATO'), false)
        OR coalesce(contains(stage_detail, 'TYPEFORM'), false))"""

STATUS_STAGE_COUNTS_SQL = f"""
SELECT stage_status, stage_detail, count(*) AS total_by_stage FROM deal_rows
WHERE {_UNNUMBERED_FILTER} GROUP BY 1, 2
"""

STAGE_SHARE_BY_STATUS_SQL = f"""
WITH c AS ({STATUS_STAGE_COUNTS_SQL})
SELECT stage_status, stage_detail, total_by_stage,
       total_by_stage / sum(total_by_stage) OVER (PARTITION BY stage_status) AS percent_by_stage
FROM c
"""

_CATEGORY_SQL = """CASE WHEN coalesce(contains(stage_name, 'SERVICE'), false) THEN 'Service'
     WHEN coalesce(contains(stage_name, 'POS'), false) THEN 'POS' ELSE 'Ambulante Essencial' END"""

HOURS_TO_WIN_PER_DEAL_SQL = f"""
SELECT export_pos, {_CATEGORY_SQL} AS category,
       CAST(round_even((epoch_us(date_won) - epoch_us(date_created)) / 3600000000.0, 0) AS BIGINT) AS hours_to_win
FROM deal_rows WHERE stage_status = 'Ganho'
"""

MEAN_HOURS_TO_WIN_SQL = f"""
WITH h AS ({HOURS_TO_WIN_PER_DEAL_SQL})
SELECT category, CASE WHEN count(hours_to_win) = count(*) THEN avg(hours_to_win) END AS mean_hours
FROM h GROUP BY category
"""

WON_DEAL_CYCLE_BY_MONTH_SQL = f"""
WITH h AS (
  SELECT {_CATEGORY_SQL} AS category,
         date_trunc('month', CAST(timezone('UTC', date_created) AS DATE)) AS created_month,
         CAST(round_even((epoch_us(date_won) - epoch_us(date_created)) / 3600000000.0, 0) AS BIGINT) AS hours_to_win
  FROM deal_rows WHERE stage_status = 'Ganho' AND date_created IS NOT NULL
)
SELECT category, CAST(created_month AS DATE) AS created_month, count(*) AS won_deals,
       count(hours_to_win) AS timed_deals, avg(hours_to_win) AS mean_hours,
       CAST(median(hours_to_win) AS DOUBLE) AS median_hours
FROM h GROUP BY 1, 2
"""

COHORT_OUTCOMES_BY_MONTH_SQL = f"""
WITH {VALID_ROWS_SQL},
c AS (
  SELECT funnel AS stage_name, CAST(date_trunc('month', day) AS DATE) AS created_month, count(*) AS deals,
         count(*) FILTER (WHERE stage_status = 'Em andamento') AS open_deals,
         count(*) FILTER (WHERE stage_status = 'Ganho') AS won_deals,
         count(*) FILTER (WHERE stage_status = 'Perdido') AS lost_deals
  FROM valid GROUP BY 1, 2
)
SELECT *, CASE WHEN won_deals + lost_deals > 0 THEN won_deals / (won_deals + lost_deals) END AS win_rate FROM c
"""

OPEN_DEAL_AGE_BY_STAGE_SQL = f"""
WITH {VALID_ROWS_SQL},
a AS (
  SELECT funnel AS stage_name, stage_detail,
         date_diff('day', day, (SELECT max(day) FROM valid)) AS age_days
  FROM valid WHERE stage_status = 'Em andamento'
)
SELECT stage_name, stage_detail, count(*) AS open_deals, avg(age_days) AS mean_age_days,
       CAST(median(age_days) AS DOUBLE) AS median_age_days, CAST(max(age_days) AS INTEGER) AS max_age_days
FROM a GROUP BY 1, 2
"""

LOSS_RATE_BY_FUNNEL_SQL = """
WITH g AS (SELECT stage_name, count(*) FILTER (WHERE stage_status = 'Perdido') AS lost, count(*) AS n
           FROM deal_rows GROUP BY stage_name)
SELECT stage_name, lost / n AS loss_rate, printf('%.1f%%', round_even(100.0 * (lost / n), 1)) AS loss_label
FROM g WHERE lost > 0
"""

FUNNEL_CATEGORY_COUNTS_SQL = f"""
SELECT {_CATEGORY_SQL} AS category, stage_status, count(*) AS deals FROM deal_rows GROUP BY 1, 2
"""

STAGE_ORDINAL_ORDER_SQL = """
WITH p AS (SELECT stage_name, stage_detail, min(export_pos) AS f FROM deal_rows
           WHERE stage_detail IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, CASE WHEN coalesce(contains(stage_name, 'AMBULANTE ESSENCIAL'), false) THEN 2.0
                     ELSE TRY_CAST(substr(stage_detail, 1, 3) AS DOUBLE) END AS stage_detail_number FROM p)
SELECT stage_name, stage_detail, stage_detail_number,
       CAST(row_number() OVER (ORDER BY stage_detail_number NULLS LAST, f) AS INT) AS position
FROM o
"""

STAGE_STATUS_FUNNEL_MATRIX_SQL = f"""
WITH {VALID_ROWS_SQL},
c AS (SELECT funnel AS stage_name, stage_detail, stage_status, count(*) AS deals FROM valid GROUP BY 1, 2, 3)
SELECT stage_name, stage_detail, stage_status, deals, deals / sum(deals) OVER (PARTITION BY stage_name) AS funnel_share
FROM c
"""

LOSS_REASONS_BY_FUNNEL_SQL = """
SELECT regexp_replace(stage_name, '^[0-9]+[\\s\\p{Z}]*', '') AS stage_name, loss_reason, count(*) AS deals,
       count(*) / sum(count(*)) OVER (PARTITION BY regexp_replace(stage_name, '^[0-9]+[\\s\\p{Z}]*', '')) AS share
FROM deal_rows WHERE stage_status = 'Perdido'
GROUP BY 1, 2
"""
