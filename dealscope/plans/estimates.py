"""Approximate reports for very large exports.

Distinct clients are estimated with HyperLogLog++ sketches and win-time quantiles
with Greenwald-Khanna summaries. Both are aggregate buffers of fixed size that
merge map-side, so a funnel or day holding most deals costs no more than any other
and nothing is gathered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.columns import client_id, funnel_category, hours_between, utc_day
from dealscope.operators.filters import filter_status
from dealscope.plans.prepare import analysis_rows
from dealscope import vocabulary as V
from dealscope.sources import tables

# Relative standard deviation of the distinct-count sketches; about 1% keeps almost
# every estimate well within a 5% error.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error of at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_clients_by_funnel(deals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients per funnel, over deals of every status. Funnels whose
    deals have no client still appear, with 0."""
    return deals.groupBy("stage_name").agg(F.approx_count_distinct("id", rsd).alias("clients"))


def approx_daily_active_clients(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients creating a deal per UTC creation day."""
    owned = rows.filter(F.col("date_created").isNotNull()).select(
        utc_day("date_created").alias("date_created"), client_id().alias("id")
    ).filter(F.col("id").isNotNull())
    return owned.groupBy("date_created").agg(F.approx_count_distinct("id", rsd).alias("clients"))


def approx_hours_to_win_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 90th percentile of exact hours to win per funnel category."""
    won = filter_status(rows, V.STATUS_WON).filter(
        F.col("date_created").isNotNull() & F.col("date_won").isNotNull()
    )
    hours = won.select(
        funnel_category("stage_name").alias("category"), hours_between("date_created", "date_won").alias("hours")
    )
    q = F.percentile_approx("hours", list(QUANTILES), accuracy)
    per_cat = hours.groupBy("category").agg(q.alias("_q"))
    return per_cat.select(
        "category",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def run_approx_clients_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_clients_by_funnel(analysis_rows(tables.deal_rows(spark, data_dir)))


def run_approx_daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_clients(tables.deal_rows(spark, data_dir))


def run_approx_hours_to_win_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hours_to_win_quantiles(tables.deal_rows(spark, data_dir))


# Exact counterparts (DuckDB) that the tests hold the estimates against.
EXACT_CLIENTS_BY_FUNNEL_SQL = """
SELECT regexp_replace(stage_name, '^[0-9]+[\\s\\p{Z}]*', '') AS stage_name,
       count(DISTINCT coalesce(person, organization)) AS clients
FROM deal_rows
WHERE stage_detail IS NOT NULL AND stage_name IS NOT NULL AND stage_status IS NOT NULL AND date_created IS NOT NULL
GROUP BY 1
"""

EXACT_DAILY_ACTIVE_CLIENTS_SQL = """
SELECT CAST(timezone('UTC', date_created) AS DATE) AS date_created,
       count(DISTINCT coalesce(person, organization)) AS clients
FROM deal_rows WHERE date_created IS NOT NULL AND coalesce(person, organization) IS NOT NULL
GROUP BY 1
"""

WON_HOURS_SQL = """
SELECT CASE WHEN coalesce(contains(stage_name, 'SERVICE'), false) THEN 'Service'
            WHEN coalesce(contains(stage_name, 'POS'), false) THEN 'POS' ELSE 'Ambulante Essencial' END AS category,
       (epoch_us(date_won) - epoch_us(date_created)) / 3600000000.0 AS hours
FROM deal_rows WHERE stage_status = 'Ganho' AND date_created IS NOT NULL AND date_won IS NOT NULL
"""
