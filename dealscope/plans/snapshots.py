"""Snapshots of the analysis app: newest rows per client, funnel or stage, with ties.

Per-funnel and per-stage snapshots never partition deal rows by funnel or stage
(there are few of them and one may hold most deals). They aggregate the count and
the newest time per label, combining map-side, and join that small table back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.filters import filter_created, filter_funnel, filter_recent
from dealscope.operators.grouping import attach_group_aggregates, count_by, with_group_count
from dealscope.operators.latest import latest_per_client, latest_with_ties
from dealscope.plans.clients import COMMERCIAL_FUNNEL
from dealscope.plans.prepare import VALID_ROWS_SQL, owned_deals
from dealscope.plans.series import DASHBOARD_TODAY
from dealscope.session import materialize
from dealscope.sources import tables

SNAPSHOT_CUTOFF = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)


def latest_deal_per_client(owned: DataFrame) -> DataFrame:
    """Exactly one row per client: the newest by UTC creation day, the first in export
    order among deals of that day (the time of day does not break the tie)."""
    newest = latest_per_client(owned, ("id",), "day", "export_pos")
    return newest.select("id", "export_pos", "stage_detail", "stage_status", F.col("day").alias("date_created"))


def latest_deals_with_ties(owned: DataFrame) -> DataFrame:
    """Every row at its client's newest creation time (to the microsecond), ties kept."""
    return latest_with_ties(owned, ("id",), "date_created").select("export_pos", "id", "date_created")


def latest_deals_by_day_with_ties(owned: DataFrame) -> DataFrame:
    """Every row on its client's newest UTC creation day, all deals of that day kept."""
    newest = latest_with_ties(owned, ("id",), "day")
    return newest.select("export_pos", "id", F.col("day").alias("date_created"))


def latest_with_funnel_count(owned: DataFrame) -> DataFrame:
    """Each client's rows at their newest time (ties kept), each with the number of such
    rows in its funnel."""
    slim = owned.select("id", "date_created", "export_pos", "stage_name", "stage_number")
    newest = materialize(latest_with_ties(slim, ("id",), "date_created"))
    counted = with_group_count(newest, ["stage_name"], "stage_count")
    return counted.select("export_pos", "stage_name", "date_created", "stage_count", "stage_number")


def latest_with_stage_count(owned: DataFrame) -> DataFrame:
    """Each client's rows at their newest time (ties kept), each with the number of such
    rows sharing its stage label across funnels."""
    slim = owned.select("id", "date_created", "export_pos", "stage_name", "stage_detail")
    newest = materialize(latest_with_ties(slim, ("id",), "date_created"))
    counted = with_group_count(newest, ["stage_detail"], "stage_count")
    return counted.select("export_pos", "stage_name", "stage_detail", "date_created", "stage_count")


def _snapshot(rows: DataFrame, label_col: str, count_name: str) -> DataFrame:
    """Rows at their label's newest time, with the label's row count (of ``rows``)."""
    labelled = rows.withColumn("label", F.col(label_col))
    with_aggs = attach_group_aggregates(
        labelled, ["label"], F.count(F.lit(1)).alias(count_name), F.max("date_created").alias("_newest")
    )
    newest = with_aggs.filter(F.col("date_created") == F.col("_newest"))
    return newest.select("export_pos", "label", "date_created", count_name, "stage_number")


def _tied_snapshot(rows: DataFrame, label_col: str) -> DataFrame:
    """Rows at their label's newest time, counting only the rows tied at that time."""
    labelled = rows.withColumn("label", F.col(label_col))
    with_max = attach_group_aggregates(labelled, ["label"], F.max("date_created").alias("_newest"))
    newest = with_max.filter(F.col("date_created") == F.col("_newest"))
    counted = with_group_count(newest, ["label"], "today_count")
    return counted.select("export_pos", "label", "date_created", "today_count", "stage_number")


def funnel_snapshot_as_of(owned: DataFrame, cutoff: datetime) -> DataFrame:
    """Per funnel, deals created up to the cutoff (inclusive), reported on the funnel's
    newest qualifying rows with their count. No client deduplication."""
    return _snapshot(filter_created(owned, end=cutoff), "stage_name", "stage_count")


def stage_snapshot_as_of(owned: DataFrame, cutoff: datetime, funnel: str) -> DataFrame:
    """Per stage of one funnel, deals created up to the cutoff, on the stage's newest rows."""
    return _snapshot(filter_funnel(filter_created(owned, end=cutoff), funnel), "stage_detail", "stage_count")


def funnel_snapshot_current(owned: DataFrame) -> DataFrame:
    """Per funnel, the rows at its newest creation time, counting only those tied rows."""
    return _tied_snapshot(owned, "stage_name")


def stage_snapshot_current(owned: DataFrame, funnel: str) -> DataFrame:
    """Per stage of one funnel, the all-time deal count reported on the stage's newest rows."""
    return _snapshot(filter_funnel(owned, funnel), "stage_detail", "today_count")


def compare_snapshots(as_of: DataFrame, current: DataFrame) -> DataFrame:
    """Pair each as-of row with every current row of its label (left join; ties multiply),
    in long form: one ``stage_count`` and one ``today_count`` row per pair."""
    left = as_of.select("label", F.col("date_created").alias("date_created_as_of"), "stage_count")
    right = current.select(
        F.col("label").alias("_label"), F.col("date_created").alias("date_created_current"), "today_count"
    )
    paired = left.join(right, F.col("label") == F.col("_label"), "left").drop("_label")
    return paired.unpivot(
        ["label", "date_created_as_of", "date_created_current"], ["stage_count", "today_count"], "count_type", "count_value"
    )


def recent_members_by_stage(owned: DataFrame, today: date, months: int = 1) -> DataFrame:
    """Since ``months`` calendar months before today, the deals on each client's newest
    creation day, counted per stage; a client with two deals that day counts twice."""
    recent = filter_recent(owned, today, months=months, column="day")
    newest = latest_with_ties(recent, ("id",), "day")
    return count_by(newest, ["stage_detail"], "total_members")


def _owned(spark: SparkSession, data_dir: str) -> DataFrame:
    return owned_deals(tables.deal_rows(spark, data_dir))


def run_latest_deal_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_deal_per_client(owned_deals(tables.deal_rows(spark, data_dir)))


def run_latest_deals_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_deals_with_ties(owned_deals(tables.deal_rows(spark, data_dir)))


def run_latest_deals_by_day_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_deals_by_day_with_ties(owned_deals(tables.deal_rows(spark, data_dir)))


def run_latest_with_funnel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_with_funnel_count(_owned(spark, data_dir))


def run_latest_with_stage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_with_stage_count(_owned(spark, data_dir))


def run_funnel_snapshot_as_of(spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    return funnel_snapshot_as_of(_owned(spark, data_dir), cutoff)


def run_stage_snapshot_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF, funnel: str = COMMERCIAL_FUNNEL
) -> DataFrame:
    return stage_snapshot_as_of(_owned(spark, data_dir), cutoff, funnel)


def run_funnel_snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_snapshot_current(_owned(spark, data_dir))


def run_stage_snapshot_current(spark: SparkSession, data_dir: str, funnel: str = COMMERCIAL_FUNNEL) -> DataFrame:
    return stage_snapshot_current(_owned(spark, data_dir), funnel)


def run_compare_funnel_snapshots(spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    owned = _owned(spark, data_dir)
    return compare_snapshots(funnel_snapshot_as_of(owned, cutoff), funnel_snapshot_current(owned))


def run_compare_stage_snapshots(
    spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOT_CUTOFF, funnel: str = COMMERCIAL_FUNNEL
) -> DataFrame:
    owned = _owned(spark, data_dir)
    return compare_snapshots(stage_snapshot_as_of(owned, cutoff, funnel), stage_snapshot_current(owned, funnel))


def run_recent_members_by_stage(spark: SparkSession, data_dir: str, today: date = DASHBOARD_TODAY) -> DataFrame:
    return recent_members_by_stage(_owned(spark, data_dir), today)


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_OWNED = f"WITH {VALID_ROWS_SQL}, owned AS (SELECT * FROM valid WHERE id IS NOT NULL)"
_NEWEST_BY_CLIENT = "newest AS (SELECT * FROM owned QUALIFY rank() OVER (PARTITION BY id ORDER BY date_created DESC) = 1)"

LATEST_WITH_FUNNEL_COUNT_SQL = f"""{_OWNED}, {_NEWEST_BY_CLIENT}
SELECT export_pos, funnel AS stage_name, date_created, count(*) OVER (PARTITION BY funnel) AS stage_count, stage_number
FROM newest
"""

LATEST_WITH_STAGE_COUNT_SQL = f"""{_OWNED}, {_NEWEST_BY_CLIENT}
SELECT export_pos, funnel AS stage_name, stage_detail, date_created,
       count(*) OVER (PARTITION BY stage_detail) AS stage_count
FROM newest
"""

_SNAPSHOT_TEMPLATE = """{owned},
kept AS (SELECT *, {label} AS label FROM owned WHERE {where}),
agg AS (SELECT label, count(*) AS n, max(date_created) AS m FROM kept GROUP BY label)
SELECT k.export_pos, k.label, k.date_created, a.n AS {count_name}, k.stage_number
FROM kept k JOIN agg a ON k.label = a.label AND k.date_created = a.m
"""

FUNNEL_SNAPSHOT_AS_OF_SQL = _SNAPSHOT_TEMPLATE.format(
    owned=_OWNED, label="funnel", where="date_created <= TIMESTAMPTZ '2024-04-01 00:00:00+00'", count_name="stage_count"
)
STAGE_SNAPSHOT_AS_OF_SQL = _SNAPSHOT_TEMPLATE.format(
    owned=_OWNED,
    label="stage_detail",
    where="date_created <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND funnel = 'COMERCIAL'",
    count_name="stage_count",
)
STAGE_SNAPSHOT_CURRENT_SQL = _SNAPSHOT_TEMPLATE.format(
    owned=_OWNED, label="stage_detail", where="funnel = 'COMERCIAL'", count_name="today_count"
)

FUNNEL_SNAPSHOT_CURRENT_SQL = f"""{_OWNED},
newest AS (SELECT *, funnel AS label FROM owned QUALIFY rank() OVER (PARTITION BY funnel ORDER BY date_created DESC) = 1)
SELECT export_pos, label, date_created, count(*) OVER (PARTITION BY label) AS today_count, stage_number FROM newest
"""


def _compare_sql(left: str, right: str) -> str:
    return f"""
WITH l AS ({left}), r AS ({right}),
p AS (SELECT l.label, l.date_created AS date_created_as_of, r.date_created AS date_created_current,
             l.stage_count, r.today_count FROM l LEFT JOIN r ON l.label = r.label)
SELECT label, date_created_as_of, date_created_current, 'stage_count' AS count_type, stage_count AS count_value FROM p
UNION ALL
SELECT label, date_created_as_of, date_created_current, 'today_count', today_count FROM p
"""


COMPARE_FUNNEL_SNAPSHOTS_SQL = _compare_sql(FUNNEL_SNAPSHOT_AS_OF_SQL, FUNNEL_SNAPSHOT_CURRENT_SQL)
COMPARE_STAGE_SNAPSHOTS_SQL = _compare_sql(STAGE_SNAPSHOT_AS_OF_SQL, STAGE_SNAPSHOT_CURRENT_SQL)

RECENT_MEMBERS_BY_STAGE_SQL = f"""{_OWNED},
recent AS (SELECT * FROM owned WHERE day >= DATE '2024-05-30'),
newest AS (SELECT * FROM recent QUALIFY rank() OVER (PARTITION BY id ORDER BY day DESC) = 1)
SELECT stage_detail, count(*) AS total_members FROM newest GROUP BY stage_detail
"""

LATEST_DEAL_PER_CLIENT_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT id, export_pos, stage_detail, stage_status, day AS date_created
FROM valid WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, export_pos) = 1
"""

LATEST_DEALS_WITH_TIES_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT export_pos, id, date_created
FROM valid WHERE id IS NOT NULL
QUALIFY date_created = max(date_created) OVER (PARTITION BY id)
"""

LATEST_DEALS_BY_DAY_WITH_TIES_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT export_pos, id, day AS date_created
FROM valid WHERE id IS NOT NULL
QUALIFY day = max(day) OVER (PARTITION BY id)
"""
