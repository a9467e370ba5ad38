"""Stage series over date windows, daily lead counts and the stage catalog.

All windows are handled in one pass: a range join assigns each deal to every
window containing its UTC creation date, and the newest deal is then picked per
(window, client). Zero filling joins the counts to a catalog of expected stages,
which is a small table of stage labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.columns import clean_funnel, contains_any, utc_day
from dealscope.operators.dates import assign_date_windows, complete_windows, fill_missing
from dealscope.operators.filters import filter_funnel, filter_recent, filter_stage
from dealscope.operators.grouping import count_by, first_per_key
from dealscope.operators.latest import latest_per_client
from dealscope.operators.ordering import with_natural_position
from dealscope.operators.recode import recode_stages
from dealscope.plans.clients import COMMERCIAL_FUNNEL, LINE_ROWS_SQL, NATURAL_KEY_SQL
from dealscope.plans.prepare import VALID_ROWS_SQL, analysis_rows, line_deals
from dealscope.sources import tables

DASHBOARD_TODAY = date(2024, 6, 30)


def stage_catalog(line: DataFrame) -> DataFrame:
    """Each stage label once, with the funnel of its first deal in export order, numbered
    in natural stage order. A recoded label may belong to another funnel."""
    firsts = first_per_key(line, "stage_detail", ["stage_name"])
    return with_natural_position(firsts).select("stage_name", "stage_detail", "position")


def clients_per_window_stage(deals: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window, clients by the stage of their newest deal inside the window."""
    slim = deals.select("id", "day", "date_created", "export_pos", "stage_detail")
    in_windows = assign_date_windows(slim, windows, "day")
    newest = latest_per_client(in_windows, keys=("window_no", "id"))
    return count_by(newest, ["window_no", "stage_detail"], "total")


def window_stage_grid(catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Every (window_no, stage_detail) pair of the complete windows and the catalog: the
    rows a zero-filled series must show. The window numbers reach each label as one value
    computed by a subquery."""
    numbers = complete_windows(windows).select(F.collect_set("window_no").alias("numbers"))
    return catalog.select(F.explode(numbers.scalar()).alias("window_no"), "stage_detail")


def stage_series(line: DataFrame, windows: DataFrame, funnel: str | None) -> DataFrame:
    """Per complete window, one funnel's clients by the stage of their newest deal in the
    window; every catalog stage of the funnel appears, with 0 when empty. The catalog
    ignores the dates. ``None`` (the 'Geral' choice) takes every funnel and stage."""
    catalog = stage_catalog(line)
    if funnel is not None and funnel != V.ALL_FUNNELS:
        catalog = catalog.filter(F.col("stage_name") == F.lit(funnel))
    catalog = catalog.select("stage_detail")
    counts = clients_per_window_stage(filter_funnel(line, funnel), windows)
    filled = fill_missing(window_stage_grid(catalog, windows), counts, ["window_no", "stage_detail"], "total")
    numbered = with_natural_position(filled, partition=["window_no"])
    return numbered.select("window_no", "stage_detail", "total", "position")


def stage_series_sparse(deals: DataFrame, windows: DataFrame, recodes: DataFrame, map_name: str = "A") -> DataFrame:
    """Per complete window, clients by the stage of their newest deal of any status,
    labels recoded by a map; only stages with clients appear."""
    recoded = recode_stages(deals, recodes, map_name)
    return clients_per_window_stage(recoded, windows)


def stage_series_trimmed(deals: DataFrame, windows: DataFrame, recodes: DataFrame) -> DataFrame:
    """The sparse series after first dropping labels containing 5 or 6 anywhere."""
    trimmed = deals.filter(~contains_any("stage_detail", V.HIDDEN_STAGE_PREFIXES))
    return stage_series_sparse(trimmed, windows, recodes)


def daily_leads(line: DataFrame, today: date, days: int = 30, stage: str = V.LEADS_STAGE) -> DataFrame:
    """Open lead deals (not clients) per creation day, from ``days`` before today on."""
    leads = filter_recent(filter_stage(line, stage), today, days=days, column="day")
    return leads.groupBy(F.col("day").alias("date_created")).agg(F.count(F.lit(1)).alias("total_leads"))


def window_membership(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Every deal with each complete window containing its UTC creation date."""
    dated = rows.filter(F.col("date_created").isNotNull()).select("export_pos", "date_created", utc_day("date_created").alias("day"))
    return assign_date_windows(dated, windows, "day").select("export_pos", "window_no")


def deals_per_window(deals: DataFrame, windows: DataFrame) -> DataFrame:
    """Per complete window and funnel: deals created in the window and distinct clients."""
    slim = deals.select("id", "day", "date_created", "stage_name")
    in_windows = assign_date_windows(slim, windows, "day")
    return in_windows.groupBy("window_no", "stage_name").agg(
        F.count(F.lit(1)).alias("deals"), F.count_distinct("id").alias("clients")
    )


def daily_new_deals_by_funnel(deals: DataFrame) -> DataFrame:
    """Deals created per UTC day, funnel and exact status."""
    return deals.groupBy(F.col("day").alias("date_created"), "stage_name", "stage_status").agg(
        F.count(F.lit(1)).alias("deals")
    )


def _line(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_deals(tables.deal_rows(spark, data_dir), tables.stage_recodes(spark, data_dir), "B")


def run_stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_catalog(_line(spark, data_dir))


def run_stage_series(spark: SparkSession, data_dir: str, funnel: str = COMMERCIAL_FUNNEL) -> DataFrame:
    return stage_series(_line(spark, data_dir), tables.date_windows(spark, data_dir), funnel)


def run_stage_series_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = analysis_rows(tables.deal_rows(spark, data_dir))
    return stage_series_sparse(deals, tables.date_windows(spark, data_dir), tables.stage_recodes(spark, data_dir))


def run_stage_series_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = analysis_rows(tables.deal_rows(spark, data_dir))
    return stage_series_trimmed(deals, tables.date_windows(spark, data_dir), tables.stage_recodes(spark, data_dir))


def run_daily_leads(spark: SparkSession, data_dir: str, today: date = DASHBOARD_TODAY) -> DataFrame:
    return daily_leads(_line(spark, data_dir), today)


def run_window_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_membership(tables.deal_rows(spark, data_dir), tables.date_windows(spark, data_dir))


def run_deals_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = analysis_rows(tables.deal_rows(spark, data_dir))
    return deals_per_window(deals, tables.date_windows(spark, data_dir))


def run_daily_new_deals_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_new_deals_by_funnel(analysis_rows(tables.deal_rows(spark, data_dir)))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_WINDOWS_SQL = "wins AS (SELECT * FROM date_windows WHERE start_date IS NOT NULL AND end_date IS NOT NULL)"

STAGE_CATALOG_SQL = f"""
WITH {VALID_ROWS_SQL}, {LINE_ROWS_SQL},
firsts AS (SELECT stage_detail, arg_min(funnel, export_pos) AS stage_name FROM line GROUP BY stage_detail)
SELECT stage_name, stage_detail,
       CAST(row_number() OVER (ORDER BY {NATURAL_KEY_SQL.format(c='stage_detail')}, stage_detail) AS INT) AS position
FROM firsts
"""

STAGE_SERIES_SQL = f"""
WITH {VALID_ROWS_SQL}, {LINE_ROWS_SQL}, {_WINDOWS_SQL},
cat AS (SELECT stage_detail FROM line GROUP BY stage_detail HAVING arg_min(funnel, export_pos) = 'COMERCIAL'),
inwin AS (SELECT w.window_no, l.* FROM line l JOIN wins w ON l.day BETWEEN w.start_date AND w.end_date
          WHERE l.funnel = 'COMERCIAL' AND l.id IS NOT NULL),
newest AS (SELECT * FROM inwin
           QUALIFY row_number() OVER (PARTITION BY window_no, id ORDER BY day DESC, export_pos) = 1),
counts AS (SELECT window_no, stage_detail, count(*) AS total FROM newest GROUP BY 1, 2),
grid AS (SELECT w.window_no, c.stage_detail FROM wins w CROSS JOIN cat c)
SELECT g.window_no, g.stage_detail, coalesce(c.total, 0) AS total,
       CAST(row_number() OVER (PARTITION BY g.window_no
            ORDER BY {NATURAL_KEY_SQL.format(c='g.stage_detail')}, g.stage_detail) AS INT) AS position
FROM grid g LEFT JOIN counts c USING (window_no, stage_detail)
"""

_SPARSE_TEMPLATE = """
WITH {valid}, {wins},
src AS (SELECT v.* REPLACE (coalesce(r.to_label, v.stage_detail) AS stage_detail)
        FROM valid v LEFT JOIN (SELECT from_label, min_by(to_label, recode_id) AS to_label
                                FROM stage_recodes WHERE map_name = 'A' GROUP BY from_label) r
        ON v.stage_detail = r.from_label
        WHERE {extra}),
inwin AS (SELECT w.window_no, s.* FROM src s JOIN wins w ON s.day BETWEEN w.start_date AND w.end_date
          WHERE s.id IS NOT NULL),
newest AS (SELECT * FROM inwin
           QUALIFY row_number() OVER (PARTITION BY window_no, id ORDER BY day DESC, export_pos) = 1)
SELECT window_no, stage_detail, count(*) AS total FROM newest GROUP BY 1, 2
"""

STAGE_SERIES_SPARSE_SQL = _SPARSE_TEMPLATE.format(valid=VALID_ROWS_SQL, wins=_WINDOWS_SQL, extra="true")
STAGE_SERIES_TRIMMED_SQL = _SPARSE_TEMPLATE.format(
    valid=VALID_ROWS_SQL,
    wins=_WINDOWS_SQL,
    extra="NOT (contains(v.stage_detail, '5') OR contains(v.stage_detail, '6'))",
)

DAILY_LEADS_SQL = f"""
WITH {VALID_ROWS_SQL}, {LINE_ROWS_SQL}
SELECT day AS date_created, count(*) AS total_leads FROM line
WHERE stage_detail = '1.1 LEADS' AND day >= DATE '2024-06-30' - INTERVAL 30 DAY
GROUP BY day
"""

WINDOW_MEMBERSHIP_SQL = f"""
WITH {_WINDOWS_SQL}
SELECT d.export_pos, w.window_no FROM deal_rows d
JOIN wins w ON CAST(timezone('UTC', d.date_created) AS DATE) BETWEEN w.start_date AND w.end_date
"""

DEALS_PER_WINDOW_SQL = f"""
WITH {VALID_ROWS_SQL}, {_WINDOWS_SQL}
SELECT w.window_no, v.funnel AS stage_name, count(*) AS deals, count(DISTINCT v.id) AS clients
FROM valid v JOIN wins w ON v.day BETWEEN w.start_date AND w.end_date
GROUP BY 1, 2
"""

DAILY_NEW_DEALS_BY_FUNNEL_SQL = f"""
WITH {VALID_ROWS_SQL}
SELECT day AS date_created, funnel AS stage_name, stage_status, count(*) AS deals FROM valid GROUP BY 1, 2, 3
"""
