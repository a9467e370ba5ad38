"""Where clients stand: each client counted once, at their newest deal.

The newest deal is picked with a rank-one window partitioned by client (see
``operators.latest``); the count that follows is a small aggregate. Status and
date filters come before the pick; the funnel filter comes after it in
``clients_by_stage`` and before it in ``stage_occupancy``, which changes the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.columns import contains_any
from dealscope.operators.filters import drop_ownerless, filter_funnel, filter_segment
from dealscope.operators.grouping import first_appearance, value_counts
from dealscope.operators.latest import latest_per_client
from dealscope.operators.ordering import with_natural_position, with_position
from dealscope.operators.recode import recode_stages
from dealscope.plans.prepare import VALID_ROWS_SQL, analysis_rows, line_deals, open_deals, owned_deals
from dealscope.sources import tables

COMMERCIAL_FUNNEL = "COMERCIAL"


def clients_by_funnel(open_rows: DataFrame) -> DataFrame:
    """Clients per funnel of their newest open deal; sums to the number of clients."""
    newest = latest_per_client(open_rows.select("id", "day", "export_pos", "stage_name"))
    return newest.groupBy("stage_name").agg(F.count(F.lit(1)).alias("client_count"))


def clients_by_stage(open_rows: DataFrame, funnel: str) -> DataFrame:
    """One funnel's clients by the stage of their newest open deal (picked across all
    funnels, then filtered), numbered in natural stage order."""
    newest = latest_per_client(open_rows.select("id", "day", "export_pos", "stage_name", "stage_detail"))
    counts = value_counts(filter_funnel(newest, funnel), "stage_detail", "client_count")
    return with_natural_position(counts)


def stage_occupancy(open_rows: DataFrame, funnel: str) -> DataFrame:
    """Per stage of one funnel, clients whose newest open deal within that funnel sits
    there; at every stage at least the ``clients_by_stage`` count."""
    in_funnel = filter_funnel(open_rows.select("id", "day", "export_pos", "stage_name", "stage_detail"), funnel)
    counts = value_counts(latest_per_client(in_funnel), "stage_detail", "count")
    return with_natural_position(counts)


def segment_stage_counts(rows: DataFrame, excluded: tuple[str, ...] = ("1",)) -> DataFrame:
    """Segment clients by the stage of their newest segment deal, then labels containing
    any excluded text are dropped."""
    seg = filter_segment(rows.select("id", "day", "export_pos", "stage_name", "stage_detail", "description"))
    newest = latest_per_client(seg)
    kept = newest.filter(~contains_any("stage_detail", excluded))
    return value_counts(kept, "stage_detail", "count")


def funnel_options_sorted(line: DataFrame, exclude: tuple[str, ...] = (V.SPECIAL_FUNNEL,)) -> DataFrame:
    """'Geral' first, then the distinct funnels ascending by code point, without ``exclude``."""
    funnels = line.select("stage_name").filter(~F.col("stage_name").isin(*exclude)).distinct()
    numbered = with_position(funnels, [F.col("stage_name").asc()], start=2)
    head = line.sparkSession.createDataFrame([(V.ALL_FUNNELS, 1)], "stage_name string, position int")
    return head.unionByName(numbered)


def funnel_options_by_appearance(owned: DataFrame) -> DataFrame:
    """'Geral' first, then every funnel by the smallest export position at which it occurs."""
    firsts = first_appearance(owned, "stage_name")
    numbered = with_position(firsts, [F.col("first_pos").asc(), F.col("stage_name").asc()], start=2).drop("first_pos")
    head = owned.sparkSession.createDataFrame([(V.ALL_FUNNELS, 1)], "stage_name string, position int")
    return head.unionByName(numbered)


def clients_in_multiple_funnels(open_rows: DataFrame) -> DataFrame:
    """Histogram of clients by how many distinct funnels hold their open deals.

    Distinct (client, funnel) pairs are found first, which combines map-side, so a
    client with very many deals still reduces to a few pairs before the count."""
    pairs = drop_ownerless(open_rows).select("id", "stage_name").distinct()
    per_client = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("funnels"))
    return per_client.groupBy("funnels").agg(F.count(F.lit(1)).alias("clients"))


def top_clients_by_open_deals(open_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with the most open deals (ties by smaller id), ranked from 1,
    with the funnel of each one's newest open deal.

    Deals are counted first; funnels are then looked up only among the deals of those ``k``
    clients, so that no text goes through the aggregate over all clients."""
    owned_open = drop_ownerless(open_rows)
    most = [F.col("open_deals").desc(), F.col("id").asc()]
    top = owned_open.groupBy("id").agg(F.count(F.lit(1)).alias("open_deals")).orderBy(*most).limit(k)
    newest = F.min_by(F.col("stage_name"), F.struct(-F.unix_date("day"), F.col("export_pos")))
    # Spark knows from the limit how small this side is, and broadcasts it.
    top = owned_open.join(top, "id").groupBy("id", "open_deals").agg(newest.alias("newest_funnel"))
    return with_position(top, most, name="rank").select("rank", "id", "open_deals", "newest_funnel")


def run_clients_by_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients_by_funnel(open_deals(tables.deal_rows(spark, data_dir)))


def run_clients_by_stage(spark: SparkSession, data_dir: str, funnel: str = COMMERCIAL_FUNNEL) -> DataFrame:
    return clients_by_stage(open_deals(tables.deal_rows(spark, data_dir)), funnel)


def run_stage_occupancy(spark: SparkSession, data_dir: str, funnel: str = COMMERCIAL_FUNNEL) -> DataFrame:
    return stage_occupancy(open_deals(tables.deal_rows(spark, data_dir)), funnel)


def run_segment_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_stage_counts(open_deals(tables.deal_rows(spark, data_dir)))


def run_segment_stage_counts_all_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_stage_counts(analysis_rows(tables.deal_rows(spark, data_dir)))


def run_segment_stage_counts_recoded(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = analysis_rows(tables.deal_rows(spark, data_dir))
    recoded = recode_stages(rows, tables.stage_recodes(spark, data_dir), "A")
    return segment_stage_counts(recoded)


def run_funnel_options_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    line = line_deals(tables.deal_rows(spark, data_dir), tables.stage_recodes(spark, data_dir), "B")
    return funnel_options_sorted(line)


def run_funnel_options_by_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_options_by_appearance(owned_deals(tables.deal_rows(spark, data_dir)))


def run_clients_in_multiple_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients_in_multiple_funnels(open_deals(tables.deal_rows(spark, data_dir)))


def run_top_clients_by_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clients_by_open_deals(open_deals(tables.deal_rows(spark, data_dir)))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
NATURAL_KEY_SQL = """list_transform(string_split(split_part({c}, ' ', 1), '.'),
    lambda p: CASE WHEN regexp_full_match(p, '[0-9]+') THEN CAST(p AS DECIMAL(38,0)) ELSE 0 END)"""

_NEWEST_OPEN = f"""
WITH {VALID_ROWS_SQL},
open_rows AS (SELECT * FROM valid WHERE stage_status = 'Em andamento' AND id IS NOT NULL),
newest AS (
  SELECT * FROM open_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, export_pos) = 1
)"""

CLIENTS_BY_FUNNEL_SQL = f"""{_NEWEST_OPEN}
SELECT funnel AS stage_name, count(*) AS client_count FROM newest GROUP BY funnel
"""

CLIENTS_BY_STAGE_SQL = f"""{_NEWEST_OPEN},
counts AS (SELECT stage_detail, count(*) AS client_count FROM newest
           WHERE funnel = 'COMERCIAL' GROUP BY stage_detail)
SELECT stage_detail, client_count,
       CAST(row_number() OVER (ORDER BY {NATURAL_KEY_SQL.format(c='stage_detail')}, stage_detail) AS INT) AS position
FROM counts
"""

STAGE_OCCUPANCY_SQL = f"""
WITH {VALID_ROWS_SQL},
open_rows AS (SELECT * FROM valid WHERE stage_status = 'Em andamento' AND id IS NOT NULL
              AND funnel = 'COMERCIAL'),
newest AS (SELECT * FROM open_rows
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, export_pos) = 1),
counts AS (SELECT stage_detail, count(*) AS count FROM newest GROUP BY stage_detail)
SELECT stage_detail, count,
       CAST(row_number() OVER (ORDER BY {NATURAL_KEY_SQL.format(c='stage_detail')}, stage_detail) AS INT) AS position
FROM counts
"""

_SEGMENT_TEMPLATE = """
WITH {valid},
src AS ({source}),
seg AS (SELECT * FROM src WHERE id IS NOT NULL
        AND (funnel = 'AMBULANTE ESSENCIAL' OR coalesce(contains(description, 'CA'), false))),
newest AS (SELECT * FROM seg
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC, export_pos) = 1)
SELECT stage_detail, count(*) AS count FROM newest
WHERE NOT coalesce(contains(stage_detail, '1'), false)
GROUP BY stage_detail
"""

SEGMENT_STAGE_COUNTS_SQL = _SEGMENT_TEMPLATE.format(
    valid=VALID_ROWS_SQL, source="SELECT * FROM valid WHERE stage_status = 'Em andamento'"
)
SEGMENT_STAGE_COUNTS_ALL_STATUSES_SQL = _SEGMENT_TEMPLATE.format(valid=VALID_ROWS_SQL, source="SELECT * FROM valid")
SEGMENT_STAGE_COUNTS_RECODED_SQL = _SEGMENT_TEMPLATE.format(
    valid=VALID_ROWS_SQL,
    source="""SELECT v.* REPLACE (coalesce(r.to_label, v.stage_detail) AS stage_detail)
              FROM valid v LEFT JOIN (SELECT from_label, min_by(to_label, recode_id) AS to_label
                                      FROM stage_recodes WHERE map_name = 'A' GROUP BY from_label) r
              ON v.stage_detail = r.from_label""",
)

LINE_ROWS_SQL = """
line AS (
  SELECT v.* REPLACE (coalesce(r.to_label, v.stage_detail) AS stage_detail)
  FROM valid v LEFT JOIN (SELECT from_label, min_by(to_label, recode_id) AS to_label
                          FROM stage_recodes WHERE map_name = 'B' GROUP BY from_label) r
  ON v.stage_detail = r.from_label
  WHERE v.stage_status = 'Em andamento'
    AND NOT (starts_with(coalesce(r.to_label, v.stage_detail), '5')
             OR starts_with(coalesce(r.to_label, v.stage_detail), '6'))
)"""

FUNNEL_OPTIONS_SORTED_SQL = f"""
WITH {VALID_ROWS_SQL}, {LINE_ROWS_SQL},
funnels AS (SELECT DISTINCT funnel FROM line WHERE funnel <> 'AMBULANTE ESSENCIAL')
SELECT 'Geral' AS stage_name, 1 AS position
UNION ALL
SELECT funnel, CAST(1 + row_number() OVER (ORDER BY funnel) AS INT) FROM funnels
"""

FUNNEL_OPTIONS_BY_APPEARANCE_SQL = f"""
WITH {VALID_ROWS_SQL},
firsts AS (SELECT funnel, min(export_pos) AS p FROM valid WHERE id IS NOT NULL GROUP BY funnel)
SELECT 'Geral' AS stage_name, 1 AS position
UNION ALL
SELECT funnel, CAST(1 + row_number() OVER (ORDER BY p, funnel) AS INT) FROM firsts
"""

CLIENTS_IN_MULTIPLE_FUNNELS_SQL = f"""
WITH {VALID_ROWS_SQL},
per_client AS (SELECT id, count(DISTINCT funnel) AS funnels FROM valid
               WHERE stage_status = 'Em andamento' AND id IS NOT NULL GROUP BY id)
SELECT funnels, count(*) AS clients FROM per_client GROUP BY funnels
"""

TOP_CLIENTS_BY_OPEN_DEALS_SQL = f"""
WITH {VALID_ROWS_SQL},
open_rows AS (SELECT * FROM valid WHERE stage_status = 'Em andamento' AND id IS NOT NULL),
per_client AS (
  SELECT id, count(*) AS open_deals,
         arg_min(funnel, (-CAST(epoch(day) AS BIGINT), export_pos)) AS newest_funnel
  FROM open_rows GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY open_deals DESC, id) AS INT) AS rank, id, open_deals, newest_funnel
FROM per_client ORDER BY open_deals DESC, id LIMIT 100
"""
