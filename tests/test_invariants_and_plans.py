"""Invariants between reports, independence from partitioning, and plan shapes:
no Python evaluation in batch reports, pruned scans, pre-shuffle top-1 limits and
no deal-level window keyed by funnel or stage."""

from __future__ import annotations

from conftest import duck_query, norm_rows, sf_dir, spark_rows
from dealscope.plans import clients, outcomes, prepare, snapshots
from dealscope.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_sums_to_clients_with_an_open_deal(spark):
    data = sf_dir("sf0.01")
    total = sum(r.client_count for r in clients.run_clients_by_funnel(spark, data).collect())
    open_rows = prepare.open_deals(tables.deal_rows(spark, data))
    assert total == open_rows.filter("id IS NOT NULL").select("id").distinct().count()


def test_stage_view_sums_to_funnel_row_and_occupancy_dominates(spark):
    data = sf_dir("sf0.01")
    funnel_row = {r.stage_name: r.client_count for r in clients.run_clients_by_funnel(spark, data).collect()}["COMERCIAL"]
    by_stage = {r.stage_detail: r.client_count for r in clients.run_clients_by_stage(spark, data).collect()}
    assert sum(by_stage.values()) == funnel_row
    occ = {r.stage_detail: r["count"] for r in clients.run_stage_occupancy(spark, data).collect()}
    assert all(occ.get(k, 0) >= v for k, v in by_stage.items())


def test_shares_sum_to_one_per_status(spark):
    rows = outcomes.run_stage_share_by_status(spark, sf_dir("odd")).collect()
    sums: dict = {}
    for r in rows:
        sums[r.stage_status] = sums.get(r.stage_status, 0.0) + r.percent_by_stage
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_repartitioning_changes_no_result(spark):
    rows = tables.deal_rows(spark, sf_dir("odd"))
    a = clients.clients_by_funnel(prepare.open_deals(rows))
    b = clients.clients_by_funnel(prepare.open_deals(rows.repartition(13, "title")))
    assert norm_rows(spark_rows(a)) == norm_rows(spark_rows(b))
    c = snapshots.latest_with_funnel_count(prepare.owned_deals(rows.repartition(5)))
    d = snapshots.latest_with_funnel_count(prepare.owned_deals(rows))
    assert norm_rows(spark_rows(c)) == norm_rows(spark_rows(d))


def test_flagship_plan_prunes_columns_and_limits_before_the_shuffle(spark):
    df = clients.run_clients_by_funnel(spark, sf_dir("sf0.01"))
    df.collect()
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("description" not in line and "title" not in line for line in read)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_snapshots_never_window_deals_by_funnel(spark):
    df = snapshots.run_funnel_snapshot_as_of(spark, sf_dir("sf0.01"))
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in logical


def test_reports_have_no_python_evaluation(spark):
    data = sf_dir("sf0.001")
    for run in (clients.run_segment_stage_counts, outcomes.run_mean_hours_to_win, snapshots.run_compare_funnel_snapshots):
        text = run(spark, data)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_sql_helper_reads_all_tables():
    cols, rows = duck_query("SELECT count(*) FROM deal_rows", sf_dir("sf0.001"))
    assert rows[0][0] > 0


def test_selection_views_equal_their_reports(spark, tmp_path):
    from dealscope.plans import dashboard, series

    data = sf_dir("odd")
    rows, recodes, windows = tables.deal_rows(spark, data), tables.stage_recodes(spark, data), tables.date_windows(spark, data)
    analysis = dashboard.prepare_dashboard(rows, str(tmp_path))
    views = dashboard.selection_views(analysis, recodes, windows, "COMERCIAL")
    got = {v: norm_rows([r[1:] for r in spark_rows(views.filter(views.view == v))]) for v in ("stage_series", "client_table", "bar_chart")}
    assert got["stage_series"] == norm_rows(spark_rows(series.run_stage_series(spark, data)))
    assert got["client_table"] == norm_rows([(None,) + r for r in spark_rows(clients.run_clients_by_stage(spark, data))])
    assert got["bar_chart"] == norm_rows([(None,) + r for r in spark_rows(clients.run_stage_occupancy(spark, data))])
    overall = dashboard.selection_views(analysis, recodes, windows, None)
    funnels = {r.label for r in overall.filter(overall.view == "client_table").collect()}
    assert funnels == {r.stage_name for r in clients.run_clients_by_funnel(spark, data).collect()}


def test_refreshed_tables_equal_their_reports(spark, tmp_path):
    from dealscope.plans import jobs, series

    data = sf_dir("odd")
    jobs.refresh_dashboard(tables.deal_rows(spark, data), tables.stage_recodes(spark, data), str(tmp_path), series.DASHBOARD_TODAY)
    reports = {
        "normalised_deals": prepare.run_normalise_deals, "stage_catalog": series.run_stage_catalog,
        "segment_stage_counts": clients.run_segment_stage_counts, "daily_leads": series.run_daily_leads,
    }
    for name, report in reports.items():
        expected = report(spark, data)
        stored = spark.read.parquet(str(tmp_path / name)).select(*expected.columns)
        assert norm_rows(spark_rows(stored)) == norm_rows(spark_rows(expected)), name
