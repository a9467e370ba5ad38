"""Hand-built cases for the semantics the reports must keep: tie-breaking, client
merging, filter order, recoding, substring rules, rounding, null handling, dates."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.functions.columns import clean_funnel, natural_stage_key, percent_label, rounded_hours, stage_ordinal
from dealscope.functions.text import iso_instant
from dealscope.operators.dates import assign_date_windows
from dealscope.operators.filters import exclude_label_prefixes, exclude_labels_containing, filter_recent
from dealscope.operators.latest import latest_per_client, latest_with_ties
from dealscope.operators.numbering import file_order
from dealscope.plans import clients, outcomes, prepare, series, snapshots

UTC = timezone.utc


def ts(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_rows(spark, rows):
    """Flat export rows from partial dicts; export_pos defaults to the list position."""
    defaults = {f.name: None for f in schemas.DEAL_ROW.fields}
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(defaults, deal_id=i, export_pos=i, stage_detail="1.1 LEADS", stage_name="1 COMERCIAL",
                   stage_number=1, stage_status="Em andamento", date_created=ts(2024, 5, 1, 9))
        row.update(r)
        full.append(tuple(row[f.name] for f in schemas.DEAL_ROW.fields))
    return spark.createDataFrame(full, schemas.DEAL_ROW)


def recodes(spark):
    # The two recode maps of the dashboards.
    pairs = [
        (1, "A", "CONTATO", "1.1 LEADS"), (2, "A", "TYPEFORM", "2.1 VALIDAÇÃO"), (3, "A", "CONTRATO", "3.1 ATIVOS"),
        (4, "B", "CONTATO", "1.1 LEADS"), (5, "B", "TYPEFORM", "1.2 QUALIFICAÇÃO"), (6, "B", "CONTRATO", "1.6 CONTRATO"),
    ]
    return spark.createDataFrame(pairs, "recode_id int, map_name string, from_label string, to_label string")


def test_newest_by_day_first_row_wins_and_ties_by_time(spark):
    rows = make_rows(spark, [
        {"person": 7, "date_created": ts(2024, 5, 1, 9), "stage_detail": "1.1 LEADS"},
        {"person": 7, "date_created": ts(2024, 5, 1, 17), "stage_detail": "1.2 B"},
    ])
    a = prepare.analysis_rows(rows)
    one = latest_per_client(a).collect()
    assert [r.export_pos for r in one] == [1]
    by_day = latest_with_ties(a, ("id",), "day").collect()
    assert sorted(r.export_pos for r in by_day) == [1, 2]
    by_time = latest_with_ties(a, ("id",), "date_created").collect()
    assert [r.export_pos for r in by_time] == [2]


def test_person_and_organization_with_same_number_are_one_client(spark):
    rows = make_rows(spark, [{"person": 7}, {"organization": 7, "date_created": ts(2024, 5, 2)}])
    a = prepare.analysis_rows(rows)
    assert latest_per_client(a).count() == 1
    assert latest_per_client(a, keys=("type", "id")).count() == 2


def test_funnel_filter_after_pick_in_stage_view_and_before_in_occupancy(spark):
    rows = make_rows(spark, [
        {"person": 1, "stage_name": "1 A", "date_created": ts(2024, 5, 1)},
        {"person": 1, "stage_name": "2 B", "date_created": ts(2024, 5, 2)},
    ])
    open_rows = prepare.open_deals(rows)
    assert clients.clients_by_stage(open_rows, "A").count() == 0
    occ = clients.stage_occupancy(open_rows, "A").collect()
    assert [(r.stage_detail, r["count"]) for r in occ] == [("1.1 LEADS", 1)]


def test_segment_recoding_removes_unnumbered_stages(spark):
    rows = make_rows(spark, [{"person": 1, "stage_name": "AMBULANTE ESSENCIAL", "stage_detail": "TYPEFORM"}])
    plain = clients.segment_stage_counts(prepare.open_deals(rows)).collect()
    assert [(r.stage_detail, r["count"]) for r in plain] == [("TYPEFORM", 1)]
    from dealscope.operators.recode import recode_stages

    recoded = recode_stages(prepare.analysis_rows(rows), recodes(spark), "A")
    assert clients.segment_stage_counts(recoded).count() == 0


def test_substring_and_prefix_exclusions_differ(spark):
    rows = make_rows(spark, [{"stage_detail": "2.5 ONBOARDING"}, {"stage_detail": "5.2 LINK CADASTRO"},
                             {"stage_detail": None}])
    kept_prefix = {r.stage_detail for r in exclude_label_prefixes(rows, ("5", "6")).collect()}
    assert kept_prefix == {"2.5 ONBOARDING", None}
    kept_sub = {r.stage_detail for r in exclude_labels_containing(rows, ("5",)).collect()}
    assert kept_sub == {None}


def test_catalog_gives_recoded_label_to_the_funnel_of_its_first_deal(spark):
    rows = make_rows(spark, [
        {"person": 1, "stage_name": "AMBULANTE ESSENCIAL", "stage_detail": "CONTATO"},
        {"person": 2, "stage_name": "1 B", "stage_detail": "1.1 LEADS"},
    ])
    line = prepare.line_deals(rows, recodes(spark))
    cat = {r.stage_detail: r.stage_name for r in series.stage_catalog(line).collect()}
    assert cat == {"1.1 LEADS": "AMBULANTE ESSENCIAL"}
    windows = spark.createDataFrame([(1, date(2024, 1, 1), date(2024, 12, 31))], "window_no int, start_date date, end_date date")
    assert series.stage_series(line, windows, "B").count() == 0


def test_today_count_counts_ties_for_funnels_and_all_rows_for_stages(spark):
    rows = make_rows(spark, [
        {"person": i, "date_created": ts(2024, 5, i)} for i in (1, 2, 3)
    ])
    owned = prepare.owned_deals(rows)
    funnel = snapshots.funnel_snapshot_current(owned).collect()
    assert [(r.label, r.today_count) for r in funnel] == [("COMERCIAL", 1)]
    stage = snapshots.stage_snapshot_current(owned, "COMERCIAL").collect()
    assert [(r.label, r.today_count) for r in stage] == [("1.1 LEADS", 3)]


def test_ties_multiply_in_snapshot_comparison(spark):
    rows = make_rows(spark, [{"person": 1, "date_created": ts(2024, 3, 1)}, {"person": 2, "date_created": ts(2024, 3, 1)}])
    owned = prepare.owned_deals(rows)
    cutoff = ts(2024, 4, 1)
    as_of = snapshots.funnel_snapshot_as_of(owned, cutoff)
    current = snapshots.funnel_snapshot_current(owned)
    assert as_of.count() == 2 and current.count() == 2
    assert snapshots.compare_snapshots(as_of, current).count() == 8


def test_hours_round_half_to_even_and_mean_propagates_nulls(spark):
    c = ts(2024, 5, 1, 0)
    won = [{"stage_status": "Ganho", "date_created": c, "date_won": ts(2024, 5, 1, h, m)} for h, m in ((0, 30), (1, 30), (2, 30))]
    rows = make_rows(spark, won)
    hours = sorted(r.hours_to_win for r in outcomes.hours_to_win_per_deal(rows).collect())
    assert hours == [0, 2, 2]
    mean = outcomes.mean_hours_to_win(rows).collect()
    assert mean[0].mean_hours == pytest.approx(4 / 3)
    with_null = make_rows(spark, won + [{"stage_status": "Ganho", "date_created": c, "date_won": None}])
    assert outcomes.mean_hours_to_win(with_null).collect()[0].mean_hours is None


def test_cutoff_date_means_midnight(spark):
    rows = make_rows(spark, [{"person": 1, "date_created": ts(2024, 4, 1, 0)}, {"person": 2, "date_created": ts(2024, 4, 1, 10)}])
    got = snapshots.funnel_snapshot_as_of(prepare.owned_deals(rows), ts(2024, 4, 1)).collect()
    assert [(r.export_pos, r.stage_count) for r in got] == [(1, 1)]


def test_null_label_kept_by_negated_match_and_null_description_not_in_segment(spark):
    rows = make_rows(spark, [{"stage_detail": None}])
    assert exclude_labels_containing(rows, ("CONTATO",)).count() == 1
    rows = make_rows(spark, [{"person": 1, "description": None}])
    assert clients.segment_stage_counts(prepare.open_deals(rows)).count() == 0


def test_offset_instant_is_read_in_utc(spark):

    df = spark.createDataFrame([("2024-01-01T23:30:00.000-03:00",), ("2024-01-03 09:07:53",)], "s string")
    got = [r.t for r in df.select(F.to_date(iso_instant("s")).alias("t")).collect()]
    assert got == [date(2024, 1, 2), date(2024, 1, 3)]


def test_one_month_back_clamps_to_month_end(spark):
    rows = make_rows(spark, [{"date_created": ts(2024, 2, 28)}, {"date_created": ts(2024, 2, 29)}])
    a = prepare.analysis_rows(rows)
    kept = [r.export_pos for r in filter_recent(a, date(2024, 3, 31), months=1, column="day").collect()]
    assert kept == [2]


def test_funnel_prefix_removed_once_with_unicode_space(spark):
    df = spark.createDataFrame([("1 VENDAS",), ("12POS",), ("1 2 X",), ("1 COMERCIAL",), ("SEM",)], "s string")
    got = [r.c for r in df.select(clean_funnel("s").alias("c")).collect()]
    assert got == ["VENDAS", "POS", "2 X", "COMERCIAL", "SEM"]


def test_incomplete_windows_give_an_empty_series(spark):
    rows = make_rows(spark, [{"person": 1}])
    line = prepare.line_deals(rows, recodes(spark))
    windows = spark.createDataFrame([(1, date(2024, 1, 1), None), (2, None, date(2024, 2, 1))],
                                    "window_no int, start_date date, end_date date")
    assert series.stage_series(line, windows, "COMERCIAL").count() == 0


def test_natural_stage_order(spark):
    labels = ["1.10 A", None, "1.2 B", "CONTATO", "10.1 K"]
    df = spark.createDataFrame([(x,) for x in labels], "stage_detail string")
    order = [r.stage_detail for r in df.orderBy(natural_stage_key("stage_detail").asc_nulls_last(), "stage_detail").collect()]
    assert order == ["CONTATO", "1.2 B", "1.10 A", "10.1 K", None]


def test_rounded_hours_keeps_negative_values(spark):
    df = spark.createDataFrame([(ts(2024, 1, 2, 0), ts(2024, 1, 1, 21, 30))], "a timestamp, b timestamp")
    assert df.select(rounded_hours("a", "b").alias("h")).collect()[0].h == -2


def test_owner_struct_without_id_gives_null_id_and_organization_type(spark):
    from dealscope.sources import pages

    deal = {"id": 1, "createdAt": "2024-01-01T00:00:00Z", "dealStage": {"name": "1.1 LEADS", "sequence": " 1",
            "funnel": {"name": "1 COMERCIAL"}}, "dealStatus": {"name": "Em andamento"}, "person": {"id": None},
            "organization": None}
    page = spark.createDataFrame([(1, 1, ts(2024, 1, 1), [deal], {"next": None})], schemas.DEAL_PAGE)
    got = pages.normalised_page_deals(pages.with_deal_checks(pages.page_deals(page))).collect()
    assert [(r.id, r.type, r.stage_number) for r in got] == [(None, "organization", 1)]


def test_pages_without_data_add_nothing_and_order_is_kept(spark):
    from dealscope.plans.jobs import crawl_ordered_deals

    def deal(i):
        return {"id": i, "createdAt": "2024-01-01T00:00:00Z"}

    page_rows = [(1, 1, ts(2024, 1, 1), [deal(1), deal(2)], {"next": "p2"}),
                 (2, 2, ts(2024, 1, 1), None, {"next": "p3"}),
                 (3, 3, ts(2024, 1, 1), [deal(3)], {"next": None}),
                 (3, 3, ts(2024, 1, 1), [deal(3)], {"next": None})]
    pages_df = spark.createDataFrame(page_rows, schemas.DEAL_PAGE)
    got = [(r.deal_seq, r.id) for r in crawl_ordered_deals(pages_df).orderBy("deal_seq").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_deal_without_stage_is_quarantined(spark):
    from dealscope.sources import pages

    deal = {"id": 9, "createdAt": "2024-01-01T00:00:00Z", "dealStage": None, "dealStatus": {"name": "Ganho"}}
    page = spark.createDataFrame([(1, 1, ts(2024, 1, 1), [deal], {"next": None})], schemas.DEAL_PAGE)
    checked = pages.with_deal_checks(pages.page_deals(page))
    assert pages.normalised_page_deals(checked).count() == 0
    assert [r.reason for r in pages.quarantined_page_deals(checked).collect()] == ["no_stage"]


def test_date_windows_give_the_same_rows_broadcast_or_expanded_by_day(spark):
    deals = spark.createDataFrame(
        [(1, date(2024, 1, 1)), (2, date(2024, 1, 5)), (3, date(2024, 1, 10)), (4, date(2024, 2, 1)), (5, None)],
        "export_pos long, day date",
    )
    windows = spark.createDataFrame(
        [
            (1, date(2024, 1, 1), date(2024, 1, 5)),
            (2, date(2024, 1, 5), date(2024, 1, 31)),
            (3, date(2024, 1, 20), date(2024, 1, 10)),
            (4, None, date(2024, 1, 31)),
            (5, date(2024, 2, 1), date(2024, 2, 1)),
        ],
        "window_no int, start_date date, end_date date",
    )
    expected = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 5)]
    broadcast = assign_date_windows(deals, windows, "day")
    expanded = assign_date_windows(deals, windows, "day", max_broadcast_rows=0)
    for df in (broadcast, expanded):
        assert sorted((r.export_pos, r.window_no) for r in df.collect()) == expected
    assert "BroadcastNestedLoopJoin" not in expanded._jdf.queryExecution().executedPlan().toString()


def test_date_windows_give_the_same_rows_by_loop_broadcast_days_or_shuffled_days(spark):
    deals = spark.createDataFrame(
        [(n, date(2024, 1, 1) + timedelta(days=n % 40)) for n in range(200)] + [(999, None)],
        "export_pos long, day date",
    )
    windows = spark.createDataFrame(
        [(w, date(2024, 1, 1) + timedelta(days=w), date(2024, 1, 1) + timedelta(days=w + w % 7)) for w in range(30)]
        + [(30, date(2024, 2, 1), date(2024, 1, 1)), (31, None, date(2024, 1, 9)), (32, date(2024, 1, 3), None)],
        "window_no int, start_date date, end_date date",
    )
    expected = sorted(
        (n, w)
        for n in range(200)
        for w in range(30)
        if w <= n % 40 <= w + w % 7
    )
    looped = assign_date_windows(deals, windows, "day")
    broadcast_days = assign_date_windows(deals, windows, "day", max_loop_windows=4)
    shuffled_days = assign_date_windows(deals, windows, "day", max_loop_windows=4, max_broadcast_rows=10)
    for df in (looped, broadcast_days, shuffled_days):
        assert sorted((r.export_pos, r.window_no) for r in df.collect()) == expected
    assert "BroadcastNestedLoopJoin" in looped._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in broadcast_days._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in shuffled_days._jdf.queryExecution().executedPlan().toString()


def test_window_stage_grid_pairs_every_window_and_stage(spark):
    catalog = spark.createDataFrame([("a",), ("b",)], "stage_detail string")
    windows = spark.createDataFrame(
        [(1, date(2024, 1, 1), date(2024, 1, 2)), (2, None, None), (3, date(2024, 1, 1), date(2024, 1, 1))],
        "window_no int, start_date date, end_date date",
    )
    grid = series.window_stage_grid(catalog, windows)
    assert sorted(tuple(r) for r in grid.collect()) == [(1, "a"), (1, "b"), (3, "a"), (3, "b")]
    assert series.window_stage_grid(catalog, windows.limit(0)).count() == 0


def test_open_deal_age_counts_days_up_to_the_newest_creation_day(spark):
    schema = "stage_name string, stage_detail string, stage_status string, day date"
    deals = spark.createDataFrame(
        [
            ("COMERCIAL", "1.1 LEADS", "Em andamento", date(2024, 1, 1)),
            ("COMERCIAL", "1.1 LEADS", "Em andamento", date(2024, 1, 4)),
            ("COMERCIAL", "1.1 LEADS", "Em andamento", date(2024, 1, 4)),
            ("COMERCIAL", "1.2 B", "Em andamento", date(2024, 1, 10)),
            ("COMERCIAL", "1.2 B", "Ganho", date(2024, 1, 1)),
            ("POS", "1.1 LEADS", "Perdido", date(2024, 1, 20)),
        ],
        schema,
    )
    got = {(r.stage_name, r.stage_detail): r for r in outcomes.open_deal_age_by_stage(deals).collect()}
    assert set(got) == {("COMERCIAL", "1.1 LEADS"), ("COMERCIAL", "1.2 B")}
    leads = got[("COMERCIAL", "1.1 LEADS")]
    assert (leads.open_deals, leads.mean_age_days, leads.median_age_days, leads.max_age_days) == (3, 17.0, 16.0, 19)
    stage_b = got[("COMERCIAL", "1.2 B")]
    assert (stage_b.open_deals, stage_b.median_age_days, stage_b.max_age_days) == (1, 10.0, 10)
    assert outcomes.open_deal_age_by_stage(spark.createDataFrame([], schema)).count() == 0


def test_cohort_outcomes_leave_the_win_rate_null_until_a_deal_closes(spark):
    deals = spark.createDataFrame(
        [
            ("COMERCIAL", "Em andamento", date(2024, 1, 3)),
            ("COMERCIAL", "Ganho", date(2024, 1, 9)),
            ("COMERCIAL", "Perdido", date(2024, 1, 31)),
            ("COMERCIAL", "Perdido", date(2024, 1, 15)),
            ("COMERCIAL", "Arquivado", date(2024, 2, 1)),
            ("POS", "Em andamento", date(2024, 2, 29)),
        ],
        "stage_name string, stage_status string, day date",
    )
    got = {(r.stage_name, r.created_month): r for r in outcomes.cohort_outcomes_by_month(deals).collect()}
    jan = got[("COMERCIAL", date(2024, 1, 1))]
    assert (jan.deals, jan.open_deals, jan.won_deals, jan.lost_deals) == (4, 1, 1, 2)
    assert jan.win_rate == pytest.approx(1 / 3)
    feb = got[("COMERCIAL", date(2024, 2, 1))]
    assert (feb.deals, feb.open_deals, feb.won_deals, feb.lost_deals, feb.win_rate) == (1, 0, 0, 0, None)
    assert got[("POS", date(2024, 2, 1))].win_rate is None


def test_iso_times_need_a_date_and_may_be_short(spark):
    texts = ["2024-01-05", "20240105T100000Z", "2024-01-05T10:00:00-03", "2024-01-05T10:00", "20240105", "T12:30:00", "12:30", "5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_seconds(iso_instant("t")) - 1704412800).collect()]
    assert got == [0, 36000, 46800, 36000, 0, None, None, None]


def test_stage_ordinal_reads_decimal_numbers_only(spark):
    labels = ["3D MODELO", "INFORMAR", "1E5", "1.10 X", "2 LEADS", "10 A"]
    df = spark.createDataFrame([(i, "1 X", t) for i, t in enumerate(labels)], "i int, stage_name string, stage_detail string")
    got = [r[0] for r in df.orderBy("i").select(stage_ordinal()).collect()]
    assert got == [None, None, None, 1.1, None, 10.0]


def test_percentages_round_exact_halves_to_even(spark):
    df = spark.createDataFrame([(203, 400), (1, 8), (1, 3), (1, 1), (1, 2000), (3, 2000)], "a long, b long")
    assert [r[0] for r in df.select(percent_label("a", "b")).collect()] == ["50.8%", "12.5%", "33.3%", "100.0%", "0.0%", "0.2%"]


def test_written_parts_are_ordered_by_number(spark):
    names = ["part-100000-x.csv", "part-99998-x.csv", "part-99999-x.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string").orderBy(file_order("name"))
    assert [r.name for r in df.collect()] == [names[1], names[2], names[0]]
