"""CSV records parsed against Python's csv module, file round trips of hand-built
odd values, and approximate reports held to their error bounds."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import random
import re
import tempfile

import duckdb
import pytest

from conftest import duck_query, sf_dir
from dealscope.plans import estimates, jobs
from dealscope.sources import csv_records, json_snapshot, pages

HEADER = ",stage_detail,stage_name,stage_number,stage_status,title,date_created,date_lost,date_won,description,loss_reason,id,type"


def brute_force_parse(records):
    """Reference parse of (export_file, record_no, record) rows with the csv module."""
    good, bad = {}, {}
    for f, n, r in records:
        if n == 0:
            continue
        parsed = list(csv.reader(io.StringIO(r, newline="")))
        fields = parsed[0] if len(parsed) == 1 else None
        if fields is None or len(fields) != 13:
            bad[(f, n)] = "field_count"
            continue
        idx, sd, sn, snum, st, ti, dc, dl, dw, de, lr, i, ty = fields
        is_int = re.compile(r"[+-]?[0-9]+").fullmatch
        if not (is_int(idx) and is_int(snum)):
            bad[(f, n)] = "bad_number"
            continue
        if i and not re.fullmatch(r"[+-]?[0-9]+(\.0)?", i):
            bad[(f, n)] = "bad_id"
            continue

        def day(x):
            try:
                return dt.date.fromisoformat(x) if re.fullmatch(r"\d{4}-\d\d-\d\d", x) else None
            except ValueError:
                return None

        def moment(x):
            try:
                ok = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", x)
                return dt.datetime.strptime(x, "%Y-%m-%d %H:%M:%S") if ok else None
            except ValueError:
                return None

        if day(dc) is None or (dl and moment(dl) is None) or (dw and moment(dw) is None):
            bad[(f, n)] = "bad_date"
            continue

        def text(x):
            return x if x != "" else None

        good[(f, n)] = (int(idx), text(sd), text(sn), int(snum), text(st), text(ti), day(dc),
                        moment(dl) if dl else None, moment(dw) if dw else None, text(de), text(lr),
                        int(i.split(".")[0]) if i else None, text(ty))
    return good, bad


def spark_parse(spark, records_df):
    out = tempfile.mkdtemp(prefix="dealscope-parse-")
    deals, quarantine = jobs.parse_deal_csv_records(records_df, out)
    good = {(r.export_file, r.record_no): (r.row_index, r.stage_detail, r.stage_name, r.stage_number, r.stage_status,
                                           r.title, r.date_created, r.date_lost, r.date_won, r.description,
                                           r.loss_reason, r.id, r.type) for r in deals.collect()}
    bad = {(r.export_file, r.record_no): r.reason for r in quarantine.collect()}
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_records_match_python_csv(spark, scale):
    path = os.path.join(sf_dir(scale), "deal_csv_records.parquet")
    records = duckdb.sql(f"SELECT export_file, record_no, record FROM '{path}'").fetchall()
    assert spark_parse(spark, spark.read.parquet(path)) == brute_force_parse(records)


def test_hand_built_csv_records(spark):
    # Records made up for the test: quoting, NA text, float ids and each kind of fault.
    rows = [
        ("f.csv", 0, HEADER),
        ("f.csv", 1, '0,1.1 LEADS,COMERCIAL,1,Em andamento," t ",2024-01-29,,,"a, ""b""\nc",NA,123.0,person'),
        ("f.csv", 2, "1,1.1 LEADS,COMERCIAL,1,Em andamento,t,2024-01-29"),
        ("f.csv", 3, "2,1.1 LEADS,COMERCIAL,três,Em andamento,t,2024-01-29,,,,,1,person"),
        ("f.csv", 4, "3,1.1 LEADS,COMERCIAL,1,Em andamento,t,2024-01-29,,,,,NA,person"),
        ("f.csv", 5, "4,1.1 LEADS,COMERCIAL,1,Em andamento,t,31/02/2024,,,,,1,person"),
        ("f.csv", 6, "5,1.1 LEADS,COMERCIAL,1,Ganho,t,2024-02-29,,2024-03-01 10:00:00,,,,organization"),
        ("g.csv", 0, "id,stage"),
        ("g.csv", 1, "0,1.1 LEADS,COMERCIAL,1,Em andamento,t,2024-01-29,,,,,1,person"),
    ]
    df = spark.createDataFrame(rows, "export_file string, record_no int, record string")
    good, bad = spark_parse(spark, df)
    assert bad == {("f.csv", 2): "field_count", ("f.csv", 3): "bad_number", ("f.csv", 4): "bad_id",
                   ("f.csv", 5): "bad_date", }
    assert good[("f.csv", 1)][5] == " t " and good[("f.csv", 1)][9] == 'a, "b"\nc'
    assert good[("f.csv", 1)][10] == "NA" and good[("f.csv", 1)][11] == 123
    assert good[("f.csv", 6)][8] == dt.datetime(2024, 3, 1, 10, 0) and good[("f.csv", 6)][11] is None
    assert set(csv_records.RECORD_REASONS) >= set(bad.values())


def test_flat_csv_round_trip_keeps_odd_text(spark):
    from datetime import timezone

    from dealscope import schemas

    # Text values made up for the test: outer spaces, quotes, commas, newlines, emoji, NA.
    texts = ["  spaced  ", 'quote " inside', "comma, inside", "line\nbreak", "emoji \U0001F600", "NA", None]
    rows = [(i, i, "1.1 LEADS", "1\u00a0COMERCIAL", 1, "Em andamento", i, t, dt.datetime(2024, 1, 1, 0, 0, 0, 123456,
             tzinfo=timezone.utc), None, None, None, t, None) for i, t in enumerate(texts, start=1)]
    df = spark.createDataFrame(rows, schemas.DEAL_ROW)
    out = os.path.join(tempfile.mkdtemp(prefix="dealscope-flat-"), "csv")
    back = jobs.flat_csv_round_trip(df, out).orderBy("deal_seq").collect()
    assert [r.title for r in back] == texts
    assert [r.deal_seq for r in back] == list(range(1, len(texts) + 1))
    assert all(r.stage_name == "1\u00a0COMERCIAL" for r in back)
    assert back[0].date_created == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_approx_clients_within_five_percent(spark):
    data = sf_dir("sf0.1")
    got = {r.stage_name: r.clients for r in estimates.run_approx_clients_by_funnel(spark, data).collect()}
    _, exact = duck_query(estimates.EXACT_CLIENTS_BY_FUNNEL_SQL, data)
    exact = dict(exact)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_daily_clients_within_five_percent(spark):
    data = sf_dir("sf0.1")
    got = {r.date_created: r.clients for r in estimates.run_approx_daily_active_clients(spark, data).collect()}
    _, exact = duck_query(estimates.EXACT_DAILY_ACTIVE_CLIENTS_SQL, data)
    exact = dict(exact)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_one_percent_of_rank(spark):
    data = sf_dir("sf0.1")
    got = {r.category: r for r in estimates.run_approx_hours_to_win_quantiles(spark, data).collect()}
    _, rows = duck_query(estimates.WON_HOURS_SQL, data)
    by_cat: dict[str, list[float]] = {}
    for cat, h in rows:
        by_cat.setdefault(cat, []).append(float(h))
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for frac, name in zip(estimates.QUANTILES, ("p25", "p50", "p75", "p90")):
            v = getattr(got[cat], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cat, name)


def test_csv_records_keep_quotes_commas_and_line_breaks(spark):
    # Made-up records: well-formed ones, one with a field too few and one with one too many.
    good = ["1", "1.1 LEADS", 'A "B", C', "3", "Ganho", "two\nlines", "2024-01-05", "", "", " x ", "NA", "12.0", "person"]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(good)
    records = [buffer.getvalue(), ",".join(good[:1] + ["a"] * 11), ",".join(["1"] * 14)]
    rows = [("f.csv", i + 1, r) for i, r in enumerate(records)]
    checked = csv_records.checked_records(spark.createDataFrame(rows, "export_file string, record_no int, record string"))
    got = {r.record_no: r for r in checked.collect()}
    assert [got[i].reason for i in (1, 2, 3)] == [None, "field_count", "field_count"]
    assert (got[1].stage_name, got[1].title, got[1].description, got[1].loss_reason, got[1].id) == ('A "B", C', "two\nlines", " x ", "NA", 12)


def test_saved_api_pages_without_ids_keep_all_deals(spark):
    # Made-up answers of the API, which hold only data and links.
    answers = [json.dumps({"data": [{"id": n}], "links": {"next": None}}) for n in (5, 6, 7)]
    folder, lines = tempfile.mkdtemp(), tempfile.mkdtemp()
    for number, answer in zip((2, 9, 10), answers):
        with open(os.path.join(folder, f"page-{number}.json"), "w") as f:
            f.write(answer)
    with open(os.path.join(lines, "pages.json"), "w") as f:
        f.write("\n".join(answers))
    for saved in (pages.read_pages_json(spark, folder), pages.read_pages_json(spark, lines, page_per_line=True)):
        found = pages.page_deals(saved).orderBy("page_id").select("page_id", "deal.id").collect()
        assert [tuple(r) for r in found] == [(1, 5), (2, 6), (3, 7)]


def test_json_arrays_of_deals_are_numbered_in_order(spark):
    folder = tempfile.mkdtemp()
    for part, ids in (("deals-9.json", [4, 3]), ("deals-10.json", [8])):
        with open(os.path.join(folder, part), "w") as f:
            json.dump([{"id": i} for i in ids], f, indent=1)
    got = json_snapshot.read_deals_json(spark, folder, multiline=True).orderBy("deal_seq").select("deal_seq", "id")
    assert [tuple(r) for r in got.collect()] == [(1, 4), (2, 3), (3, 8)]


def test_rows_of_each_file_are_counted_once(spark, tmp_path):
    from dealscope import schemas
    from dealscope.sources import csv_exports

    # Deals made up for the test: one row twice, one without a position, one with nulls alone.
    rows = [(i, i, "1.1 LEADS", "1 COMERCIAL", 1, "Ganho", i, f"t{i}") + (None,) * 6 for i in (3, 1, 2, 2)]
    rows += [(9, None, "1.2 VISITA") + (None,) * 11, (8, 4) + (None,) * 12]
    df = spark.createDataFrame(rows, schemas.DEAL_ROW).repartition(3)
    csv_exports.write_flat_csv(df, str(tmp_path / "csv"))
    back = csv_exports.read_flat_csv(spark, str(tmp_path / "csv"))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    got = [(r.deal_seq, r.stage_detail, r.person, r.title) for r in back.orderBy("deal_seq").collect()]
    lead = "1.1 LEADS"
    assert got == [(1, "1.2 VISITA", None, None), (2, lead, 1, "t1"), (3, lead, 2, "t2"), (4, lead, 2, "t2"), (5, lead, 3, "t3"),
                   (6, None, None, None)]
    none = jobs.flat_csv_round_trip(df.limit(0), str(tmp_path / "none"))
    assert none.columns[0] == "deal_seq" and none.count() == 0


def test_normalised_csv_reads_its_deals_once(spark, tmp_path, monkeypatch):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from dealscope import schemas
    from dealscope.sources import csv_exports

    # Deals made up for the test: odd texts, one row twice, one without a position or client, one incomplete.
    monkeypatch.setattr(csv_exports, "ROWS_PER_FILE", 2)
    created = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)

    def deal(position, title, person, status="Ganho"):
        return (1, position, "1.1 LEADS", "1\u00a0COMERCIAL", 1, status, person, title, created, None, None, None, title, None)

    rows = [deal(3, ' a "b", c ', 7), deal(1, "two\nlines", 8), deal(2, "NA", 9), deal(2, "NA", 9), deal(None, None, None), deal(4, "x", 5, None)]
    read = Observation()
    df = spark.createDataFrame(rows, schemas.DEAL_ROW).repartition(2).observe(read, F.count(F.lit(1)).alias("rows"))
    back = jobs.normalised_csv_round_trip(df, str(tmp_path / "csv"))
    got = {(r.export_pos, r.stage_name, r.title, r.description, r.id, r.date_created) for r in back.collect()}
    day = dt.date(2024, 1, 5)
    assert back.count() == 5
    assert got == {(p, "COMERCIAL", t, t, i, day) for p, t, i in ((3, ' a "b", c ', 7), (1, "two\nlines", 8), (2, "NA", 9), (None, None, None))}
    assert read.get["rows"] == len(rows)
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) <= 2
    assert jobs.normalised_csv_round_trip(df.limit(0), str(tmp_path / "none")).count() == 0
