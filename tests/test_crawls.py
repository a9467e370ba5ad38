"""Repeated crawls, saved pages, plain JSON arrays and accounts, on hand-built rows.

All API answers and deals here are made up for the tests."""

from __future__ import annotations

import glob
import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from dealscope import schemas
from dealscope.plans import accounts, jobs
from dealscope.sources import json_snapshot

RESPONSES = "response_id long, crawl_id long, requested_at timestamp, url string, http_status int, body string"
START = datetime(2024, 6, 1, tzinfo=timezone.utc)


def deal(number, stage="1.1 LEADS", status="Em andamento", funnel="1 COMERCIAL", **fields):
    named = {"dealStage": {"name": stage, "sequence": 1, "funnel": {"name": funnel}}, "dealStatus": {"name": status}}
    return {"id": number, "createdAt": "2024-05-01T10:00:00Z", "person": {"id": 7}} | named | fields


def answer(*deals, next_page=None):
    return json.dumps({"data": list(deals), "links": {"next": next_page}})


def log(spark, *answers):
    """Answers of one request each, given as crawl, address, status and body, a day apart."""
    rows = [(i, crawl, START + timedelta(days=i), url, status, body) for i, (crawl, url, status, body) in enumerate(answers)]
    return spark.createDataFrame(rows, RESPONSES)


def test_saved_pages_hold_what_was_received_and_keep_their_places(spark, tmp_path):
    bad = [deal(5, dealStage=None), deal(6, createdAt="soon"), deal(7, status=None)]
    responses = log(
        spark, (2, "a", 200, answer(deal(1), deal(2, title="linha\nnova"))), (2, "b", 200, '{"links": {"next": "c"}}'),
        (2, "c", 200, answer(*bad, deal(3, funnel="12 POS"))), (10, "a", 200, answer(deal(4)).replace(', "links"', ',\n "links"')),
        (10, "b", 200, answer(deal(4))),
    )
    deals = jobs.extract_deals_from_saved_pages(responses, str(tmp_path))
    got = sorted((r.crawl_id, r.page_no, r.position, r.deal_id, r.stage_name, r.title) for r in deals.collect())
    assert got == [
        (2, 1, 0, 1, "COMERCIAL", None), (2, 1, 1, 2, "COMERCIAL", "linha\nnova"), (2, 3, 3, 3, "POS", None),
        (10, 1, 0, 4, "COMERCIAL", None), (10, 2, 0, 4, "COMERCIAL", None),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {(r.page_no, r.position, r.reason) for r in quarantine} == {(3, 0, "no_stage"), (3, 1, "bad_created"), (3, 2, "no_status")}
    lines = [line for name in glob.glob(f"{tmp_path}/pages/*/part-*") for line in open(name, encoding="utf-8")]
    assert len(lines) == 5 and all(set(json.loads(line)) <= {"data", "links"} for line in lines)


@pytest.mark.parametrize("n_deals", [0, 3, 7])
def test_plain_arrays_keep_order_and_nulls(spark, tmp_path, monkeypatch, n_deals):
    monkeypatch.setattr(json_snapshot, "DEALS_PER_ARRAY", 3)
    empty = {f.name: None for f in schemas.DEAL.fields}
    data = [dict(empty, id=100 - i, description='a\n"b", 🚀', person={"id": None} if i % 2 else None) for i in range(n_deals)]
    page_rows = spark.createDataFrame([(1, 1, START, data, {"next": None})] * 2, schemas.DEAL_PAGE)
    back = jobs.load_deals_json_array(page_rows, str(tmp_path)).orderBy("deal_seq").collect()
    assert [(r.deal_seq, r.deal_id) for r in back] == [(i + 1, 100 - i) for i in range(n_deals)]
    assert all((r.person is None) == (i % 2 == 0) and r.description == 'a\n"b", 🚀' for i, r in enumerate(back))
    arrays = [json.load(open(name, encoding="utf-8")) for name in sorted(glob.glob(f"{tmp_path}/arrays/part-*")) if n_deals]
    assert [len(a) for a in arrays] == [3] * (n_deals // 3) + [n_deals % 3] * (n_deals % 3 > 0)
    assert all(set(d) == set(schemas.DEAL.fieldNames()) for a in arrays for d in a)


def test_accounts_match_a_union_of_all_links(spark):
    rng = random.Random(5)
    some = lambda: rng.choice([None, 42, *range(60)])
    rows = [(position, some(), some()) for position in range(100, 160)]
    group = {}
    for _, person, organization in rows:
        named = {("person", person)} if person is not None else set()
        named |= {("organization", organization)} if organization is not None else set()
        merged = named.union(*(group.get(p, set()) for p in named))
        group.update(dict.fromkeys(merged, merged))
    first = {p: min(pos for pos, a, b in rows if ("person", a) in members or ("organization", b) in members) for p, members in group.items()}
    table = spark.createDataFrame(rows * 2, "export_pos long, person long, organization long")
    got = {((r.type, r.id), r.account, r.parties) for r in accounts.account_groups(table).collect()}
    assert got == {(p, first[p], len(members)) for p, members in group.items()}
