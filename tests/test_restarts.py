"""Jobs that must survive a stop: the chunked page ingest and the three streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import norm_rows, sf_dir, spark_rows
from dealscope.plans import clients, ingest, jobs, prepare
from dealscope.sources import tables
from dealscope.streaming import deals as streams


def test_resume_after_stops_equals_one_run(spark):
    data = sf_dir("odd")
    page_rows = tables.deal_pages(spark, data)
    expected = norm_rows(spark_rows(jobs.extract_deals_from_pages(page_rows, tempfile.mkdtemp()).select(*ingest.RESUME_COLUMNS)))
    out = tempfile.mkdtemp(prefix="dealscope-resume-")
    ingest.resume_page_ingest(page_rows, out, pages_per_chunk=8, max_chunks=1)
    ingest.resume_page_ingest(page_rows, out, pages_per_chunk=8, max_chunks=2)
    with pytest.raises(ingest.IngestStopped):
        ingest.resume_page_ingest(page_rows, out, pages_per_chunk=8, stop_before_marker=True)
    done = ingest.resume_page_ingest(page_rows, out, pages_per_chunk=8)
    assert norm_rows(spark_rows(done.select(*ingest.RESUME_COLUMNS))) == expected
    again = ingest.resume_page_ingest(page_rows, out, pages_per_chunk=8)
    assert norm_rows(spark_rows(again.select(*ingest.RESUME_COLUMNS))) == expected


def test_pages_that_arrive_later_are_ingested(spark):
    page_rows = tables.deal_pages(spark, sf_dir("odd"))
    out = tempfile.mkdtemp(prefix="dealscope-resume-")
    ingest.resume_page_ingest(page_rows.filter(F.col("page_id") % 2 == 0), out)
    both = ingest.resume_page_ingest(page_rows, out).select(*ingest.RESUME_COLUMNS)
    once = ingest.resume_page_ingest(page_rows, tempfile.mkdtemp()).select(*ingest.RESUME_COLUMNS)
    assert norm_rows(spark_rows(both)) == norm_rows(spark_rows(once))


def _stage(df, src, key, parts, which):
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    width = (bounds["hi"] - bounds["lo"]) / parts + 1
    slot = F.floor((F.col(key) - F.lit(bounds["lo"])) / F.lit(width))
    for b in which:
        df.filter(slot == F.lit(b)).coalesce(1).write.mode("append").parquet(src)


def _two_rounds(df, key, start):
    base = tempfile.mkdtemp(prefix="dealscope-stream-")
    src, out, ckpt = (os.path.join(base, p) for p in ("src", "out", "ckpt"))
    for which in (range(0, 2), range(2, 4)):
        _stage(df, src, key, 4, which)
        start(src, out, ckpt).awaitTermination()
    return out


def test_daily_leads_stream_survives_restart(spark):
    data = sf_dir("odd")
    rows, recodes = tables.deal_rows(spark, data), tables.stage_recodes(spark, data)
    out = _two_rounds(rows, "export_pos", lambda s, o, c: streams.start_daily_leads(streams.deal_row_stream(spark, s, 1), recodes, o, c))
    got = norm_rows(spark_rows(streams.read_daily_leads(spark, out)))
    line = prepare.line_deals(rows, recodes)
    expected = line.filter(F.col("stage_detail") == "1.1 LEADS").groupBy(F.col("day").alias("date_created")).count()
    assert got == norm_rows(spark_rows(expected))


def test_clients_by_funnel_stream_survives_restart(spark):
    data = sf_dir("odd")
    rows = tables.deal_rows(spark, data)
    out = _two_rounds(rows, "export_pos", lambda s, o, c: streams.start_clients_by_funnel(streams.deal_row_stream(spark, s, 1), o, c))
    got = norm_rows(spark_rows(streams.read_clients_by_funnel(spark, out)))
    assert got == norm_rows(spark_rows(clients.run_clients_by_funnel(spark, data)))


def test_page_ingest_stream_adds_each_page_once(spark):
    data = sf_dir("odd")
    page_rows = tables.deal_pages(spark, data)
    staged = page_rows.withColumn("_t", F.unix_micros("fetched_at"))
    out = _two_rounds(staged, "_t", lambda s, o, c: streams.start_page_ingest(streams.page_stream(spark, s, 1), o, c))
    got = norm_rows(spark_rows(streams.read_ingested_deals(spark, out).select(*ingest.RESUME_COLUMNS)))
    expected = jobs.extract_deals_from_pages(page_rows, tempfile.mkdtemp()).select(*ingest.RESUME_COLUMNS)
    assert got == norm_rows(spark_rows(expected))


def test_stream_schemas_are_explicit(spark):
    s = streams.deal_row_stream(spark, tempfile.mkdtemp())
    assert s.isStreaming and "export_pos" in s.columns
