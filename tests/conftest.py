from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("deal_rows", "deal_pages", "deal_csv_records", "api_responses", "date_windows", "stage_recodes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dealscope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("dealscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="dealscope-scratch-")


def duck_query(sql: str, data_dir: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm_value(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    return ("v", v)


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, data_dir: str):
    cols, expected = duck_query(sql, data_dir)
    assert spark_df.columns == list(cols), (spark_df.columns, cols)
    got = norm_rows(spark_rows(spark_df))
    exp = norm_rows(expected)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
