"""Accounts: persons and organizations that deals name together.

The CRM numbers persons and organizations on their own, and client reports count each of
them. A deal that names both ties them to one business, directly or through others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.components import connected_components
from dealscope.session import new_run_dir
from dealscope.sources import tables


def account_groups(rows: DataFrame) -> DataFrame:
    """Every person and organization of the export with its ``account`` (the smallest
    ``export_pos`` that names any of the account's parties) and the account's ``parties``.

    Rows are reduced to distinct parties and distinct links before anything is shuffled,
    so an organization that holds a tenth of all deals costs no more than its partners."""
    party = lambda column: F.when(F.col(column).isNotNull(), F.struct(F.lit(column).alias("type"), F.col(column).alias("id")))
    named = rows.select("export_pos", party("person").alias("a"), party("organization").alias("b"))
    links = connected_components(named.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b"))
    parties = (
        named.select("export_pos", F.explode(F.array("a", "b")).alias("party")).where(F.col("party").isNotNull())
        .groupBy("party").agg(F.min("export_pos").alias("first_pos"))
    )
    rooted = parties.join(links.withColumnRenamed("id", "party"), "party", "left").withColumn("root", F.coalesce("root", "party"))
    path = os.path.join(new_run_dir(rows.sparkSession, "accounts"), "parties")
    rooted.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    accounts = stored.groupBy("root").agg(F.min("first_pos").alias("account"), F.count(F.lit(1)).alias("parties"))
    return stored.join(accounts, "root").select("party.type", "party.id", "account", "parties")


def run_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_groups(tables.deal_rows(spark, data_dir))
