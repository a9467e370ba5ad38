"""JSON snapshots of crawled nested deals, as JSON Lines or as plain arrays.

A JSON Lines snapshot keeps every field of the nested deal, nulls included (a null struct
stays null, a struct with a null id stays such a struct), plus ``deal_seq``, the
deal's place in crawl order, so the order survives the file format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope import schemas
from dealscope.operators.numbering import file_order, number_rows

# Deals in one file of plain arrays; such a file is read by a single task.
DEALS_PER_ARRAY = 50_000

SNAPSHOT = T.StructType([T.StructField("deal_seq", T.LongType())] + list(schemas.DEAL.fields))


def write_deals_json(deals: DataFrame, path: str) -> None:
    """Write ``deal_seq`` and the nested deal fields as UTF-8 JSON Lines, overwriting."""
    deals.select(*SNAPSHOT.fieldNames()).write.mode("overwrite").option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)


def write_deals_arrays(deals: DataFrame, path: str) -> None:
    """Write the nested deals as plain JSON arrays, one per file and DEALS_PER_ARRAY deals in
    each, in the order of ``deal_seq`` (consecutive from 1), which is not saved itself."""
    last = deals.agg(F.max("deal_seq")).first()[0] or 0
    place = (F.col("deal_seq") - 1) % DEALS_PER_ARRAY
    opening = F.when(place == 0, F.lit("[")).otherwise(F.lit(""))
    closing = F.when((place == DEALS_PER_ARRAY - 1) | (F.col("deal_seq") == last), F.lit("]")).otherwise(F.lit(","))
    deal = F.to_json(F.struct(*schemas.DEAL.fieldNames()), {"ignoreNullFields": "false"})
    lines = deals.select("deal_seq", F.concat(opening, deal, closing).alias("value"))
    # Each partition is one file, named by its number.
    file_no = F.floor((F.col("deal_seq") - 1) / DEALS_PER_ARRAY).cast("int")
    files = lines.repartitionById(max(1, -(-last // DEALS_PER_ARRAY)), file_no).sortWithinPartitions("deal_seq")
    files.select("value").write.mode("overwrite").option("encoding", "UTF-8").text(path)


def read_deals_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a snapshot back with the explicit nested schema: JSON Lines, or one array per
    file with ``multiline``. Deals saved without ``deal_seq`` are numbered from 1 in the
    order of the files and of the deals in them."""
    deals = spark.read.schema(SNAPSHOT).option("multiLine", str(multiline).lower()).json(path)
    if not multiline:
        return deals
    tagged = deals.withColumn("_file", F.col("_metadata.file_name")).withColumn("_scan", F.monotonically_increasing_id())
    numbered = number_rows(tagged, file_order("_file"), [F.col("_scan")], name="_seq")
    return numbered.withColumn("deal_seq", F.coalesce("deal_seq", "_seq")).select(*SNAPSHOT.fieldNames())
