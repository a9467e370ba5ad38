"""Explicit schemas of every input and export, so no reader ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

NAME = T.StructType([T.StructField("name", T.StringType())])
OWNER = T.StructType([T.StructField("id", T.LongType())])

# One deal as the CRM API returns it (only the fields the jobs read, plus its id).
DEAL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("wonAt", T.StringType()),
        T.StructField("lostAt", T.StringType()),
        T.StructField(
            "dealStage",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("sequence", T.StringType()),
                    T.StructField("funnel", NAME),
                ]
            ),
        ),
        T.StructField("dealStatus", NAME),
        T.StructField("lossReason", NAME),
        T.StructField("person", OWNER),
        T.StructField("organization", OWNER),
    ]
)

# One fetched page of the deals API.
DEAL_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(DEAL)),
        T.StructField("links", T.StructType([T.StructField("next", T.StringType())])),
    ]
)

# One row of the flat deal export table.
DEAL_ROW = T.StructType(
    [
        T.StructField("deal_id", T.LongType()),
        T.StructField("export_pos", T.LongType()),
        T.StructField("stage_detail", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_number", T.IntegerType()),
        T.StructField("stage_status", T.StringType()),
        T.StructField("person", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("date_lost", T.TimestampType()),
        T.StructField("date_won", T.TimestampType()),
        T.StructField("organization", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("loss_reason", T.StringType()),
    ]
)

# The flat CSV layout: 11 typed columns in file order, no index.
FLAT_CSV = T.StructType(
    [
        T.StructField("stage_detail", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_number", T.IntegerType()),
        T.StructField("stage_status", T.StringType()),
        T.StructField("person", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("date_lost", T.TimestampType()),
        T.StructField("date_won", T.TimestampType()),
        T.StructField("organization", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# The normalised CSV layout: an unnamed index, then 12 columns. Ids are read as text
# because exports may write them as ``123.0``; the reader casts them.
NORMALISED_CSV = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("stage_detail", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("stage_number", T.IntegerType()),
        T.StructField("stage_status", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("date_lost", T.TimestampType()),
        T.StructField("date_won", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("loss_reason", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
