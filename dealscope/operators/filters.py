"""Row filters of the funnel reports.

Text predicates are wrapped so that a null never matches and a negated match
keeps null rows, which is how the dashboards treat missing text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope import vocabulary as V
from dealscope.functions.columns import contains_any, starts_with_any
from dealscope.operators.dates import created_between

REQUIRED_DEAL_COLUMNS = ("stage_detail", "stage_name", "stage_status", "date_created")


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = REQUIRED_DEAL_COLUMNS) -> DataFrame:
    """Keep rows where every required column is filled; a deal without stage, funnel,
    status or creation time cannot be placed in a funnel."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_status(df: DataFrame, status: str = V.STATUS_OPEN) -> DataFrame:
    """Keep rows of one status, compared exactly (case and spaces matter)."""
    return df.filter(F.col("stage_status") == F.lit(status))


def filter_funnel(df: DataFrame, funnel: str | None, column: str = "stage_name") -> DataFrame:
    """Keep one funnel by exact clean name; ``None`` (the 'Geral' choice) keeps all."""
    if funnel is None or funnel == V.ALL_FUNNELS:
        return df
    return df.filter(F.col(column) == F.lit(funnel))


def filter_stage(df: DataFrame, stage: str) -> DataFrame:
    """Keep one stage by exact label."""
    return df.filter(F.col("stage_detail") == F.lit(stage))


def filter_created(
    df: DataFrame,
    start: date | datetime | str | None = None,
    end: date | datetime | str | None = None,
    column: str = "date_created",
) -> DataFrame:
    """Inclusive bounds on the creation column; either bound may be left out."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.filter(cond)


def filter_recent(
    df: DataFrame, today: date, days: int | None = None, months: int | None = None, column: str = "date_created"
) -> DataFrame:
    """Keep rows on or after ``today`` minus some days or calendar months; a month
    that lacks the day clamps to its last day."""
    if (days is None) == (months is None):
        raise ValueError("give exactly one of days or months")
    # A looser bound on the stored time comes first, because the scan can use it.
    df = created_between(df, today - timedelta(days=days + 1 if days is not None else 31 * months + 1), None)
    today_col = F.lit(today).cast("date")
    bound = F.date_sub(today_col, days) if days is not None else F.add_months(today_col, -months)
    return df.filter(F.col(column) >= bound)


def drop_ownerless(df: DataFrame, column: str = "id") -> DataFrame:
    """Drop deals with neither person nor organization (a null client id)."""
    return df.filter(F.col(column).isNotNull())


def segment_condition(
    funnel: str | Column = "stage_name",
    description: str | Column = "description",
    special_funnel: str = V.SPECIAL_FUNNEL,
    marker: str = V.SEGMENT_MARKER,
) -> Column:
    """Segment membership: the special funnel, or a description containing the marker
    (case-sensitive, anywhere; a null description does not match)."""
    f = F.col(funnel) if isinstance(funnel, str) else funnel
    d = F.col(description) if isinstance(description, str) else description
    return F.coalesce(f == F.lit(special_funnel), F.lit(False)) | F.coalesce(d.contains(marker), F.lit(False))


def filter_segment(df: DataFrame, special_funnel: str = V.SPECIAL_FUNNEL, marker: str = V.SEGMENT_MARKER) -> DataFrame:
    """Keep segment deals; expects the clean funnel name in ``stage_name``."""
    return df.filter(segment_condition("stage_name", "description", special_funnel, marker))


def exclude_labels_containing(df: DataFrame, needles: tuple[str, ...], column: str = "stage_detail") -> DataFrame:
    """Drop rows whose label contains any needle anywhere; null labels are kept."""
    return df.filter(~contains_any(column, needles))


def exclude_label_prefixes(
    df: DataFrame, prefixes: tuple[str, ...] = V.HIDDEN_STAGE_PREFIXES, column: str = "stage_detail"
) -> DataFrame:
    """Drop rows whose label starts with any prefix; null labels are kept."""
    return df.filter(~starts_with_any(column, prefixes))

