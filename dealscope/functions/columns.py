"""Column expressions shared by the reports.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope import vocabulary as V

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Leading funnel number and the Unicode white space after it; (?U) lets \s match a no-break space.
FUNNEL_PREFIX_PATTERN = r"(?U)^[0-9]+\s*"

# A plain decimal number; letters such as an exponent or a type suffix do not belong to it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Stands for stage numbers too long for a decimal, so that they sort last.
_LARGEST_PART = "9" * 38


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_id(person: str | Column = "person", organization: str | Column = "organization") -> Column:
    """The client of a deal: its person, otherwise its organization, otherwise null.

    Persons and organizations share one number space, so equal numbers are one client.
    """
    return F.coalesce(col(person), col(organization))


def client_type(person: str | Column = "person") -> Column:
    """'person' when the deal has a person, else 'organization' (also when it has neither)."""
    return F.when(col(person).isNotNull(), F.lit("person")).otherwise(F.lit("organization"))


def clean_funnel(stage_name: str | Column = "stage_name") -> Column:
    """Funnel name without its leading number and the white space after it, removed once."""
    return F.regexp_replace(col(stage_name), FUNNEL_PREFIX_PATTERN, "")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours from ``start`` to ``end`` as a double; negative when ``end`` is earlier."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_HOUR)


def rounded_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounding halves to even (2.5 gives 2)."""
    return F.bround(hours_between(start, end), 0).cast("long")


def funnel_category(
    stage_name: str | Column = "stage_name",
    rules: tuple[tuple[str, str], ...] = V.FUNNEL_CATEGORY_RULES,
    default: str = V.FUNNEL_CATEGORY_DEFAULT,
) -> Column:
    """Category of a raw funnel name by case-sensitive substring rules; first match wins."""
    name = col(stage_name)
    expr = None
    for needle, category in rules:
        cond = F.coalesce(name.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stage_ordinal(
    stage_name: str | Column = "stage_name",
    stage_detail: str | Column = "stage_detail",
    special_funnel: str = V.SPECIAL_FUNNEL,
    special_ordinal: float = V.SPECIAL_FUNNEL_ORDINAL,
) -> Column:
    """Stage ordinal of the batch report: a fixed value for the special funnel, otherwise
    the label's first three characters read as a decimal number (``1.10`` reads as 1.1)."""
    in_special = F.coalesce(col(stage_name).contains(special_funnel), F.lit(False))
    start = F.trim(F.substring(col(stage_detail), 1, 3))
    number = F.when(start.rlike(DECIMAL_PATTERN), start.try_cast("double"))
    return F.when(in_special, F.lit(float(special_ordinal))).otherwise(number)


def natural_stage_key(stage_detail: str | Column = "stage_detail") -> Column:
    """Sort key of a stage label: the text before its first space split on dots, each
    all-ASCII-digit part as its integer and any other part as 0.

    Arrays compare part by part with a shorter key first, so ``1.2`` sorts before
    ``1.10`` and an unnumbered label such as ``CONTATO`` (key ``[0]``) sorts first.
    """
    head = F.substring_index(col(stage_detail), " ", 1)
    parts = F.split(head, r"\.", -1)
    return F.transform(
        parts,
        lambda p: F.when(
            p.rlike("^[0-9]+$"), F.coalesce(p.try_cast("decimal(38,0)"), F.lit(_LARGEST_PART).cast("decimal(38,0)"))
        ).otherwise(F.lit(0).cast("decimal(38,0)")),
    )


def contains_any(c: str | Column, needles: tuple[str, ...] | list[str]) -> Column:
    """True when the text contains any needle; false for null text (a null never matches)."""
    text = col(c)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(text.contains(needle), F.lit(False))
    return cond


def starts_with_any(c: str | Column, prefixes: tuple[str, ...] | list[str]) -> Column:
    """True when the text starts with any prefix; false for null text."""
    text = col(c)
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | F.coalesce(text.startswith(prefix), F.lit(False))
    return cond


def percent_label(part: str | Column, whole: str | Column) -> Column:
    """A share of two counts as a percentage with one decimal, halves to even: '12.5%'.

    Rounding is done on whole numbers, so no binary fraction can tip a half over."""
    part, whole = col(part).cast("long"), col(whole).cast("long")
    rest = (part * 1000) % whole
    tenths = ((part * 1000 - rest) / whole).cast("long")
    up = (rest * 2 > whole) | ((rest * 2 == whole) & (tenths % 2 == 1))
    tenths = tenths + F.when(up, 1).otherwise(0)
    return F.format_string("%d.%d%%", F.floor(tenths / 10).cast("long"), tenths % 10)
