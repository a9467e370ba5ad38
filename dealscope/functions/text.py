"""Text parsing expressions: ISO-8601 instants and strict numbers.

All of them are regular expressions and casts evaluated in the JVM, so parsing a
whole export stays a projection with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions.columns import col

# ISO-8601 dates and times: the basic form, the parts that may be left out, and the whole.
_BASIC_FORM = r"^([0-9]{4})([0-9]{2})([0-9]{2})(?:T([0-9]{2})([0-9]{2})([0-9]{2}))?"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MINUTES_ONLY = r"^([^T ]+[T ][0-9]{2}:[0-9]{2})(?=[Z+-]|\z)"
_SHORT_ZONE = r"([T ][0-9:.]+[+-][0-9]{2})\z"
_NO_ZONE = r"[T ][0-9:.]+\z"
_FULL_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def iso_instant(text: str | Column) -> Column:
    """Instant of an ISO-8601 text, in the extended or the basic form. A date alone is its
    midnight, a text without a zone is read as UTC, and a text without a date is null, as
    is anything else that does not parse."""
    t = col(text)
    basic = F.regexp_replace(F.regexp_replace(t, _BASIC_FORM, "$1-$2-$3T$4:$5:$6"), r"T::\z", "")
    t = F.when(t.rlike(_BASIC_FORM), basic).otherwise(t)
    t = F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z"))).otherwise(t)
    t = F.regexp_replace(F.regexp_replace(t, _MINUTES_ONLY, "$1:00"), _SHORT_ZONE, "$1:00")
    t = F.when(t.rlike(_NO_ZONE), F.concat(t, F.lit("Z"))).otherwise(t)
    return F.when(t.rlike(_FULL_FORM), t.try_cast("timestamp"))


def strict_int(text: str | Column, allow_point_zero: bool = False) -> Column:
    """Integer of a text made only of an optional sign and ASCII digits (optionally
    followed by ``.0``); null for anything else, including empty text."""
    t = col(text)
    pattern = r"^[+-]?[0-9]+(\.0)?\z" if allow_point_zero else r"^[+-]?[0-9]+\z"
    digits = F.regexp_replace(t, r"\.0$", "") if allow_point_zero else t
    return F.when(t.rlike(pattern), digits.try_cast("long"))


def is_strict_int(text: str | Column, allow_point_zero: bool = False) -> Column:
    return strict_int(text, allow_point_zero).isNotNull()
