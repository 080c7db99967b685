"""Lenient parsing of raw review fields.

Raw fields are text exactly as the landing files hold them. Every parser
returns NULL for text it does not accept instead of failing, so one bad field
never stops a job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, digits and an optional fraction that is dropped.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
LEADING_INTEGER_PATTERN = r"^([+-]?[0-9]+)"
# Dates: a four-digit year, optionally followed by month and day of one or two digits.
REVIEW_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{1,2}){0,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The field, or NULL when it is empty or only spaces."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def parse_whole_number(c: Column | str, kind: str = "bigint") -> Column:
    """Trimmed text such as ``7``, ``+3``, `` 5`` or ``4.0`` as a whole number.

    A fractional part is truncated; thousands separators, words and values
    that overflow ``kind`` give NULL.
    """
    t = F.trim(_col(c))
    return F.when(
        t.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_extract(t, LEADING_INTEGER_PATTERN, 1).try_cast(kind),
    )


def parse_review_date(c: Column | str) -> Column:
    """Trimmed ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date.

    A missing day or month means the first one. Impossible dates such as
    ``2015-02-30``, other layouts and longer years give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(REVIEW_DATE_PATTERN), t.try_cast("date"))


def yes_flag(c: Column | str) -> Column:
    """True only for exactly ``Y``; anything else, NULL included, is false."""
    return F.coalesce(_col(c) == F.lit("Y"), F.lit(False))
