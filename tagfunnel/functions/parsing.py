"""Lenient and strict parsers for the text columns of the feeds.

Dates and numbers arrive as typed into sheets. Each parser either returns a
typed value or NULL, except the strict date parser, which fails the job on a
malformed value so that a broken export never reaches the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagfunnel.functions.text import strip_space

# A plain number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# ISO date, optionally followed by a space or 'T' and a valid time of day; no zone.
ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
    r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?$"
)

# Day-month-year with one or two digit day and month and a four-digit year.
DAY_MONTH_YEAR = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"

# A strict ISO calendar day.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_plain_number(col: Column) -> Column:
    """Double of the trimmed text when it is a plain number, else NULL.

    ``' 900 '`` gives 900 and ``'1.2e+03'`` gives 1200; ``'1,250'``, ``'n/a'``,
    ``''``, ``'NaN'`` and NULL give NULL.
    """
    text = strip_space(col.cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_mixed_date(col: Column) -> Column:
    """Date of a value typed either as ISO date or timestamp, or as day-month-year.

    The ISO branch is tried first on the trimmed text (four-digit year, 1-2
    digit month and day, optional time of day after a space or 'T', no zone).
    Else the whole text must be ``d-M-yyyy``. Values that are no real calendar
    day, such as ``31-02-2024``, and anything else (``05-03-24``, ``2024``,
    ``N/A``, ``''``) give NULL. Three pattern matches per value: the shape
    checks, then a strict calendar parse of the date part.
    """
    text = col.cast("string")
    trimmed = strip_space(text)
    iso_date = F.when(trimmed.rlike(ISO_DATE_TIME),
                      F.try_to_date(F.regexp_extract(trimmed, ISO_DATE_TIME, 1), "yyyy-M-d"))
    dmy_date = F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_date(text, "d-M-yyyy"))
    return F.coalesce(iso_date, dmy_date)


def is_iso_day(col: Column) -> Column:
    """True when a non-null value is a valid ``yyyy-MM-dd`` day."""
    return col.rlike(ISO_DAY) & F.try_to_date(col, "yyyy-MM-dd").isNotNull()


def parse_strict_day(col: Column, what: str) -> Column:
    """Date of a ``yyyy-MM-dd`` value; NULL stays NULL; anything else fails the job."""
    return F.when(col.isNull(), F.lit(None).cast("date")).when(
        is_iso_day(col), F.try_to_date(col, "yyyy-MM-dd")
    ).otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), col)).cast("date"))
