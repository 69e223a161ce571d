"""Lenient and exact date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with one- or two-digit month and day, optionally followed by
# a space or ``T`` and anything (a time of day), after trimming white space.
_DOSE_DATE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$"


def parse_dose_date(col: Column) -> Column:
    """Date of a registry text such as ``2025-05-15``, ``2025-5-7`` or
    ``2025-05-15 10:00:00``; NULL when the text names no real calendar day
    (``2025-13-45``, ``2025-02-30``, ``15/05/2025``, empty)."""
    ymd = F.regexp_extract(col, _DOSE_DATE, 1)
    return F.try_to_date(ymd, "yyyy-M-d")


def parse_compact_date(col: Column, fmt: str) -> Column:
    """Date of an eight-digit text in ``fmt`` (``yyyyMMdd`` or ``ddMMyyyy``).

    Anything that is not exactly eight digits naming a real day is NULL, so a
    ``ddMMyyyy`` text that lost its leading zero (``1052025``) is rejected.
    """
    return F.when(col.rlike(r"^\d{8}$"), F.try_to_date(col, fmt))


def month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` text of a year and month; NULL when either is NULL."""
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )
