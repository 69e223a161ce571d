"""Numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a number.
_WHITE_SPACE = " \t\n\r\f\v"

# A decimal number with optional sign, fraction and exponent.  Spark's own
# string-to-double cast also accepts Java suffixes such as ``30d``; the guard
# keeps those out.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_number(col: Column) -> Column:
    """Whether a text is a decimal number, with white space around it allowed."""
    return F.trim(col, F.lit(_WHITE_SPACE)).rlike(_DECIMAL)


def parse_whole_number(col: Column, default: int = 0) -> Column:
    """Whole number of a text, truncated toward zero (``30.7`` -> 30,
    ``-3.9`` -> -3, ``1e2`` -> 100, `` 7 `` -> 7); ``default`` for anything
    else, including NULL, empty and values outside the integer range."""
    text = F.trim(col, F.lit(_WHITE_SPACE))
    number = F.when(is_number(col), text.try_cast("double").try_cast("int"))
    return F.coalesce(number, F.lit(default))
