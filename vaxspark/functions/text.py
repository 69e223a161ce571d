"""Text predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any(predicates: Iterable[Column]) -> Column:
    predicates = list(predicates)
    if not predicates:
        return F.lit(False)
    return reduce(lambda a, b: a | b, predicates)


def text_between(col: Column, low: str, high: str) -> Column:
    """``low <= col <= high`` compared as text in code-point order.

    Kept on the raw string column, this comparison reaches the Parquet reader
    as a pushed filter.  NULL is not kept.
    """
    return (col >= F.lit(low)) & (col <= F.lit(high))


def contains_any_upper(col: Column, terms: Iterable[str]) -> Column:
    """True when the upper-cased text contains any of ``terms``; NULL for a
    NULL text, which a filter drops."""
    upper = F.upper(col)
    return _any(upper.contains(term) for term in terms)


def starts_with_any(col: Column, prefixes: Iterable[str]) -> Column:
    """Case-sensitive, untrimmed prefix test; NULL for a NULL text, which a
    filter drops.  Left bare so the Parquet reader receives it as pushed
    ``StringStartsWith`` filters."""
    return _any(col.startswith(p) for p in prefixes)
