"""Code-to-label expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxspark import presets


def age_band(
    age: Column,
    bands: Sequence[tuple[int, str]] = presets.AGE_BANDS,
    top: str = presets.AGE_BAND_TOP,
) -> Column:
    """Band label from exclusive upper bounds; ages below the first bound
    (negative ones included) fall in the first band and ages at or above the
    last bound in ``top``.

    The label is read from a table with one entry per year of age, built from
    the bounds, at the age clamped to the table's range.  The age appears
    once in the expression, so when the optimizer inlines a costly age
    parse into a filter on the band, the parse still runs once per row.
    """
    low, high = -1, bands[-1][0]

    def label(years: int) -> str:
        return next((name for bound, name in bands if years < bound), top)

    table = F.array(*(F.lit(label(years)) for years in range(low, high + 1)))
    return F.element_at(table, F.least(F.greatest(age, F.lit(low)), F.lit(high)) - (low - 1))


def code_label(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Label of the exact stored code; ``default`` for any other value or NULL."""
    lookup = F.create_map(*(F.lit(x) for kv in mapping.items() for x in kv))
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))
