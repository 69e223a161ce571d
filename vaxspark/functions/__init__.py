"""Column expressions shared by the operators.

Each function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions only, so they run inside whole-stage code generation.
"""

from vaxspark.functions.dates import month_label, parse_compact_date, parse_dose_date
from vaxspark.functions.labels import age_band, code_label
from vaxspark.functions.numbers import is_number, parse_whole_number
from vaxspark.functions.text import contains_any_upper, starts_with_any, text_between

__all__ = [
    "age_band",
    "code_label",
    "contains_any_upper",
    "month_label",
    "parse_compact_date",
    "parse_dose_date",
    "parse_whole_number",
    "starts_with_any",
    "text_between",
]
