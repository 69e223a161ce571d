"""Column expressions on small rows built here, including odd values.

No value comes from a real record.  The ages, dates and diagnosis codes cover
the cases that the expressions are expected to handle.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from vaxspark.functions import (
    age_band,
    contains_any_upper,
    month_label,
    parse_compact_date,
    parse_dose_date,
    parse_whole_number,
    starts_with_any,
    text_between,
)
from vaxspark import presets


def column_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("x")).collect()]


def test_age_band_one_age_per_band(spark):
    ages = [3, 10, 15, 25, 35, 45, 55, 70]
    assert column_values(spark, ages, age_band, "int") == list(presets.AGE_BAND_ORDER)


def test_age_band_boundaries_and_extremes(spark):
    ages = [0, 4, 5, 59, 60, -3, 999]
    assert column_values(spark, ages, age_band, "int") == ["0-4", "0-4", "5-11", "50-59", "60+", "0-4", "60+"]


def test_whole_number_parsing(spark):
    texts = ["30", "30.7", " 7 ", "-3.9", "1e2", "x", "30d", None, "", "45.0", "+5", ".5", "1e20", "sessenta"]
    assert column_values(spark, texts, parse_whole_number) == [30, 30, 7, -3, 100, 0, 0, 0, 0, 45, 5, 0, 0, 0]


def test_dose_date_parsing(spark):
    texts = [
        "2025-05-15", "2025-5-7", "2025-05-15 10:00:00", "2025-05-15T08:30", " 2025-05-15",
        "2025-13-45", "2025-02-30", "15/05/2025", "", None,
    ]
    d = datetime.date
    expected = [d(2025, 5, 15), d(2025, 5, 7), d(2025, 5, 15), d(2025, 5, 15), d(2025, 5, 15),
                None, None, None, None, None]
    assert column_values(spark, texts, parse_dose_date) == expected


def test_compact_dates(spark):
    ddmmyyyy = column_values(spark, ["01052025", "1052025", "31022025", "2025-06-10", None],
                             lambda c: parse_compact_date(c, "ddMMyyyy"))
    assert ddmmyyyy == [datetime.date(2025, 5, 1), None, None, None, None]
    yyyymmdd = column_values(spark, ["20250615", "20250230", "00000000", ""],
                             lambda c: parse_compact_date(c, "yyyyMMdd"))
    assert yyyymmdd == [datetime.date(2025, 6, 15), None, None, None]


def test_period_is_textual(spark):
    texts = ["2025-04-30", "2025-05-01", "2026-05-31", "2026-05-31 10:00", "2025-13-45", None, " 2025-06-01"]
    kept = column_values(spark, texts, lambda c: text_between(c, presets.STUDY_START, presets.STUDY_END))
    assert kept == [False, True, True, False, True, None, False]


def test_vaccine_terms(spark):
    names = ["vacina contra gripe", "Haemophilus influenzae b", "Hepatite B", None, "Vacina Influênza", "GRIPE e Influênza"]
    kept = column_values(spark, names, lambda c: contains_any_upper(c, presets.VACCINE_TERMS))
    assert kept == [True, True, False, None, False, True]


@pytest.mark.parametrize(
    "prefixes, codes, expected",
    [
        (presets.ICD_INFLUENZA, ["J101", "A09", "J111", "J189", "J109"], [True, False, True, False, True]),
        (presets.ICD_INFLUENZA_WIDE, ["J101", "J189", "A09"], [True, True, False]),
        (presets.ICD_INFLUENZA, ["j101", " J100", "J10.1", "J11 ", None], [False, False, True, True, None]),
    ],
)
def test_diagnosis_prefixes(spark, prefixes, codes, expected):
    assert column_values(spark, codes, lambda c: starts_with_any(c, prefixes)) == expected


def test_month_label(spark):
    df = spark.createDataFrame([(2025, 5), (2026, 12), (None, 5), (2025, None)], "y int, m int")
    labels = [r[0] for r in df.select(month_label(F.col("y"), F.col("m"))).collect()]
    assert labels == ["2025-05", "2026-12", None, None]
