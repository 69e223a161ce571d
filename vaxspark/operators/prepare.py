"""Filters and enrichment of raw dose rows.

``prepare_doses`` chains the period and vaccine filters, typing, age band,
region, month and month label into one narrow stage: no shuffle, and the only
join is with the 27-row state dimension, which the planner broadcasts because
its scan is far below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark import presets, schemas
from vaxspark.functions import (
    age_band,
    code_label,
    contains_any_upper,
    month_label,
    parse_dose_date,
    parse_whole_number,
    text_between,
)


def filter_period(
    df: DataFrame,
    start: str = presets.STUDY_START,
    end: str = presets.STUDY_END,
    column: str = "dt_vacina",
) -> DataFrame:
    """Rows whose raw date text lies in ``[start, end]``, compared as text.

    The test is deliberately textual: ``2025-13-45`` passes and
    ``2026-05-31 10:00:00`` fails.  It reaches the Parquet scan as a pushed
    filter because it runs on the stored column.
    """
    return df.where(text_between(F.col(column), start, end))


def filter_vaccine(
    df: DataFrame, terms: Sequence[str] = presets.VACCINE_TERMS, column: str = "ds_vacina"
) -> DataFrame:
    """Rows whose upper-cased vaccine name contains any of ``terms``."""
    return df.where(contains_any_upper(F.col(column), terms))


def coerce_types(df: DataFrame) -> DataFrame:
    """Date text to ``date`` (NULL when invalid) and age text to ``int``
    (0 when not a number), as registry extracts need."""
    return df.withColumns(
        {
            "dt_vacina": parse_dose_date(F.col("dt_vacina")),
            "nu_idade_paciente": parse_whole_number(F.col("nu_idade_paciente")),
        }
    )


def add_age_band(df: DataFrame) -> DataFrame:
    """``faixa_etaria`` from the typed integer age."""
    return df.withColumn("faixa_etaria", age_band(F.col("nu_idade_paciente")))


def add_region(df: DataFrame, state_dim: DataFrame, state_column: str = "sg_uf_paciente") -> DataFrame:
    """``regiao`` of the exactly equal state code; NULL for unknown codes.

    One region per code is guaranteed by an aggregate, so that Spark drops
    the join where a query doesn't use the region."""
    regions = state_dim.groupBy(F.col("sg_uf_paciente").alias("__state")).agg(F.min("regiao").alias("__regiao"))
    joined = df.join(regions, F.col(state_column) == F.col("__state"), "left")
    return joined.withColumn("regiao", F.col("__regiao")).drop("__state", "__regiao")


def state_name(df: DataFrame, state_dim: DataFrame, state_column: str = "sg_uf_paciente") -> DataFrame:
    """``estado``, the full name of the exactly equal state code, else NULL."""
    names = state_dim.select(F.col("sg_uf_paciente").alias("__state"), F.col("estado"))
    joined = df.join(names, F.col(state_column) == F.col("__state"), "left")
    return joined.drop("__state")


def add_month_year(df: DataFrame) -> DataFrame:
    """``mes`` and ``ano_vacina`` of the typed dose date (NULL for NULL)."""
    return df.withColumns(
        {"mes": F.month("dt_vacina"), "ano_vacina": F.year("dt_vacina")}
    )


def add_month_label(df: DataFrame) -> DataFrame:
    """``mes_ano`` as ``YYYY-MM`` of the typed dose date (NULL for NULL)."""
    return df.withColumn("mes_ano", month_label(F.year("dt_vacina"), F.month("dt_vacina")))


def race_label(df: DataFrame, dashboard: bool = False, column: str = "co_raca_cor_paciente") -> DataFrame:
    """``raca_desc`` of the exact race code.

    The report form maps unknown codes to one class; the dashboard form gives
    code ``99`` a label of its own and everything else ``Outros``.
    """
    if dashboard:
        label = code_label(F.col(column), presets.RACE_LABELS_DASHBOARD, presets.RACE_OTHER_DASHBOARD)
    else:
        label = code_label(F.col(column), presets.RACE_LABELS, presets.RACE_OTHER)
    return df.withColumn("raca_desc", label)


def normalize_columns(df: DataFrame, pairs: Sequence[tuple[str, str]] = presets.ALTERNATIVE_NAMES) -> DataFrame:
    """Rename alternative column names to the preferred ones.

    For each ``(preferred, alternative)`` pair the alternative is renamed only
    when the preferred name is absent; otherwise both stay as they are.
    """
    present = set(df.columns)
    renames = {}
    for preferred, alternative in pairs:
        if preferred not in present and alternative in present and alternative not in renames:
            renames[alternative] = preferred
    return df.withColumnsRenamed(renames) if renames else df


def prepare_doses(
    raw: DataFrame,
    state_dim: DataFrame,
    *,
    start: str = presets.STUDY_START,
    end: str = presets.STUDY_END,
    terms: Sequence[str] = presets.VACCINE_TERMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Influenza doses of the study period, typed and enriched.

    13 projected columns in; the 18 prepared columns out (see
    ``schemas.PREPARED_DOSES``), plus any ``keep`` columns such as the folder
    keys ``ano`` and ``uf``.  Apply folder filters to ``raw`` before calling:
    the derived integer ``mes`` replaces the raw folder month.
    """
    df = raw.select(*schemas.DOSE_COLUMNS, *keep)
    df = filter_vaccine(filter_period(df, start, end), terms)
    df = coerce_types(df)
    df = add_age_band(df)
    df = add_region(df, state_dim)
    df = add_month_year(df)
    df = add_month_label(df)
    return df.select(*schemas.PREPARED_DOSES.fieldNames(), *keep)


def filter_cohort(
    prepared: DataFrame, region: str = presets.ALL, bands: Sequence[str] = ()
) -> DataFrame:
    """The dashboard cohort: one region (``Todas`` = any) and a set of age
    bands (empty = any).  NULL never passes a test that applies."""
    if region != presets.ALL:
        prepared = prepared.where(F.col("regiao") == region)
    if bands:
        prepared = prepared.where(F.col("faixa_etaria").isin(list(bands)))
    return prepared


def filter_year(prepared: DataFrame, year: int, column: str = "ano_vacina") -> DataFrame:
    """Rows of one vaccination year; NULL years never pass."""
    return prepared.where(F.col(column) == year)
