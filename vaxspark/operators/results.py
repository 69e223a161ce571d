"""Roll-ups of the results table (one row per state, year and month, with
dose, admission and death counts), as the dashboard shows them.

The results table is already an aggregate, so these are small; they still
run as plain Spark aggregates so that a results table of any size works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.functions import month_label

UF = "sg_uf_paciente"


def _measure(results: DataFrame, column: str) -> Column:
    """The column if the table has it, else a typed 0 (an absent outcome)."""
    return F.col(column) if column in results.columns else F.lit(0).cast("bigint")


def _sum0(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0).cast("bigint"))


def with_month_label(results: DataFrame) -> DataFrame:
    """``mes_ano`` as ``YYYY-MM`` of ``ano_vacina`` and ``mes`` (NULL if either is)."""
    return results.withColumn("mes_ano", month_label(F.col("ano_vacina"), F.col("mes")))


def overview_totals(results: DataFrame) -> DataFrame:
    """Headline totals: doses, distinct states, admissions, deaths (0 when
    empty or absent)."""
    return results.agg(
        _sum0(_measure(results, "total_doses")).alias("total_doses"),
        F.count_distinct(UF).alias("ufs_atendidas"),
        _sum0(_measure(results, "internacoes")).alias("total_internacoes"),
        _sum0(_measure(results, "obitos")).alias("total_obitos"),
    )


def results_by_month(results: DataFrame) -> DataFrame:
    """Doses and admissions per month label and year, in time order."""
    if "mes_ano" not in results.columns:
        results = with_month_label(results)
    return (
        results.where(F.col("mes_ano").isNotNull() & F.col("ano_vacina").isNotNull())
        .groupBy("mes_ano", "ano_vacina")
        .agg(
            _sum0(_measure(results, "total_doses")).alias("total_doses"),
            _sum0(_measure(results, "internacoes")).alias("internacoes"),
        )
        .orderBy("mes_ano", "ano_vacina")
    )


def results_by_state(results: DataFrame) -> DataFrame:
    """Doses, admissions and deaths per state, NULL state dropped."""
    return (
        results.where(F.col(UF).isNotNull())
        .groupBy(UF)
        .agg(*(_sum0(_measure(results, c)).alias(c) for c in ("total_doses", "internacoes", "obitos")))
    )


def results_by_state_year(results: DataFrame) -> DataFrame:
    """Doses per state and vaccination year, NULL parts dropped."""
    return (
        results.where(F.col(UF).isNotNull() & F.col("ano_vacina").isNotNull())
        .groupBy(UF, "ano_vacina")
        .agg(_sum0(F.col("total_doses")).alias("total_doses"))
    )


def year_over_year(results: DataFrame, years: Sequence[int] = presets.RUN_YEARS) -> DataFrame:
    """Doses, states, admissions and deaths of two vaccination years and the
    later-minus-earlier changes, in one pass over the table."""
    first, second = years
    measures = {"doses": "total_doses", "internacoes": "internacoes", "obitos": "obitos"}
    aggs = []
    for year in years:
        in_year = F.col("ano_vacina") == year
        for name, column in measures.items():
            aggs.append(_sum0(F.when(in_year, _measure(results, column))).alias(f"{name}_{year}"))
        aggs.append(F.count_distinct(F.when(in_year, F.col(UF))).alias(f"ufs_{year}"))
    out = results.agg(*aggs)
    deltas = {f"delta_{name}": F.col(f"{name}_{second}") - F.col(f"{name}_{first}") for name in measures}
    columns = [f"{m}_{y}" for y in years for m in ("doses", "ufs", "internacoes", "obitos")]
    return out.withColumns(deltas).select(*columns, *deltas)


def outcome_rates_by_state(results: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Per state: doses, admissions and deaths from the results table with
    each per 100,000 residents, so that places of different size compare.

    Rates are NULL where the population is unknown or 0; no figure is
    invented.  Highest admission rate first, NULLs last, ties by state.
    """
    totals = results_by_state(results).join(state_dim.select(UF, "populacao"), on=UF, how="left")
    per_100k = {
        f"{name}_100k": F.try_divide(F.col(column), F.col("populacao")) * 100_000
        for name, column in (("cobertura", "total_doses"), ("internacoes", "internacoes"), ("obitos", "obitos"))
    }
    return totals.withColumns(per_100k).orderBy(F.col("internacoes_100k").desc_nulls_last(), F.col(UF))
