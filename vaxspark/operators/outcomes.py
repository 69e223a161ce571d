"""Hospital admissions and deaths: diagnosis filter, event month, monthly
counts per folder state, and the left join onto monthly dose counts.

Outcome counts are aggregated before any join, so the join sees at most one
row per (state, year, month) on each side; Spark's partial aggregation runs
before the shuffle and absorbs skewed states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.functions import age_band, parse_compact_date, starts_with_any

ADMISSION_DATE_FORMAT = "yyyyMMdd"
DEATH_DATE_FORMAT = "ddMMyyyy"


def filter_diagnosis(
    df: DataFrame, column: str = "DIAG_PRINC", prefixes: Sequence[str] = presets.ICD_INFLUENZA
) -> DataFrame:
    """Rows whose ICD-10 code starts with any prefix; case-sensitive and
    untrimmed, NULL fails."""
    return df.where(starts_with_any(F.col(column), prefixes))


def outcome_month(df: DataFrame, date_column: str, fmt: str, year_column: str = "ano") -> DataFrame:
    """``ano_vacina`` and ``mes`` of an eight-digit event date in ``fmt``.

    Invalid dates give NULL in both.  A table without the date column gets its
    folder year and month 1 instead.
    """
    if date_column in df.columns:
        date = parse_compact_date(F.col(date_column), fmt)
        return df.withColumns({"ano_vacina": F.year(date), "mes": F.month(date)})
    return df.withColumns(
        {"ano_vacina": F.col(year_column).try_cast("int"), "mes": F.lit(1)}
    )


def outcome_counts(
    df: DataFrame,
    *,
    diagnosis: str,
    date: str,
    fmt: str,
    name: str,
    prefixes: Sequence[str] = presets.ICD_INFLUENZA,
    by_run_year: bool = False,
) -> DataFrame:
    """Monthly influenza outcome rows per folder state.

    Rows are filtered by diagnosis, dated, credited to their folder ``uf`` and
    counted per ``(sg_uf_paciente, ano_vacina, mes)``; undated rows are
    dropped and repeats all count.  With ``by_run_year`` the folder year is a
    leading key ``ano_execucao``.
    """
    dated = outcome_month(filter_diagnosis(df, diagnosis, prefixes), date, fmt)
    keys = list(presets.RESULT_KEY)
    cols = {"sg_uf_paciente": F.col("uf")}
    if by_run_year:
        cols["ano_execucao"] = F.col("ano").try_cast("int")
        keys = ["ano_execucao"] + keys
    return (
        dated.withColumns(cols)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def admissions_state_month(acts: DataFrame, by_run_year: bool = False) -> DataFrame:
    """Influenza admission act rows per folder state, admission year and month."""
    return outcome_counts(
        acts, diagnosis="SP_CIDPRI", date="SP_DTINTER", fmt=ADMISSION_DATE_FORMAT,
        name="internacoes", by_run_year=by_run_year,
    )


def admissions_state_month_stays(stays: DataFrame, by_run_year: bool = False) -> DataFrame:
    """Influenza hospital stays per folder state, admission year and month."""
    return outcome_counts(
        stays, diagnosis="DIAG_PRINC", date="DT_INTER", fmt=ADMISSION_DATE_FORMAT,
        name="internacoes", by_run_year=by_run_year,
    )


def deaths_state_month(deaths: DataFrame, by_run_year: bool = False) -> DataFrame:
    """Influenza deaths per folder state, year and month of death."""
    return outcome_counts(
        deaths, diagnosis="CAUSABAS", date="DTOBITO", fmt=DEATH_DATE_FORMAT,
        name="obitos", by_run_year=by_run_year,
    )


def join_outcomes(
    doses: DataFrame,
    admissions: DataFrame | None = None,
    deaths: DataFrame | None = None,
    on: Sequence[str] = presets.RESULT_KEY,
) -> DataFrame:
    """Left-join admission and death counts onto dose counts.

    The row count is the left's.  Missing counts become 0, but key values are
    never filled: a NULL key part matches nothing and stays NULL.  A right
    column whose name clashes with a left one gets ``_sih`` or ``_sim``.  An
    omitted input adds no column.  Both sides are aggregates with at most one
    row per key, so adaptive execution turns the joins into broadcasts once
    it sees their real size.
    """
    on = list(on)
    result = doses
    for right, suffix in ((admissions, "_sih"), (deaths, "_sim")):
        if right is None:
            continue
        measures = [c for c in right.columns if c not in on]
        renames = {c: c + suffix for c in measures if c in result.columns}
        right = right.withColumnsRenamed(renames) if renames else right
        measures = [renames.get(c, c) for c in measures]
        result = result.join(right, on=on, how="left").fillna(0, subset=measures)
    return result


def death_age_years(code: str = "IDADE"):
    """Age in whole years of a death certificate's coded age.

    The first digit is the unit and the other two the value: ``4nn`` is nn
    years, ``5nn`` is 100 plus nn years, and ``0nn`` to ``3nn`` (minutes,
    hours, days, months) are under one year.  Any other text is NULL.
    """
    text = F.col(code)
    unit, value = F.substring(text, 1, 1), F.substring(text, 2, 2).try_cast("int")
    decoded = F.when(unit == "4", value).when(unit == "5", value + 100).otherwise(F.lit(0))
    return F.when(text.rlike(r"^[0-5]\d\d$"), decoded)


def deaths_by_age_band(deaths: DataFrame, prefixes: Sequence[str] = presets.ICD_INFLUENZA) -> DataFrame:
    """Influenza deaths per folder state and age band of the decoded
    certificate age; an undecodable age gives a NULL band."""
    years = death_age_years()
    band = F.when(years.isNotNull(), age_band(years))
    return (
        filter_diagnosis(deaths, "CAUSABAS", prefixes)
        .select(F.col("uf").alias("sg_uf_paciente"), band.alias("faixa_etaria"))
        .groupBy("sg_uf_paciente", "faixa_etaria")
        .agg(F.count(F.lit(1)).alias("obitos"))
    )


def stay_costs_by_state_month(stays: DataFrame, prefixes: Sequence[str] = presets.ICD_INFLUENZA) -> DataFrame:
    """Influenza stays per folder state, admission year and month: stay rows
    (continuation records included), the total amount paid, and stays that
    ended in the patient's death in hospital."""
    dated = outcome_month(filter_diagnosis(stays, "DIAG_PRINC", prefixes), "DT_INTER", ADMISSION_DATE_FORMAT)
    keys = list(presets.RESULT_KEY)
    return (
        dated.withColumn("sg_uf_paciente", F.col("uf"))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("internacoes"),
            F.sum("VAL_TOT").alias("valor_total"),
            F.count_if(F.col("MORTE") == 1).alias("obitos_hospitalares"),
        )
    )
