"""Where to act and what to trust: delayed effects of coverage, groups and
municipalities that are left behind, late reporting, and unusable records.

Doses and outcomes are counted per place and month before anything else, so
every later step works on a table bounded by places, months and labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark import presets, schemas
from vaxspark.functions import is_number, month_label, parse_compact_date
from vaxspark.operators.coverage import UF, count_doses
from vaxspark.operators.outcomes import ADMISSION_DATE_FORMAT, DEATH_DATE_FORMAT, filter_diagnosis
from vaxspark.operators.prepare import filter_vaccine

LABEL = "ds_vacina_grupo_atendimento"
CITY = "co_municipio_paciente"
FAULTS = ("data_invalida", "idade_invalida", "uf_desconhecida")


def _month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return year * 12 + month - 1


def _populated(state_dim: DataFrame) -> DataFrame:
    return state_dim.where(F.col("populacao") > 0).select(UF, "populacao")


def coverage_outcome_lag(
    doses: DataFrame, admissions: DataFrame, deaths: DataFrame, state_dim: DataFrame,
    start: str = presets.STUDY_START, end: str = presets.STUDY_END, max_lag: int = 6,
) -> DataFrame:
    """Correlation over states of the coverage reached by a month with the
    outcomes per resident in the same month and up to ``max_lag`` months later.

    ``doses``, ``admissions`` and ``deaths`` are counts per state, year and
    month.  States without a known population are left out.  ``r`` is NULL
    for fewer than three states, or where either side doesn't vary.
    """
    (first_year, first_month), (last_year, last_month) = (map(int, day.split("-")[:2]) for day in (start, end))
    first, last = first_year * 12 + first_month - 1, last_year * 12 + last_month - 1
    months = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = _populated(state_dim).withColumn("month", months)
    month = _month_number(F.col("ano_vacina"), F.col("mes"))

    def monthly(counts: DataFrame, value: str) -> DataFrame:
        # Coverage also counts doses from before the first month.
        credited = F.greatest(month, F.lit(first)) if value == "total_doses" else month
        dated = counts.where(month.isNotNull()).withColumn("month", credited)
        return dated.groupBy(UF, "month").agg(F.sum(value).alias(value))

    rates = grid
    for counts, value in ((doses, "total_doses"), (admissions, "internacoes"), (deaths, "obitos")):
        rates = rates.join(monthly(counts, value), [UF, "month"], "left").fillna(0, [value])
    so_far = Window.partitionBy(UF).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rates = rates.withColumn("coverage", F.sum("total_doses").over(so_far) / F.col("populacao"))
    reached = rates.select(UF, "coverage", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("defasagem"), "month")
    reached = reached.withColumn("month", F.col("month") + F.col("defasagem"))
    per_resident = [
        F.struct(F.lit(name).alias("desfecho"), (F.col(name) / F.col("populacao")).alias("rate"))
        for name in ("internacoes", "obitos")
    ]
    outcome = F.explode(F.array(*per_resident))
    pairs = rates.select(UF, "month", outcome.alias("o")).select(UF, "month", "o.*").join(reached, [UF, "month"])
    varies = (F.min("coverage") < F.max("coverage")) & (F.min("rate") < F.max("rate")) & (F.count(F.lit(1)) >= 3)
    spread = F.stddev_pop("coverage") * F.stddev_pop("rate")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("coverage", "rate"), spread)))
    return (
        pairs.groupBy("desfecho", "month", "defasagem")
        .agg(F.count(F.lit(1)).alias("n"), F.when(varies, r).alias("r"))
        .select(
            "desfecho", month_label(F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("mes_ano"),
            "defasagem", "n", "r",
        )
        .orderBy("desfecho", "mes_ano", "defasagem")
    )


def coverage_effect(
    doses: DataFrame, admissions: DataFrame, deaths: DataFrame, state_dim: DataFrame,
    start: str = presets.STUDY_START, end: str = presets.STUDY_END,
) -> DataFrame:
    """By how much a state's monthly outcomes per 100,000 residents change for
    each dose per 100 residents that it had given before the month.

    Least squares with a constant for each state and each month, so lasting
    differences between states and the season don't count.  Every state has
    every month, so taking off both means and adding the overall one leaves
    what the constants can't explain.  The effect and its standard error are
    NULL if nothing is left of the coverage, or too few observations are.
    ``doses``, ``admissions`` and ``deaths`` are counts per state, year and month.
    """
    (first_year, first_month), (last_year, last_month) = (map(int, day.split("-")[:2]) for day in (start, end))
    first, last = first_year * 12 + first_month - 1, last_year * 12 + last_month - 1
    month = _month_number(F.col("ano_vacina"), F.col("mes"))
    values = ("total_doses", "internacoes", "obitos")
    # Doses from before the first month count for all; they get a month of their own.
    grid = _populated(state_dim).withColumn("month", F.explode(F.sequence(F.lit(first - 1), F.lit(last))))
    for counts, value in zip((doses, admissions, deaths), values):
        dated = counts.withColumn("month", F.greatest(month, F.lit(first - 1)) if value == "total_doses" else month).where(month.isNotNull())
        grid = grid.join(dated.groupBy(UF, "month").agg(F.sum(value).alias(value)), [UF, "month"], "left").fillna(0, [value])
    before = Window.partitionBy(UF).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rates = [
        F.struct(F.lit(name).alias("desfecho"), (F.col(name) / F.col("populacao") * 100_000).alias("y")) for name in values[1:]
    ]
    observed = (
        grid.withColumn("x", F.sum("total_doses").over(before) / F.col("populacao") * 100)
        .where(F.col("month") >= first)
        .select(UF, "month", "x", F.inline(F.array(*rates)))
    )

    def rest(name: str) -> Column:
        means = (F.avg(name).over(Window.partitionBy("desfecho", *keys)) for keys in ([UF], ["month"], []))
        of_state, of_month, of_all = means
        return F.col(name) - of_state - of_month + of_all

    sums = (
        observed.select("desfecho", UF, "x", rest("x").alias("a"), rest("y").alias("b"))
        .groupBy("desfecho")
        .agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(UF).alias("states"), F.sum(F.col("x") * F.col("x")).alias("xx"),
            *(F.sum(F.col(p) * F.col(q)).alias(p + q) for p, q in ("aa", "ab", "bb")),
        )
    )
    freedom = F.col("n") - F.col("states") - (last - first + 1)
    # Below this, what is left of the coverage is rounding.
    known = (freedom >= 1) & (F.col("aa") > 1e-20 * F.col("xx"))
    effect = F.when(known, F.try_divide("ab", "aa"))
    unexplained = F.greatest(F.col("bb") - F.col("ab") * effect, F.lit(0.0))
    error = F.when(known, F.sqrt(F.try_divide(F.try_divide(unexplained, freedom), F.col("aa"))))
    names = observed.sparkSession.createDataFrame([(name,) for name in values[1:]], "desfecho string")
    return names.join(sums, "desfecho", "left").select(
        "desfecho", F.coalesce("n", F.lit(0)).alias("n"), effect.alias("efeito"), error.alias("erro_padrao")
    )


def low_uptake_groups(prepared: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Each priority group's doses per 100,000 residents in each state, and
    their ratio to the country's, lowest first.

    Every state appears with every label, with 0 doses if it gave none.
    States without a known population and doses without a label don't count.
    """
    states = _populated(state_dim)
    counts = count_doses(prepared.where(F.col(LABEL).isNotNull()), [UF, LABEL]).join(states.select(UF), UF)
    country = states.agg(F.collect_list(F.struct(UF, "populacao")).alias("states"), F.sum("populacao").alias("residents"))
    labels = counts.groupBy(LABEL).agg(F.sum("total_doses").alias("everywhere"))
    every = labels.crossJoin(F.broadcast(country)).withColumn("state", F.explode("states"))  # one row: all states
    return (
        every.select(LABEL, "everywhere", "residents", "state.*")
        .join(counts, [UF, LABEL], "left")
        .fillna(0, ["total_doses"])
        .withColumn("doses_100k", F.col("total_doses") / F.col("populacao") * 100_000)
        .withColumn("nacional_100k", F.col("everywhere") / F.col("residents") * 100_000)
        .withColumn("razao", F.col("doses_100k") / F.col("nacional_100k"))
        .select(UF, LABEL, "total_doses", "doses_100k", "nacional_100k", "razao")
        .orderBy("razao", UF, LABEL)
    )


def municipality_priorities(
    prepared: DataFrame, stays: DataFrame, deaths: DataFrame,
    start: str = presets.STUDY_START, end: str = presets.STUDY_END,
) -> DataFrame:
    """All municipalities by few doses combined with many influenza stays.

    The three counts are stacked and summed in one aggregate, so places that
    only one of them has appear too.  Rows without a municipality are left out.
    """

    def count(df: DataFrame, city: str, *counts: int) -> DataFrame:
        names = ("total_doses", "internacoes", "obitos")
        return df.where(F.col(city).isNotNull()).select(
            F.col(city).alias(CITY), *(F.lit(n).cast("bigint").alias(name) for n, name in zip(counts, names))
        )

    def dated(df: DataFrame, diagnosis: str, date: str, fmt: str) -> DataFrame:
        return filter_diagnosis(df, diagnosis).where(parse_compact_date(F.col(date), fmt).between(F.lit(start), F.lit(end)))

    found = (
        count(prepared, CITY, 1, 0, 0)
        .union(count(dated(stays, "DIAG_PRINC", "DT_INTER", ADMISSION_DATE_FORMAT), "MUNIC_RES", 0, 1, 0))
        .union(count(dated(deaths, "CAUSABAS", "DTOBITO", DEATH_DATE_FORMAT), "CODMUNRES", 0, 0, 1))
        .groupBy(CITY)
        .agg(*(F.sum(name).alias(name) for name in ("total_doses", "internacoes", "obitos")))
    )
    most = found.agg(F.max("total_doses").alias("most_doses"), F.max("internacoes").alias("most_stays"))
    gap = (1 - F.col("total_doses") / F.col("most_doses")) * (F.col("internacoes") / F.col("most_stays"))
    scored = found.crossJoin(F.broadcast(most)).withColumn(  # one row: the two maxima
        "gap_score", F.when((F.col("most_doses") > 0) & (F.col("most_stays") > 0), gap).otherwise(F.lit(0.0))
    )
    return scored.drop("most_doses", "most_stays").orderBy(F.desc("gap_score"), F.desc("obitos"), CITY)


def reporting_completeness(prepared: DataFrame) -> DataFrame:
    """Per state and dose month: how many doses reached the registry so many
    months later, and what share had by then.

    ``prepared`` carries ``dt_entrada_rnds``, whose month is taken in UTC, as
    it was stored.  Doses without a date are left out.
    """
    entry = F.to_utc_timestamp("dt_entrada_rnds", F.current_timezone())
    delay = _month_number(F.year(entry), F.month(entry)) - _month_number(F.col("ano_vacina"), F.col("mes"))
    keys = [UF, "mes_ano"]
    counts = count_doses(
        prepared.where(F.col("dt_vacina").isNotNull()).withColumn("atraso_meses", delay), [*keys, "atraso_meses"], "doses_novas"
    )
    month = Window.partitionBy(*keys)
    so_far = F.sum("doses_novas").over(month.orderBy("atraso_meses").rowsBetween(Window.unboundedPreceding, 0))
    return (
        counts.withColumn("doses_acumuladas", so_far)
        .withColumn("pct_registrado", 100 * F.col("doses_acumuladas") / F.sum("doses_novas").over(month))
        .orderBy(*keys, "atraso_meses")
    )


def faulty_documents(raw: DataFrame, state_dim: DataFrame, terms: Sequence[str] = presets.VACCINE_TERMS) -> DataFrame:
    """Influenza dose records with each document once: the raw columns, the
    three faults, and ``copias``, its number of rows.

    Rows with the same ``co_documento`` are copies; should they differ, the
    first in column order stands for all.
    """
    others = [c for c in schemas.RAW_DOSES.fieldNames() if c != "co_documento"]
    documents = (
        filter_vaccine(raw, terms)
        .groupBy("co_documento")
        .agg(F.min(F.struct(*others)).alias("row"), F.count(F.lit(1)).alias("copias"))
        .select("co_documento", "row.*", "copias")
    )
    date = F.col("dt_vacina")
    real_day = date.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    known = state_dim.groupBy(F.col(UF).alias("__code")).agg(F.lit(True).alias("__known"))
    return documents.join(known, F.col(UF) == F.col("__code"), "left").select(
        *schemas.RAW_DOSES.fieldNames(),
        (~F.coalesce(real_day, F.lit(False))).alias("data_invalida"),
        (~F.coalesce(is_number(F.col("nu_idade_paciente")), F.lit(False))).alias("idade_invalida"),
        F.col("__known").isNull().alias("uf_desconhecida"),
        "copias",
    )
