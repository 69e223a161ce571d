"""The national crosstab: monthly doses, admissions and deaths per state.

One plan covers every state and run year.  Each of the three sources is
scanned once with its folder filters pushed down, aggregated with a partial
aggregate before its single shuffle, and the two outcome aggregates are
left-joined onto the dose aggregate.  The dose side is prepared once, stored
by folder year and state, and counted from the store, so the costly parsing
never runs twice and a restart can count from what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.operators.coverage import count_doses
from vaxspark.operators.outcomes import admissions_state_month, deaths_state_month, join_outcomes
from vaxspark.operators.prepare import prepare_doses
from vaxspark.operators.stats import score_gaps
from vaxspark.session import checkpoint_root
from vaxspark.sources import raw as raw_sources
from vaxspark.sources.raw import in_folders
from vaxspark.sources.results_csv import RUN_YEAR, read_results_csv, write_results_csv
from vaxspark.sources.store import read_prepared, write_prepared

UF = "sg_uf_paciente"
RUN_KEY = (RUN_YEAR, *presets.RESULT_KEY)


@dataclass(frozen=True)
class Sources:
    """Locations of the landed tables."""

    doses: str
    admissions: str
    deaths: str
    state_dim: str
    stays: str | None = None

    @classmethod
    def in_folder(cls, root: str) -> Sources:
        """Tables landed side by side as ``<root>/<table>.parquet``."""
        root = root.rstrip("/")
        return cls(
            doses=f"{root}/dose_records.parquet",
            admissions=f"{root}/admission_acts.parquet",
            deaths=f"{root}/death_records.parquet",
            state_dim=f"{root}/state_dim.parquet",
            stays=f"{root}/admission_stays.parquet",
        )


def _text(values: Sequence[object] | None) -> list[str] | None:
    return None if values is None else [str(v) for v in values]


def prepared_for_run(
    spark: SparkSession, src: Sources, years: Sequence[int], states: Sequence[str] | None = None
) -> DataFrame:
    """Prepared doses of the chosen folders, carrying their folder keys."""
    raw = in_folders(raw_sources.read_doses(spark, src.doses), _text(states), _text(years))
    return prepare_doses(raw, raw_sources.read_state_dim(spark, src.state_dim), keep=("ano", "uf"))


def outcome_counts_for_run(
    spark: SparkSession, src: Sources, years: Sequence[int], states: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Admission and death counts per run year, state, year and month."""
    acts = in_folders(raw_sources.read_admission_acts(spark, src.admissions), _text(states), _text(years))
    deaths = in_folders(raw_sources.read_deaths(spark, src.deaths), _text(states), _text(years))
    return admissions_state_month(acts, by_run_year=True), deaths_state_month(deaths, by_run_year=True)


def crosstab(prepared: DataFrame, admissions: DataFrame, deaths: DataFrame) -> DataFrame:
    """Dose counts per run year and key (the folder year ``ano`` is the run
    year), with the matching outcome counts of that run year, else 0."""
    doses = count_doses(prepared.withColumn(RUN_YEAR, F.col("ano").try_cast("int")), list(RUN_KEY))
    return join_outcomes(doses, admissions, deaths, on=RUN_KEY)


def crosstab_plan(
    spark: SparkSession, src: Sources, years: Sequence[int] = presets.RUN_YEARS, states: Sequence[str] | None = None
) -> DataFrame:
    """The crosstab as a plan over the raw tables, without writing anything."""
    admissions, deaths = outcome_counts_for_run(spark, src, years, states)
    return crosstab(prepared_for_run(spark, src, years, states), admissions, deaths)


def export_results(
    spark: SparkSession, src: Sources, results: str, years: Sequence[int] = presets.RUN_YEARS
) -> None:
    """Write the crosstab's results files straight from the raw tables,
    without keeping the prepared doses."""
    write_results_csv(crosstab_plan(spark, src, years), results, years)


def run_crosstab(
    spark: SparkSession,
    src: Sources,
    store: str,
    results: str,
    years: Sequence[int] = presets.RUN_YEARS,
    states: Sequence[str] | None = None,
    from_store: bool = False,
    outcomes: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Run the crosstab job and return its results files read back.

    Unless ``from_store``, the chosen raw folders are prepared and stored
    first, replacing only their ``(ano, uf)`` partitions.  The dose side is
    then counted from the store (stored ``ano`` = run year), the outcomes from
    their raw folders, and each run year is written as one CSV file with one
    header, replacing that year's earlier file.  With ``states`` only those
    folder states are read, as in a one-state run.  ``outcomes`` are the
    admission and death counts, if they are known already.
    """
    if not from_store:
        write_prepared(prepared_for_run(spark, src, years, states), store, _text(states), _text(years))
    prepared = read_prepared(spark, store, _text(states), _text(years))
    admissions, deaths = outcomes or outcome_counts_for_run(spark, src, years, states)
    write_results_csv(crosstab(prepared, admissions, deaths), results, years)
    return read_results_csv(spark, results, years, keep_run_year=True).drop("mes_ano")


def state_report(
    spark: SparkSession,
    src: Sources,
    store: str,
    results: str,
    years: Sequence[int] = presets.RUN_YEARS,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Per run year and patient state: dose total, admission total and gap
    score (maxima taken within the run year).

    Runs the crosstab job, which writes the year's results table; the dose
    totals come from it, and the admission totals from the outcome counts
    before their join with doses, so admissions in months without doses
    still count here.
    """
    checkpoint_root(spark)
    admissions, deaths = outcome_counts_for_run(spark, src, years, states)
    admissions = admissions.checkpoint()
    table = run_crosstab(spark, src, store, results, years, states, outcomes=(admissions, deaths))
    doses = (
        table.where(F.col(UF).isNotNull())
        .groupBy(RUN_YEAR, UF)
        .agg(F.sum("total_doses").alias("total_doses"))
    )
    per_state = admissions.groupBy(RUN_YEAR, UF).agg(F.sum("internacoes").alias("total_internacoes"))
    totals = doses.join(per_state, on=[RUN_YEAR, UF], how="left").fillna(0, subset=["total_internacoes"])
    return score_gaps(totals, scope=[RUN_YEAR]).orderBy(
        F.col("gap_score").desc(), F.col(UF).asc(), F.col(RUN_YEAR).asc()
    )
