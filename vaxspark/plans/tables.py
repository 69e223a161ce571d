"""Every query of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed tables side by side
(``dose_records``, ``admission_acts``, ``admission_stays``,
``death_records``, ``state_dim``, each a Parquet dataset).  Each function
reads the whole tables it needs with declared schemas and returns a lazy
DataFrame; jobs that write (the prepared store, results files) put their
output in a fresh folder under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxspark import presets
from vaxspark.operators import coverage, hospital, monitoring, names, outcomes, prepare, reach, registry, results, stats
from vaxspark.plans import crosstab as xt
from vaxspark.plans.panels import cohort_panels as panels_of
from vaxspark.session import work_dir
from vaxspark.sources import raw as rs
from vaxspark.sources.quarantine import read_quarantine, split_faulty
from vaxspark.sources.results_csv import export_csv, read_export, read_results_csv
from vaxspark.sources.store import fill_store, read_prepared, write_prepared

# Parameters of the example runs.
COHORT_REGION = "Sudeste"
COHORT_BANDS = ("0-4", "60+")
SLICE_YEAR = 2026
EXAMPLE_FOLDER = ("SP", "2025", "05")
EXTRA_STATE = "XX"
STATE_RUN = ("AC", 2025)


def _src(tables_dir: str) -> xt.Sources:
    return xt.Sources.in_folder(tables_dir)


def raw_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw dose rows with the declared schema."""
    return rs.read_doses(spark, _src(tables_dir).doses)


def state_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state dimension."""
    return rs.read_state_dim(spark, _src(tables_dir).state_dim)


def prepared_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza doses of the study period, typed and enriched, from every raw folder."""
    return prepare.prepare_doses(raw_doses(spark, tables_dir), state_dim(spark, tables_dir))


def admission_acts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw admission act rows."""
    return rs.read_admission_acts(spark, _src(tables_dir).admissions)


def admission_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hospital stay rows."""
    return rs.read_admission_stays(spark, _src(tables_dir).stays)


def death_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw death certificates."""
    return rs.read_deaths(spark, _src(tables_dir).deaths)


def results_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosstab rows of both run years stacked, with ``mes_ano``."""
    table = xt.crosstab_plan(spark, _src(tables_dir)).drop(xt.RUN_YEAR)
    return results.with_month_label(table)


# Dose counts -----------------------------------------------------------------

def doses_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per patient state, year and month (NULL parts are groups)."""
    return coverage.doses_state_month(prepared_doses(spark, tables_dir))


def doses_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per stored patient state code."""
    return coverage.doses_state(prepared_doses(spark, tables_dir))


def doses_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per region, year and month."""
    return coverage.doses_region_month(prepared_doses(spark, tables_dir))


def doses_age_band_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per age band and patient state."""
    return coverage.doses_age_band_state(prepared_doses(spark, tables_dir))


def doses_sex_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per sex code and patient state."""
    return coverage.doses_sex_state(prepared_doses(spark, tables_dir))


# Outcomes ----------------------------------------------------------------------

def admissions_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza admission act rows per folder state, admission year and month."""
    return outcomes.admissions_state_month(admission_acts(spark, tables_dir))


def admissions_state_month_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza stays per folder state, admission year and month."""
    return outcomes.admissions_state_month_stays(admission_stays(spark, tables_dir))


def deaths_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza deaths per folder state, year and month of death."""
    return outcomes.deaths_state_month(death_records(spark, tables_dir))


def join_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly doses per state with admissions and deaths attached, 0 where none."""
    return outcomes.join_outcomes(
        coverage.doses_state_month(prepared_doses(spark, tables_dir)),
        outcomes.admissions_state_month(admission_acts(spark, tables_dir)),
        outcomes.deaths_state_month(death_records(spark, tables_dir)),
    )


def outcome_month_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission year and month of every admission act row."""
    dated = outcomes.outcome_month(admission_acts(spark, tables_dir), "SP_DTINTER", outcomes.ADMISSION_DATE_FORMAT)
    return dated.select("SP_NAIH", "SP_DTINTER", "ano_vacina", "mes")


def outcome_month_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of death of every death record."""
    dated = outcomes.outcome_month(death_records(spark, tables_dir), "DTOBITO", outcomes.DEATH_DATE_FORMAT)
    return dated.select("CONTADOR", "DTOBITO", "ano_vacina", "mes")


def filter_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission act rows with an influenza diagnosis."""
    return outcomes.filter_diagnosis(admission_acts(spark, tables_dir), "SP_CIDPRI")


def filter_diagnosis_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay rows with an influenza or pneumonia diagnosis."""
    return outcomes.filter_diagnosis(admission_stays(spark, tables_dir), "DIAG_PRINC", presets.ICD_INFLUENZA_WIDE)


def filter_diagnosis_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death records with an influenza underlying cause."""
    return outcomes.filter_diagnosis(death_records(spark, tables_dir), "CAUSABAS")


def deaths_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza deaths per folder state and decoded age band."""
    return outcomes.deaths_by_age_band(death_records(spark, tables_dir))


def stay_costs_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza stays, amount paid and in-hospital deaths per state and month."""
    return outcomes.stay_costs_by_state_month(admission_stays(spark, tables_dir))


def outcome_rates_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses, admissions and deaths per 100,000 residents per state."""
    return results.outcome_rates_by_state(results_table(spark, tables_dir), state_dim(spark, tables_dir))


# Coverage and demographics -----------------------------------------------------

def join_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state dose totals with the state population."""
    return coverage.join_population(prepared_doses(spark, tables_dir), state_dim(spark, tables_dir))


def coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per 100,000 residents and per cent of residents per state."""
    return coverage.coverage_by_state(prepared_doses(spark, tables_dir), state_dim(spark, tables_dir))


def coverage_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and year-to-date doses per 100,000 residents per state."""
    return coverage.coverage_by_state_month(prepared_doses(spark, tables_dir), state_dim(spark, tables_dir))


def doses_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total doses per region, highest first."""
    totals = coverage.doses_state(prepared_doses(spark, tables_dir))
    return coverage.doses_by_region(totals, state_dim(spark, tables_dir))


def doses_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per vaccination year and region, unknown region kept."""
    return coverage.doses_by_region_year(prepared_doses(spark, tables_dir))


def doses_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per age band in age order."""
    return coverage.doses_by_age_band(prepared_doses(spark, tables_dir))


def doses_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per stored sex code, unknown sex left out."""
    return coverage.doses_by_sex(prepared_doses(spark, tables_dir))


def doses_by_sex_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per sex code, unknown sex kept."""
    return coverage.doses_by_sex_dashboard(prepared_doses(spark, tables_dir))


def doses_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per race description, most frequent first."""
    return coverage.doses_by_race(prepared_doses(spark, tables_dir))


def doses_by_race_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per stored race code with its dashboard label."""
    return coverage.doses_by_race_code(prepared_doses(spark, tables_dir))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per year and month in time order."""
    return coverage.monthly_series(prepared_doses(spark, tables_dir))


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row campaign summary."""
    return coverage.summary_metrics(prepared_doses(spark, tables_dir))


def region_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per month label and region for the campaign years."""
    return coverage.region_timeline(prepared_doses(spark, tables_dir))


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per year of age."""
    return coverage.age_histogram(prepared_doses(spark, tables_dir))


def age_quartiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age quartiles per region."""
    return coverage.age_quartiles_by_region(prepared_doses(spark, tables_dir))


def approx_age_quartiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per region from one sketch pass."""
    return coverage.approx_age_quartiles_by_region(prepared_doses(spark, tables_dir))


def approx_distinct_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct municipalities reached per state."""
    return coverage.approx_distinct_municipalities(prepared_doses(spark, tables_dir))


def region_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region by calendar month matrix of doses."""
    return coverage.region_month_pivot(prepared_doses(spark, tables_dir))


def lowest_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty municipality-state pairs with the fewest doses."""
    return coverage.lowest_municipalities(prepared_doses(spark, tables_dir))


def top_priority_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten priority groups with the most doses, smallest first."""
    return coverage.top_priority_groups(prepared_doses(spark, tables_dir))


def doses_by_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared doses per stored vaccine name, most first."""
    return coverage.doses_by_vaccine(prepared_doses(spark, tables_dir))


def coverage_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses by age band of the country, its regions, states and municipalities."""
    return coverage.coverage_hierarchy(prepared_doses(spark, tables_dir))


def vaccine_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the same vaccine name, and which the name filter misses."""
    return names.vaccine_name_groups(raw_doses(spark, tables_dir))


def distinct_vaccines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vaccine names that the name filter keeps."""
    return coverage.distinct_vaccines(raw_doses(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per folder state before and after the period and vaccine filters."""
    return coverage.load_counts(raw_doses(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty raw rows by document id."""
    return coverage.preview_rows(raw_doses(spark, tables_dir))


# Row-level preparation steps ---------------------------------------------------

def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose date text lies in the study period."""
    return prepare.filter_period(raw_doses(spark, tables_dir))


def filter_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose vaccine name mentions influenza or flu."""
    return prepare.filter_vaccine(raw_doses(spark, tables_dir))


def prepare_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared dose rows."""
    return prepared_doses(spark, tables_dir)


def filter_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard cohort: Sudeste, bands 0-4 and 60+."""
    return prepare.filter_cohort(prepared_doses(spark, tables_dir), COHORT_REGION, COHORT_BANDS)


def filter_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared doses of vaccination year 2026."""
    return prepare.filter_year(prepared_doses(spark, tables_dir), SLICE_YEAR)


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dose date and whole-number age of every raw row."""
    return prepare.coerce_types(raw_doses(spark, tables_dir)).select("co_documento", "dt_vacina", "nu_idade_paciente")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band of every raw row."""
    typed = prepare.coerce_types(raw_doses(spark, tables_dir))
    return prepare.add_age_band(typed).select("co_documento", "nu_idade_paciente", "faixa_etaria")


def add_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of every raw row's patient state."""
    return prepare.add_region(raw_doses(spark, tables_dir), state_dim(spark, tables_dir)).select(
        "co_documento", "sg_uf_paciente", "regiao"
    )


def add_month_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and year of every raw row's dose date."""
    typed = prepare.coerce_types(raw_doses(spark, tables_dir))
    return prepare.add_month_year(typed).select("co_documento", "mes", "ano_vacina")


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """YYYY-MM label of every raw row's dose date."""
    typed = prepare.coerce_types(raw_doses(spark, tables_dir))
    return prepare.add_month_label(typed).select("co_documento", "mes_ano")


def race_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race description of every raw row (report labels)."""
    return prepare.race_label(raw_doses(spark, tables_dir)).select("co_documento", "co_raca_cor_paciente", "raca_desc")


def race_label_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race description of every raw row (dashboard labels)."""
    labelled = prepare.race_label(raw_doses(spark, tables_dir), dashboard=True)
    return labelled.select("co_documento", "co_raca_cor_paciente", "raca_desc")


def state_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full state name of every raw row's patient state."""
    return prepare.state_name(raw_doses(spark, tables_dir), state_dim(spark, tables_dir)).select(
        "co_documento", "sg_uf_paciente", "estado"
    )


# Results table roll-ups and statistics -----------------------------------------

def overview_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of the results table."""
    return results.overview_totals(results_table(spark, tables_dir))


def results_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses and admissions per month label of the results table."""
    return results.results_by_month(results_table(spark, tables_dir))


def results_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses, admissions and deaths per state of the results table."""
    return results.results_by_state(results_table(spark, tables_dir))


def results_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per state and vaccination year of the results table."""
    return results.results_by_state_year(results_table(spark, tables_dir))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2025 against 2026 in the results table."""
    return results.year_over_year(results_table(spark, tables_dir))


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and p-value of monthly doses and admissions."""
    return stats.pearson_correlation(results_table(spark, tables_dir), "total_doses", "internacoes")


def pearson_correlation_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and p-value of monthly doses and deaths."""
    return stats.pearson_correlation(results_table(spark, tables_dir), "total_doses", "obitos")


def correlation_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain the correlations of monthly doses with both outcomes are."""
    return stats.correlation_interval(results_table(spark, tables_dir))


def outcome_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of state admissions on state doses."""
    return stats.outcome_trend(results_table(spark, tables_dir), "internacoes")


def outcome_trend_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of state deaths on state doses."""
    return stats.outcome_trend(results_table(spark, tables_dir), "obitos")


def gap_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap score per state from the results table."""
    return stats.gap_score(results_table(spark, tables_dir))


def join_state_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state dose totals with admission totals."""
    state_doses = coverage.doses_state(prepared_doses(spark, tables_dir))
    return stats.join_state_admissions(state_doses, outcomes.admissions_state_month(admission_acts(spark, tables_dir)))


def top_gap_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten states with the highest gap score and their coverage."""
    covered = coverage.coverage_by_state(prepared_doses(spark, tables_dir), state_dim(spark, tables_dir))
    return stats.top_gap_states(covered, outcomes.admissions_state_month(admission_acts(spark, tables_dir)))


# Monitoring --------------------------------------------------------------------

def coverage_outcome_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether states with more coverage have fewer outcomes in the months that follow."""
    return monitoring.coverage_outcome_lag(
        coverage.doses_state_month(prepared_doses(spark, tables_dir)),
        outcomes.admissions_state_month(admission_acts(spark, tables_dir)),
        outcomes.deaths_state_month(death_records(spark, tables_dir)),
        state_dim(spark, tables_dir),
    )


def coverage_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a state's outcomes fall as its own coverage rises."""
    return monitoring.coverage_effect(
        coverage.doses_state_month(prepared_doses(spark, tables_dir)),
        outcomes.admissions_state_month(admission_acts(spark, tables_dir)),
        outcomes.deaths_state_month(death_records(spark, tables_dir)),
        state_dim(spark, tables_dir),
    )


def low_uptake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority groups that each state vaccinates least compared with the country."""
    return monitoring.low_uptake_groups(prepared_doses(spark, tables_dir), state_dim(spark, tables_dir))


def municipality_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities by few doses combined with many influenza stays."""
    return monitoring.municipality_priorities(
        prepared_doses(spark, tables_dir), admission_stays(spark, tables_dir), death_records(spark, tables_dir)
    )


def _doses_with_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared doses with the time at which they entered the registry."""
    return prepare.prepare_doses(raw_doses(spark, tables_dir), state_dim(spark, tables_dir), keep=("dt_entrada_rnds",))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months doses take to reach the national registry, by state and month."""
    return monitoring.reporting_completeness(_doses_with_entry(spark, tables_dir))


def final_dose_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses per state and month, and how many there will be once all are registered."""
    return registry.final_dose_estimate(_doses_with_entry(spark, tables_dir))


# Hospital ----------------------------------------------------------------------

def beds_in_use_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influenza patients in hospital per state on each day of the study period."""
    return hospital.beds_in_use_by_day(admission_stays(spark, tables_dir))


def coverage_at_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage that the state had reached when each influenza stay began."""
    return hospital.coverage_at_admission(
        prepared_doses(spark, tables_dir), admission_stays(spark, tables_dir), state_dim(spark, tables_dir)
    )


def fatal_stay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death certificates that fit influenza patients who died in hospital."""
    return hospital.fatal_stay_causes(admission_stays(spark, tables_dir), death_records(spark, tables_dir))


def outbreak_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When influenza admissions in a state left their usual weekly level."""
    return hospital.outbreak_onsets(admission_stays(spark, tables_dir))


# Scans -------------------------------------------------------------------------

def scan_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 projected columns of folder SP/2025/05."""
    uf, ano, mes = EXAMPLE_FOLDER
    return rs.scan_partition(spark, _src(tables_dir).doses, uf, ano, mes)


def scan_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 projected columns of all states (plus one absent) in both run years."""
    return rs.scan_partitions(
        spark, _src(tables_dir).doses, [*presets.STATE_CODES, EXTRA_STATE], presets.RUN_YEARS
    )


def scan_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row in the 2026 folders."""
    return rs.scan_years(spark, _src(tables_dir).doses, [SLICE_YEAR])


def scan_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission act rows stamped with their folder state."""
    return rs.scan_admissions(spark, _src(tables_dir).admissions)


def scan_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death records stamped with their folder state."""
    return rs.scan_deaths(spark, _src(tables_dir).deaths)


def scan_admission_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay rows stamped with their folder state."""
    return rs.scan_admission_stays(spark, _src(tables_dir).stays)


def union_relaxed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both admission layouts stacked by column name."""
    return rs.union_relaxed([admission_acts(spark, tables_dir), admission_stays(spark, tables_dir)])


# Jobs that write ---------------------------------------------------------------

def national_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store prepared doses, write each run year's results file, read back."""
    run = work_dir(spark, "national-crosstab")
    return xt.run_crosstab(spark, _src(tables_dir), f"{run}/prepared", f"{run}/results")


def national_crosstab_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosstab counted from the store that ``write_prepared_doses`` made."""
    run = work_dir(spark, "crosstab-from-store")
    store_prepared(spark, tables_dir, f"{run}/prepared")
    return xt.run_crosstab(spark, _src(tables_dir), f"{run}/prepared", f"{run}/results", from_store=True)


def state_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One state's run: its folders only, its own admissions and deaths."""
    uf, year = STATE_RUN
    run = work_dir(spark, f"state-crosstab-{uf}")
    table = xt.run_crosstab(spark, _src(tables_dir), f"{run}/prepared", f"{run}/results", [year], [uf])
    return table.drop(xt.RUN_YEAR)


def state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose total, admission total and gap score per run year and state; writes the results files."""
    run = work_dir(spark, "state-report")
    return xt.state_report(spark, _src(tables_dir), f"{run}/prepared", f"{run}/results")


def store_prepared(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Prepare every raw dose row and store it by folder year and state."""
    src = _src(tables_dir)
    raw = rs.read_doses(spark, src.doses)
    write_prepared(prepare.prepare_doses(raw, rs.read_state_dim(spark, src.state_dim), keep=("ano", "uf")), store, None, None)


def write_prepared_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every prepared dose row by folder year and state, read back."""
    run = work_dir(spark, "prepared-store")
    store_prepared(spark, tables_dir, run)
    return read_prepared(spark, run)


def reach_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store what each state reached each month as sketches, and answer from
    them how many municipalities each region reached in any span of months."""
    store = f"{work_dir(spark, 'reach')}/summaries"
    reach.summarise_reach(prepared_doses(spark, tables_dir)).write.parquet(store)
    return reach.reach_by_region(spark.read.schema(reach.SUMMARIES).parquet(store), state_dim(spark, tables_dir))


def quarantine_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split influenza dose records into a clean store and a quarantine, and
    return the quarantine."""
    store = work_dir(spark, "checked-doses")
    split_faulty(monitoring.faulty_documents(raw_doses(spark, tables_dir), state_dim(spark, tables_dir)), store)
    return read_quarantine(spark, store).select(
        "co_documento", "ano", "uf", "dt_vacina", "nu_idade_paciente", "sg_uf_paciente", *monitoring.FAULTS, "copias"
    )


def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosstab written as one CSV file per run year, read back."""
    run = work_dir(spark, "export-results")
    xt.export_results(spark, _src(tables_dir), run)
    return read_results_csv(spark, run, keep_run_year=True).drop("mes_ano")


def export_consolidated_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results of both run years in one CSV file for download, read back."""
    run = work_dir(spark, "consolidated")
    xt.export_results(spark, _src(tables_dir), f"{run}/years")
    table = read_results_csv(spark, f"{run}/years", presets.RUN_YEARS)
    export_csv(table, f"{run}/file")
    return read_export(spark, f"{run}/file", table.schema)


def load_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly results files read back, stacked, with month labels."""
    run = work_dir(spark, "load-results")
    xt.export_results(spark, _src(tables_dir), run)
    return read_results_csv(spark, run, presets.RUN_YEARS)


def cohort_panels(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Dashboard refresh over every state and both campaign years.

    ``store`` keeps prepared rows from one refresh to the next; without it,
    this refresh has a new one."""
    src = _src(tables_dir)
    cohort = fill_store(
        spark, store or work_dir(spark, "cohort-panels"), src.doses, rs.read_state_dim(spark, src.state_dim),
        presets.STATE_CODES, presets.RUN_YEARS,
    )
    return panels_of(prepare.filter_cohort(cohort))

