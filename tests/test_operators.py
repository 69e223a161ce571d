"""Operators on small tables built in the test, with odd rows.

The dose, admission and death rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from vaxspark import presets, schemas
from vaxspark.operators import coverage, outcomes, prepare, results, stats
from vaxspark.sources.raw import union_relaxed

KEY = "sg_uf_paciente string, ano_vacina int, mes int"


def dim(spark):
    return spark.createDataFrame(
        [("SP", "São Paulo", "Sudeste", 45_100_000), ("BA", "Bahia", "Nordeste", 14_700_000),
         ("AM", "Amazonas", "Norte", None), ("AC", "Acre", "Norte", 880_000)],
        schemas.STATE_DIM,
    )


def raw_row(**values):
    base = {name: None for name in schemas.RAW_DOSES.fieldNames()}
    base.update(ano="2025", mes="05", uf="SP", co_documento="d")
    base.update(values)
    return tuple(base[name] for name in schemas.RAW_DOSES.fieldNames())


def test_prepare_doses_filters_types_and_enriches(spark):
    rows = [
        raw_row(dt_vacina="2025-05-15", ds_vacina="Vacina Influenza", sg_uf_paciente="SP", nu_idade_paciente="30"),
        raw_row(dt_vacina="2025-13-45", ds_vacina="vacina contra GRIPE", sg_uf_paciente="sp", nu_idade_paciente="x"),
        raw_row(dt_vacina="2026-05-31 10:00", ds_vacina="Vacina Influenza", sg_uf_paciente="SP"),
        raw_row(dt_vacina="2025-06-01", ds_vacina="Hepatite B", sg_uf_paciente="SP"),
        raw_row(dt_vacina=None, ds_vacina="Vacina Influenza"),
    ]
    prepared = prepare.prepare_doses(spark.createDataFrame(rows, schemas.RAW_DOSES), dim(spark))
    assert prepared.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.PREPARED_DOSES.fields]
    out = sorted(prepared.collect(), key=lambda r: r.sg_uf_paciente)
    assert len(out) == 2
    good, bad_date = out[0], out[1]
    assert (good.sg_uf_paciente, good.regiao, good.mes, good.ano_vacina, good.mes_ano, good.faixa_etaria) == (
        "SP", "Sudeste", 5, 2025, "2025-05", "30-39")
    assert (bad_date.dt_vacina, bad_date.regiao, bad_date.mes_ano, bad_date.nu_idade_paciente,
            bad_date.faixa_etaria) == (None, None, None, 0, "0-4")


def test_join_outcomes_keeps_left_and_fills_measures_only(spark):
    doses = spark.createDataFrame(
        [("SP", 2025, 5, 10), ("SP", 2025, 6, 4), (None, 2025, 5, 2)], KEY + ", total_doses bigint")
    adm = spark.createDataFrame([("SP", 2025, 5, 3), ("BA", 2025, 5, 9)], KEY + ", internacoes bigint")
    dth = spark.createDataFrame([("SP", 2025, 6, 1)], KEY + ", obitos bigint")
    joined = outcomes.join_outcomes(doses, adm, dth)
    assert joined.columns == ["sg_uf_paciente", "ano_vacina", "mes", "total_doses", "internacoes", "obitos"]
    assert sorted(joined.collect(), key=str) == sorted(
        [Row("SP", 2025, 5, 10, 3, 0), Row("SP", 2025, 6, 4, 0, 1), Row(None, 2025, 5, 2, 0, 0)], key=str)


def test_join_outcomes_suffixes_clashes_and_skips_omitted(spark):
    doses = spark.createDataFrame([("SP", 2025, 5, 10, 1)], KEY + ", total_doses bigint, internacoes bigint")
    adm = spark.createDataFrame([("SP", 2025, 5, 3)], KEY + ", internacoes bigint")
    joined = outcomes.join_outcomes(doses, adm)
    assert joined.columns[-1] == "internacoes_sih" and "obitos" not in joined.columns


def test_outcome_month_without_date_column_uses_folder_year(spark):
    df = spark.createDataFrame([("J100", "SP", "2025")], "SP_CIDPRI string, uf string, ano string")
    dated = outcomes.outcome_month(df, "SP_DTINTER", outcomes.ADMISSION_DATE_FORMAT)
    assert dated.select("ano_vacina", "mes").first() == Row(2025, 1)


def test_admission_counts_keep_repeats_and_drop_undated(spark):
    acts = spark.createDataFrame(
        [("1", "J101", "20250510", "SP", "2025"), ("1", "J101", "20250510", "SP", "2025"),
         ("2", "j101", "20250510", "SP", "2025"), ("3", "J11 ", "20250230", "SP", "2025"),
         ("4", None, "20250510", "SP", "2025")],
        "SP_NAIH string, SP_CIDPRI string, SP_DTINTER string, uf string, ano string",
    )
    assert outcomes.admissions_state_month(acts).collect() == [Row("SP", 2025, 5, 2)]


def test_coverage_null_population_sorts_last(spark):
    prepared = spark.createDataFrame([("SP",), ("AM",), ("AC",), ("EX",), (None,)], "sg_uf_paciente string")
    cov = coverage.coverage_by_state(prepared, dim(spark)).collect()
    assert [r.sg_uf_paciente for r in cov] == ["AC", "SP", "AM", "EX"]
    assert cov[2].populacao is None and cov[2].cobertura_100k is None and cov[3].cobertura_pct is None


def test_exact_quartiles_follow_nearest_rank_and_middle_mean(spark):
    df = spark.createDataFrame([("N", a) for a in (40, 10, 30, 20)] + [(None, 7)], "regiao string, nu_idade_paciente int")
    out = {r.regiao: r for r in coverage.age_quartiles_by_region(df).collect()}
    assert tuple(out["N"])[1:] == (10, 20.0, 25.0, 30.0, 40)
    assert tuple(out[None])[1:] == (7, 7.0, 7.0, 7.0, 7)


def test_approx_quartiles_within_rank_window(spark):
    df = spark.createDataFrame([("N", a) for a in range(1000)], "regiao string, nu_idade_paciente int")
    row = coverage.approx_age_quartiles_by_region(df).first()
    assert row.n == 1000 and abs(row.q1 - 250) <= 10 and abs(row.median - 500) <= 10 and abs(row.q3 - 750) <= 10


def test_pearson_example_and_degenerate_inputs(spark):
    df = spark.createDataFrame(list(zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5])), "total_doses long, internacoes long")
    row = stats.pearson_correlation(df).first()
    assert row.n == 5 and row.r == pytest.approx(0.8) and row.p == pytest.approx(0.104088, abs=1e-6)
    two = spark.createDataFrame([(1, 2), (2, 3)], "total_doses long, internacoes long")
    assert tuple(stats.pearson_correlation(two).first()) == (2, None, None)
    constant = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (None, 4)], "total_doses long, internacoes long")
    assert tuple(stats.pearson_correlation(constant).first()) == (3, None, None)
    perfect = spark.createDataFrame([(1, 2), (2, 4), (3, 6)], "total_doses long, internacoes long")
    assert tuple(stats.pearson_correlation(perfect).first()) == (3, 1.0, 0.0)


def test_trend_edge_cases(spark):
    rows = spark.createDataFrame([("A", 2025, 5, 10, 3), ("B", 2025, 5, 20, 3), ("A", 2026, 1, 5, 0)],
                                 KEY + ", total_doses bigint, internacoes bigint")
    out = stats.outcome_trend(rows).collect()
    assert [(r.slope, r.intercept, r.r2, r.fitted) for r in out] == [(0.0, 3.0, 1.0, 3.0)] * 2
    one = spark.createDataFrame([("A", 2025, 5, 10, 3)], KEY + ", total_doses bigint, internacoes bigint")
    assert stats.outcome_trend(one).first().slope is None


def test_gap_score_example(spark):
    totals = spark.createDataFrame([("A", 100, 10), ("B", 50, 20), ("C", 25, 0)],
                                   "sg_uf_paciente string, total_doses bigint, total_internacoes bigint")
    out = stats.score_gaps(totals).collect()
    assert [(r.sg_uf_paciente, r.gap_score) for r in out] == [("B", 0.5), ("A", 0.0), ("C", 0.0)]
    none = stats.score_gaps(totals.withColumn("total_internacoes", totals.total_internacoes * 0)).collect()
    assert {r.gap_score for r in none} == {0.0} and {r.doses_norm for r in none} == {None}


def test_summary_metrics_on_empty_input(spark):
    empty = spark.createDataFrame([], schemas.PREPARED_DOSES)
    row = coverage.summary_metrics(empty).first()
    assert (row.total_doses, row.media_diaria, row.media_idade, row.pct_feminino) == (0, 0.0, None, None)


def test_summary_metrics_counts_null_sex_in_denominator(spark):
    df = spark.createDataFrame([("F", "1", 10), ("M", "2", 20), (None, None, 30), ("F", "1", 41)],
                               "tp_sexo_paciente string, co_municipio_paciente string, nu_idade_paciente int")
    df = df.withColumn("sg_uf_paciente", df.co_municipio_paciente)
    row = coverage.summary_metrics(df).first()
    assert (row.total_doses, row.ufs_atendidas, row.media_idade, row.pct_feminino, row.pct_masculino) == (
        4, 2, 25.2, 50.0, 25.0)


def test_race_label_forms(spark):
    df = spark.createDataFrame([("1",), ("5",), ("99",), ("01",), (None,)], "co_raca_cor_paciente string")
    report = [r.raca_desc for r in prepare.race_label(df).collect()]
    dashboard = [r.raca_desc for r in prepare.race_label(df, dashboard=True).collect()]
    assert report == ["Branca", "Indígena", "Sem informação", "Sem informação", "Sem informação"]
    assert dashboard == ["Branca", "Indígena", "Sem info", "Outros", "Outros"]


def test_normalize_columns_prefers_existing_names(spark):
    df = spark.createDataFrame([("SP", "BA", "F")], "sg_uf_paciente string, sg_uf string, co_sexo string")
    assert prepare.normalize_columns(df).columns == ["sg_uf_paciente", "sg_uf", "tp_sexo_paciente"]


def test_filter_cohort_all_and_bands(spark):
    df = spark.createDataFrame([("Sudeste", "0-4"), ("Sul", "60+"), (None, "60+"), ("Sudeste", None)],
                               "regiao string, faixa_etaria string")
    assert prepare.filter_cohort(df).count() == 4
    assert prepare.filter_cohort(df, "Sudeste", ["0-4", "60+"]).collect() == [Row("Sudeste", "0-4")]
    assert prepare.filter_cohort(df, presets.ALL, ["60+"]).count() == 2


def test_union_relaxed_fills_and_widens(spark):
    a = spark.createDataFrame([(1, "x")], "n int, a string")
    b = spark.createDataFrame([(2.5, "y")], "n double, b string")
    out = union_relaxed([a, b])
    assert out.columns == ["n", "a", "b"] and dict(out.dtypes)["n"] == "double"
    assert out.collect() == [Row(1.0, "x", None), Row(2.5, None, "y")]


def test_year_over_year_absent_year_and_column(spark):
    df = spark.createDataFrame([("SP", 2025, 5, 10), ("BA", 2025, 6, 5)], KEY + ", total_doses bigint")
    row = results.year_over_year(df).first()
    assert (row.doses_2025, row.ufs_2025, row.doses_2026, row.internacoes_2025, row.delta_doses) == (15, 2, 0, 0, -15)


def test_overview_totals_on_empty(spark):
    empty = spark.createDataFrame([], schemas.RESULTS)
    assert tuple(results.overview_totals(empty).first()) == (0, 0, 0, 0)


def test_top_priority_groups_null_competes(spark):
    groups = [("g1",)] * 5 + [(None,)] * 4 + [("g2",)] * 4 + [("g3",)]
    df = spark.createDataFrame(groups, "ds_vacina_grupo_atendimento string")
    out = [tuple(r) for r in coverage.top_priority_groups(df, top_n=3).collect()]
    assert out == [("g2", 4), (None, 4), ("g1", 5)]


def test_doses_by_age_band_in_age_order(spark):
    df = spark.createDataFrame([(b,) for b in ["60+", "5-11", "40-49", "0-4", "5-11"]], "faixa_etaria string")
    assert [r.faixa_etaria for r in coverage.doses_by_age_band(df).collect()] == ["0-4", "5-11", "40-49", "60+"]


def test_death_age_decoding_and_bands(spark):
    rows = [("J100", "SP", c) for c in ("445", "501", "305", "210", "4xx", None, "6", "480")]
    df = spark.createDataFrame(rows, "CAUSABAS string, uf string, IDADE string")
    years = [r[0] for r in df.select(outcomes.death_age_years()).collect()]
    assert years == [45, 101, 0, 0, None, None, None, 80]
    bands = {(r.faixa_etaria, r.obitos) for r in outcomes.deaths_by_age_band(df).collect()}
    assert bands == {("40-49", 1), ("60+", 2), ("0-4", 2), (None, 3)}


def test_stay_costs_count_continuations_and_in_hospital_deaths(spark):
    stays = spark.createDataFrame(
        [("1", "J101", "20250510", 100.0, 0, "SP"), ("1", "J101", "20250510", 50.0, 1, "SP"),
         ("2", "J189", "20250510", 70.0, 1, "SP"), ("3", "J110", "20250230", 10.0, 0, "SP")],
        "N_AIH string, DIAG_PRINC string, DT_INTER string, VAL_TOT double, MORTE int, uf string",
    )
    assert outcomes.stay_costs_by_state_month(stays).collect() == [Row("SP", 2025, 5, 2, 150.0, 1)]


def test_outcome_rates_keep_unknown_population_null(spark):
    res = spark.createDataFrame([("SP", 2025, 5, 451, 9, 1), ("AM", 2025, 5, 10, 2, 0), ("EX", 2025, 5, 1, 0, 0)],
                                schemas.RESULTS)
    out = {r.sg_uf_paciente: r for r in results.outcome_rates_by_state(res, dim(spark)).collect()}
    assert out["SP"].cobertura_100k == pytest.approx(1.0) and out["SP"].internacoes_100k == pytest.approx(9 / 451)
    assert out["AM"].internacoes_100k is None and out["EX"].populacao is None


def test_coverage_by_state_month_runs_within_year(spark):
    rows = [("AC", 2025, 5)] * 2 + [("AC", 2025, 6)] + [("AC", 2026, 1)] + [("AM", 2025, 5)] + [(None, 2025, 5)]
    df = spark.createDataFrame(rows, KEY)
    out = [tuple(r) for r in coverage.coverage_by_state_month(df, dim(spark)).collect()]
    assert [r[:6] for r in out] == [
        ("AC", 2025, 5, 2, 2, 880_000), ("AC", 2025, 6, 1, 3, 880_000), ("AC", 2026, 1, 1, 1, 880_000),
        ("AM", 2025, 5, 1, 1, None)]
    assert out[1][7] == pytest.approx(3 / 880_000 * 100_000) and out[3][6] is None
