"""Queries without an exact SQL statement: the sketches against exact
answers, and every dashboard panel against the standalone operator."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from vaxspark.operators import coverage
from vaxspark.plans import tables
from vaxspark.plans.panels import cohort_panels


def test_distinct_municipality_estimate_within_ten_per_cent(spark, data_dir):
    prepared = tables.prepared_doses(spark, str(data_dir / "odd"))
    exact = prepared.groupBy("sg_uf_paciente").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("co_municipio_paciente").alias("exact"))
    est = coverage.approx_distinct_municipalities(prepared)
    joined = est.join(exact, on=[est.sg_uf_paciente.eqNullSafe(exact.sg_uf_paciente)]).collect()
    assert len(joined) == exact.count()
    for row in joined:
        assert row.dose_rows == row.rows
        assert abs(row.municipios_aprox - row.exact) <= 0.1 * row.exact


def test_approximate_quartiles_within_rank_window(spark, data_dir):
    prepared = tables.prepared_doses(spark, str(data_dir / "odd"))
    w = Window.partitionBy("regiao").orderBy("nu_idade_paciente")
    spans = (
        prepared.groupBy("regiao", "nu_idade_paciente").agg(F.count(F.lit(1)).alias("c"))
        .withColumn("hi", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("lo", F.col("hi") - F.col("c"))
    )
    est = coverage.approx_age_quartiles_by_region(prepared).collect()
    for row in est:
        group = spans.where(F.col("regiao").eqNullSafe(F.lit(row.regiao)))
        for q, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target, slack = q * row.n, 0.01 * row.n
            span = group.where(F.col("nu_idade_paciente") == value).first()
            assert span.lo <= target + slack and span.hi >= target - slack
        assert row.q1 <= row.median <= row.q3


def test_every_panel_equals_its_operator(spark, data_dir):
    cohort = tables.prepared_doses(spark, str(data_dir / "sf0.001"))
    panels = cohort_panels(cohort)

    def panel(name):
        return panels.where(F.col("panel") == name)

    def long(df, key_1, key_2, metrics):
        k2 = F.col(key_2).cast("string") if key_2 else F.lit(None).cast("string")
        return [
            (None if r[0] is None else str(r[0]), r[1], m, float(r[2 + i]))
            for r in df.select(F.col(key_1).cast("string"), k2, *metrics).collect()
            for i, m in enumerate(metrics)
        ]

    def got(name):
        return [(r.key_1, r.key_2, r.metric, r.value) for r in panel(name).collect()]

    checks = {
        "doses_by_age_band": long(coverage.doses_by_age_band(cohort), "faixa_etaria", None, ["total_doses"]),
        "doses_by_sex": long(coverage.doses_by_sex_dashboard(cohort), "co_sexo", None, ["total_doses"]),
        "doses_by_race_code": long(coverage.doses_by_race_code(cohort), "co_raca_cor_paciente", "raca_desc",
                                   ["total_doses"]),
        "doses_by_region_year": long(coverage.doses_by_region_year(cohort), "ano_vacina", "regiao", ["total_doses"]),
        "region_timeline": long(coverage.region_timeline(cohort), "mes_ano", "regiao", ["total_doses"]),
        "age_histogram": long(coverage.age_histogram(cohort), "nu_idade_paciente", None, ["Quantidade"]),
        "age_quartiles_by_region": long(coverage.age_quartiles_by_region(cohort), "regiao", None,
                                        ["min", "q1", "median", "q3", "max"]),
        "top_priority_groups": long(coverage.top_priority_groups(cohort), "ds_vacina_grupo_atendimento", None,
                                    ["total_doses"]),
    }
    for name, expected in checks.items():
        assert same_rows(got(name), expected), name
    assert got("cohort_rows") == [(None, None, "rows", float(cohort.count()))]
    assert same_rows(rows_of(panels.select("panel").distinct()), [(n,) for n in [*checks, "cohort_rows"]])
