"""Dashboard refresh: every panel of a cohort from one compact aggregate.

The cohort is scanned once and counted per combination of the dimensions the
panels use.  That cube is bounded by the dimension domains (regions, months,
bands, sexes, race codes, ages, groups), not by the number of doses, and it
is checkpointed to the session's checkpoint folder so every panel re-reads the
small cube instead of the cohort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.operators import coverage
from vaxspark.session import checkpoint_root

CUBE_KEYS = (
    "regiao",
    "ano_vacina",
    "mes_ano",
    "faixa_etaria",
    "tp_sexo_paciente",
    "co_raca_cor_paciente",
    "nu_idade_paciente",
    "ds_vacina_grupo_atendimento",
)

PANEL_COLUMNS = ("panel", "key_1", "key_2", "metric", "value")


def _long(df: DataFrame, panel: str, key_1: Column, key_2: Column | None, metrics: Sequence[str]) -> DataFrame:
    """One output row per panel row and metric."""
    key_2 = F.lit(None).cast("string") if key_2 is None else key_2.cast("string")
    stacked = F.explode(
        F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    )
    return df.select(
        F.lit(panel).alias("panel"), key_1.cast("string").alias("key_1"), key_2.alias("key_2"), stacked.alias("m")
    ).select("panel", "key_1", "key_2", "m.metric", "m.value")


def cohort_cube(cohort: DataFrame) -> DataFrame:
    """Row counts ``n`` per combination of the panel dimensions, checkpointed."""
    checkpoint_root(cohort.sparkSession)
    return cohort.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("n")).checkpoint()


def cohort_panels(cohort: DataFrame, years: Sequence[int] = presets.RUN_YEARS, top_n: int = 10) -> DataFrame:
    """All dashboard panels of a cohort as one long table
    ``(panel, key_1, key_2, metric, value)``.

    Panels: total rows, doses by age band, by sex code, by race code, by
    year and region, by month and region, the age histogram, the exact age
    quartiles per region, and the top priority groups.
    """
    cube = cohort_cube(cohort)
    w = "n"
    parts = [
        _long(cube.agg(F.sum(w).alias("rows")), "cohort_rows", F.lit(None), None, ["rows"]),
        _long(coverage.doses_by_age_band(cube, weight=w), "doses_by_age_band", F.col("faixa_etaria"), None,
              ["total_doses"]),
        _long(coverage.doses_by_sex_dashboard(cube, weight=w), "doses_by_sex", F.col("co_sexo"), None,
              ["total_doses"]),
        _long(coverage.doses_by_race_code(cube, weight=w), "doses_by_race_code", F.col("co_raca_cor_paciente"),
              F.col("raca_desc"), ["total_doses"]),
        _long(coverage.doses_by_region_year(cube, years, weight=w), "doses_by_region_year", F.col("ano_vacina"),
              F.col("regiao"), ["total_doses"]),
        _long(coverage.region_timeline(cube, years, weight=w), "region_timeline", F.col("mes_ano"),
              F.col("regiao"), ["total_doses"]),
        _long(coverage.age_histogram(cube, weight=w), "age_histogram", F.col("nu_idade_paciente"), None,
              ["Quantidade"]),
        _long(coverage.age_quartiles_by_region(cube, weight=w), "age_quartiles_by_region", F.col("regiao"), None,
              ["min", "q1", "median", "q3", "max"]),
        _long(coverage.top_priority_groups(cube, top_n, weight=w), "top_priority_groups",
              F.col("ds_vacina_grupo_atendimento"), None, ["total_doses"]),
    ]
    return reduce(DataFrame.unionByName, parts)
