"""Answers worked out by hand: reruns after rows were withdrawn, results files
with awkward values, and the order of ranked results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from tests.test_plans import formatted
from vaxspark import schemas
from vaxspark.operators import coverage, prepare, stats
from vaxspark.plans import crosstab as xt
from vaxspark.plans import tables
from vaxspark.sources import raw as rs
from vaxspark.sources.results_csv import export_csv, read_export, read_results_csv, write_results_csv
from vaxspark.sources.store import read_prepared
from vaxspark.streaming import crosstab_stream as cs

RESULTS = schemas.RUN_RESULTS
#: State codes that a clinic might have typed; made up for the test.
AWKWARD = [" SP", "SP ", "SP", "", None, "S\nP", 'S"P', "S,P", "\\", "sp", "S\\\"P"]


@pytest.fixture()
def awkward(spark):
    return spark.createDataFrame([(2025, code, 2025, 5, i, None, 0) for i, code in enumerate(AWKWARD)], RESULTS)


def test_results_files_keep_every_state_code(spark, scratch, awkward):
    write_results_csv(awkward, str(scratch / "r"))
    back = read_results_csv(spark, str(scratch / "r"), keep_run_year=True).drop("mes_ano")
    assert same_rows(rows_of(back), rows_of(awkward))
    export_csv(awkward, str(scratch / "one"))
    assert same_rows(rows_of(read_export(spark, str(scratch / "one"), RESULTS)), rows_of(awkward))


def test_results_files_with_other_headers(spark, scratch):
    # Made-up files, as other writers might leave them.
    for year, text in ((2025, '"mes","ano_vacina","sg_uf_paciente","total_doses"\n5,2025," AC",7\n'), (2026, "mes,ano_vacina,total_doses\n1,2026,1\n")):
        folder = scratch / "r" / f"ano_execucao={year}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
    rows = read_results_csv(spark, str(scratch / "r" / "ano_execucao=2025")).collect()
    assert [tuple(r) for r in rows] == [(" AC", 2025, 5, 7, None, None, "2025-05")]
    with pytest.raises(ValueError, match="sg_uf_paciente"):
        read_results_csv(spark, str(scratch / "r"))


def withdraw(spark, tables_dir, folder, condition: str) -> xt.Sources:
    """A copy of the tables without the doses that match ``condition``."""
    src = xt.Sources.in_folder(tables_dir)
    doses = rs.read_doses(spark, src.doses)
    doses.where(f"NOT ({condition})").write.parquet(f"{folder}/doses")
    return xt.Sources(f"{folder}/doses", src.admissions, src.deaths, src.state_dim, src.stays)


@pytest.mark.parametrize("condition", ["uf = 'AC' AND ano = '2025'", "ano = '2026'"])
def test_a_rerun_forgets_withdrawn_folders(spark, data_dir, scratch, condition):
    tables_dir, store, results = str(data_dir / "sf0.001"), str(scratch / "store"), str(scratch / "results")
    xt.run_crosstab(spark, xt.Sources.in_folder(tables_dir), store, results)
    src = withdraw(spark, tables_dir, scratch, condition)
    again = xt.run_crosstab(spark, src, store, results)
    assert same_rows(rows_of(again), rows_of(xt.crosstab_plan(spark, src)))
    assert read_prepared(spark, store).count() == xt.prepared_for_run(spark, src, [2025, 2026]).count()


def test_a_one_state_run_leaves_other_partitions(spark, data_dir, scratch):
    tables_dir, store = str(data_dir / "sf0.001"), str(scratch / "store")
    xt.run_crosstab(spark, xt.Sources.in_folder(tables_dir), store, str(scratch / "r1"))
    others = rows_of(read_prepared(spark, store).where("uf != 'AC'"))
    src = withdraw(spark, tables_dir, scratch, "true")
    assert xt.run_crosstab(spark, src, store, str(scratch / "r2"), [2025], ["AC"]).count() == 0
    assert same_rows(rows_of(read_prepared(spark, store).where("uf != 'AC'")), others)
    assert read_prepared(spark, store, ["AC"], ["2025"]).count() == 0


def test_panels_from_a_filled_store(spark, data_dir, scratch):
    tables_dir, store = str(data_dir / "sf0.001"), str(scratch / "store")
    fresh = rows_of(tables.cohort_panels(spark, tables_dir))
    src = xt.Sources.in_folder(tables_dir)
    some = prepare.prepare_doses(
        rs.read_doses(spark, src.doses).where("uf IN ('SP', 'BA')"), rs.read_state_dim(spark, src.state_dim), keep=("ano", "uf")
    )
    tables.write_prepared(some, store)
    assert same_rows(rows_of(tables.cohort_panels(spark, tables_dir, store)), fresh)
    assert same_rows(rows_of(tables.cohort_panels(spark, tables_dir, store)), fresh)


def test_a_stopped_batch_leaves_the_last_table(spark, scratch):
    out, first, second = str(scratch / "table"), spark.range(3), spark.range(5)
    cs.publish(out, lambda b: b)(first, 0)
    broken = F.udf(lambda i: 1 // (i - 4), "long")
    with pytest.raises(Exception, match="division"):
        cs.publish(out, lambda b: b.select(broken("id").alias("id")))(second, 1)
    assert cs.read_current(spark, out, "id long").count() == 3
    cs.publish(out, lambda b: b)(second, 1)
    assert cs.read_current(spark, out, "id long").count() == 5


def test_summary_shares_round_half_to_even(spark):
    rows = spark.range(2000).select(
        F.when(F.col("id") < 11, "F").otherwise("M").alias("tp_sexo_paciente"), F.lit("SP").alias("sg_uf_paciente"),
        (F.col("id") % 7).cast("string").alias("co_municipio_paciente"), F.lit(30).alias("nu_idade_paciente"),
    )
    row = coverage.summary_metrics(rows).first()
    assert (row.total_doses, row.pct_feminino, row.municipios_atendidos, row.media_idade) == (2000, 0.6, 7, 30.0)
    assert row.media_diaria == 5.0


def test_unused_region_costs_no_join_and_doses_are_read_once(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    assert "Join" not in formatted(tables.doses_state(spark, tables_dir))
    assert "Join" in formatted(tables.doses_region_month(spark, tables_dir))
    plan = formatted(tables.top_gap_states(spark, tables_dir))
    assert sum("dose_records" in line for line in plan.splitlines() if line.startswith("Location")) == 1


def test_regions_of_three_states(spark, data_dir):
    dim = spark.read.parquet(str(data_dir / "sf0.001" / "state_dim.parquet"))
    df = spark.createDataFrame([("SP",), ("BA",), ("AM",), ("XX",), (None,)], "sg_uf_paciente string")
    found = {r.sg_uf_paciente: r.regiao for r in prepare.add_region(df, dim).collect()}
    assert found == {"SP": "Sudeste", "BA": "Nordeste", "AM": "Norte", "XX": None, None: None}


def doses_of(spark, counts: dict) -> object:
    """Prepared rows: ``counts`` has the number of doses by (state, municipality)."""
    rows = [(uf, city) for (uf, city), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "sg_uf_paciente string, co_municipio_paciente string")


def test_lowest_municipalities_in_order(spark):
    counts = {("SP", "2"): 3, ("SP", "1"): 1, ("AC", "9"): 1, ("BA", "5"): 2}
    rows = [tuple(r) for r in coverage.lowest_municipalities(doses_of(spark, counts)).collect()]
    assert [r[-1] for r in rows] == [1, 1, 2, 3]


def test_gap_scores_in_order(spark):
    covered = spark.createDataFrame([("A", 100, 1.0), ("B", 50, 2.0), ("C", 50, None)], "sg_uf_paciente string, total_doses long, cobertura_100k double")
    admissions = spark.createDataFrame([("B", 4), ("B", 4), ("C", 8), ("Z", 99)], "sg_uf_paciente string, internacoes long")
    assert [tuple(r) for r in stats.top_gap_states(covered, admissions).collect()] == [("B", 2.0, 0.5), ("C", None, 0.5), ("A", 1.0, 0.0)]


def test_state_report_of_two_states(spark, scratch):
    """Three prepared doses in AC, one in SP; one admission in each."""
    dose = {f.name: None for f in schemas.RAW_DOSES} | {"dt_vacina": "2025-05-10", "ds_vacina": "INFLUENZA", "ano": "2025", "mes": "05"}
    doses = [dose | {"sg_uf_paciente": uf, "uf": uf} for uf in ("AC", "AC", "AC", "SP")]
    act = {f.name: None for f in schemas.ADMISSION_ACTS} | {"SP_CIDPRI": "J100", "SP_DTINTER": "20250601", "ano": "2025"}
    acts = [act | {"uf": uf} for uf in ("AC", "SP", "SP")]
    dim = [{"sg_uf_paciente": uf, "estado": uf, "regiao": "R", "populacao": 10} for uf in ("AC", "SP")]
    for name, rows, schema in (
        ("dose_records", doses, schemas.RAW_DOSES), ("admission_acts", acts, schemas.ADMISSION_ACTS),
        ("death_records", [], schemas.DEATH_RECORDS), ("state_dim", dim, schemas.STATE_DIM),
    ):
        spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).write.parquet(f"{scratch}/{name}.parquet")
    report = tables.state_report(spark, str(scratch)).select("ano_execucao", "sg_uf_paciente", "total_doses", "total_internacoes", "gap_score")
    assert [tuple(r)[:4] + (round(r.gap_score, 6),) for r in report.collect()] == [(2025, "SP", 1, 2, 0.666667), (2025, "AC", 3, 1, 0.0)]
    loaded = tables.load_counts(spark, str(scratch)).collect()
    assert {r[0] for r in loaded} == {"AC", "SP"}


def test_scan_without_any_folder_is_an_error(spark, data_dir):
    with pytest.raises(rs.EmptyScanError):
        rs.scan_partitions(spark, str(data_dir / "sf0.001" / "dose_records.parquet"), ["SP"], ["1999"], ["01"])
