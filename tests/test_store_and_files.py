"""The prepared store, the results files and the cohort loader: idempotent
writes, partition-only overwrite, one header per file, no pair twice."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from vaxspark import presets
from vaxspark.operators.prepare import prepare_doses
from vaxspark.plans import crosstab as xt
from vaxspark.sources import raw as rs
from vaxspark.sources import store as st
from vaxspark.sources.results_csv import read_results_csv, write_results_csv
from vaxspark.sources.store import cohort_from_store, read_prepared, write_prepared


def prepared_with_keys(spark, src, where=None):
    raw = rs.read_doses(spark, src.doses)
    raw = raw if where is None else raw.where(where)
    return prepare_doses(raw, rs.read_state_dim(spark, src.state_dim), keep=("ano", "uf"))


def test_store_rewrite_is_idempotent_and_partition_scoped(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "sf0.001"))
    store = str(scratch / "store")
    everything = prepared_with_keys(spark, src)
    write_prepared(everything, store)
    first = rows_of(read_prepared(spark, store))
    write_prepared(everything, store)
    assert same_rows(rows_of(read_prepared(spark, store)), first)

    ac_2025 = (F.col("uf") == "AC") & (F.col("ano") == "2025")
    write_prepared(prepared_with_keys(spark, src, ac_2025), store)
    assert same_rows(rows_of(read_prepared(spark, store)), first)
    assert read_prepared(spark, store).count() == everything.count()

    assert Path(store, "ano=2025", "uf=AC").is_dir()
    assert not list(Path(store).glob("ano=*/uf=*/mes=*"))


def test_results_files_one_header_per_year_and_rerun_replaces(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "sf0.001"))
    out = str(scratch / "results")
    table = xt.crosstab_plan(spark, src)
    write_results_csv(table, out)
    write_results_csv(table, out)
    for year in presets.RUN_YEARS:
        files = list(Path(out, f"ano_execucao={year}").glob("*.csv"))
        assert len(files) == 1
        lines = files[0].read_text().splitlines()
        assert lines[0] == "sg_uf_paciente,ano_vacina,mes,total_doses,internacoes,obitos"
        assert sum(line.startswith("sg_uf_paciente") for line in lines) == 1
        assert not any(".0," in line or line.endswith(".0") for line in lines[1:])
    back = read_results_csv(spark, out, keep_run_year=True).drop("mes_ano")
    assert same_rows(rows_of(back), rows_of(table))


def test_results_reader_accepts_decimal_counts_and_absent_years(spark, scratch):
    # The file text is made up for the test, in the layout another writer might use.
    folder = scratch / "results" / "ano_execucao=2025"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text(
        "sg_uf_paciente,ano_vacina,mes,total_doses,internacoes,obitos\nAC,2025,5,376.0,2,\n,2025,6,10,0,0\n"
    )
    rows = read_results_csv(spark, str(scratch / "results"), [2025, 2026]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("AC", 2025, 5, 376, 2, None, "2025-05"), (None, 2025, 6, 10, 0, 0, "2025-06")], key=str)
    assert read_results_csv(spark, str(scratch / "nothing-here")).count() == 0


def test_cohort_rebuilds_only_missing_pairs(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "sf0.001"))
    store = str(scratch / "store")
    dim = rs.read_state_dim(spark, src.state_dim)
    write_prepared(prepared_with_keys(spark, src, (F.col("ano") == "2025") & F.col("uf").isin("SP", "AC")), store)
    cohort = cohort_from_store(spark, store, src.doses, dim, ["SP", "AC", "BA"], [2025, 2026])
    expected = prepared_with_keys(spark, src, F.col("uf").isin("SP", "AC", "BA") & F.col("ano").isin("2025", "2026"))
    assert same_rows(rows_of(cohort), rows_of(expected))
    empty = cohort_from_store(spark, store, src.doses, dim, [], [2025])
    assert empty.count() == 0 and "mes_ano" in empty.columns
    fresh = cohort_from_store(spark, str(scratch / "no-store"), src.doses, dim, ["BA"], [2025])
    assert fresh.count() == expected.where("uf = 'BA' AND ano = '2025'").count()


def test_crosstab_job_rerun_gives_same_files(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "sf0.001"))
    first = rows_of(xt.run_crosstab(spark, src, str(scratch / "p"), str(scratch / "r")))
    again = rows_of(xt.run_crosstab(spark, src, str(scratch / "p"), str(scratch / "r")))
    assert same_rows(first, again)
    assert same_rows(first, rows_of(xt.crosstab_plan(spark, src)))


def test_crosstab_invariants(spark, data_dir):
    src = xt.Sources.in_folder(str(data_dir / "odd"))
    table = xt.crosstab_plan(spark, src)
    prepared = xt.prepared_for_run(spark, src, presets.RUN_YEARS)
    assert table.agg(F.sum("total_doses")).first()[0] == prepared.count()
    assert table.count() == table.select(*xt.RUN_KEY).distinct().count()
    report = xt.score_gaps(
        table.where("sg_uf_paciente IS NOT NULL").groupBy(xt.RUN_YEAR, "sg_uf_paciente")
        .agg(F.sum("total_doses").alias("total_doses"), F.sum("internacoes").alias("total_internacoes")),
        scope=[xt.RUN_YEAR],
    )
    assert report.where("gap_score < 0 OR gap_score > 1").count() == 0


def test_consolidated_export_is_one_file_with_one_header(spark, data_dir, scratch):
    from vaxspark.operators.results import results_by_state
    from vaxspark.sources.results_csv import export_csv

    table = results_by_state(xt.crosstab_plan(spark, xt.Sources.in_folder(str(data_dir / "sf0.001"))))
    out = scratch / "export"
    export_csv(table, str(out))
    export_csv(table, str(out))
    files = list(out.glob("*.csv"))
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0] == "sg_uf_paciente,total_doses,internacoes,obitos"
    assert len(lines) == table.count() + 1


def test_results_reader_matches_columns_by_each_files_header(spark, scratch):
    # Made-up files: the second one lacks the admissions column.
    root = scratch / "results"
    for year, text in (
        ("2025", "sg_uf_paciente,ano_vacina,mes,total_doses,internacoes,obitos\nAC,2025,5,10,2,1\n"),
        ("2026", "sg_uf_paciente,ano_vacina,mes,total_doses,obitos\nAC,2026,1,7.0,3\n"),
    ):
        folder = root / f"ano_execucao={year}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
    rows = read_results_csv(spark, str(root), keep_run_year=True).collect()
    assert sorted(map(tuple, rows)) == [
        (2025, "AC", 2025, 5, 10, 2, 1, "2025-05"),
        (2026, "AC", 2026, 1, 7, None, 3, "2026-01"),
    ]


def test_stored_folders_are_found_without_a_job(spark, scratch):
    store = str(scratch / "store")
    rows = spark.createDataFrame([("2025", "SP"), ("2025", "AC"), ("2026", "SP")], "ano string, uf string")
    assert st._stored_pairs(spark, store, None, None) == set()
    rows.withColumn("ds_vacina", F.lit("x")).write.partitionBy("ano", "uf").parquet(store)
    spark.sparkContext.setJobGroup("folders", "list stored folders")
    try:
        assert st._stored_pairs(spark, store, None, None) == {("2025", "SP"), ("2025", "AC"), ("2026", "SP")}
        assert st._stored_pairs(spark, store, ["SP"], [2025, 2027]) == {("2025", "SP")}
        assert st._stored_pairs(spark, store, [], None) == set()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("folders")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
