"""Streams over landed files equal the batch results, across a restart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.helpers import rows_of, same_rows
from vaxspark import schemas
from vaxspark.operators import coverage
from vaxspark.plans import crosstab as xt
from vaxspark.sources import raw as rs
from vaxspark.streaming import crosstab_stream as cs
from vaxspark.streaming import registry_counts as rc


def land(df, root, keys, where):
    df.where(where).write.mode("append").partitionBy(*keys).parquet(root)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dose_stream_equals_batch_across_restart(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "odd"))
    doses = rs.read_doses(spark, src.doses)
    landing, out, ckpt = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ckpt")
    late_first = F.col("ano") == "2026"
    land(doses, landing, ("ano", "mes", "uf"), late_first)
    finish(cs.start_doses_state_month(spark, landing, src.state_dim, out, ckpt, max_files_per_trigger=200))
    land(doses, landing, ("ano", "mes", "uf"), ~late_first)
    finish(cs.start_doses_state_month(spark, landing, src.state_dim, out, ckpt, max_files_per_trigger=200))
    expected = coverage.doses_state_month(xt.prepared_for_run(spark, src, ["2025", "2026"]))
    current = cs.read_current(spark, out, "sg_uf_paciente string, ano_vacina int, mes int, total_doses bigint")
    assert same_rows(rows_of(current), rows_of(expected))

    # A restart with no new files counts nothing twice.
    finish(cs.start_doses_state_month(spark, landing, src.state_dim, out, ckpt))
    assert same_rows(rows_of(cs.read_current(spark, out, current.schema)), rows_of(expected))


def test_crosstab_stream_equals_batch(spark, data_dir, scratch):
    src = xt.Sources.in_folder(str(data_dir / "sf0.001"))
    paths = {k: str(scratch / k) for k in ("doses", "acts", "deaths")}
    out, ckpt = str(scratch / "out"), str(scratch / "ckpt")
    tables = {
        "doses": (rs.read_doses(spark, src.doses), ("ano", "mes", "uf")),
        "acts": (rs.read_admission_acts(spark, src.admissions), ("uf", "ano")),
        "deaths": (rs.read_deaths(spark, src.deaths), ("uf", "ano")),
    }
    for wave in (F.col("ano") == "2026", F.col("ano") != "2026"):
        for name, (df, keys) in tables.items():
            land(df, paths[name], keys, wave)
        finish(cs.start_crosstab(spark, paths["doses"], paths["acts"], paths["deaths"], src.state_dim, out, ckpt))
    current = cs.read_current(spark, out, schemas.RUN_RESULTS)
    assert same_rows(rows_of(current), rows_of(xt.crosstab_plan(spark, src)))


def test_registry_counts_with_late_rows_and_copies(spark, scratch):
    """Copies arrive in other batches, after restarts, and long after the watermark has passed."""
    landing, out, ckpt = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ckpt")
    base = {f.name: None for f in schemas.RAW_DOSES} | {
        "dt_vacina": "2025-05-10", "ds_vacina": "Gripe", "ano": "2025", "mes": "05", "uf": "AC", "sg_uf_paciente": "AC",
    }

    def arrive(*documents):
        rows = [base | {"co_documento": name, "dt_entrada_rnds": datetime.fromisoformat(day)} for name, day in documents]
        spark.createDataFrame([tuple(r.values()) for r in rows], schemas.RAW_DOSES).coalesce(1).write.mode("append").parquet(landing)
        finish(rc.start_registry_counts(spark, landing, out, ckpt))

    def counts(df):
        return {str(r.semana): r.total_doses for r in df.collect()}

    arrive(("a", "2025-06-02"), ("a", "2025-06-02"), ("b", "2025-06-08"))
    arrive(("a", "2025-06-02"), ("c", "2025-09-01T23:59:59"))
    assert counts(rc.live_counts(spark, out)) == {"2025-06-02": 2, "2025-09-01": 1}
    # Far behind by now: a copy of a counted document, and a new one with its copy.
    arrive(("b", "2025-06-08"), ("d", "2025-06-03"), ("d", "2025-06-03"), ("e", "2025-08-31"))
    assert counts(rc.live_counts(spark, out)) == {"2025-06-02": 2, "2025-08-25": 1, "2025-09-01": 1}
    assert [r.co_documento for r in rc.late_documents(spark, out).collect()] == ["d"]
    expected = {"2025-06-02": 3, "2025-08-25": 1, "2025-09-01": 1}
    assert counts(rc.registry_counts(spark, out)) == expected
    arrive(("d", "2025-06-03"))
    finish(rc.start_registry_counts(spark, landing, out, ckpt))
    assert counts(rc.registry_counts(spark, out)) == expected
