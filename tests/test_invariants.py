"""Invariants over the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaxspark.operators import coverage, outcomes
from vaxspark.plans import tables
from vaxspark.session import checkpoint_root, work_dir


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    return tables.prepared_doses(spark, str(data_dir / "odd")).cache()


@pytest.mark.parametrize(
    "breakdown",
    [coverage.doses_state_month, coverage.doses_state, coverage.doses_region_month,
     coverage.doses_age_band_state, coverage.doses_sex_state, coverage.doses_by_age_band,
     coverage.doses_by_race, coverage.doses_by_sex_dashboard],
)
def test_breakdowns_sum_to_prepared_rows(prepared, breakdown):
    assert breakdown(prepared).agg(F.sum("total_doses")).first()[0] == prepared.count()


def test_outcome_join_keeps_left_rows(spark, data_dir, prepared):
    left = coverage.doses_state_month(prepared)
    joined = outcomes.join_outcomes(
        left,
        outcomes.admissions_state_month(tables.admission_acts(spark, str(data_dir / "odd"))),
        outcomes.deaths_state_month(tables.death_records(spark, str(data_dir / "odd"))),
    )
    assert joined.count() == left.count()
    assert joined.where(F.col("internacoes").isNull() | F.col("obitos").isNull()).count() == 0


def test_region_pivot_rows_sum_to_dated_region_rows(prepared):
    pivot = coverage.region_month_pivot(prepared)
    total = pivot.select(sum(F.col(f"mes_{m}") for m in range(1, 13)).alias("t")).agg(F.sum("t")).first()[0]
    assert total == prepared.where("regiao IS NOT NULL AND mes IS NOT NULL").count()


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_doses_by_vaccine_sums_and_keeps_influenzae(prepared):
    out = coverage.doses_by_vaccine(prepared)
    assert out.agg(F.sum("total_doses")).first()[0] == prepared.count()
    names = [r.ds_vacina for r in out.collect()]
    assert any("influenzae" in n.lower() for n in names)
    totals = [r.total_doses for r in out.collect()]
    assert totals == sorted(totals, reverse=True)
