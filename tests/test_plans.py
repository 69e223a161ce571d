"""Physical plans: filters reach the scan, only needed columns are read, the
state dimension is broadcast, aggregation is partial before the shuffle, and
no Python function runs in a plan."""

from __future__ import annotations

import contextlib
import io

import pytest

from vaxspark.plans import tables


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture()
def tables_dir(data_dir):
    return str(data_dir / "sf0.001")


def test_period_filter_is_pushed_and_columns_pruned(spark, tables_dir):
    text = formatted(tables.doses_state_month(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(dt_vacina), GreaterThanOrEqual(dt_vacina,2025-05-01), LessThanOrEqual(dt_vacina,2026-05-31)]" in text
    assert "ReadSchema: struct<dt_vacina:string,ds_vacina:string,sg_uf_paciente:string>" in text
    assert "Join" not in text  # the region isn't used
    assert "partial_count" in text


def test_folder_filters_reach_the_scan(spark, tables_dir):
    text = formatted(tables.scan_years(spark, tables_dir))
    assert "EqualTo(ano,2026)" in text or "In(ano, [2026])" in text


@pytest.mark.parametrize("name", ["prepare_doses", "join_outcomes", "age_quartiles_by_region",
                                  "pearson_correlation", "gap_score", "summary_metrics"])
def test_no_python_in_plans(spark, tables_dir, name):
    text = formatted(getattr(tables, name)(spark, tables_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_diagnosis_prefix_reaches_the_scan(spark, tables_dir):
    text = formatted(tables.admissions_state_month(spark, tables_dir))
    assert "StringStartsWith(SP_CIDPRI,J10)" in text and "StringStartsWith(SP_CIDPRI,J11)" in text


def test_state_dimension_is_broadcast(spark, tables_dir):
    assert "BroadcastHashJoin" in formatted(tables.region_timeline(spark, tables_dir).where("total_doses > 0"))


def test_outcome_joins_become_broadcasts_once_measured(spark, data_dir):
    from vaxspark.plans import crosstab as xt

    df = xt.crosstab_plan(spark, xt.Sources.in_folder(str(data_dir / "sf0.01")))
    df.collect()
    final = formatted(df).split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in final
