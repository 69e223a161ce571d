"""Every query that has a SQL statement of its result returns the same rows as DuckDB running
that SQL over the same tables (order-insensitive, doubles to 6 places)."""

from __future__ import annotations

import pytest

from tests.helpers import duckdb_rows, rows_of, same_rows
from vaxspark.plans import tables
from vaxspark.sql_spec import statements

SQL = statements()
QUERIES = sorted(name for name in SQL if hasattr(tables, name))


def test_every_statement_has_a_query():
    assert set(SQL) <= {n for n in dir(tables) if not n.startswith("_")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(spark, data_dir, folder, name):
    tables_dir = data_dir / folder
    df = getattr(tables, name)(spark, str(tables_dir))
    columns, expected = duckdb_rows(tables_dir, SQL[name])
    assert df.columns == columns
    assert same_rows(rows_of(df), expected)
