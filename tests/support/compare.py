"""Compare results, ignoring row order and allowing for floating-point rounding."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cistern.sources.tables import SCHEMAS, table_path


def run_sql(sql, data_dir, tables=SCHEMAS):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def collect_sorted_tuples(result):
    """Return the rows as tuples, sorted in a canonical order."""
    rows = [
        tuple(row.values() if isinstance(row, dict) else row)
        for row in collect_dicts(result)
    ]
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        if len(row) != len(expected_row) or not all(
            map(_values_equal, row, expected_row)
        ):
            assert row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, sql, data_dir, tables=SCHEMAS):
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df, mode="simple"):
    """Return the physical plan before AQE re-optimizes it for the small test data."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def mask_nondeterministic_values(mart, keep_time=False):
    """Return the rows of a loaded well mart with generated IDs and run timestamps set to null.

    Also asserts that the original IDs are unique and non-null.
    """
    rows = collect_dicts(mart)
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    for row in rows:
        if row["outcome"] == "inserted":
            row["id"] = None
        if row["outcome"] != "kept" and not keep_time:
            row["processed_at"] = None
    return rows
