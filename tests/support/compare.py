"""Compare results with expected rows or DuckDB query output, ignoring row order."""

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest

from biograph.sql_definitions import get_definition_query
from tests.support.feed_files import SCHEMAS


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    assert Counter(collect_rows(df)) == Counter(expected)


def run_sql(root, query):
    """Run a DuckDB query over the Parquet feeds in ``root`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{root}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def sql_rows(root, name):
    """Run one of the library's SQL definitions and return its rows as tuples."""
    return _arrow_to_tuples(run_sql(root, get_definition_query(name)))


def assert_matches_sql(table, root, query):
    """Assert that column names, types and rows match the query result, with a float tolerance."""
    actual = table if isinstance(table, pa.Table) else table.toArrow()
    expected = run_sql(root, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles_last = sorted(actual.schema, key=lambda field: field.type == "double")
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    for actual_row, expected_row in zip(
        *(_arrow_to_tuples(t.sort_by(sort_keys)) for t in (actual, expected)),
        strict=True,
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=0, nan_ok=True)
        if isinstance(value, float)
        else value
    )
