"""Helpers for comparing Spark results against the reference SQL definitions, evaluated in DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from clickweave.definitions import load_sql
from clickweave.sources.schemas import INPUT_TABLES
from clickweave.storage.folders import scratch_scope


class DuckDBReference:
    """Compute expected results by running the SQL definitions in DuckDB over a dataset's input tables."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.connection = duckdb.connect()
        self._results = {}
        self.connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )

    def rows(self, name):
        """Return the result rows of a SQL definition as dictionaries."""
        if name not in self._results:
            self._results[name] = self._evaluate(name).to_pylist()
        return self._results[name]

    def check(self, actual: DataFrame, name):
        """Assert that a DataFrame matches the columns and rows of a SQL definition, ignoring row order."""
        expected = self._evaluate(name)
        assert actual.columns == expected.column_names
        assert_same_rows(actual, expected.to_pylist())

    def _evaluate(self, name):
        return self.connection.sql(load_sql(name)).to_arrow_table()


@contextmanager
def run_concurrently(work, queries):
    """Run ``work(query)`` for each query in a thread pool and yield the futures. A single query leaves cores idle."""

    def run_in_scratch_scope(query):
        with scratch_scope():
            return work(query)

    pool = ThreadPoolExecutor(5)
    try:
        yield {query: pool.submit(run_in_scratch_scope, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_dicts(df):
    """Collect a DataFrame as dictionaries, converting timestamps to naive UTC datetimes."""
    return _to_naive_utc(df.toArrow().to_pylist())


def collect_tuples(df):
    """Collect a DataFrame as tuples, converting structs and arrays to nested tuples."""
    return list(map(_as_tuple, collect_dicts(df)))


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists match in any order, allowing for floating-point summation error."""
    actual, expected = _sorted_tuples(actual), _sorted_tuples(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first differences: {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {actual[len(expected) :][:2]} {expected[len(actual) :][:2]}"


def _to_naive_utc(value):
    if isinstance(value, dict):
        return {name: _to_naive_utc(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_naive_utc(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_tuples(rows):
    rows = (
        collect_dicts(rows)
        if isinstance(rows, DataFrame)
        else _to_naive_utc(list(rows))
    )
    return sorted(map(_as_tuple, rows), key=_sort_key)


def _as_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_as_tuple, value)) if isinstance(value, list) else value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
