"""Declarative uniqueness and not-null tests. They report failures without modifying the table."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickweave.quality.dictionary import DataDictionary, load_dictionary

log = logging.getLogger(__name__)

UNIQUE, NOT_NULL = "unique", "not_null"


class DataTest(NamedTuple):
    table: str
    column: str
    kind: str


def get_declared_tests(dictionary: DataDictionary) -> tuple[DataTest, ...]:
    """Return the tests declared in a data dictionary."""
    return tuple(
        DataTest(table, column, test_type)
        for table, entry in dictionary.items()
        for column, test_types in entry.tests.items()
        for test_type in test_types
    )


CORE_TESTS = get_declared_tests(load_dictionary())


def evaluate(
    tables: Mapping[str, DataFrame], tests: Iterable[DataTest] = CORE_TESTS
) -> DataFrame:
    """Return one row per test, with its ``failures`` and ``status``. Tests on the same column share a scan.

    A uniqueness test counts the non-null values that occur more than once; a not-null test counts null rows.
    """
    test_types_by_column = defaultdict(list)
    for test in tests:
        if test.kind not in (UNIQUE, NOT_NULL):
            raise ValueError(f"unknown kind of test: {test}")
        test_types_by_column[test.table, test.column].append(test.kind)
    results = (
        _count_failures(tables[table], column, test_types).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "test_name",
            "rows_checked",
            "failures",
            F.expr("if(failures = 0, 'pass', 'fail') AS status"),
        )
        for (table, column), test_types in test_types_by_column.items()
    )
    return reduce(DataFrame.unionByName, results)


def run_tests(
    tables: Mapping[str, DataFrame], tests: Iterable[DataTest] = CORE_TESTS
) -> list[Row]:
    """Run the tests that apply to the given tables, log a warning per failed test, and return all results."""
    applicable_tests = [test for test in tests if test.table in tables]
    results = evaluate(tables, applicable_tests).collect() if applicable_tests else []
    for result in results:
        if result.failures:
            log.warning(
                "%(table_name)s.%(column_name)s fails %(test_name)s: %(failures)d",
                result.asDict(),
            )
    return results


def _count_failures(df: DataFrame, column: str, test_types: list[str]) -> DataFrame:
    values = df.select(F.col(column).alias("value"))
    value_counts = (
        values.groupBy("value").count()
        if UNIQUE in test_types
        else values.withColumn("count", F.lit(1))
    )
    totals = value_counts.selectExpr(
        "zeroifnull(sum(count)) AS rows_checked",
        f"zeroifnull(sum(count) FILTER (WHERE value IS NULL)) AS `{NOT_NULL}`",
        f"count_if(value IS NOT NULL AND count > 1) AS `{UNIQUE}`",
    )
    return totals.unpivot("rows_checked", test_types, "test_name", "failures")
