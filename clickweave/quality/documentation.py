"""Detect drift between the analyst-facing data dictionary and the actual table schemas."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.quality.dictionary import DataDictionary, TableEntry


def compare_columns(
    tables: Mapping[str, DataFrame], dictionary: DataDictionary
) -> DataFrame:
    """Return each actual or documented column's status (``ok``, ``missing`` or ``undocumented``) and null count."""
    reports = (
        _compare_table_columns(name, df, dictionary.get(name, TableEntry()).columns)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _compare_table_columns(
    table_name: str, df: DataFrame, documented_columns: Collection[str]
) -> DataFrame:
    findings = [
        (
            name,
            "ok" if name in documented_columns else "undocumented",
            F.count_if(F.isnull(f"`{name}`")),
        )
        for name in df.columns
    ]
    findings += [
        (name, "missing", F.lit(None))
        for name in sorted(set(documented_columns) - set(df.columns))
    ]
    finding_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(status).alias("status"),
            null_count.alias("null_rows"),
        )
        for name, status, null_count in findings
    )
    return (
        df.agg(
            F.count("*").alias("row_count"), F.array(*finding_structs).alias("findings")
        )
        .select("row_count", F.inline("findings"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "status",
            "row_count",
            "null_rows",
        )
    )
