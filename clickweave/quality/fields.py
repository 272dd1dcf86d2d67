"""Expose the published tables as SQL views with column descriptions, and build a catalog of their fields."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from clickweave.marts import schemas
from clickweave.marts.warehouse import Warehouse
from clickweave.quality.dictionary import DataDictionary, TableEntry


def create_documented_views(warehouse: Warehouse, dictionary: DataDictionary) -> None:
    """Create a ``<dataset>.<table>`` view for each documented table, with its descriptions as column comments.

    Views are pinned to the currently published snapshot, so recreate them after each load.
    """
    spark = warehouse.root.spark
    snapshot = warehouse.snapshot()
    for name, entry in dictionary.items():
        table, columns = snapshot.table(name), schemas.TABLES[name]
        if table.has_rows():
            query = f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(table.folder.path)}"
        else:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in columns.items()
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        comments = {
            column: f" COMMENT {_quote_literal(text)}"
            for column, text in entry.columns.items()
        }
        column_defs = ", ".join(column + comments.get(column, "") for column in columns)
        dataset = _quote_identifier(entry.dataset)
        location = _quote_literal((snapshot.root / "_datasets" / entry.dataset).path)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {dataset} LOCATION {location}")
        spark.sql(f"CREATE OR REPLACE VIEW {dataset}.{name} ({column_defs}) AS {query}")


def build_field_catalog(
    tables: Mapping[str, DataFrame], dictionary: DataDictionary
) -> DataFrame:
    """Return each field's type, value counts, tests and description, including fields nested in arrays of structs.

    Distinct counts are exact, but are not computed for doubles.
    """
    profiles = []
    for name, table in tables.items():
        entry, array_columns = dictionary.get(name, TableEntry()), [
            field.name for field in table.schema if _is_struct_array(field)
        ]
        flattened = {
            "": table.drop(*array_columns),
            **{
                f"{column}.": table.select(F.inline(column)) for column in array_columns
            },
        }
        for prefix, df in flattened.items():
            profile = _profile_columns(df, prefix, entry)
            profiles.append(
                profile.select(
                    F.lit(entry.dataset).alias("dataset"),
                    F.lit(name).alias("table_name"),
                    "*",
                )
            )
    return reduce(DataFrame.union, profiles)


def _is_struct_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StructType
    )


def _profile_columns(df: DataFrame, prefix: str, entry: TableEntry) -> DataFrame:
    """Return one profile row per column, even for an empty table. Columns are unpivoted so they share one scan."""

    def to_string_expr(field: StructField) -> str:
        # Use epoch microseconds because local times can be ambiguous. Doubles only need a null check.
        templates = {
            TimestampType(): "string(unix_micros({}))",
            DoubleType(): "nvl2({}, '', NULL)",
        }
        return templates.get(field.dataType, "string({})").format(
            _quote_identifier(field.name)
        )

    values = df.selectExpr(
        f"posexplode(array({', '.join(map(to_string_expr, df.schema))})) AS (place, value)"
    )
    counts = values.groupBy("place", "value").count().groupBy("place")
    counts = counts.agg(
        F.expr(
            "array(sum(count), sum(if(value IS NULL, count, 0)), count(value)) AS counts"
        )
    )
    field_profiles = []
    for position, field in enumerate(df.schema):
        column = prefix.removesuffix(".") or field.name
        value_count, null_count, distinct_count = (
            F.zeroifnull(F.col("counts")[position][i]) for i in range(3)
        )
        profile = {
            "field": F.lit(prefix + field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "value_count": value_count,
            "null_count": null_count,
            "distinct_count": F.when(
                F.lit(field.dataType != DoubleType()), distinct_count
            ),
            "tests": F.lit(",".join(sorted(entry.tests.get(prefix + field.name, ())))),
            "description": F.lit(entry.columns.get(column)).cast("string"),
        }
        field_profiles.append(
            F.struct(*(value.alias(name) for name, value in profile.items()))
        )
    counts_by_position = counts.agg(
        F.expr("map_from_entries(collect_list((place, counts))) AS counts")
    )
    return counts_by_position.select(F.inline(F.array(*field_profiles)))


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
