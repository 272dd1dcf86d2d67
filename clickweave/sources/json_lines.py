"""Load a JSON Lines export into daily shards and quarantine malformed or invalid lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from clickweave.sources.schemas import EVENT
from clickweave.sources.shards import Shards
from clickweave.storage.folders import Folder, materialize
from clickweave.storage.tables import PartitionedTable

LOADED = "loaded"
INVALID = "invalid"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": "unreadable",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into ``file_name`` and ``line`` columns."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``table_suffix``, ``status`` and the typed ``event`` to rows with a ``file_name`` and a ``line``.

    A line is malformed unless it is exactly one JSON object. It is invalid if the event timestamp or name is
    missing, or if a known field cannot be parsed as its type, including an object or array in a string field.
    Unknown fields are ignored. ``event`` is null for rejected lines.
    """
    event = F.col("event")
    is_invalid = (
        event.unreadable.isNotNull()
        | event.event_timestamp.isNull()
        | event.event_name.isNull()
    )
    is_invalid |= _has_nested_value_in_string_field("line")
    suffix = F.regexp_extract("file_name", "^events_([0-9]{8})", 1)
    return (
        lines.withColumns(
            {
                "table_suffix": F.nullif(suffix, F.lit("")),
                "event": F.from_json(
                    "line", f"{EVENT}, unreadable string", _CORRUPT_RECORD_OPTIONS
                ),
            }
        )
        .withColumn(
            "status",
            F.when(~_is_single_json_object("line"), MALFORMED)
            .when(is_invalid, INVALID)
            .otherwise(LOADED),
        )
        .withColumn(
            "event", F.when(F.col("status") == LOADED, event.dropFields("unreadable"))
        )
    )


def load_lines(lines: DataFrame, shards: Shards, quarantine: Folder) -> DataFrame:
    """Overwrite the affected shards and quarantine rejected lines with their file name and rejection reason.

    Returns the output of ``parse_lines``. The load is idempotent, and loading corrected files removes the
    previously quarantined lines for those dates.
    """
    parsed = materialize(parse_lines(lines))
    is_loaded = F.col("status") == LOADED
    shards.replace(parsed.where(is_loaded).select("table_suffix", "event.*"))
    rejected = (
        parsed.where(~is_loaded).drop("event").withColumnRenamed("status", "reason")
    )
    quarantine_table = PartitionedTable(quarantine, rejected.schema, "table_suffix")
    quarantine_table.replace(
        rejected,
        covering=shards.partitions_of(parsed) if quarantine_table.exists() else (),
    )
    return parsed


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Return each line's load status, with a few fields that identify its event."""

    def count_entries(array_col: str) -> Column:
        return F.when(F.col("status") == LOADED, F.zeroifnull(F.array_size(array_col)))

    return parsed.select(
        "line_id",
        "table_suffix",
        "status",
        "event.event_timestamp",
        "event.event_name",
        "event.user_pseudo_id",
        "event.geo.country",
        "event.ecommerce.purchase_revenue",
        count_entries("event.event_params").alias("param_count"),
        count_entries("event.items").alias("item_count"),
    )


def _has_nested_value_in_string_field(line_col: str) -> Column:
    """Check whether any string field contains a JSON object or array.

    Spark would coerce these values to JSON strings, so the fields are parsed as variants to detect their type.
    """

    def is_nested(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return reduce(
                or_,
                (is_nested(value[field.name], field.dataType) for field in data_type),
            )
        if isinstance(data_type, ArrayType):
            return F.exists(
                value, lambda entry: is_nested(entry, data_type.elementType)
            )
        return (
            F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
            if data_type == VariantType()
            else F.lit(False)
        )

    variant_schema = StructType.fromDDL(
        f"{EVENT.replace(' string', ' variant')}, unreadable string"
    )
    parsed = F.array(F.from_json(line_col, variant_schema, _CORRUPT_RECORD_OPTIONS))
    return F.exists(
        parsed,
        lambda event: event.unreadable.isNotNull() | is_nested(event, variant_schema),
    )


def _is_single_json_object(line_col: str) -> Column:
    """Check whether the line is exactly one JSON object with no trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the line is
    wrapped in an array with its own hash as a sentinel. The sentinel parses as the second and last element
    only if the line is one complete value.
    """
    sentinel = F.xxhash64(line_col).cast("string")
    wrapped = F.concat(F.lit("["), line_col, F.lit(","), sentinel, F.lit("]"))
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return F.col(line_col).rlike(r"^\s*\{") & trailing_elements.eqNullSafe(
        F.array(sentinel)
    )
