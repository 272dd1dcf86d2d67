"""SQL function versions of the column expressions. Spark inlines them into the query, so they add no overhead."""

from pyspark.sql import SparkSession

from clickweave.functions import lists
from clickweave.functions.channels import channel_grouping_sql
from clickweave.operators.ranking import MAX_LIST_SIZE
from clickweave.sources.schemas import PARAM_LIST

_HIT_SCHEMA = "struct<event_timestamp: bigint, source: string, medium: string, campaign: string, ignore_referrer: bigint>"
_PARAM_VALUE_SQL = "get(params, int(array_position(params.key, name)) - 1).value"

# SQL functions have fixed signatures, so the generic versions take and return variants. Variants are not comparable,
# so each gets a sort key that orders numbers numerically and everything else by its string representation.
_VARIANT_KEY_SQL = """if({0} IS NULL, NULL, struct(
    if(schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL|FLOAT|DOUBLE)', try_cast({0} AS double), NULL) AS number,
    try_cast({0} AS string) AS text
))"""
_KEYED_ENTRIES_SQL = f"""transform(entries, (e, place) ->
    if(e IS NULL, NULL, struct(e.timestamp AS timestamp, {_VARIANT_KEY_SQL.format("e.id")} AS id, place))
)"""
_DEDUP_VARIANT_SQL = f"""transform(
    transform(array({_KEYED_ENTRIES_SQL}), keyed -> {lists.DEDUP_ARRAY_SQL.format("keyed", cap="cap")})[0],
    kept -> entries[kept.place]
)"""
_MOST_FREQUENT_VARIANT_SQL = f"""transform(
    array(transform(items, item -> {_VARIANT_KEY_SQL.format("item")})),
    keys -> get(items, int(array_position(keys, {lists.MOST_FREQUENT_SQL.format("keys")})) - 1)
)[0]"""

# Maps each function name to its (parameters, body).
SQL_FUNCTIONS = {
    "channel_grouping": (
        "source string, medium string, campaign string",
        channel_grouping_sql("source", "medium", "campaign"),
    ),
    "dedup_array": (
        f"entries array<struct<timestamp: timestamp, id: string>>, cap int DEFAULT {MAX_LIST_SIZE}",
        lists.DEDUP_ARRAY_SQL.format("entries", cap="cap"),
    ),
    "dedup_array_any": (
        f"entries array<struct<timestamp: timestamp, id: variant>>, cap int DEFAULT {MAX_LIST_SIZE}",
        _DEDUP_VARIANT_SQL,
    ),
    "first_channel_session": (
        f"hits array<{_HIT_SCHEMA}>",
        lists.FIRST_CHANNEL_SQL.format("hits"),
    ),
    "most_freq_value": ("texts array<string>", lists.MOST_FREQUENT_SQL.format("texts")),
    "most_freq_value_any": ("items array<variant>", _MOST_FREQUENT_VARIANT_SQL),
    "param_string": (
        f"params {PARAM_LIST}, name string",
        f"{_PARAM_VALUE_SQL}.string_value",
    ),
    "param_int": (f"params {PARAM_LIST}, name string", f"{_PARAM_VALUE_SQL}.int_value"),
}


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as temporary functions, skipping names that already exist in the session."""
    for name, (parameters, body) in SQL_FUNCTIONS.items():
        if not spark.catalog.functionExists(name):
            spark.sql(f"CREATE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}")
