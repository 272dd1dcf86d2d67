"""Staging: add device and session ids to raw events and filter out internal traffic.

All transformations are row-level, so they support both batch and streaming DataFrames.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.params import param_int, param_string, has_duplicate_key
from clickweave.functions.times import shard_suffix

# Values of the traffic_type parameter: the default when it is missing, and those that mark internal traffic.
DEFAULT_TRAFFIC_TYPE = "production"
INTERNAL_TRAFFIC_TYPES = ("development", "internal")

# Event parameters used to build sessions, by value type.
STRING_PARAMS = ("source", "medium", "campaign", "session_engaged", "gclid")
INTEGER_PARAMS = ("engagement_time_msec", "entrances", "ignore_referrer")


def get_visitor_events(events: DataFrame) -> DataFrame:
    """Add ``fpc_id`` (the device id), ``session_id`` and ``traffic_type``, and filter out internal traffic.

    Session numbers are only unique per device, so ``session_id`` concatenates the device id and session number.
    Events missing either are kept with a null ``session_id``.
    """
    session_number = param_int("ga_session_id").cast("string")
    return events.withColumns(
        {
            "fpc_id": F.col("user_pseudo_id"),
            "session_id": F.concat("user_pseudo_id", F.lit("."), session_number),
            "traffic_type": F.coalesce(
                param_string("traffic_type"), F.lit(DEFAULT_TRAFFIC_TYPE)
            ),
        }
    ).where(~F.col("traffic_type").isin(*INTERNAL_TRAFFIC_TYPES))


def in_shard_range(start_date: date, end_date: date) -> Column:
    """Return a predicate matching the shards from ``start_date`` through ``end_date``.

    Shard suffixes are compared as strings, which enables partition pruning and excludes incomplete intraday shards.
    """
    return F.col("table_suffix").between(
        shard_suffix(start_date), shard_suffix(end_date)
    )


def stage_events(events: DataFrame, start_date: date, today: date) -> DataFrame:
    """Apply ``get_visitor_events`` to the shards from ``start_date`` through ``today``, keeping all source columns."""
    return get_visitor_events(events.where(in_shard_range(start_date, today)))


def create_staged_view(
    events: DataFrame, start_date: date, today: date, name: str = "staged_events"
) -> None:
    """Register the staged events as a temporary view."""
    stage_events(events, start_date, today).createOrReplaceTempView(name)


def flatten_params(staged_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Flatten the parameters used to build sessions into typed columns, one row per event.

    A duplicate key resolves to its first value and sets ``has_repeated_key``; with ``strict`` it fails the job.
    Ad click ids are extracted from page views only.
    """
    param_columns = {key: param_string(key, strict=strict) for key in STRING_PARAMS}
    param_columns |= {key: param_int(key, strict=strict) for key in INTEGER_PARAMS}
    param_columns["gclid"] = F.when(
        F.col("event_name") == "page_view", param_columns["gclid"]
    )
    return staged_df.select(
        "session_id",
        "event_timestamp",
        "event_name",
        *(column.alias(key) for key, column in param_columns.items()),
        F.greatest(*map(has_duplicate_key, param_columns)).alias("has_repeated_key"),
    )
