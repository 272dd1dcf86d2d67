"""Array expressions for id deduplication, first channel and mode, for ad-hoc queries on stored tables.

These suit arrays of a few hundred elements. For groups of rows of any size, use the equivalent
``ranking.latest_per_id``, ``sessions.get_first_channels`` and ``ranking.mode_per_group``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.operators.ranking import MAX_LIST_SIZE

# Spark SQL templates, where {0} is the input array. Shared with the registered SQL functions.
DEDUP_ARRAY_SQL = """
    coalesce(transform(
        slice(array_distinct(sort_array(array_compact({0}), false).id), 1, {cap}),
        _id -> array_max(filter({0}, _entry -> _entry.id <=> _id))
    ), array())
"""
FIRST_CHANNEL_SQL = """
    array_min(transform(
        filter({0}, _hit -> _hit IS NOT NULL AND _hit.ignore_referrer IS NULL),
        _hit -> struct(_hit.event_timestamp, struct(_hit.source, _hit.medium, _hit.campaign) AS channel)
    )).channel
"""
MOST_FREQUENT_SQL = """
    array_min(transform(
        array_distinct({0}),
        _value -> struct(-size(filter({0}, _other -> _other <=> _value)), _value IS NULL, _value AS value)
    )).value
"""


def dedup_array(entries: str, cap: int = MAX_LIST_SIZE) -> Column:
    """Return the latest entry for each of the ``cap`` most recent ids in an ``array<struct<timestamp, id>>``; never null."""
    return F.expr(DEDUP_ARRAY_SQL.format(entries, cap=cap))


def first_channel_session(hits: str) -> Column:
    """Return the ``source``, ``medium`` and ``campaign`` of the earliest hit in an array, or null.

    Hits are ordered by ``event_timestamp``. Those with a non-null ``ignore_referrer`` are skipped.
    """
    return F.expr(FIRST_CHANNEL_SQL.format(hits))


def most_freq_value(values: str) -> Column:
    """Return the mode of an array. Null counts as a value, and ties resolve to the smallest non-null value."""
    return F.expr(MOST_FREQUENT_SQL.format(values))
