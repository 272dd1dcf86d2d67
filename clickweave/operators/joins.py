"""Skew-tolerant and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exceeds any real partition count, so coalescing to it moves no data.
_MAX_PARTITIONS = 2**24


def join_lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    No broadcast hint is set: Spark broadcasts ``table`` only if it is under the auto-broadcast threshold, and
    otherwise splits the skewed partitions of ``facts``.
    """
    return facts.join(
        _clear_partitioning_info(table), [on] if isinstance(on, str) else list(on), how
    )


def join_null_safe(
    facts: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_lookup``, but with null-safe key equality. ``how`` must be an inner, left, semi or anti join."""
    aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(
        _clear_partitioning_info(table.withColumnsRenamed(aliases)), conditions, how
    ).drop(*aliases.values())


def _clear_partitioning_info(table: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``table`` from the planner without moving any rows.

    AQE's skew join optimization applies only if both sides of a join come directly from a shuffle. Spark would
    otherwise skip that shuffle for a table that has just been grouped by the join key.
    """
    return table.coalesce(_MAX_PARTITIONS)
