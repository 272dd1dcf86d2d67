"""Skew-resistant window operations: running totals, forward fill, lag and lead over each key's ordered rows.

A plain window sends all rows of a key to one task, and a hot key such as a relay device or a shared account can
hold a large part of the data. Here each key's rows are split into ordered slices, and three windows replace the
single one:

1. compute the values locally within each slice;
2. shuffle only each slice's first and last row together, to compute the carry-over between slices;
3. propagate the carry-over to the rest of the slice (not needed for lag and lead).

The largest window partition is one slice, or two rows per slice.

Range slices are few regardless of key cardinality, so their sums are simply aggregated and joined back.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import HOUR, period_start
from clickweave.storage.folders import materialize

# A key with ten billion rows a year has about a million per slice, and under 18,000 in the boundary window.
SLICE_DURATION = HOUR

_NO_COLUMNS: Mapping[str, Column] = MappingProxyType({})


@dataclass(frozen=True, eq=False)
class SlicedOrdering:
    """A total ``order`` of each key's rows, and a ``slice`` number that is non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice: Column


def order_by_time(
    keys: Sequence[str], time_col: str, *tiebreakers: str, newest_first: bool = False
) -> SlicedOrdering:
    """Order by a non-null timestamp, then by ``tiebreakers`` with nulls first. ``newest_first`` is the exact reverse."""
    slice_start = period_start(F.unix_micros(time_col), SLICE_DURATION)
    if newest_first:
        return SlicedOrdering(
            keys, [F.desc(name) for name in (time_col, *tiebreakers)], -slice_start
        )
    return SlicedOrdering(keys, [time_col, *tiebreakers], slice_start)


@dataclass(frozen=True, eq=False)
class RangeSlices:
    """Materialized ``rows`` whose ``range_slice`` number is non-decreasing when sorted by ``keys``, then ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    def running_total(self, name: str, amount: Column) -> DataFrame:
        """Add the inclusive running total of ``amount``, treating null as 0. Tied rows accumulate one at a time.

        The rows are shuffled once. Only a slice's first key can start in an earlier slice, so each slice gets at most
        one offset.
        """
        amount = F.zeroifnull(amount)
        slice_key = F.struct(*self.keys, "range_slice").alias("_piece")
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("range_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_sums = self.rows.groupBy(*self.keys, "range_slice").agg(
            F.sum(amount).alias("_sum")
        )
        offsets = slice_sums.select(
            slice_key, F.sum("_sum").over(preceding_slices).alias("_offset")
        ).where(F.isnotnull("_offset"))

        slice_window = Window.partitionBy("_piece").orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            self.rows.select("*", slice_key)
            .withColumn(name, F.sum(amount).over(running_window))
            .join(offsets, "_piece", "left")
            .withColumn(name, F.col(name) + F.zeroifnull("_offset"))
            .drop("range_slice", "_piece", "_offset")
        )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> RangeSlices:
    """Range-partition rows into evenly sized slices, for orderings that have no timestamp to slice by.

    Range boundaries are sampled, so the rows are materialized with their ``range_slice``: a retried
    task must see the same boundaries as all other tasks.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "range_slice", F.spark_partition_id()
    )
    return RangeSlices(materialize(partitioned_df), keys, order)


def add_window_columns(
    df: DataFrame,
    ordering: SlicedOrdering,
    *,
    totals: Mapping[str, Column] = _NO_COLUMNS,
    latest: Mapping[str, Column] = _NO_COLUMNS,
    previous: Mapping[str, Column] = _NO_COLUMNS,
    following: Mapping[str, Column] = _NO_COLUMNS,
    slice_as: str | None = None,
) -> DataFrame:
    """Add window columns over each key's ordered rows. Each mapping is from output column name to input expression.

    ``totals``: the running total up to and including the current row, treating null as 0.
    ``latest``: the last non-null value up to and including the current row (forward fill).
    ``previous``, ``following``: the lag and lead values, null on a key's first and last row respectively.
    ``slice_as``: an optional output column for the slice number, for per-slice aggregation downstream.
    """
    keys, order = ordering.keys, ordering.order
    is_slice_start = F.col("_opens")
    is_slice_end = F.col("_closes")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order)
    preceding_boundaries = boundary_window.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {
        "_opens": F.row_number().over(slice_window) == 1,
        "_closes": F.lead("_slice").over(slice_window).isNull(),
    }
    carry_cols, final_cols = {}, {}
    for name, value in previous.items():
        local_cols[name] = F.lag(value).over(slice_window)
        carry_cols[name] = F.when(
            is_slice_start, F.lag(value).over(boundary_window)
        ).otherwise(F.col(name))
    for name, value in following.items():
        local_cols[name] = F.lead(value).over(slice_window)
        carry_cols[name] = F.when(
            is_slice_end, F.lead(value).over(boundary_window)
        ).otherwise(F.col(name))
    for name, value in totals.items():
        local_cols[name] = F.sum(F.coalesce(value, F.lit(0))).over(running_window)
        carry_cols[f"_before_{name}"] = F.sum(F.when(is_slice_end, F.col(name))).over(
            preceding_boundaries
        )
        final_cols[name] = F.col(name) + F.coalesce(
            F.first(f"_before_{name}").over(running_window), F.lit(0)
        )
    for name, value in latest.items():
        local_cols[name] = F.last(value, ignorenulls=True).over(running_window)
        slice_end_value = F.last(F.when(is_slice_end, F.col(name)), ignorenulls=True)
        carry_cols[f"_before_{name}"] = slice_end_value.over(preceding_boundaries)
        final_cols[name] = F.coalesce(
            name, F.first(f"_before_{name}").over(running_window)
        )

    slice_cols = [F.col("_slice").alias(slice_as)] if slice_as else []
    # Without the explicit repartition, Spark would skip the shuffle for input already partitioned by the keys alone.
    return (
        df.withColumn("_slice", ordering.slice)
        .repartition(*keys, "_slice")
        .withColumns(local_cols)
        .withColumn(
            "_inner_slice", F.when(~(is_slice_start | is_slice_end), F.col("_slice"))
        )
        .withColumns(carry_cols)
        .withColumns(final_cols)
        .select(*df.columns, *totals, *latest, *previous, *following, *slice_cols)
    )
