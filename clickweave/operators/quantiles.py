"""Exact, distributed order statistics. Spark's built-in ``percentile`` collects all values of a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import join_lookup
from clickweave.operators.sequences import slice_by_range


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with cumulative row counts.

    ``below`` excludes the current value, ``up_to`` includes it, and ``total`` is the group's non-null count.
    """
    counts_df = df.where(F.isnotnull(column)).groupBy(*keys, column).count()
    range_slices = slice_by_range(counts_df, keys, column)
    cumulative_df = range_slices.running_total("up_to", F.col("count"))
    totals_df = range_slices.rows.groupBy(*keys).agg(F.sum("count").alias("total"))
    return join_lookup(cumulative_df, totals_df, keys).select(
        *keys, column, F.expr("up_to - count AS below"), "up_to", "total"
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's ``median``, averaging the two middle values for an even count. Nulls are ignored."""

    def get_value_at_rank(rank_expr: str) -> Column:
        return F.min(F.when(F.col("up_to") >= F.expr(rank_expr), F.col(column)))

    median = (
        get_value_at_rank("(total + 1) div 2") + get_value_at_rank("total div 2 + 1")
    ) / 2
    return rank_values(df, keys, column).groupBy(*keys).agg(median.alias("median"))
