"""Top-k, latest-per-id and mode operators for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of entries in an id list or interaction list.
MAX_LIST_SIZE = 100


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle (for ``k`` under its window group limit
    threshold, 1,000 by default), so each task sends at most ``k`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)


def latest_per_id(
    ids_df: DataFrame, keys: Sequence[str], cap: int = MAX_LIST_SIZE
) -> DataFrame:
    """Return each group's ``cap`` most recent distinct ids, from rows with an ``id`` and a ``timestamp``.

    The result has the keys, ``id``, its latest ``timestamp`` and its ``position``, ranked by timestamp and
    then id, both descending. Null ids are kept and rank last in ties.
    """
    latest_df = ids_df.groupBy(*keys, "id").agg(F.max("timestamp").alias("timestamp"))
    return top_k_per_group(latest_df, keys, [F.desc("timestamp"), F.desc("id")], cap)


def merge_id_lists(
    df: DataFrame,
    keys: Sequence[str],
    list_names: Sequence[str],
    cap: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Merge ``array<struct<timestamp, id>>`` columns per group, deduplicating with ``latest_per_id``.

    All lists share the same shuffles, and each is limited to ``cap`` entries before it is collected into an
    array. Arrays are empty rather than null; groups with no entries are omitted.
    """
    ids_df = df.unpivot(list(keys), list(list_names), "id_type", "entries").select(
        *keys, "id_type", F.inline("entries")
    )
    entry = F.struct("timestamp", "id")
    arrays = [
        F.sort_array(
            F.collect_list(F.when(F.col("id_type") == name, entry)), asc=False
        ).alias(name)
        for name in list_names
    ]
    return latest_per_id(ids_df, [*keys, "id_type"], cap).groupBy(*keys).agg(*arrays)


def mode_per_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's mode for several columns, given as ``{output name: input column}``.

    Unlike in Spark's ``mode``, null counts as a value. Ties resolve to the smallest value, with nulls last.
    Each value is counted in its own row, so no task holds a group's full frequency map. ``distinct_counts``
    takes the same form and adds distinct non-null counts for a subset of those columns.
    """
    input_columns = list(dict.fromkeys(columns.values()))
    counted_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in input_columns)
    )
    counts_df = df.groupingSets(
        [[*keys, name] for name in input_columns], *keys, *input_columns
    ).agg(F.count("*").alias("_rows"), counted_column.alias("_column"))

    def get_mode(name: str) -> Column:
        sort_key = F.struct(-F.col("_rows"), F.isnull(name), F.col(name).alias("value"))
        return F.min(F.when(F.col("_column") == name, sort_key))["value"]

    def count_distinct(name: str) -> Column:
        return F.count_if((F.col("_column") == name) & F.isnotnull(name))

    return counts_df.groupBy(*keys).agg(
        *(get_mode(name).alias(output_name) for output_name, name in columns.items()),
        *(
            count_distinct(name).alias(output_name)
            for output_name, name in (distinct_counts or {}).items()
        ),
    )
