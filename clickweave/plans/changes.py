"""Change data capture: diff two snapshots of a keyed table so that consumers can avoid a full reload."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Floating-point sums depend on summation order, so doubles are compared with a tolerance relative to the larger one.
RELATIVE_TOLERANCE = 1e-9


class ChangeFeedMismatchError(RuntimeError):
    """Applying a change feed to the old snapshot does not reproduce the new one."""


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, key: str, ignored: Collection[str] = ()
) -> DataFrame:
    """Return each changed key's ``change`` type, ``changed_columns`` for updates, and full ``old`` and ``new`` rows.

    Keys must be unique and non-null. Rows that differ only in ``ignored`` columns are treated as unchanged.
    """
    compared_cols = sorted(
        (name, dtype)
        for name, dtype in new_df.dtypes
        if name != key and name not in ignored
    )
    differing_cols = F.array_compact(
        F.array(
            *(
                F.when(~_values_match(name, dtype), name)
                for name, dtype in compared_cols
            )
        )
    )
    row_struct = F.struct(*new_df.columns)
    joined_df = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_cols = F.when(change_type == UPDATE, differing_cols).otherwise(F.array())
    feed = joined_df.select(
        key,
        change_type.alias("change"),
        changed_cols.alias("changed_columns"),
        "old",
        "new",
    )
    return feed.where((F.col("change") != UPDATE) | (F.size("changed_columns") > 0))


def apply_change_feed(target_df: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Apply the feed's upserts and deletes to ``target_df``. This operation is idempotent."""
    return target_df.join(feed, key, "left_anti").unionByName(
        feed.where(F.col("change") != DELETE).select("new.*")
    )


def verify_applied_feed(
    applied_df: DataFrame, new_df: DataFrame, key: str, ignored: Collection[str] = ()
) -> None:
    """Raise ``ChangeFeedMismatchError`` if the result of applying a feed differs from the new snapshot."""
    if mismatch_count := build_change_feed(applied_df, new_df, key, ignored).count():
        raise ChangeFeedMismatchError(
            f"{mismatch_count} rows differ from the new build after the feed was applied"
        )


def _values_match(name: str, dtype: str) -> Column:
    old, new = F.col("old")[name], F.col("new")[name]
    if dtype != "double":
        return old.eqNullSafe(new)
    return F.coalesce(
        F.abs(old - new) <= RELATIVE_TOLERANCE * F.greatest(F.abs(old), F.abs(new)),
        old.eqNullSafe(new),
    )
