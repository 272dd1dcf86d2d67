"""Source freshness check based on the age of the latest event shard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import DAY, HOUR, micros_between, shard_date

# Age thresholds in hours above which the check reports a warning or an error.
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 30


def freshness(
    shards: DataFrame,
    check_times: Sequence[datetime],
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and status of the latest shard at each check time. Reads only the ``table_suffix`` column.

    Age is measured from 00:00 UTC on the shard's date, so a complete day is at least 24 hours old. Non-date
    suffixes, such as those of intraday shards, are ignored. The status is ``error`` if there are no dated shards.
    """
    latest_shard_date = F.max(shard_date("table_suffix"))
    age = F.col("age_hours")
    return (
        shards.select("table_suffix")
        .distinct()
        .agg(
            F.timestamp_micros(F.unix_date(latest_shard_date) * DAY).alias(
                "max_loaded_at"
            )
        )
        .select(
            F.explode(F.lit(list(check_times))).alias("checked_at"), "max_loaded_at"
        )
        .withColumn("age_hours", micros_between("max_loaded_at", "checked_at") / HOUR)
        .withColumn(
            "status",
            F.when(age.isNull() | (age > error_after_hours), "error")
            .when(age > warn_after_hours, "warn")
            .otherwise("pass"),
        )
    )
