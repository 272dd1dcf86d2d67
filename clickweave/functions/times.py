"""UTC date and time helpers that are independent of the Spark session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of the export's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ONE_DAY = timedelta(days=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC day."""
    return F.lit(datetime.combine(day, time.min, UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_interval(micros: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros} microseconds"


def period_start(micros: Column, period_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-length period. All values are in microseconds."""
    return micros - F.pmod(micros, F.lit(period_micros))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date`` inclusive, or none if ``end_date`` is earlier."""
    return F.explode(
        F.when(
            F.lit(start_date <= end_date),
            F.sequence(F.lit(start_date), F.lit(end_date)),
        )
    )


def shard_suffix(day: date) -> str:
    """Format a date as a ``yyyyMMdd`` shard suffix."""
    return day.strftime("%Y%m%d")


def is_valid_shard_suffix(suffix: str) -> bool:
    """Check whether a shard suffix is a valid date in exactly the ``yyyyMMdd`` format."""
    try:
        return shard_suffix(date.fromisoformat(suffix)) == suffix
    except ValueError:
        return False


def shard_date(suffix: Column | str) -> Column:
    """Parse a shard suffix as a date; null unless it is a valid date in exactly the ``yyyyMMdd`` format."""
    digits = F.regexp_substr(suffix, F.lit(r"\A[0-9]{8}\z"))
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
