"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * 100).try_cast("bigint")
