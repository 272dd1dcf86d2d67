"""Typed lookups in an event's key-value parameters and item list.

A lookup returns the first entry whose key matches exactly. It uses the array position rather than a
lambda or an explode, so it stays inside whole-stage code generation and adds no rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS_COLUMN = "event_params"

# Transaction ids that a tracker sends when the order is unknown.
PLACEHOLDER_TRANSACTION_IDS = ("", "(not set)")


def param_string(
    key: str, *, strict: bool = False, params: str = PARAMS_COLUMN
) -> Column:
    """Return a parameter's string value, or null. With ``strict``, a duplicate of the key in an event fails the job."""
    return _get_param(key, "string_value", strict, params)


def param_int(key: str, *, strict: bool = False, params: str = PARAMS_COLUMN) -> Column:
    """Return a parameter's integer value, or null. With ``strict``, a duplicate of the key in an event fails the job."""
    return _get_param(key, "int_value", strict, params)


def has_duplicate_key(key: str, *, params: str = PARAMS_COLUMN) -> Column:
    """Check whether the key occurs more than once in an event's parameters; never null."""
    keys = F.col(f"{params}.key")
    # If a key occurs exactly once, its forward and reverse positions sum to the array size plus one.
    position_sum = F.array_position(keys, key) + F.array_position(F.reverse(keys), key)
    return position_sum.between(1, F.array_size(keys)).eqNullSafe(True)


def page_url() -> Column:
    """Return the event's page URL without the query string or fragment."""
    return F.substring_index(
        F.substring_index(param_string("page_location"), "?", 1), "#", 1
    )


def first_item_field(field: str) -> Column:
    """Return a field of the event's first item, or null."""
    return F.get("items", 0)[field]


def is_real_transaction_id(transaction_id: str) -> Column:
    """Check that a transaction id column is neither null nor a placeholder."""
    return F.col(transaction_id).isNotNull() & ~F.col(transaction_id).isin(
        *PLACEHOLDER_TRANSACTION_IDS
    )


def _get_param(key: str, value_field: str, strict: bool, params: str) -> Column:
    index = F.array_position(f"{params}.key", key).cast("int") - 1
    value = F.get(params, index)["value"][value_field]
    if not strict:
        return value
    duplicate_key_error = F.raise_error(
        f"event parameter '{key}' occurs more than once in an event"
    )
    return F.when(has_duplicate_key(key, params=params), duplicate_key_error).otherwise(
        value
    )
