"""First-party identity resolution: linking devices, ad clicks and orders to customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.marts import schemas
from clickweave.marts.sessions import latest_id
from clickweave.operators.joins import join_lookup
from clickweave.operators.ranking import latest_per_id, merge_id_lists
from clickweave.operators.sequences import add_window_columns, order_by_time

# A device with sign-ins from more customers than this is treated as public and has no owner.
MAX_CUSTOMERS_PER_DEVICE = 3

IDENTITY_LISTS = ("fpc_id", "gclid", "transaction_id")

# Sort key for a customer's sessions. Together these columns uniquely identify a session, so there are no ties.
SESSION_ORDER = ("session_start_at", "session_id", "fpc_id")

# Session columns used by nearly every customer report.
OUTCOME_COLUMNS = ("session_channel_grouping", "transactions", "transaction_value")


def customer_identities(sessions: DataFrame) -> DataFrame:
    """Build the ``dim_customer_identity`` table: each customer's latest ids with their last-seen timestamps."""
    return merge_identities(extract_session_identities(sessions))


def get_signed_in_sessions(sessions: DataFrame) -> DataFrame:
    """Return the signed-in sessions, with the ``customer_id`` list replaced by the last customer to sign in."""
    return sessions.withColumn("customer_id", latest_id("customer_id")).where(
        F.isnotnull("customer_id")
    )


def extract_session_identities(sessions: DataFrame) -> DataFrame:
    """Return one identity row per signed-in session, with its customer, device, ad click and transaction ids."""
    device_ids = F.array(_device_id_entry()).alias("fpc_id")
    return get_signed_in_sessions(sessions).select(
        "customer_id", device_ids, "gclid", "transaction_id"
    )


def merge_identities(identities: DataFrame) -> DataFrame:
    """Merge identity rows into one row per customer. The merge is idempotent, so duplicate rows have no effect."""
    merged = merge_id_lists(identities, ["customer_id"], IDENTITY_LISTS)
    latest_device = F.get("fpc_id", 0)
    return merged.withColumn("last_session_at", latest_device["timestamp"]).select(
        *schemas.DIM_CUSTOMER_IDENTITY
    )


def links_from_identities(identities: DataFrame) -> DataFrame:
    """Explode the identity table's device lists into rows of ``customer_id``, ``timestamp`` and device ``id``."""
    return identities.select("customer_id", F.inline("fpc_id"))


def links_from_sessions(sessions: DataFrame) -> DataFrame:
    """Derive the same rows as ``links_from_identities`` from sessions, for use when no identity table is stored."""
    session_devices = get_signed_in_sessions(sessions).select(
        "customer_id", _device_id_entry().alias("device")
    )
    links = session_devices.select("customer_id", "device.*")
    return latest_per_id(links, ["customer_id"]).select(*links.columns)


def device_owners(
    links: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_DEVICE
) -> DataFrame:
    """Map each device to its most recent customer, excluding devices linked to more than ``max_customers``."""
    return (
        links.where(F.isnotnull("id"))
        .groupBy(F.col("id").alias("fpc_id"))
        .agg(
            F.count("*").alias("customers"),
            F.max(F.struct("timestamp", "customer_id")).alias("latest"),
        )
        .where(F.col("customers") <= max_customers)
        .select(
            "fpc_id",
            "latest.customer_id",
            "customers",
            F.col("latest.timestamp").alias("last_seen_at"),
        )
    )


def attribute_sessions(
    sessions: DataFrame, owners: DataFrame, *, keep_unowned: bool = False
) -> DataFrame:
    """Attribute each session, including anonymous ones, to the owner of its device.

    ``customer_id`` is replaced by the owner's id, and ``signed_in`` flags sessions that originally had a customer id.
    Sessions on unowned devices are dropped, or kept with a null ``customer_id`` if ``keep_unowned`` is set.
    """
    flagged = sessions.withColumn("signed_in", F.array_size("customer_id") > 0).drop(
        "customer_id"
    )
    return join_lookup(
        flagged,
        owners.select("fpc_id", "customer_id"),
        "fpc_id",
        "left" if keep_unowned else "inner",
    )


def number_sessions(attributed_sessions: DataFrame) -> DataFrame:
    """Add a 1-based ``session_number`` per customer, ordered by ``SESSION_ORDER``."""
    return add_window_columns(
        attributed_sessions,
        order_by_time(["customer_id"], *SESSION_ORDER),
        totals={"session_number": F.lit(1)},
    )


def _device_id_entry() -> Column:
    return F.struct(
        F.col("session_start_at").alias("timestamp"), F.col("fpc_id").alias("id")
    )
