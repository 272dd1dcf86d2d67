"""Input loaders for the built-in queries. Inputs are computed from a data folder's events or read from a warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickweave.marts import identity, sessions, staging
from clickweave.marts.warehouse import Warehouse
from clickweave.sources.inputs import DatasetLike, Dataset, read_input
from clickweave.sources.schemas import SESSION_EVENT
from clickweave.storage.folders import Folder, materialize

log = logging.getLogger(__name__)


def load_warehouse_snapshot(
    spark: SparkSession, data: DatasetLike, *required_tables: str
) -> Warehouse | None:
    """Return a snapshot of the dataset's warehouse, or ``None`` if it has none. All ``required_tables`` must exist."""
    path = Dataset.of(data).warehouse
    if path is None:
        return None
    warehouse = Warehouse(Folder(spark, path)).snapshot()
    if missing := [
        name for name in required_tables if not warehouse.table(name).exists()
    ]:
        raise FileNotFoundError(f"{path} has no published {' or '.join(missing)}")
    return warehouse


def load_staged(
    spark: SparkSession,
    data: DatasetLike,
    table: str = "web_events",
    schema: str | None = None,
) -> DataFrame:
    """Read and stage one of the folder's event tables. Warn if ``web_events`` has no events in the date range."""
    data, events = Dataset.of(data), read_input(spark, data, table, schema)
    if (
        table == "web_events"
        and events.where(staging.in_shard_range(data.start_date, data.today)).isEmpty()
    ):
        log.warning(
            "%s has no events in the shards from %s to %s",
            data.folder,
            data.start_date,
            data.today,
        )
    return staging.stage_events(events, data.start_date, data.today)


def load_sessions(
    spark: SparkSession, data: DatasetLike, full_lists: Sequence[str] = ()
) -> DataFrame:
    """Load session facts with at least the ``full_lists`` columns complete; see ``sessions.summarize_sessions``."""
    if snapshot := load_warehouse_snapshot(spark, data, "fct_sessions"):
        return snapshot.read("fct_sessions")
    return sessions.session_facts(
        sessions.group_sessions(
            load_staged(spark, data, schema=SESSION_EVENT), full_lists
        )
    )


def load_identities(
    spark: SparkSession,
    data: DatasetLike,
    full_lists: Sequence[str] = ("gclid", "transaction_id"),
) -> DataFrame:
    """Load the identity table with at least the device list and the ``full_lists`` columns complete."""
    if snapshot := load_warehouse_snapshot(spark, data, "dim_customer_identity"):
        return snapshot.read("dim_customer_identity")
    return identity.customer_identities(load_sessions(spark, data, full_lists))


def load_owners(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Load the device-to-customer mapping."""
    if snapshot := load_warehouse_snapshot(spark, data, "dim_customer_identity"):
        return snapshot.device_owners()
    return identity.device_owners(
        identity.links_from_sessions(load_sessions(spark, data))
    )


def load_attributed(
    spark: SparkSession,
    data: DatasetLike,
    *extra_columns: str,
    keep_unowned: bool = False,
) -> DataFrame:
    """Load sessions attributed to customers, with their ids, start time, channel, purchases and ``extra_columns``.

    Without a warehouse, the sessions are materialized because both device ownership and attribution read them.
    """
    facts = load_sessions(
        spark, data, [name for name in extra_columns if name in sessions.LISTS]
    )
    projected = facts.select(
        "customer_id",
        *identity.SESSION_ORDER,
        *identity.OUTCOME_COLUMNS,
        *extra_columns,
    )
    if Dataset.of(data).warehouse:
        return identity.attribute_sessions(
            projected, load_owners(spark, data), keep_unowned=keep_unowned
        )
    projected = materialize(projected)
    owners = identity.device_owners(identity.links_from_sessions(projected))
    return identity.attribute_sessions(projected, owners, keep_unowned=keep_unowned)
