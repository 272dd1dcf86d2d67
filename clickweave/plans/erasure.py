"""Process right-to-erasure requests: delete events from the shards and rebuild the downstream tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.marts import identity, schemas, sessions
from clickweave.marts.staging import stage_events
from clickweave.marts.warehouse import Warehouse
from clickweave.plans.daily import LoadMode, RunConfig, run_daily
from clickweave.sources.shards import Shards
from clickweave.storage.folders import materialize


class IncompleteErasureError(RuntimeError):
    """A requested ID is still stored after the erasure."""


def erase_ids(
    shards: Shards, warehouse: Warehouse, requests: DataFrame, run: RunConfig
) -> DataFrame:
    """Erase the requested IDs, rebuild the tables, verify, and return each shard's row counts before and after.

    An event is deleted if its customer or device ID is requested, or if it is anonymous and its device belonged to
    a requested customer before the erasure. Only shards with deleted rows are rewritten.
    """
    if (run.mode, run.select) != (LoadMode.FULL, "all"):
        raise ValueError(
            "erased ids can be in any day of any table, so the rebuild must be a full run of all"
        )
    requested_ids = materialize(_get_requested_ids(requests))
    customers = requested_ids.where("id_type = 'customer'").selectExpr(
        "id_value AS user_id", "true AS by_customer"
    )
    staged_events = stage_events(
        shards.read_days(run.start_date, run.today), run.start_date, run.today
    )
    device_owners = identity.device_owners(
        identity.links_from_sessions(
            sessions.summarize_sessions(staged_events, whole_lists=())
        )
    )
    devices = materialize(_find_devices_to_erase(requested_ids, device_owners))

    def flag_for_erasure(events: DataFrame) -> DataFrame:
        joined_df = events.join(customers, "user_id", "left").join(
            devices, "user_pseudo_id", "left"
        )
        erase_condition = "by_customer OR whole_device OR (user_id IS NULL AND whole_device IS NOT NULL)"
        return joined_df.selectExpr(
            *events.columns, f"({erase_condition}) IS TRUE AS erased"
        )

    counts_before = materialize(
        flag_for_erasure(
            shards.read().groupBy("table_suffix", "user_pseudo_id", "user_id").count()
        )
        .fillna("", ["table_suffix"])
        .groupBy("table_suffix")
        .agg(
            F.sum("count").alias("rows_before"),
            F.expr("sum(if(erased, count, 0)) AS rows_erased"),
        )
    )

    def build_replacement_partitions() -> tuple[DataFrame, set[str]]:
        affected_partitions = set(
            shards.partitions_of(counts_before.where("rows_erased > 0"))
        )
        events = flag_for_erasure(
            shards.read_partitions(lambda suffix: suffix in affected_partitions)
        )
        return events.where("NOT erased").drop("erased"), affected_partitions

    shards.apply_once(f"erasure-{run.name}", build_replacement_partitions)
    run_daily(shards, warehouse, replace(run, allow_emptying=True))
    _overwrite_unpublished_copies(warehouse)
    if remaining_count := find_remaining_ids(shards, warehouse, requested_ids).count():
        raise IncompleteErasureError(
            f"{remaining_count} requested ids are still stored"
        )
    counts_after = (
        shards.read()
        .fillna("", ["table_suffix"])
        .groupBy("table_suffix")
        .agg(F.count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "table_suffix", "left").fillna(
        0, ["rows_after"]
    )


def find_remaining_ids(
    shards: Shards, warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    """Return the ``id_type`` and ``id_value`` of requested IDs still in the shards or in either copy of a core table."""
    # Each entry is a table with SQL expressions for the arrays of customer IDs and device IDs in one row.
    id_sources = [(shards.read(), "array(user_id)", "array(user_pseudo_id)")]
    for version in (warehouse.snapshot(), warehouse.draft(schemas.TABLES)):
        id_sources += [
            (version.sessions_grouped.read(), "customer_id.id", "array(fpc_id)"),
            (version.fct_sessions.read(), "customer_id.id", "array(fpc_id)"),
            (version.dim_customer_identity.read(), "array(customer_id)", "fpc_id.id"),
            (version.dim_customer.read(), "array(customer_id)", "array()"),
        ]
    id_dfs = (
        df.selectExpr(
            f"explode(map('customer', {customer_expr}, 'device', {device_expr})) AS (id_type, ids)"
        )
        for df, customer_expr, device_expr in id_sources
    )
    stored_ids = reduce(DataFrame.union, id_dfs).selectExpr(
        "id_type", "explode(ids) AS id_value"
    )
    return stored_ids.join(
        _get_requested_ids(requests), ["id_type", "id_value"], "left_semi"
    ).distinct()


def _overwrite_unpublished_copies(warehouse: Warehouse) -> None:
    """Overwrite the unpublished copies, which still contain pre-erasure rows, with the rebuilt tables."""
    draft = warehouse.draft(schemas.TABLES)
    for name in schemas.TABLES:
        if draft.table(name).exists():
            draft.table(name).rewrite(warehouse.table(name).read())


def _get_requested_ids(requests: DataFrame) -> DataFrame:
    valid_requests = requests.where(
        "id_type IN ('customer', 'device') AND id_value IS NOT NULL"
    )
    return valid_requests.select("id_type", "id_value").distinct()


def _find_devices_to_erase(
    requested_ids: DataFrame, device_owners: DataFrame
) -> DataFrame:
    """Return the affected devices. ``whole_device`` is true to erase all events, false to erase only anonymous ones."""
    customers = requested_ids.where("id_type = 'customer'").selectExpr(
        "id_value AS customer_id"
    )
    owned_devices = device_owners.join(
        customers, "customer_id", "left_semi"
    ).selectExpr("fpc_id", "false")
    requested_devices = requested_ids.where("id_type = 'device'").selectExpr(
        "id_value AS user_pseudo_id", "true AS named"
    )
    return (
        requested_devices.union(owned_devices)
        .groupBy("user_pseudo_id")
        .agg(F.max("named").alias("whole_device"))
    )
