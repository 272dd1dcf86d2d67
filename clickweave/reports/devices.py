"""Reports on customer-device relationships: device transitions, owner history and households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import HOUR, micros_between
from clickweave.marts.identity import (
    MAX_CUSTOMERS_PER_DEVICE,
    SESSION_ORDER,
    get_signed_in_sessions,
)
from clickweave.operators.graphs import connected_components
from clickweave.operators.joins import join_lookup
from clickweave.operators.sequences import add_window_columns, order_by_time
from clickweave.storage.folders import materialize


def count_device_transitions(attributed_sessions: DataFrame) -> DataFrame:
    """Count device type transitions between each customer's consecutive sessions, and how many convert."""
    lag_cols = {"before": F.struct("device", "fpc_id", "session_start_at")}
    transitions = add_window_columns(
        attributed_sessions,
        order_by_time(["customer_id"], *SESSION_ORDER),
        previous=lag_cols,
    ).where("before IS NOT NULL")
    return transitions.groupBy(
        F.col("before.device").alias("from_device"),
        F.col("device").alias("to_device"),
        F.expr("before.fpc_id = fpc_id AS same_fpc"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("customer_id").alias("customers"),
        F.expr("count_if(transactions > 0) AS converting"),
        F.expr("zeroifnull(sum(transaction_value)) AS revenue"),
        F.avg(
            micros_between("before.session_start_at", "session_start_at") / HOUR
        ).alias("avg_gap_hours"),
    )


def build_owner_history(sessions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's signed-in customer. Anonymous sessions do not end a period."""
    order_args = (["fpc_id"], "session_start_at", "session_id")
    # Number sessions newest first, so a period's session count is its starting number minus the next period's.
    numbered_sessions = add_window_columns(
        get_signed_in_sessions(sessions.where("session_id IS NOT NULL")),
        order_by_time(*order_args, newest_first=True),
        totals={"sessions_left": F.lit(1)},
        following={"earlier_customer": F.col("customer_id")},
    )
    periods = add_window_columns(
        numbered_sessions.where("customer_id IS DISTINCT FROM earlier_customer"),
        order_by_time(*order_args),
        totals={"period_number": F.lit(1)},
        following={"next": F.struct("session_start_at", "sessions_left")},
    )
    return periods.selectExpr(
        "fpc_id",
        "period_number",
        "customer_id",
        "session_start_at AS valid_from",
        "next.session_start_at AS valid_to",
        "sessions_left - zeroifnull(next.sessions_left) AS sessions",
    )


def resolve_households(
    staged: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_DEVICE
) -> DataFrame:
    """Group customers and devices into connected components of the sign-in graph, excluding public devices.

    Most devices have one customer and add no connections, so the graph is reduced to customer nodes,
    and only those that share a device.
    """
    links = materialize(
        staged.where("user_id <> '' AND fpc_id <> ''")
        .select("user_id", "fpc_id")
        .distinct()
    )
    devices = (
        links.groupBy("fpc_id")
        .agg(F.min("user_id").alias("node"), F.count("*").alias("customers"))
        .where(F.col("customers") <= max_customers)
    )
    shared_links = join_lookup(links, devices.where("customers > 1"), "fpc_id")
    components = connected_components(shared_links.select("user_id", "node"))
    customers = links.selectExpr(
        "'customer' AS node_type", "user_id AS node_id", "user_id AS node"
    ).distinct()
    members = materialize(
        customers.union(devices.selectExpr("'device'", "fpc_id", "node"))
        .join(components, "node", "left")
        .selectExpr("node_type", "node_id", "coalesce(component, node) AS household_id")
    )
    household_sizes = members.groupBy("household_id").agg(
        F.expr("count_if(node_type = 'customer') AS customers"),
        F.expr("count_if(node_type = 'device') AS devices"),
    )
    return join_lookup(members, household_sizes, "household_id").select(
        *members.columns, "customers", "devices"
    )
