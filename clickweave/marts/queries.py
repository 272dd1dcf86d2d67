"""Built-in queries for the core data model. Each starts from the raw events in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.marts import channels, customers, identity, sessions, staging
from clickweave.marts.loading import (
    load_attributed,
    load_identities,
    load_owners,
    load_sessions,
    load_staged,
)
from clickweave.marts.warehouse import Warehouse, with_session_date
from clickweave.quality import assertions
from clickweave.sources.inputs import DatasetLike, Dataset
from clickweave.storage.folders import resolve_output_folder

STAGED_COLUMNS = (
    "table_suffix",
    "fpc_id",
    "session_id",
    "traffic_type",
    "event_timestamp",
    "event_name",
    "user_id",
)


def stage_events(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return events from the daily shards with device id, session id and traffic type, excluding internal traffic."""
    return load_staged(spark, data).select(*STAGED_COLUMNS)


def event_param_lookup(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return staged events with their key-value parameters flattened into typed columns."""
    return staging.flatten_params(load_staged(spark, data))


def channel_grouping(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Map each distinct source, medium and campaign combination to its channel."""
    return channels.tag_channels(load_staged(spark, data))


def session_identifiers(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each session's latest 100 customer, ad click and transaction ids."""
    return sessions.rank_identifiers(load_staged(spark, data))


def first_channel_session(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each session's first source, medium and campaign."""
    return sessions.get_first_channels(load_staged(spark, data))


def session_item_interactions(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each session's latest 100 item views and cart additions."""
    return sessions.rank_interactions(load_staged(spark, data))


def sessions_grouped(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write one row per session: identifiers, engagement, attributes, first channel, conversions and items."""
    grouped = sessions.group_sessions(load_staged(spark, data))
    return _store("sessions_grouped", with_session_date(grouped), output_dir)


def fct_sessions(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write the session fact table, with each session's source, medium, campaign and channel."""
    return _store(
        "fct_sessions",
        with_session_date(load_sessions(spark, data, sessions.LISTS)),
        output_dir,
    )


def fct_channel_performance(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write users, sessions, engagement, subscriptions and revenue per day, source, medium and channel."""
    performance = channels.channel_performance(load_sessions(spark, data))
    return _store("fct_channel_performance", performance, output_dir)


def dim_customer_identity(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's device, ad click and transaction ids with their last-seen timestamps."""
    return _store("dim_customer_identity", load_identities(spark, data), output_dir)


def device_customer_mapping(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Map each device to its customer, excluding devices shared by more than three customers."""
    return load_owners(spark, data)


def sessions_with_customer(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return all sessions on owned devices, including anonymous ones, attributed and numbered per customer."""
    numbered = identity.number_sessions(load_attributed(spark, data))
    attribution_columns = ("customer_id", "session_number", "signed_in")
    return numbered.select(
        *sessions.SESSION_KEY,
        *attribution_columns,
        "session_start_at",
        *identity.OUTCOME_COLUMNS
    )


def customer_rollup(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each customer's lifetime sessions, engagement, subscriptions, purchases and acquisition attributes."""
    attributed_sessions = load_attributed(
        spark, data, *customers.TOTAL_INPUT_COLUMNS, "device"
    )
    return customers.aggregate_by_customer(
        attributed_sessions, customers.lifetime_measures()
    )


def customer_recency(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Count each customer's sessions 0-7, 8-30 and 31-90 days old, and the days since the last session and purchase."""
    data = Dataset.of(data)
    return customers.aggregate_by_customer(
        load_attributed(spark, data), customers.recency_measures(data.today)
    )


def customer_first_last(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each customer's first and last device type and channel, and last operating system and browser."""
    attributed_sessions = load_attributed(spark, data, *customers.DEVICE_ATTRIBUTES)
    return customers.aggregate_by_customer(
        attributed_sessions, customers.first_last_measures()
    )


def most_freq_value(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each customer's most frequent device type, operating system and browser, counting null as a value."""
    return customers.get_most_frequent_attributes(
        load_attributed(spark, data, *customers.DEVICE_ATTRIBUTES)
    )


def customer_top_items(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each customer's five last viewed items, most viewed items and most viewed categories."""
    return customers.get_top_items(load_attributed(spark, data, sessions.INTERACTIONS))


def dim_customer(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write the customer profile table: sessions, recency, purchase value, most frequent attributes and top items."""
    data = Dataset.of(data)
    profiles = customers.customer_profiles(
        load_attributed(spark, data, *customers.PROFILE_INPUT_COLUMNS), data.today
    )
    return _store("dim_customer", profiles, output_dir)


def _store(table_name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite a core table, run its data quality tests, and return the stored rows."""
    warehouse = Warehouse(resolve_output_folder(rows.sparkSession, output_dir))
    warehouse.replace(table_name, rows)
    stored_df = warehouse.read(table_name)
    assertions.run_tests({table_name: stored_df})
    return stored_df
