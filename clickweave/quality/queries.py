"""Predefined data quality checks and audits that run against a data folder."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickweave.functions.registry import register_functions
from clickweave.functions.times import ONE_DAY
from clickweave.marts import channels, customers, identity, sessions
from clickweave.marts.loading import (
    load_attributed,
    load_identities,
    load_sessions,
    load_staged,
    load_warehouse_snapshot,
)
from clickweave.marts.warehouse import Warehouse, with_session_date
from clickweave.quality import (
    assertions,
    documentation,
    export,
    fields,
    tables,
    traffic,
)
from clickweave.quality.dictionary import load_dictionary
from clickweave.quality.freshness import freshness
from clickweave.sources.inputs import (
    DatasetLike,
    Dataset,
    get_latest_orders,
    read_input,
)
from clickweave.storage.folders import materialize, resolve_output_folder
from clickweave.storage.tables import is_clustered, overwrite_table

# Times of the nightly source freshness checks, as hour offsets from 00:00 UTC today.
FRESHNESS_CHECK_HOURS = (-1, 0, 1, 6, 7)

_PUBLISHED_TABLES = (
    "fct_sessions",
    "dim_customer_identity",
    "dim_customer",
    "fct_channel_performance",
)


def source_freshness(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Report the latest shard's age at each nightly check, with a warning after 24 hours and an error after 30."""
    data = Dataset.of(data)
    midnight = datetime.combine(data.today, time.min, UTC)
    check_times = [midnight + timedelta(hours=hours) for hours in FRESHNESS_CHECK_HOURS]
    return freshness(read_input(spark, data, "web_events"), check_times)


def data_tests(
    spark: SparkSession, data: DatasetLike, dictionary: str | None = None
) -> DataFrame:
    """Return the result of every declared uniqueness and not-null test on the published tables."""
    return assertions.evaluate(
        _build_published_tables(spark, data),
        assertions.get_declared_tests(load_dictionary(dictionary)),
    )


def documented_columns_check(
    spark: SparkSession, data: DatasetLike, dictionary: str | None = None
) -> DataFrame:
    """Compare the data dictionary with the published tables, and report each column's status and null count."""
    return documentation.compare_columns(
        _build_published_tables(spark, data), load_dictionary(dictionary)
    )


def warehouse_catalog(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    dictionary: str | None = None,
) -> DataFrame:
    """Register the SQL views and functions, and write a catalog of each field's type, description and value counts."""
    output = resolve_output_folder(spark, output_dir)
    data_dictionary = load_dictionary(dictionary)
    warehouse = load_warehouse_snapshot(spark, data, *_PUBLISHED_TABLES)
    if warehouse is None:
        warehouse = Warehouse(output)
        for name, df in _build_published_tables(spark, data).items():
            warehouse.replace(
                name, with_session_date(df) if name == "fct_sessions" else df
            )
    register_functions(spark)
    fields.create_documented_views(warehouse, data_dictionary)
    catalog = fields.build_field_catalog(
        {name: warehouse.read(name) for name in _PUBLISHED_TABLES}, data_dictionary
    )
    return overwrite_table(catalog, output / "catalog")


def event_param_profile(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Profile parameter frequency and value types per event name, to detect broken tracking."""
    return export.profile_params(read_input(spark, data, "web_events"))


def event_dedup(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, write them partitioned by shard, and return each event with its occurrence count."""
    events = read_input(spark, data, "web_events").unionByName(
        read_input(spark, data, "late_events")
    )
    folder = resolve_output_folder(spark, output_dir) / "distinct_events"
    deduplicated = export.distinct_events(events)
    clustered = is_clustered(events, "table_suffix")
    stored = overwrite_table(
        deduplicated, folder, "table_suffix", clustered=clustered
    ).fillna("", ["table_suffix"])
    return stored.select(
        "table_suffix", "user_pseudo_id", "event_timestamp", "event_name", "copies"
    )


def shard_lateness(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Report event arrival lag in days per shard, to help size the lookback window of incremental loads."""
    return export.lateness(
        {
            "daily": load_staged(spark, data),
            "late": load_staged(spark, data, "late_events"),
        }
    )


def split_sessions_audit(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find sessions that a shard-by-shard load would split into duplicate rows."""
    return export.find_cross_shard_sessions(load_staged(spark, data))


def gap_sessions(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Sessionize each device's events with a 30-minute inactivity timeout, to validate the logged session numbers."""
    return traffic.sessionize_by_gap(load_staged(spark, data))


def suspect_devices(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find likely bots and shared devices, which distort session metrics and identity resolution."""
    return traffic.find_suspicious_devices(load_staged(spark, data))


def transaction_reconciliation(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Reconcile tracked purchases with back-office orders to find untracked orders, duplicates and amount mismatches."""
    orders = get_latest_orders(read_input(spark, data, "shop_orders"))
    return traffic.reconcile_transactions(load_staged(spark, data), orders)


def channel_anomalies(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Flag days on which a channel's session count deviates sharply from its trailing four-week baseline."""
    data = Dataset.of(data)
    first_day = data.start_date + traffic.BASELINE_DAYS * ONE_DAY
    return traffic.flag_daily_anomalies(
        load_sessions(spark, data), first_day, data.today - ONE_DAY
    )


def backfill_candidates(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find session partitions made stale by late events and measure the impact, to help prioritize backfills."""
    return tables.find_stale_days(
        load_staged(spark, data), load_staged(spark, data, "late_events")
    )


def identity_coverage(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Report how much daily traffic and revenue is attributed to a customer profile, and why the rest is not."""
    return tables.compute_stitching_coverage(
        load_attributed(spark, data, keep_unowned=True)
    )


def identity_conflicts(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find device, ad click and transaction IDs that the identity table maps to more than one customer."""
    return tables.find_conflicting_ids(load_identities(spark, data))


def _build_published_tables(
    spark: SparkSession, data: DatasetLike
) -> dict[str, DataFrame]:
    if snapshot := load_warehouse_snapshot(spark, data, *_PUBLISHED_TABLES):
        return {name: snapshot.read(name) for name in _PUBLISHED_TABLES}
    facts = materialize(load_sessions(spark, data, sessions.LISTS))
    identities = materialize(identity.customer_identities(facts))
    owners = identity.device_owners(identity.links_from_identities(identities))
    profiles = customers.customer_profiles(
        identity.attribute_sessions(facts, owners), Dataset.of(data).today
    )
    return dict(
        zip(
            _PUBLISHED_TABLES,
            (facts, identities, profiles, channels.channel_performance(facts)),
        )
    )
