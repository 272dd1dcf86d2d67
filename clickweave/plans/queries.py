"""Predefined jobs that run each load strategy against a data folder.

Each job writes the folder's events as shards and replays the last few days against an isolated warehouse,
so that a load strategy can be tested and its output inspected before it runs on production tables.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.defaults import BACKFILL_AGE
from clickweave.functions.times import ONE_DAY, utc_midnight
from clickweave.marts import channels, customers, schemas, sessions
from clickweave.marts.loading import load_attributed, load_sessions, load_staged
from clickweave.marts.staging import in_shard_range
from clickweave.marts.warehouse import Warehouse, with_session_date
from clickweave.plans import changes
from clickweave.plans.daily import Commit, DailyLoad, LoadMode, RunConfig, run_daily
from clickweave.plans.drills import run_publish_drill
from clickweave.plans.erasure import erase_ids
from clickweave.plans.inventory import build_daily_inventory, build_table_inventory
from clickweave.plans.merges import IdentityStore, SessionStore, merge_action
from clickweave.sources.inputs import DatasetLike, Dataset, read_input
from clickweave.sources.shards import Shards
from clickweave.spark import with_small_tasks
from clickweave.storage.folders import materialize, resolve_output_folder
from clickweave.storage.tables import overwrite_table

# Number of daily runs in a replay, and number of missed days that a catch-up run has to load.
REPLAYED_RUNS = 3
CATCH_UP_DAYS = 10

# The change feed compares builds this many days apart. It ignores recency columns, which change daily for every customer.
CHANGE_FEED_DAYS = 7
_RECENCY_COLUMNS = ("days_since_last_session", "days_since_last_transaction")

_SESSION_MEASURES = (
    *sessions.SESSION_KEY,
    "session_start_at",
    "session_engaged",
    "session_engagement_time",
    "newsletter_subscription",
    "transactions",
    "transaction_value",
)


def daily_run(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the five tables, with the freshness check and data tests, and return a summary per table."""
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    report = run_daily(shards, warehouse, _make_run_config(data, mode=LoadMode.FULL))
    return build_table_inventory(warehouse, report.tests)


def daily_run_incremental(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Run an initial load and three daily loads of all tables, and return an inventory per table and day."""
    return build_daily_inventory(
        _replay_schedule(spark, data, output_dir, _make_run_config(data))
    )


def sessions_incremental(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Return the stored sessions after three daily runs that use a one-shard lookback to avoid splitting sessions."""
    warehouse = _replay_schedule(
        spark, data, output_dir, _make_run_config(data, select="sessions_grouped")
    )
    return warehouse.sessions_grouped.read().select(*_SESSION_MEASURES)


def sessions_incremental_plain(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Return the stored sessions after three daily runs without lookback, to compare with tables built that way."""
    warehouse = _replay_schedule(
        spark,
        data,
        output_dir,
        _make_run_config(data, select="sessions_grouped", look_back=False),
    )
    return warehouse.sessions_grouped.read().select(*_SESSION_MEASURES)


def daily_run_restart(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by interrupting and resuming a catch-up run twice, and return the stored channel table.

    The first interruption is between two commits of new session partitions, the second between two tables.
    Each attempt is a new load that recovers its state only from the journal and the tables.
    """
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    run_daily(
        shards, warehouse, _make_run_config(data, CATCH_UP_DAYS + 1, mode=LoadMode.FULL)
    )
    catch_up_config = _make_run_config(data, days_per_commit=CATCH_UP_DAYS // 2 + 1)
    for stop_at in (
        Commit("sessions_grouped", finished=False),
        Commit("fct_sessions", finished=True),
    ):
        for commit in DailyLoad(shards, warehouse, catch_up_config).commits():
            if commit == stop_at:
                break
    run_daily(shards, warehouse, catch_up_config)
    return warehouse.read("fct_channel_performance")


def backfill_day(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Add late events to the shards, backfill one day with lookback, and return the channel table."""
    return _replay_backfill(spark, data, output_dir, day, look_back=True).read(
        "fct_channel_performance"
    )


def backfill_day_plain(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill one day from only its own shard, and return an inventory per table and day."""
    return build_daily_inventory(
        _replay_backfill(spark, data, output_dir, day, look_back=False)
    )


def channel_performance_incremental(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Run one incremental load of only the channel table, which lags the session table, and return the result."""
    warehouse = Warehouse(resolve_output_folder(spark, output_dir))
    earlier_config = _make_run_config(data, CATCH_UP_DAYS + 1)
    daily_events = load_staged(spark, data)
    stale_sessions = sessions.group_sessions(
        daily_events.where(
            in_shard_range(earlier_config.start_date, earlier_config.today)
        ),
        whole_lists=(),
    )
    warehouse.replace(
        "fct_channel_performance",
        channels.channel_performance(sessions.session_facts(stale_sessions)),
    )
    current_sessions = sessions.group_sessions(
        daily_events.union(load_staged(spark, data, "late_events"))
    )
    warehouse.replace(
        "fct_sessions", with_session_date(sessions.session_facts(current_sessions))
    )
    run_daily(None, warehouse, _make_run_config(data, select="marketing"))
    return warehouse.read("fct_channel_performance")


def late_events_merge(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Merge late events into a stored session table, and return each session with its merge action."""
    store = SessionStore(resolve_output_folder(spark, output_dir) / "merged_sessions")
    store.load(load_staged(spark, data), "daily")
    store.merge(load_staged(spark, data, "late_events"), "late")
    return store.read().select(
        *sessions.SESSION_KEY,
        merge_action("late"),
        "session_start_at",
        "session_channel_grouping",
        "session_engagement_time",
        "transactions",
        "transaction_value",
    )


def customer_identity_upsert(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Upsert sessions starting on or after ``cutoff`` into an identity table built from the earlier sessions."""
    facts = load_sessions(spark, data, ["gclid", "transaction_id"])
    facts = materialize(facts.select("fpc_id", "session_start_at", *sessions.ID_LISTS))
    is_recent = F.col("session_start_at") >= utc_midnight(
        cutoff or Dataset.of(data).cutoff
    )
    store = IdentityStore(
        resolve_output_folder(spark, output_dir) / "merged_identities"
    )
    store.load(facts.where(~is_recent), "history")
    store.upsert(facts.where(is_recent), "recent")
    return store.read().select(*schemas.DIM_CUSTOMER_IDENTITY, merge_action("recent"))


def customer_erasure(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Erase the requested customers and devices from a copy of the shards, and return the counts per shard."""
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    requests = read_input(spark, data, "erasure_requests")
    return erase_ids(
        shards, warehouse, requests, _make_run_config(data, mode=LoadMode.FULL)
    )


def warehouse_publish(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Run five full refreshes, three with simulated failures, and report what readers see after each."""
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    earlier_config, current_config = (
        _make_run_config(data, days_ago, mode=LoadMode.FULL)
        for days_ago in (CATCH_UP_DAYS + 1, 0)
    )
    return run_publish_drill(shards, warehouse, earlier_config, current_config)


def customer_change_feed(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write and verify the change feed of customer profiles inserted, updated or deleted in the last week."""
    data = replace(Dataset.of(data), warehouse=None)
    output = resolve_output_folder(spark, output_dir)

    def write_profiles(name: str, dataset: Dataset) -> DataFrame:
        attributed = load_attributed(spark, dataset, *customers.PROFILE_INPUT_COLUMNS)
        return overwrite_table(
            customers.customer_profiles(attributed, dataset.today), output / name
        )

    old = write_profiles(
        "old", replace(data, today=data.today - CHANGE_FEED_DAYS * ONE_DAY)
    )
    new = write_profiles("new", data)
    feed = overwrite_table(
        changes.build_change_feed(old, new, "customer_id", _RECENCY_COLUMNS),
        output / "feed",
    )
    applied = overwrite_table(
        changes.apply_change_feed(old, feed, "customer_id"), output / "applied"
    )
    changes.verify_applied_feed(applied, new, "customer_id", _RECENCY_COLUMNS)
    return feed.selectExpr(
        "customer_id",
        "change",
        "changed_columns",
        "old.sessions AS old_sessions",
        "new.sessions AS new_sessions",
        "old.total_transaction_value AS old_value",
        "new.total_transaction_value AS new_value",
    )


def _make_run_config(data: DatasetLike, days_ago: int = 0, **overrides) -> RunConfig:
    """Build a run config from the dataset's dates, with the run date moved back by ``days_ago`` days."""
    data = Dataset.of(data)
    return RunConfig(
        data.today - days_ago * ONE_DAY, start_date=data.start_date, **overrides
    )


def _set_up_storage(
    spark: SparkSession, data: DatasetLike, output_dir: str | None
) -> tuple[Shards, Warehouse]:
    output = resolve_output_folder(spark, output_dir)
    events, small_task_events = (
        read_input(session, data, "web_events")
        for session in (spark, with_small_tasks(spark))
    )
    return Shards.lay_out(events, output / "shards", small_task_events), Warehouse(
        output
    )


def _replay_schedule(
    spark: SparkSession, data: DatasetLike, output_dir: str | None, last: RunConfig
) -> Warehouse:
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    run_daily(
        shards,
        warehouse,
        _make_run_config(
            data, REPLAYED_RUNS + 1, mode=LoadMode.FULL, select=last.select
        ),
    )
    for days_ago in reversed(range(REPLAYED_RUNS)):
        run_date = last.today - days_ago * ONE_DAY
        run_daily(
            shards,
            warehouse,
            replace(last, today=run_date, name=f"{last.name}-{run_date}"),
        )
    return warehouse


def _replay_backfill(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None,
    day: date | None,
    look_back: bool,
) -> Warehouse:
    shards, warehouse = _set_up_storage(spark, data, output_dir)
    run_daily(shards, warehouse, _make_run_config(data, mode=LoadMode.FULL))
    shards.deliver(read_input(spark, data, "late_events"))
    day = day or Dataset.of(data).today - BACKFILL_AGE
    run_daily(
        shards,
        warehouse,
        _make_run_config(
            data, mode=LoadMode.BACKFILL, execution_date=day, look_back=look_back
        ),
    )
    return warehouse
