"""Tests for partition pruning, partition rewrites and failure recovery in warehouse loads."""

from datetime import UTC
from pathlib import Path

import pytest

from clickweave.marts import identity, schemas
from clickweave.marts.sessions import group_sessions
from clickweave.marts.warehouse import Warehouse
from clickweave.plans import drills
from clickweave.plans.daily import (
    DailyLoad,
    LoadMode,
    RefreshRejectedError,
    RunConfig,
    check_source_freshness,
    run_daily,
)
from clickweave.plans.erasure import erase_ids
from clickweave.plans.merges import IdentityStore, SessionStore
from clickweave.sources.shards import Shards
from tests.builders import (
    DAY,
    HOUR,
    NOON,
    make_event,
    make_events_df,
    make_session_facts_df,
    make_staged_df,
    table,
)
from tests.comparison import assert_same_rows

DAYS = [NOON.date() + n * DAY for n in range(6)]

# Five days, each with a noon session and a late one that (except on the last day) continues into the next shard.
EVENTS = [
    make_event(NOON + day * DAY + hours * HOUR, session=2 * day + (hours > 0), user="a")
    for day in range(5)
    for hours in (0, 11.5, 12.5)
][:-1]


@pytest.fixture
def shards(spark, folder):
    return Shards.lay_out(make_events_df(spark, EVENTS), folder / "shards")


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder)


def list_parquet_files(store):
    return set(Path(store.folder.path).glob("*=*/*.parquet"))


def get_rewritten_partitions(store, files_before):
    return {
        file.parent.name.partition("=")[2]
        for file in list_parquet_files(store) ^ files_before
    }


def corrupt_shards(shards, *days):
    """Add an invalid Parquet file to each given day's shard so that any job reading it fails."""
    for day in days:
        Path(
            shards.folder.path, f"table_suffix={day:%Y%m%d}", "spoilt.parquet"
        ).write_text("made up for the test")


def load_sessions(shards, warehouse, today, **run_options):
    return run_daily(
        shards, warehouse, RunConfig(today, select="sessions_grouped", **run_options)
    )


def assert_sessions_match_events(warehouse, events):
    assert_same_rows(
        warehouse.read("sessions_grouped"),
        group_sessions(make_staged_df(warehouse.root.spark, events)),
    )


def test_daily_runs_with_lookback_match_full_build_and_preserve_old_partitions(
    shards, warehouse
):
    load_sessions(shards, warehouse, DAYS[3])
    corrupt_shards(shards, DAYS[0])
    files_before = list_parquet_files(warehouse.sessions_grouped)
    for today in DAYS[4:]:
        load_sessions(shards, warehouse, today)
    assert_sessions_match_events(warehouse, EVENTS)
    assert get_rewritten_partitions(warehouse.sessions_grouped, files_before) == set(
        map(str, DAYS[2:5])
    )


def test_cross_midnight_session_fails_uniqueness_check_without_lookback(
    shards, warehouse
):
    load_sessions(shards, warehouse, DAYS[3])
    load_sessions(shards, warehouse, DAYS[4], look_back=False)
    report = run_daily(None, warehouse, RunConfig(DAYS[4], select="fct_sessions"))
    assert [
        (test.test_name, test.failures) for test in report.tests if test.failures
    ] == [("unique", 1)]


def test_backfill_reads_three_shards_and_overwrites_one_partition(
    spark, shards, warehouse
):
    load_sessions(shards, warehouse, DAYS[5])
    late_events = [
        make_event(NOON + day * DAY, on="late", session=day) for day in (1, 2)
    ]
    shards.append(make_events_df(spark, late_events))
    corrupt_shards(shards, DAYS[0], DAYS[4])
    files_before = list_parquet_files(warehouse.sessions_grouped)
    load_sessions(
        shards, warehouse, DAYS[5], mode=LoadMode.BACKFILL, execution_date=DAYS[2]
    )
    assert get_rewritten_partitions(warehouse.sessions_grouped, files_before) == {
        str(DAYS[2])
    }
    assert_sessions_match_events(warehouse, EVENTS + late_events[1:])


@pytest.mark.parametrize("next_run", ["stopped", "another"])
def test_next_run_fills_gap_left_by_interrupted_run(
    shards, warehouse, monkeypatch, next_run
):
    load_sessions(shards, warehouse, DAYS[1])
    original_replace = type(warehouse.sessions_grouped).replace

    def write_latest_partition_then_fail(self, df, **options):
        original_replace(self, df.where(f"session_date = '{DAYS[4]}'"), **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            type(warehouse.sessions_grouped),
            "replace",
            write_latest_partition_then_fail,
        )
        load_sessions(shards, warehouse, DAYS[5], name="stopped")
    with pytest.raises(ValueError, match="run stopped has left unfinished"):
        run_daily(None, warehouse, RunConfig(DAYS[5], select="fct_sessions"))
    load_sessions(shards, warehouse, DAYS[5], name=next_run)
    assert_sessions_match_events(warehouse, EVENTS)


def test_resumed_run_skips_committed_tables(shards, warehouse):
    config = RunConfig(DAYS[5])
    committed_tables = [
        next(DailyLoad(shards, warehouse, config).commits()).table
        for _ in schemas.TABLES
    ]
    assert committed_tables == list(schemas.TABLES)
    assert list(DailyLoad(shards, warehouse, config).commits()) == []


def test_full_refresh_replaces_existing_data_despite_stale_source(shards, warehouse):
    load_sessions(shards, warehouse, DAYS[5])
    report = load_sessions(
        shards, warehouse, DAYS[5] + DAY, mode=LoadMode.FULL, start_date=DAYS[3]
    )
    assert report.freshness.status == "error"
    assert warehouse.sessions_grouped.partitions() == list(map(str, DAYS[3:5]))


@pytest.mark.parametrize(
    "details",
    [{"mode": LoadMode.BACKFILL}, {"execution_date": DAYS[0]}, {"select": "sales"}],
)
def test_invalid_run_config_is_rejected(details):
    with pytest.raises(ValueError):
        RunConfig(DAYS[5], **details)


def test_missing_input_fails_run_before_truncating_table(shards, warehouse, folder):
    load_sessions(shards, warehouse, DAYS[5])
    for wrong_folder in (folder / "mistyped", folder):
        with pytest.raises(FileNotFoundError, match="no shards"):
            load_sessions(Shards(wrong_folder), warehouse, DAYS[5], mode=LoadMode.FULL)
    with pytest.raises(FileNotFoundError, match="built from fct_sessions"):
        run_daily(None, warehouse, RunConfig(DAYS[5], select="marketing"))
    assert_sessions_match_events(warehouse, EVENTS)


def test_failed_or_empty_refresh_preserves_existing_rows_and_records_reason(
    shards, warehouse
):
    load_sessions(shards, warehouse, DAYS[5], mode=LoadMode.FULL)
    with pytest.raises(RefreshRejectedError):
        load_sessions(
            shards, warehouse, DAYS[5], mode=LoadMode.FULL, start_date=DAYS[5]
        )
    corrupt_shards(shards, DAYS[0])
    with pytest.raises(Exception, match="spoilt.parquet"):
        load_sessions(shards, warehouse, DAYS[5], mode=LoadMode.FULL)
    assert_sessions_match_events(warehouse, EVENTS)
    published, rejected, failed = warehouse.attempts()
    assert (published["outcome"], rejected["outcome"], failed["outcome"]) == (
        "published",
        "rejected",
        "failed",
    )
    assert (
        "would empty sessions_grouped" in rejected["reason"]
        and "spoilt.parquet" in failed["reason"]
    )
    load_sessions(shards, warehouse, DAYS[5])
    assert_sessions_match_events(warehouse, EVENTS)


def test_readers_see_previous_snapshot_during_refresh(shards, warehouse):
    def count_table_rows(store):
        return [store.read(name).count() for name in schemas.TABLES]

    class IsolationCheckingLoad(DailyLoad):
        def build(self, *args):
            assert count_table_rows(warehouse) == [2, 2, 1, 1, 1]
            return super().build(*args)

    run_daily(shards, warehouse, RunConfig(DAYS[0], LoadMode.FULL))
    snapshot = warehouse.snapshot()
    list(
        IsolationCheckingLoad(
            shards, warehouse, RunConfig(DAYS[5], LoadMode.FULL)
        ).commits()
    )
    assert (count_table_rows(snapshot), count_table_rows(warehouse)) == (
        [2, 2, 1, 1, 1],
        [10, 10, 1, 1, 5],
    )


def test_future_dated_partition_is_reported_and_can_be_ignored(
    spark, shards, warehouse
):
    future_event = make_event(NOON + 365 * DAY, on="fast") | {
        "table_suffix": f"{DAYS[0]:%Y%m%d}"
    }
    shards.append(make_events_df(spark, [future_event]))
    load_sessions(shards, warehouse, DAYS[2])
    assert load_sessions(shards, warehouse, DAYS[5]).future_days == {
        "sessions_grouped": "2022-03-10"
    }
    assert len(warehouse.sessions_grouped.partitions()) == 3
    load_sessions(shards, warehouse, DAYS[5], ignore_future_days=True)
    assert_sessions_match_events(warehouse, [*EVENTS, future_event])


def test_freshness_check_ignores_empty_shard_folders(shards):
    for suffix in ("20210320", "20210332", "intraday_20210320"):
        Path(shards.folder.path, f"table_suffix={suffix}").mkdir()
    freshness = check_source_freshness(shards, (NOON + 10 * DAY).replace(tzinfo=UTC))
    assert (freshness.status, freshness.age_hours) == ("error", 156)


def test_merge_reads_only_partitions_of_affected_sessions(spark, folder):
    daily_events = [make_event(NOON + day * DAY, session=day) for day in range(12)]
    store = SessionStore(folder / "sessions")
    store.load(make_staged_df(spark, daily_events), "daily")
    for day in store.partitions()[1:]:
        Path(store.folder.path, f"session_date={day}", "spoilt.parquet").write_text(
            "made up for the test"
        )
    for batch_id in ("first", "second"):
        late_df = make_staged_df(
            spark, [make_event(NOON + 20 * DAY, "purchase", session=0)]
        )
        assert store.merge(late_df, batch_id) == ["2021-03-10"]
    assert_same_rows(
        store.read_partitions(lambda day: day == "2021-03-10").select("transactions"),
        [(2,)],
    )


def test_identity_upsert_writes_only_affected_customers(spark, folder):
    history = [make_event(on=f"d{n}", user=f"c{n}") for n in range(30)]
    batches = {
        "first": make_event(NOON + DAY, on="phone", user="c1"),
        "second": make_event(NOON + DAY, on="tv", user="c1"),
    }
    store = IdentityStore(folder)
    store.load(make_session_facts_df(spark, history), "history")
    for batch_id, event in batches.items():
        store.upsert(make_session_facts_df(spark, [event]), batch_id)
        assert store.read_unmerged().count() == 31
    expected_df = identity.customer_identities(
        make_session_facts_df(spark, [*history, *batches.values()])
    )
    assert_same_rows(store.read().select(*expected_df.columns), expected_df)
    changed_df = (
        store.read()
        .where("changed_by <> 'history'")
        .select("customer_id", "created_by", "changed_by")
    )
    assert_same_rows(changed_df, [("c1", "history", "second")])


def test_late_event_moves_session_to_earlier_partition_idempotently(spark, folder):
    daily_events = [make_event(NOON + DAY), make_event(NOON + 3 * DAY, on=None)]
    late_events = [make_event(NOON, source="bing", medium="cpc")]
    store = SessionStore(folder / "sessions")
    store.load(make_staged_df(spark, daily_events), "daily")
    files_before = list_parquet_files(store)
    for _ in range(2):
        assert store.merge(make_staged_df(spark, late_events), "late") == list(
            map(str, DAYS[:2])
        )
    assert get_rewritten_partitions(store, files_before) == set(map(str, DAYS[:2]))
    assert_same_rows(
        store.read().select(*schemas.FCT_SESSIONS),
        make_session_facts_df(spark, daily_events + late_events),
    )


def test_erasure_deletes_anonymous_events_of_owned_devices_and_rewrites_only_affected_shards(
    spark, folder, warehouse
):
    rows = [
        make_event(user="guest"),
        make_event(session=2),
        make_event(NOON + DAY, session=3, user="gone"),
    ]
    rows += [make_event(NOON + 2 * DAY, on="d2")]
    shards = Shards.lay_out(make_events_df(spark, rows), folder / "shards")
    files_before = list_parquet_files(shards)
    ids = [("customer", "gone"), ("customer", "d2"), ("device", None)]
    requests_df = table(spark, "id_type string, id_value string", ids)
    run_daily(shards, warehouse, RunConfig(DAYS[5], LoadMode.FULL))
    counts = erase_ids(
        shards, warehouse, requests_df, RunConfig(DAYS[5], LoadMode.FULL)
    )
    assert_same_rows(
        counts, [("20210310", 2, 1, 1), ("20210311", 1, 1, 0), ("20210312", 1, 0, 1)]
    )
    assert get_rewritten_partitions(shards, files_before) == {"20210310", "20210311"}
    assert_same_rows(warehouse.read("dim_customer").select("customer_id"), [("guest",)])
    all_versions_df = spark.read.parquet(
        *map(str, Path(folder.path, "dim_customer_identity").iterdir())
    )
    assert_same_rows(all_versions_df.select("customer_id"), [("guest",)] * 2)


def test_drill_fails_on_unreadable_file_without_copying_shards(
    shards, warehouse, folder, monkeypatch
):
    monkeypatch.setattr(
        drills, "scratch_folder", lambda spark, purpose: folder / purpose
    )
    with pytest.raises(Exception, match="spoilt"):
        list(
            drills._UnreadableFileLoad(
                shards, warehouse, RunConfig(DAYS[5], LoadMode.FULL)
            ).commits()
        )
    assert [attempt["outcome"] for attempt in warehouse.attempts()] == ["failed"]
    assert not list_parquet_files(
        Shards(folder / "spoilt")
    ) and shards.read().count() == len(EVENTS)
