"""Tests for streaming job output, state retention and state eviction across micro-batches."""

from datetime import UTC

import pytest

from clickweave.sources.shards import Shards
from clickweave.storage.tables import MergingTable
from clickweave.streaming import live_jobs, shard_jobs
from clickweave.streaming.feed import LiveFeed
from clickweave.streaming.replay import replay_shards
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    make_live_event,
    make_event,
    make_events_df,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def deliver(spark, folder):
    """Return a function that appends rows and an optional heartbeat to the feed, runs a job and returns its batch progress."""
    feed = LiveFeed(folder / "feed")

    def append_and_process(job, *rows, heartbeat=None):
        feed.append(make_events_df(spark, rows, "live_events").coalesce(1))
        if heartbeat:
            feed.heartbeat(heartbeat.replace(tzinfo=UTC))
        query = job.start(feed.stream())
        query.awaitTermination()
        return query.recentProgress

    return append_and_process


def get_state_row_count(progress):
    return progress[-1].stateOperators[0].numRowsTotal


def test_dedup_state_is_retained_until_allowed_lateness_expires(folder, deliver):
    job = live_jobs.EventDedupJob(folder)
    event = make_event()
    assert (
        get_state_row_count(
            deliver(
                job,
                make_live_event(event),
                make_live_event(event),
                heartbeat=NOON + 72 * HOUR,
            )
        )
        == 1
    )
    progress = deliver(
        job,
        make_live_event(event, 72 * HOUR),
        make_live_event(event, 72 * HOUR + MINUTE),
    )
    assert get_state_row_count(progress) == 0
    assert tuple(progress[0].observedMetrics["arrivals"]) == (2, 1)
    assert (job.read().count(), job.set_aside().count()) == (1, 1)


def test_late_event_merges_two_visits_despite_clock_skew_on_another_device(
    folder, deliver
):
    job = live_jobs.VisitWindowsJob(folder)
    future_dated_event = make_live_event(
        make_event(NOON + 7 * DAY, on="fast"), -7 * DAY
    )
    deliver(
        job,
        make_live_event(make_event(NOON)),
        future_dated_event,
        make_live_event(make_event(NOON + HOUR)),
        heartbeat=NOON + 90 * MINUTE,
    )
    assert job.read().isEmpty()
    assert (
        get_state_row_count(
            deliver(
                job,
                make_live_event(make_event(NOON + 30 * MINUTE), HOUR),
                heartbeat=NOON + 3 * HOUR,
            )
        )
        == 1
    )
    assert_same_rows(job.read().drop("date"), [("d1", NOON, NOON + HOUR, 3, 0)])


def test_active_devices_are_emitted_immediately_counted_once_and_evicted(
    folder, deliver
):
    job = live_jobs.ActiveDevicesJob(folder)

    def make_expected_windows(*counts):
        return [(NOON - i * 5 * MINUTE, None, *counts) for i in range(6)]

    deliver(job, make_live_event(make_event(NOON)))
    assert_same_rows(job.read().drop("date"), make_expected_windows(1, 1, 0))
    purchases = [
        make_live_event(make_event(NOON + MINUTE, "purchase", on=device))
        for device in ("d1", "d2", None)
    ]
    assert get_state_row_count(deliver(job, *purchases, heartbeat=NOON + 2 * HOUR)) == 0
    assert_same_rows(job.read().drop("date"), make_expected_windows(2, 4, 3))


def test_out_of_order_purchase_matches_cart_additions_in_preceding_hour(
    folder, deliver
):
    job = live_jobs.CartOutcomesJob(folder)
    purchased_at = NOON + HOUR
    deliver(
        job,
        make_live_event(
            make_event(purchased_at, "purchase", items=["other", "x"]), -HOUR
        ),
    )
    expected_outcomes = {
        NOON - MICROSECOND: None,
        NOON: purchased_at,
        purchased_at: purchased_at,
        purchased_at + MICROSECOND: None,
    }
    cart_additions = [
        make_live_event(make_event(added_at, "add_to_cart", items=["x", "other"]))
        for added_at in expected_outcomes
    ]
    assert (
        get_state_row_count(
            deliver(job, *cart_additions * 2, heartbeat=NOON + 4 * HOUR)
        )
        == 0
    )
    assert_same_rows(
        job.read().drop("date"),
        [
            ("d1", added_at, "x", converted_at, not converted_at)
            for added_at, converted_at in expected_outcomes.items()
        ],
    )


def test_retry_of_written_but_uncommitted_batch_is_idempotent(
    folder, deliver, monkeypatch
):
    job = live_jobs.DeviceOwnerJob(folder)
    original_add = MergingTable.add
    sign_ins = [
        make_live_event(make_event(NOON + n * MINUTE, user=user))
        for n, user in enumerate("abca")
    ]

    def write_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(MergingTable, "add", write_then_fail)
        deliver(job, *sign_ins[:2])
    deliver(job, *sign_ins[2:])
    assert_same_rows(job.read(), [("d1", "a", 3, NOON, NOON + 3 * MINUTE)])


def test_published_date_is_removed_when_its_only_session_changes_date(spark, folder):
    job = shard_jobs.ChannelPerformanceJob(folder)
    batches = [
        make_events_df(spark, [event])
        for event in (make_event(NOON + DAY), make_event(NOON, medium="email"))
    ]
    published_df = replay_shards(job, batches).select(
        "date", "session_channel_grouping", "sessions"
    )
    assert_same_rows(published_df, [(NOON.date(), "email", 1)])
    with pytest.raises(FileExistsError):
        replay_shards(job, batches)


def test_job_rejects_existing_table_without_checkpoint(folder, deliver, tmp_path):
    (tmp_path / "device_owners").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        deliver(live_jobs.DeviceOwnerJob(folder), make_live_event(make_event(user="a")))


def test_running_job_discovers_shards_added_after_start(spark, folder, tmp_path):
    (tmp_path / "shards").mkdir()
    shards = Shards(folder / "shards")
    job = shard_jobs.StagedEvents(folder / "job")
    query = job.start(shards.stream(max_files=1), every="100 milliseconds")
    try:
        shards.append(
            make_events_df(spark, [make_event(NOON), make_event(NOON + DAY, session=2)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().select("table_suffix", "session_id"),
        [("20210310", "d1.1"), ("20210311", "d1.2")],
    )


def test_large_input_is_staged_in_multiple_micro_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(shard_jobs, "_STAGED_BYTES_PER_CORE", 1)
    events = [make_event(NOON + day * DAY) for day in range(3)]
    staged_df = replay_shards(
        shard_jobs.StagedEvents(folder), [make_events_df(spark, events)]
    )
    assert_same_rows(
        staged_df.select("table_suffix"), [(event["table_suffix"],) for event in events]
    )
    assert (folder / "checkpoints" / "StagedEvents" / "commits").names() == [
        "0",
        "1",
        "2",
    ]
