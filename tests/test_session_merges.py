"""Tests that an incremental batch re-aggregates only the sessions it updates."""

import pytest
from pyspark.sql import functions as F

from clickweave.marts import schemas, sessions
from clickweave.plans.merges import SessionStore, merge_action
from tests.builders import (
    DAY,
    NOON,
    SECOND,
    make_event,
    make_session_facts_df,
    make_purchase,
    make_staged_df,
)
from tests.comparison import assert_same_rows


def test_merges_only_existing_sessions_with_new_events(spark, folder, monkeypatch):
    updated_keys = [{"on": "d1"}, {"on": "d1", "session": None}, {"on": None}]
    existing_events = [
        make_event(on="idle"),
        *(make_event(user="a", **key) for key in updated_keys),
    ]
    new_events = [make_event(on=f"new{i}", user="c") for i in range(20)]
    new_events += [
        make_purchase(NOON - DAY, 2.0, "t1", user="b", **key) for key in updated_keys
    ] * 2
    store = SessionStore(folder / "sessions")
    store.load(make_staged_df(spark, existing_events), "first")
    merge_summaries = sessions.merge_summaries
    merged_row_counts = []

    def merge_summaries_spy(summaries_df):
        merged_row_counts.append(summaries_df.count())
        return merge_summaries(summaries_df)

    monkeypatch.setattr(sessions, "merge_summaries", merge_summaries_spy)
    store.merge(make_staged_df(spark, new_events), "second")
    assert merged_row_counts == [2 * len(updated_keys)]
    assert_same_rows(
        store.read().select(*schemas.FCT_SESSIONS),
        make_session_facts_df(spark, existing_events + new_events),
    )
    action_counts_df = store.read().groupBy(merge_action("second")).count()
    assert_same_rows(action_counts_df, [("inserted", 20), ("updated", 3), ("kept", 1)])


def test_batch_summaries_with_skewed_devices_match_full_build(spark):
    events = [make_event(on="quiet", source="Bing")]
    for device in ("relay", None):
        events += [
            make_event(
                NOON + n * SECOND,
                "view_item",
                on=device,
                user=f"c{n % 110}",
                items=["i"],
            )
            for n in range(130)
        ]
    staged_df = make_staged_df(spark, events * 2)
    expected_df = sessions.summarize_sessions(staged_df)
    assert_same_rows(
        sessions.summarize_event_values(
            sessions.extract_event_values(staged_df), piece_size=7
        ),
        expected_df,
    )


@pytest.mark.parametrize("piece_size", [70, 1000])
def test_batch_events_are_read_once_and_never_materialized(
    spark, monkeypatch, piece_size
):
    events = [
        make_event(
            NOON + n * SECOND, on=f"d{n // 50}" if n >= 50 else None, user=f"c{n % 3}"
        )
        for n in range(200)
    ]
    staged_df = make_staged_df(spark, events).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)
    materialize = sessions.materialize
    materialized_row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_row_counts.append(materialized_df.count())
        return materialized_df

    def count_row_read():
        rows_read.add(1)
        return True

    monkeypatch.setattr(sessions, "materialize", materialize_spy)
    values_df = sessions.extract_event_values(staged_df).where(
        F.udf(count_row_read, "boolean").asNondeterministic()()
    )
    assert_same_rows(
        sessions.summarize_event_values(values_df, piece_size),
        sessions.summarize_sessions(staged_df),
    )
    assert rows_read.value == len(events)
    assert sum(materialized_row_counts) < len(events) / 10
