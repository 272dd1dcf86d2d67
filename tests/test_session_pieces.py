"""Tests that stored events are grouped into sessions in one shuffle, or in chunks for skewed devices."""

import pytest

from clickweave.marts.sessions import group_sessions, group_stored_sessions
from tests.builders import (
    NOON,
    SECOND,
    make_event,
    make_events_df,
    make_purchase,
    make_staged_df,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("piece_size", [7, 10_000])
def test_sessions_are_independent_of_chunk_size(spark, piece_size):
    events = [
        make_event(on="quiet", user="a", source="Bing"),
        make_event(on="quiet", session=None),
    ]
    for device in ("relay", None):
        for i in range(130):
            event_time = NOON + i // 2 * SECOND
            view = make_event(
                event_time,
                "view_item",
                on=device,
                user=f"c{i % 110}",
                items=[f"i{i % 3}"],
            )
            events += [
                view,
                view,
                make_event(event_time, on=device, gclid=f"g{i % 5}"),
                make_purchase(event_time, 2.0, f"t{i}", on=device),
            ]
    staged_df = make_staged_df(spark, events)
    assert_same_rows(
        group_stored_sessions(staged_df, make_events_df(spark, events), piece_size),
        group_sessions(staged_df),
    )


def test_session_grouping_without_skew_uses_one_shuffle(spark, capsys):
    group_stored_sessions(
        make_staged_df(spark, [make_event()]), make_events_df(spark, [make_event()])
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
