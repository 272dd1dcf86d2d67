"""Test that event deduplication shuffles full rows only for potential duplicates."""

import pytest

from clickweave.quality import export
from tests.builders import NOON, SECOND, make_event, make_events_df
from tests.comparison import assert_same_rows
from tests.test_direct_writes import NUM_EVENTS, make_stored_events
from tests.traffic import measure_shuffle_bytes


def test_only_hashes_are_shuffled_for_unique_events(spark, folder):
    events = make_stored_events(folder)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: export.distinct_events(events).write.parquet(
            (folder / "distinct").path
        ),
    )
    assert 8 * NUM_EVENTS < shuffle_bytes < 18 * NUM_EVENTS


@pytest.mark.parametrize("words", [1, 1024])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(export, "_FILTER_WORDS", words)
    rows = [make_event(NOON + i * SECOND, on=None) for i in range(200)]
    deduplicated = export.distinct_events(
        make_events_df(spark, [*rows, *rows[:100], make_event(on=None, session=2)])
    )
    assert_same_rows(deduplicated.groupBy("copies").count(), [(1, 101), (2, 100)])
