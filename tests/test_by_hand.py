"""Test reports and audits against small hand-calculated cases, independently of the SQL definitions."""

from datetime import date

import pytest

from clickweave.marts import identity
from clickweave.marts.warehouse import Warehouse
from clickweave.plans import changes
from clickweave.plans.daily import LoadMode, RunConfig, run_daily
from clickweave.quality import export, tables
from clickweave.reports import (
    attribution,
    channels,
    experiments,
    lifecycle,
    pages,
    periods,
)
from clickweave.sources.schemas import INPUT_TABLES, MARKET_TABLES
from clickweave.sources.shards import Shards
from clickweave.storage.folders import materialize
from tests.builders import (
    DAY,
    MINUTE,
    NOON,
    make_attributed_sessions_df,
    make_event,
    make_events_df,
    make_session_facts_df,
    make_purchase,
    make_staged_df,
    table,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def touches(spark):
    """Touchpoints for a customer (email, search, direct, a week apart, revenue 70) and an anonymous visitor (two emails)."""
    rows = [
        make_event(NOON, on="phone", user="a", medium="email"),
        make_event(NOON + 7 * DAY, on="laptop", source="google", medium="cpc"),
        make_purchase(NOON + 14 * DAY, 70.0, on="laptop", session=2, user="a"),
        *(
            make_event(
                NOON + number * DAY, on="stranger", session=number, medium="email"
            )
            for number in (1, 2)
        ),
    ]
    return materialize(
        attribution.build_touchpoints(
            make_attributed_sessions_df(spark, rows, keep_unowned=True)
        )
    )


def test_each_attribution_model_allocates_credit_for_one_conversion(touches):
    weights = {
        "first": (1, 0, 0),
        "last": (0, 0, 1),
        "linear": (1 / 3, 1 / 3, 1 / 3),
        "position": (0.4, 0.2, 0.4),
        "time_decay": (1 / 7, 2 / 7, 4 / 7),
        "equal_channel": (1 / 3, 1 / 3, 1 / 3),
    }
    path = ("email", "search_paid", "direct")
    expected = [
        (model, channel, float(weight), 70.0 * weight)
        for model in weights
        for channel, weight in zip(path, weights[model])
    ]
    assert_same_rows(attribution.compute_rule_based_attribution(touches), expected)


def test_markov_removal_effect_is_one_for_channels_on_only_converting_path(touches):
    expected = [
        (channel, count, 1.0, 1 / 3, 70 / 3)
        for channel, count in (("email", 3), ("search_paid", 1), ("direct", 1))
    ]
    assert_same_rows(attribution.compute_markov_attribution(touches), expected)


def test_direct_conversion_is_credited_to_last_non_direct_session(touches):
    credited = attribution.attribute_last_non_direct(touches).where(
        "session_id <> credited_session_id"
    )
    assert_same_rows(
        credited, [("laptop.2", "direct", "laptop.1", "search_paid", None, 1)]
    )


def test_journeys_span_devices_and_paths_collapse_repeated_channels(touches):
    converted_journey = (
        "c:a",
        1,
        True,
        3,
        "email>search_paid>direct",
        NOON,
        NOON + 14 * DAY,
        70.0,
    )
    open_journey = (
        "d:stranger",
        1,
        False,
        2,
        "email>email",
        NOON + DAY,
        NOON + 2 * DAY,
        0.0,
    )
    assert_same_rows(
        attribution.build_journeys(touches), [converted_journey, open_journey]
    )
    expected_paths = [
        ("email>search_paid>direct", 3, 1, 1, 1, 1.0, 70.0, 336.0),
        ("email", 1, 1, 1, 0, 0.0, 0.0, None),
    ]
    assert_same_rows(attribution.compute_path_performance(touches), expected_paths)


def test_funnel_counts_only_steps_completed_in_order(spark):
    view = "view_item"
    cart = "add_to_cart"
    checkout = "begin_checkout"
    sessions = [
        (view, cart, checkout, "purchase"),
        (cart, view, checkout),
        (view, cart, "purchase"),
        ("page_view",),
    ]
    rows = [
        make_event(NOON + i * MINUTE, name, session=n)
        for n, names in enumerate(sessions)
        for i, name in enumerate(names)
    ]
    assert_same_rows(
        channels.build_purchase_funnel(make_staged_df(spark, rows)),
        [("direct", None, 4, 3, 2, 1, 1)],
    )


def test_cohort_size_and_cumulative_revenue_carry_over_inactive_week(spark):
    rows = [
        make_purchase(NOON, 10.0, user="a"),
        make_event(NOON + DAY, on="d2", user="b"),
    ]
    rows += [
        make_purchase(NOON + 14 * DAY, 30.0, session=2),
        make_event(NOON + 14 * DAY, on="d3", user="c"),
    ]
    weeks = [(0, 2, 2, 1, 1.0, 5.0), (1, 2, 0, 0, 0.0, 5.0), (2, 2, 1, 1, 0.5, 20.0)]
    expected = [
        *((date(2021, 3, 8), *week) for week in weeks),
        (date(2021, 3, 22), 0, 1, 1, 0, 1.0, 0.0),
    ]
    assert_same_rows(
        lifecycle.build_weekly_cohorts(make_attributed_sessions_df(spark, rows)),
        expected,
    )


def test_search_terms_count_only_events_after_the_search(spark):
    rows = [
        make_event(search_term=" Lamp "),
        make_event(NOON + MINUTE, search_term="lamp"),
        make_event(NOON + MINUTE, "view_item"),
    ]
    rows += [
        make_purchase(NOON - MINUTE, 5.0, session=2),
        make_event(session=2, search_term="LAMP"),
        make_event(search_term=" "),
    ]
    assert_same_rows(
        pages.summarize_search_terms(make_staged_df(spark, rows)),
        [("lamp", 3, 2, 1, 0)],
    )


def test_late_event_marks_old_and_new_session_dates_stale(spark):
    loaded_rows = [
        make_purchase(NOON + DAY, 8.0),
        make_event(NOON + 5 * DAY, session=2),
    ]
    late_rows = [make_event(NOON)]
    expected = [(NOON.date(), 1, 1, 1, 1, 8.0), (NOON.date() + DAY, 0, 1, -1, -1, -8.0)]
    assert_same_rows(
        tables.find_stale_days(
            make_staged_df(spark, loaded_rows), make_staged_df(spark, late_rows)
        ),
        expected,
    )


def test_shared_device_is_reported_as_unowned_and_conflicting(spark):
    rows = [
        make_event(user="a"),
        make_purchase(NOON, 9.0, session=2),
        make_event(on="stranger"),
    ]
    rows += [
        make_event(NOON + n * MINUTE, on="kiosk", session=n, user=user)
        for n, user in enumerate("zyxw")
    ]
    expected_links = [
        ("signed_in", 1, 1, 0, 0.0),
        ("stitched", 1, 1, 1, 9.0),
        ("unowned", 4, 1, 0, 0.0),
    ]
    coverage = tables.compute_stitching_coverage(
        make_attributed_sessions_df(spark, rows, keep_unowned=True)
    )
    assert_same_rows(
        coverage.drop("date"), [*expected_links, ("anonymous", 1, 1, 0, 0.0)]
    )
    conflicts = tables.find_conflicting_ids(
        identity.customer_identities(make_session_facts_df(spark, rows))
    )
    assert_same_rows(conflicts, [("fpc_id", "kiosk", 4, "w", NOON + 3 * MINUTE)])


def test_deduplication_is_idempotent(spark):
    deduplicated = export.distinct_events(
        make_events_df(spark, [make_event(), make_event(), make_event(session=2)])
    )
    assert_same_rows(deduplicated.select("copies"), [(1,), (2,)])
    assert_same_rows(export.distinct_events(deduplicated), deduplicated)


def test_lift_is_ratio_of_sums_over_days_reported_by_both_markets(spark):
    day, next_day = NOON.date(), NOON.date() + DAY
    markets = [(1, 10, 2, 7), (2, 10, None, None), (3, 10, 4, 7), (4, 10, None, None)]
    spend = [(2, day, 7, 10_000_000)] * 2 + [
        (4, day, 7, 10_000_000),
        (4, next_day, 7, 99),
        (4, day, 8, 99),
    ]
    sales = [
        (1, day, 1000, 0),
        (2, day, 4000, 0),
        (3, day, 1000, 0),
        (4, day, 2000, 0),
        (4, next_day, 9999, 0),
    ] * 2
    inputs = (
        table(spark, INPUT_TABLES[name], rows)
        for name, rows in zip(MARKET_TABLES, (markets, spend, sales))
    )
    assert_same_rows(
        experiments.compute_campaign_lift(*inputs), [(7, 2, 20.0, 40.0, 2.0, 1.0)]
    )


def test_change_feed_contains_only_real_changes_and_is_idempotent(spark):
    schema = "id string, value double, name string, age int"
    old = table(
        spark,
        schema,
        [("same", 0.3, None, 1), ("edited", None, "x", 1), ("gone", 1.0, "x", 1)],
    )
    new = table(
        spark,
        schema,
        [("same", 0.1 + 0.2, None, 2), ("edited", 0.0, "X", 1), ("new", 1.0, "x", 1)],
    )
    feed = changes.build_change_feed(old, new, "id", ignored=["age"])
    expected = [
        ("edited", "update", ["name", "value"]),
        ("gone", "delete", []),
        ("new", "insert", []),
    ]
    assert_same_rows(feed.drop("old", "new"), expected)
    changes.verify_applied_feed(
        changes.apply_change_feed(
            changes.apply_change_feed(old, feed, "id"), feed, "id"
        ),
        new,
        "id",
        ["age"],
    )
    with pytest.raises(changes.ChangeFeedMismatchError):
        changes.verify_applied_feed(old, new, "id", ["age"])


def test_customer_is_new_in_one_period_and_returning_in_the_next(spark, folder, caplog):
    rows = [
        make_event(NOON - 3 * DAY, on="old", user="b"),
        make_event(NOON - 2 * DAY, on="old", session=2),
    ]
    rows += [
        make_event(NOON - DAY, user="a"),
        make_purchase(NOON, 5.0, session=2),
        make_event(NOON + DAY, on=None),
    ]
    shards = Shards.lay_out(
        make_events_df(spark, [*rows, make_event(NOON + 2 * DAY, session=3)]),
        folder / "shards",
    )
    warehouse = Warehouse(folder)
    today = NOON.date() + 2 * DAY
    run_daily(shards, warehouse, RunConfig(today, LoadMode.FULL, select="core"))
    expected = [
        ("direct", "new", 0, 0, 0, 0.0, 1, 1, 0, 0.0),
        ("direct", "returning", 1, 1, 1, 5.0, 1, 1, 0, 0.0),
        ("direct", "unknown", 1, 0, 0, 0.0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(periods.compare_periods(warehouse, today, days=2), expected)
    assert periods.compare_periods(warehouse, today + 9 * DAY, days=2).isEmpty()
    assert "no sessions from 2021-03-19 to 2021-03-20" in caplog.text
