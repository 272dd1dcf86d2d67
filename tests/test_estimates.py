"""Test sketch estimates and iterative algorithms against exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clickweave.reports import estimates, queries
from tests import brute_force
from tests.builders import DAY
from tests.comparison import assert_same_rows, run_concurrently, collect_tuples


@pytest.fixture(scope="module")
def answers(spark, case):
    queries_under_test = (
        queries.page_rank,
        queries.approx_channel_users,
        queries.approx_audience_overlap,
        queries.approx_engagement_quantiles,
        queries.approx_top_pages,
        queries.markov_attribution,
    )
    with run_concurrently(
        lambda query: collect_tuples(query(spark.newSession(), case.data_dir)),
        queries_under_test,
    ) as futures:
        yield futures


def test_users_per_period_are_within_five_percent(answers, case):
    devices = defaultdict(list)
    for session in case.rows("session_facts"):
        day = session["session_start_at"].date()
        for period in (
            ("day", day),
            ("week", day - day.weekday() * DAY),
            ("month", day.replace(day=1)),
        ):
            for channel in (session["session_channel_grouping"], "(all)"):
                devices[*period, channel].append(session["fpc_id"])
    actual = answers[queries.approx_channel_users].result()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, len(device_ids)) for key, device_ids in devices.items()],
    )
    for *key, _, users in actual:
        assert users == pytest.approx(len(set(devices[*key]) - {None}), rel=0.05, abs=2)


def assert_overlap_estimates(actual, audiences):
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for a, b, users_a, users_b, overlap in actual:
        assert (users_a, users_b) == pytest.approx(
            (len(audiences[a]), len(audiences[b])), rel=0.05, abs=2
        )
        assert abs(overlap - len(audiences[a] & audiences[b])) <= max(
            2, 0.03 * len(audiences[a] | audiences[b])
        )
        assert 0 <= overlap <= min(users_a, users_b)


def test_audience_overlap(answers, case):
    audiences = defaultdict(set)
    for session in case.rows("session_facts"):
        if session["fpc_id"] is not None:
            audiences[session["session_channel_grouping"]].add(session["fpc_id"])
    assert_overlap_estimates(
        answers[queries.approx_audience_overlap].result(), audiences
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    audiences = {
        "direct": range(200_000),
        "email": range(150_000, 300_000),
        "sms": range(199_990, 200_010),
    }
    range_queries = (
        f"SELECT '{channel}', id FROM range({ids.start}, {ids.stop})"
        for channel, ids in audiences.items()
    )
    sessions = spark.sql(" UNION ALL ".join(range_queries)).toDF(
        "session_channel_grouping", "id"
    )
    sessions = sessions.selectExpr(
        "*", "string(id) AS fpc_id", "timestamp_seconds(id) AS session_start_at"
    )
    assert_overlap_estimates(
        collect_tuples(estimates.estimate_audience_overlap(sessions)),
        {channel: set(ids) for channel, ids in audiences.items()},
    )
    monthly_users = estimates.estimate_users_per_period(
        estimates.build_daily_user_sketches(sessions)
    ).where("grain = 'month'")
    expected = {"direct": 200_000, "email": 150_000, "sms": 20, "(all)": 300_000}
    assert dict(
        collect_tuples(monthly_users.select("channel", "users"))
    ) == pytest.approx(expected, rel=0.05)


def test_engagement_quantiles_are_within_half_percent_rank_error(answers, case):
    groups = defaultdict(list)
    for session in case.rows("session_facts"):
        if session["session_engagement_time"] is not None:
            groups[session["session_channel_grouping"], session["device"]].append(
                session["session_engagement_time"]
            )
    actual = answers[queries.approx_engagement_quantiles].result()
    expected = [(*key, len(times), max(times)) for key, times in groups.items()]
    assert_same_rows([(*row[:3], row[-1]) for row in actual], expected)
    for channel, device, n, *quantiles, _ in actual:
        times = groups[channel, device]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in times
            assert (
                sum(time < estimate for time in times) <= (probability + 0.005) * n + 1
            )
            assert (
                sum(time <= estimate for time in times) >= (probability - 0.005) * n - 1
            )


def assert_top_page_estimates(actual, views):
    month_counts = Counter(month for month, _ in views)
    page_counts = Counter(views)
    actual_keys = [row[:2] for row in actual]
    assert len(set(actual_keys)) == len(actual_keys)
    assert {
        key
        for key, count in page_counts.items()
        if count >= 0.005 * month_counts[key[0]]
    } <= set(actual_keys)
    for month, page, estimate, month_views in actual:
        assert month_views == month_counts[month]
        assert page_counts[month, page] >= 0.004 * month_views
        assert abs(estimate - page_counts[month, page]) <= month_views // 1000


def test_top_pages(answers, case):
    events = (
        row
        for row in case.rows("staged_events")
        if row["event_name"] == "page_view" and row["page"] is not None
    )
    views = [(row["event_time"].date().replace(day=1), row["page"]) for row in events]
    assert_top_page_estimates(answers[queries.approx_top_pages].result(), views)


def test_top_pages_with_more_urls_than_sketch_counters(spark):
    page_expr = "string(if(id % 3 = 0, floor(100000 / (id + 1000)), -id)) AS page"
    views = spark.range(150_000).selectExpr(
        "timestamp_seconds(id) AS viewed_at", page_expr
    )
    view_rows = collect_tuples(views.selectExpr("DATE '1970-01-01' AS month", "page"))
    assert_top_page_estimates(
        collect_tuples(estimates.estimate_frequent_pages(views)), view_rows
    )


def test_markov_attribution_matches_brute_force(answers, case):
    rows = case.rows("conversion_journeys")
    journeys = [(row["path"].split(">"), row["converted"]) for row in rows]
    touch_counts = Counter(channel for channels, _ in journeys for channel in channels)
    base_probability = brute_force.conversion_probability(journeys)
    removal_effects = {
        channel: 1
        - brute_force.conversion_probability(journeys, channel) / base_probability
        for channel in touch_counts
    }
    totals = [sum(row[metric] for row in rows) for metric in ("converted", "revenue")]
    assert_same_rows(
        answers[queries.markov_attribution].result(),
        [
            (
                channel,
                touch_counts[channel],
                effect,
                *(total * effect / sum(removal_effects.values()) for total in totals),
            )
            for channel, effect in removal_effects.items()
        ],
    )


def test_page_rank_matches_brute_force(answers, case):
    transitions = [
        (row["from_page"], row["to_page"], row["moves"])
        for row in case.rows("page_flow")
    ]
    edges = [
        transition
        for transition in transitions
        if None not in transition and transition[0] != transition[1]
    ]
    scores = brute_force.page_rank(
        sorted(
            {page for transition in transitions for page in transition[:2]} - {None}
        ),
        edges,
    )
    in_weights, out_weights = Counter(), Counter()
    for source, target, weight in edges:
        in_weights[target] += weight
        out_weights[source] += weight
    expected = [
        (page, float(score), in_weights[page], out_weights[page])
        for page, score in scores.items()
    ]
    assert_same_rows(answers[queries.page_rank].result(), expected)
