"""Model tests: exact checks for observed values and holdout evaluation for predictions."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.defaults import CUTOFF
from clickweave.learning import forecast, linking, media_mix, outlook, queries, segments
from clickweave.marts.loading import load_attributed, load_staged
from clickweave.sources.inputs import Dataset, deduplicate_clicks, read_input
from tests import brute_force
from tests.builders import (
    DAY,
    MINUTE,
    NOON,
    make_attributed_sessions_df,
    make_event,
    make_purchase,
    make_staged_df,
    table,
    write_data_dir,
)
from tests.comparison import (
    DuckDBReference,
    assert_same_rows,
    collect_dicts,
    run_concurrently,
    collect_tuples,
)

APRIL = datetime(2021, 4, 1)
MAY = datetime(2021, 5, 1)


@pytest.fixture(scope="module")
def large(tables):
    """Return a reference dataset with enough customers to evaluate model quality."""
    return DuckDBReference(tables("sf0.1"))


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def shop(request, tables, large):
    return large if request.param == "sf0.1" else DuckDBReference(tables(request.param))


@pytest.fixture(scope="module")
def answers(spark, shop):
    model_queries = (
        queries.purchase_propensity,
        queries.customer_churn_risk,
        queries.customer_value_forecast,
        queries.similar_customers,
        queries.item_recommendations,
        queries.channel_sessions_forecast,
        queries.anonymous_device_linking,
        queries.media_mix_model,
    )
    with run_concurrently(
        lambda query: collect_tuples(query(spark.newSession(), shop.data_dir)),
        model_queries,
    ) as futures:
        yield futures


def split_sessions_at_april(shop):
    """Return (customer ID, pre-April sessions, April sessions) for each customer active before April."""
    sessions = defaultdict(lambda: ([], []))
    for session in shop.rows("attributed_sessions"):
        if session["session_start_at"] < MAY:
            sessions[session["customer_id"]][
                session["session_start_at"] >= APRIL
            ].append(session)
    return [
        (customer, before, after)
        for customer, (before, after) in sessions.items()
        if before
    ]


def get_viewed_items(sessions):
    interactions = (
        entry for session in sessions for entry in session["item_interactions"]
    )
    return {
        entry["item_id"] for entry in interactions if entry["event_name"] == "view_item"
    } - {None}


def assert_prediction_quality(results, expected, is_large):
    assert_same_rows([row[:3] for row in results], expected)
    _, baseline_scores, labels, probabilities = zip(*results)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if is_large:
        assert brute_force.roc_auc(probabilities, labels) > brute_force.roc_auc(
            baseline_scores, labels
        )
        assert sum(probabilities) == pytest.approx(sum(labels), rel=0.25)


def test_purchase_propensity_outperforms_recent_sessions_baseline(answers, shop, large):
    window_start = APRIL - 30 * DAY
    expected = [
        (
            customer,
            sum(s["session_start_at"] >= window_start for s in before),
            any(s["transactions"] for s in after),
        )
        for customer, before, after in split_sessions_at_april(shop)
    ]
    assert_prediction_quality(
        answers[queries.purchase_propensity].result(), expected, shop is large
    )


def test_churn_risk_outperforms_days_inactive_baseline(answers, shop, large):
    expected = [
        (
            customer,
            (CUTOFF - max(s["session_start_at"] for s in before).date()).days,
            not after,
        )
        for customer, before, after in split_sessions_at_april(shop)
    ]
    assert_prediction_quality(
        answers[queries.customer_churn_risk].result(), expected, shop is large
    )


def test_value_forecast_identifies_high_value_customers(answers, shop, large):
    results = answers[queries.customer_value_forecast].result()
    expected = [
        (
            customer,
            *(
                math.fsum(s["transaction_value"] or 0 for s in sessions)
                for sessions in periods
            ),
        )
        for customer, *periods in split_sessions_at_april(shop)
    ]
    assert_same_rows([row[:3] for row in results], expected)
    _, _, actual, predicted = zip(*sorted(results, key=lambda row: (-row[3], row[0])))
    assert all(0 <= value < math.inf for value in predicted)
    if shop is large:
        assert 0.5 <= sum(predicted) / sum(actual) <= 2
        assert sum(actual[: math.ceil(len(actual) / 5)]) >= 0.35 * sum(actual)


@pytest.fixture(scope="module")
def short_histories(spark, large):
    """Run the three models on 30 and 5 days of history. Five days yield no training examples."""

    def run_query(case):
        query, days = case
        return collect_tuples(
            query(
                spark.newSession(),
                Dataset(large.data_dir, start_date=CUTOFF - days * DAY),
            )
        )

    model_queries = (
        queries.purchase_propensity,
        queries.customer_churn_risk,
        queries.customer_value_forecast,
    )
    with run_concurrently(run_query, list(product(model_queries, (30, 5)))) as futures:
        yield futures


@pytest.mark.parametrize("days", [30, 5])
def test_short_history_models_are_competitive_with_baselines(short_histories, days):
    for query in (queries.purchase_propensity, queries.customer_churn_risk):
        _, baseline_scores, labels, scores = zip(*short_histories[query, days].result())
        tolerance = 0.02 + 0.5 / math.sqrt(min(Counter(labels).values()))
        min_auc = brute_force.roc_auc(baseline_scores, labels) - tolerance
        assert brute_force.roc_auc(scores, labels) > min_auc
    value_forecasts = short_histories[queries.customer_value_forecast, days].result()
    _, _, actual, predicted = zip(
        *sorted(value_forecasts, key=lambda row: (-row[3], row[0]))
    )
    assert 0.5 <= sum(predicted) / sum(actual) <= 2
    assert sum(actual[: math.ceil(len(actual) / 5)]) >= 0.35 * sum(actual)


XFAIL_CHURN_AUC = pytest.mark.xfail(
    strict=True,
    reason="five days do not tell who leaves: model and idle days reach 0.51",
)


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (queries.purchase_propensity, 30),
        (queries.purchase_propensity, 5),
        (queries.customer_churn_risk, 30),
        pytest.param(queries.customer_churn_risk, 5, marks=XFAIL_CHURN_AUC),
    ],
)
def test_short_history_models_outperform_random_baseline(short_histories, query, days):
    *_, labels, scores = zip(*short_histories[query, days].result())
    assert brute_force.roc_auc(scores, labels) > 0.55


def test_training_examples_do_not_leak_post_cutoff_data(spark, tables):
    attributed_df = load_attributed(spark, tables("awkward"), *outlook.INPUT_COLUMNS)
    pre_cutoff_df = attributed_df.where(
        "session_start_at < TIMESTAMP '2021-04-01 00:00:00Z'"
    )
    assert_same_rows(
        *(
            outlook.build_customer_snapshots(df, CUTOFF).where("is_example")
            for df in (attributed_df, pre_cutoff_df)
        )
    )


def test_segments_are_compact_and_centroids_are_saved(spark, shop, tmp_path):
    results = collect_tuples(
        queries.customer_segments(spark, shop.data_dir, str(tmp_path))
    )
    profiles = [
        [row[name] for name in ("customer_id", *segments.MEASURES)]
        for row in shop.rows("customer_profiles")
    ]
    assert_same_rows([row[:5] for row in results], profiles)
    features, labels = np.log1p(np.maximum([row[1:5] for row in results], 0)), np.array(
        [row[5] for row in results]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    saved_segments = sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "segments")))
    )
    assert [row[:2] for row in saved_segments] == sorted(Counter(labels).items())
    assert np.allclose([row[2] for row in saved_segments], centroids)


def test_similar_customers(answers, shop):
    viewed_items = defaultdict(set)
    for session in shop.rows("attributed_sessions"):
        viewed_items[session["customer_id"]] |= get_viewed_items([session])
    results = answers[queries.similar_customers].result()
    brute_force.assert_similar_pairs(
        results,
        {
            customer: items
            for customer, items in viewed_items.items()
            if len(items) >= 3
        },
        0.25,
        5,
    )


def test_recommendations_are_unseen_complete_and_outperform_popularity_baseline(
    answers, shop, large
):
    viewed_items = {
        customer: (get_viewed_items(before), get_viewed_items(after))
        for customer, before, after in split_sessions_at_april(shop)
    }
    viewed_items = {
        customer: items for customer, items in viewed_items.items() if items[0]
    }
    viewer_counts = Counter(
        item for history, _ in viewed_items.values() for item in history
    )
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recommendations = defaultdict(list)
    for customer, *entry in sorted(answers[queries.item_recommendations].result()):
        recommendations[customer].append(entry)
    assert recommendations.keys() == viewed_items.keys()
    hits = baseline_hits = 0
    for customer, (history, holdout) in viewed_items.items():
        ranks, items, scores = zip(*recommendations[customer])
        candidates = [item for item in popular_items if item not in history]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(items) & set(candidates)) == len(items)
        assert list(scores) == sorted(scores, reverse=True)
        hits += not holdout.isdisjoint(items)
        baseline_hits += not holdout.isdisjoint(candidates[:10])
    assert hits > baseline_hits or shop is not large


def test_session_forecast_outperforms_seasonal_naive_baseline(answers, shop, large):
    sessions = shop.rows("session_facts")
    forecast_start = date(2021, 4, 17)
    counts = Counter(
        (row["session_channel_grouping"], row["session_start_at"].date())
        for row in sessions
    )
    baseline_days = {
        forecast_start + offset * DAY: forecast_start + (offset % 7 - 7) * DAY
        for offset in range(14)
    }
    expected = [
        (channel, day, counts[channel, day], counts[channel, baseline_day])
        for channel in {channel for channel, day in counts if day < forecast_start}
        for day, baseline_day in baseline_days.items()
    ]
    results = answers[queries.channel_sessions_forecast].result()
    assert_same_rows([row[:4] for row in results], expected)
    actual, naive, predicted = np.array([row[2:] for row in results]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (
        abs(predicted - actual).sum() < abs(naive - actual).sum() or shop is not large
    )


@pytest.mark.parametrize(
    ("low_days", "least", "most"), [([3], 97, 103), (range(25), 0, 30)]
)
def test_forecast_ignores_outage_but_tracks_level_shift(spark, low_days, least, most):
    rows = [
        ("email", NOON - days_ago * DAY)
        for days_ago in range(200)
        for _ in range(10 if days_ago in low_days else 100)
    ]
    sessions_df = table(
        spark, "session_channel_grouping string, session_start_at timestamp", rows
    )
    assert all(
        least <= row[-1] <= most
        for row in collect_tuples(forecast.forecast_sessions(sessions_df, NOON.date()))
    )


def test_linking_maps_anonymous_devices_to_known_customers(answers, shop):
    devices, customers, probabilities, *_ = zip(
        *answers[queries.anonymous_device_linking].result()
    )
    sessions = shop.rows("session_facts")
    anonymous_devices = {row["fpc_id"] for row in sessions} - {
        row["fpc_id"] for row in sessions if row["customer_id"]
    }
    assert len(set(devices)) == len(devices) and set(devices) <= anonymous_devices - {
        None
    }
    assert set(customers) <= {
        row["customer_id"] for row in shop.rows("attributed_sessions")
    }
    assert all(0 < probability < 1 for probability in probabilities)


def find_masked_device_links(spark, shop, devices):
    """Mask the sign-ins of the given devices and return the links predicted for them."""
    is_unmasked = ~F.col("fpc_id").isin(*devices)
    attributed_df = load_attributed(
        spark, shop.data_dir, *linking.SIGNAL_COLUMNS, keep_unowned=True
    ).withColumns(
        {
            "customer_id": F.when(is_unmasked, F.col("customer_id")),
            "signed_in": is_unmasked & F.col("signed_in"),
        }
    )
    return [
        row
        for row in collect_dicts(linking.link_devices(attributed_df))
        if row["fpc_id"] in devices
    ]


def test_link_probabilities_are_calibrated_when_many_masked_devices_have_unknown_owners(
    spark, large
):
    owners = {
        session["fpc_id"]: session["customer_id"]
        for session in large.rows("attributed_sessions")
    }
    masked_devices = set(sorted(owners)[::4])
    known_customers = {
        customer for device, customer in owners.items() if device not in masked_devices
    }
    assert (
        np.mean([owners[device] not in known_customers for device in masked_devices])
        > 0.25
    )
    links = find_masked_device_links(spark, large, masked_devices)
    outcomes = np.array(
        sorted(
            (row["probability"], row["customer_id"] == owners[row["fpc_id"]])
            for row in links
        )
    )
    for calibration_bin in np.array_split(outcomes, 3):
        mean_probability, accuracy = calibration_bin.mean(axis=0)
        assert mean_probability == pytest.approx(accuracy, abs=0.1)


def test_linking_outperforms_city_baseline_on_masked_devices(spark, large):
    devices_by_customer = defaultdict(set)
    device_cities = defaultdict(Counter)
    for session in large.rows("attributed_sessions"):
        devices_by_customer[session["customer_id"]].add(session["fpc_id"])
        device_cities[session["fpc_id"]][session["city"]] += 1
    owners = {
        min(devices): customer
        for customer, devices in sorted(devices_by_customer.items())[::2]
        if len(devices) > 1
    }
    city_customers = defaultdict(Counter)
    for session in large.rows("attributed_sessions"):
        city_customers[session["city"]][session["customer_id"]] += (
            session["fpc_id"] not in owners
        )
    baseline_links = {
        device: city_customers[device_cities[device].most_common(1)[0][0]].most_common(
            1
        )[0][0]
        for device in owners
    }

    links = find_masked_device_links(spark, large, owners)
    is_correct = [row["customer_id"] == owners[row["fpc_id"]] for row in links]
    assert sum(is_correct) > 2 * len(baseline_links.items() & owners.items())
    assert brute_force.roc_auc([row["probability"] for row in links], is_correct) > 0.7


def test_linking_with_insufficient_training_data_uses_signals_and_skips_public_devices(
    spark,
):
    rows = [
        make_event(on="laptop", user="a", gclid="g1"),
        make_event(NOON + MINUTE, on="phone", gclid="g1"),
        make_event(on="other", user="b", fields={"geo": {"city": "(not set)"}}),
        make_event(on="stranger", fields={"geo": {"city": "(not set)"}}),
        make_event(on=None, gclid="g1"),
        *(
            make_event(on="kiosk", session=n, user=user, gclid="g1")
            for n, user in enumerate("wxyz")
        ),
    ]
    links_df = linking.link_devices(
        make_attributed_sessions_df(spark, rows, keep_unowned=True)
    )
    assert_same_rows(
        links_df.select("fpc_id", "customer_id", "click_pointers"), [("phone", "a", 1)]
    )


def test_media_mix_reports_effect_only_when_holdout_error_improves(answers):
    campaigns = answers[queries.media_mix_model].result()
    assert len({row[0] for row in campaigns}) == len(campaigns) > 0
    for (
        _,
        spend,
        revenue,
        low,
        high,
        supported,
        *_,
        holdout_error,
        baseline_error,
    ) in campaigns:
        assert spend >= 0 and 0 <= low <= revenue <= high
        assert holdout_error < baseline_error if supported else revenue == 0


def test_media_mix_finds_no_effect_in_shuffled_revenue(spark, large):
    spend_df = media_mix.daily_spend(
        deduplicate_clicks(read_input(spark, large.data_dir, "ad_clicks"))
    )
    revenue_df = media_mix.daily_revenue(
        load_staged(spark, large.data_dir), date(2021, 1, 1), date(2021, 4, 30)
    )
    days, amounts = zip(*sorted(collect_tuples(revenue_df)))

    def run_placebo_trial(seed):
        shuffled = zip(days, np.random.default_rng(seed).permutation(amounts))
        return collect_dicts(
            media_mix.estimate_campaign_effects(
                spend_df, table(spark, "date date, revenue double", shuffled)
            )
        )

    with run_concurrently(run_placebo_trial, range(8)) as futures:
        results = [row for future in futures.values() for row in future.result()]
    assert {
        (row["supported"], row["incremental_revenue"], row["revenue_low"])
        for row in results
    } == {(False, 0, 0)}


def test_media_mix_recovers_synthetic_effect(spark):
    rng = np.random.default_rng(7)
    days = [date(2021, 1, 1) + n * DAY for n in range(150)]
    spend = rng.exponential(100, (2, len(days))) * (rng.random((2, len(days))) < 0.5)
    adstock = np.convolve(
        spend[0] / spend[0][spend[0] > 0].mean(), 0.5 ** np.arange(1, 30)
    )[: len(days)]
    effect = 900 * adstock / (adstock + 1)
    baseline = [2000 + 3 * n + 400 * (day.weekday() == 6) for n, day in enumerate(days)]
    revenue = effect + rng.normal(baseline, 10)
    spend_rows = [
        (campaign, day, cost)
        for campaign in (0, 1)
        for day, cost in zip(days, spend[campaign])
    ]
    result_df = media_mix.estimate_campaign_effects(
        table(spark, "campaign_id bigint, date date, spend double", spend_rows),
        table(spark, "date date, revenue double", zip(days, revenue)),
    )
    effective, ineffective = collect_dicts(result_df.orderBy("campaign_id"))
    assert (effective["carry_over"], effective["half_saturation"]) == (0.5, 1.0)
    assert effective["spend"] == pytest.approx(spend[0].sum())
    assert effective["incremental_revenue"] == pytest.approx(effect.sum(), rel=0.05)
    assert (
        0 < effective["revenue_low"] < effect.sum() < effective["revenue_high"]
        and ineffective["revenue_low"] == 0
    )
    assert 0 < effective["marginal_return"] < effective["return_on_spend"]
    assert ineffective["incremental_revenue"] < 0.02 * effect.sum()
    assert effective["holdout_error"] < effective["baseline_error"] / 5


def test_daily_revenue_deduplicates_orders_and_excludes_missing_shards(spark):
    rows = [
        make_purchase(NOON, 10.0, "t1"),
        make_purchase(NOON + DAY, 10.0, "t1"),
        *[make_purchase(NOON, 1.0, "(not set)")] * 2,
    ]
    rows += [make_purchase(NOON - DAY, 99.0, "t2") | {"table_suffix": "20210310"}]
    revenue_df = media_mix.daily_revenue(
        make_staged_df(spark, rows), date(2021, 1, 1), date(2021, 4, 30)
    )
    assert_same_rows(revenue_df, [(NOON.date(), 12.0), (NOON.date() + DAY, 0.0)])


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.purchase_propensity, 1),
        (queries.customer_value_forecast, 1),
        (queries.customer_segments, 1),
        (queries.item_recommendations, 0),
        (queries.channel_sessions_forecast, 14),
        (queries.media_mix_model, 1),
    ],
)
def test_models_handle_single_event(spark, tmp_path, query, rows):
    click = {
        "gclid": "g1",
        "clicked_at": NOON,
        "campaign_id": 1,
        "cost_micros": 500_000,
    }
    data_dir = write_data_dir(
        tmp_path,
        web_events=[make_event(NOON, "view_item", user="a", items=["x"])],
        ad_clicks=[click],
    )
    results = collect_tuples(query(spark, data_dir))
    assert len(results) == rows
    assert all(value is not None and value == value for row in results for value in row)
