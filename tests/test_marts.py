"""Tests for the business rules of the core tables, using inputs small enough to verify by hand."""

from datetime import datetime, time

from clickweave.defaults import START_DATE, TODAY
from clickweave.marts import channels, customers, identity, schemas, sessions, staging
from clickweave.storage.folders import materialize
from tests.builders import (
    DAY,
    MINUTE,
    NOON,
    SECOND,
    make_attributed_sessions_df,
    make_event,
    make_events_df,
    make_session_facts_df,
    make_purchase,
)
from tests.comparison import assert_same_rows, collect_dicts


def build_profiles_by_customer(spark, rows):
    profiles_df = customers.customer_profiles(
        materialize(make_attributed_sessions_df(spark, rows)), TODAY
    )
    assert profiles_df.dtypes == list(schemas.DIM_CUSTOMER.items())
    return {profile["customer_id"]: profile for profile in collect_dicts(profiles_df)}


def test_staging_drops_internal_traffic_and_out_of_range_shards_but_keeps_null_ids(
    spark,
):
    rows = [
        make_event(),
        make_event(on=None),
        make_event(session=None, traffic_type="Internal"),
        make_event(traffic_type="internal"),
        make_event(traffic_type="development"),
        *(
            make_event(fields={"table_suffix": suffix})
            for suffix in ("20201231", "20210502", "intraday_20210310")
        ),
    ]
    staging.create_staged_view(make_events_df(spark, rows), START_DATE, TODAY)
    assert_same_rows(
        spark.sql("SELECT fpc_id, session_id, traffic_type FROM staged_events"),
        [
            ("d1", "d1.1", "production"),
            (None, None, "production"),
            ("d1", None, "Internal"),
        ],
    )


def test_first_eligible_hit_sets_session_channel(spark):
    paid_params = {"source": "Google", "medium": "CPC"}
    rows = [
        make_event(session=1, source="bank", medium="referral", ignore_referrer=0),
        make_event(NOON + SECOND, "scroll", session=1, **paid_params),
        make_event(session=2),
        make_event(NOON + SECOND, session=2, **paid_params),
        make_event(session=3, ignore_referrer="true", **paid_params),
        make_purchase(NOON, 5.0, session=4, **paid_params),
    ]
    facts_df = make_session_facts_df(spark, rows)
    assert facts_df.dtypes == list(schemas.FCT_SESSIONS.items())
    assert_same_rows(
        facts_df.select("session_id", "session_channel_grouping"),
        [
            ("d1.1", "search_paid"),
            ("d1.2", "direct"),
            ("d1.3", "search_paid"),
            ("d1.4", "direct"),
        ],
    )


def test_engagement_flag_parses_only_valid_integers(spark):
    expected_flags = {
        "1": 1,
        " 2 ": 2,
        "-1": -1,
        "1.0": 0,
        "true": 0,
        "": 0,
        None: 0,
        "9" * 30: 0,
    }
    facts_df = make_session_facts_df(
        spark,
        [make_event(on=repr(text), session_engaged=text) for text in expected_flags],
    )
    assert_same_rows(
        facts_df.select("fpc_id", "session_engaged"),
        [(repr(text), flag) for text, flag in expected_flags.items()],
    )


def test_arrays_keep_latest_100_entries_and_totals_include_all_events(spark):
    rows = [make_purchase(NOON + n * SECOND, 1.0, f"t{n:03}") for n in range(101)]
    rows += [make_purchase(NOON + DAY, 1.0, "t000")]
    rows += [make_event(NOON, "add_to_cart", items=["old"])] * 70
    rows += [make_event(NOON + SECOND, "view_item", items=["new", "x"])] * 70
    (session,) = collect_dicts(make_session_facts_df(spark, rows))
    assert [entry["id"] for entry in session["transaction_id"]] == [
        "t000",
        *(f"t{n:03}" for n in range(100, 1, -1)),
    ]
    assert [entry["item_id"] for entry in session["item_interactions"]] == [
        "new"
    ] * 70 + ["old"] * 30
    assert (
        session["transactions"],
        session["transaction_value"],
        session["gclid"],
    ) == (102, 102.0, [])


def test_merged_partial_summaries_match_full_summary(spark, tables):
    staged_df = staging.get_visitor_events(
        spark.read.parquet(f"{tables('awkward')}/web_events.parquet")
    )
    partial_dfs = [
        sessions.summarize_sessions(
            staged_df.where(f"(hash(event_params) > 0) = {is_positive}")
        )
        for is_positive in (True, False)
    ]
    assert_same_rows(
        sessions.merge_summaries(partial_dfs[0].union(partial_dfs[1])),
        sessions.summarize_sessions(staged_df),
    )


def test_device_is_assigned_to_latest_customer_unless_shared_by_more_than_three(spark):
    rows = [
        make_event(NOON + n * MINUTE, on="home", session=n, user=user)
        for n, user in enumerate([None, "c", "b", "a"])
    ]
    rows += [
        make_event(on="kiosk", session=n, user=user) for n, user in enumerate("abcd")
    ]
    rows += [make_event(on="tie", session=n, user=user) for n, user in enumerate("xy")]
    identities_df = materialize(
        identity.customer_identities(make_session_facts_df(spark, rows))
    )
    owners_df = identity.device_owners(identity.links_from_identities(identities_df))
    assert_same_rows(
        owners_df.drop("last_seen_at"), [("home", "a", 3), ("tie", "y", 2)]
    )
    assert identities_df.count() == 6
    assert {
        customer: profile["sessions"]
        for customer, profile in build_profiles_by_customer(spark, rows).items()
    } == {"a": 4, "y": 2}


def test_profile_metrics_edge_cases(spark):
    late_evening = datetime.combine(TODAY, time(23, 59))
    rows = [
        make_event(
            late_evening - days_ago * DAY, on="r", session=days_ago, user="recent"
        )
        for days_ago in (0, 7, 8, 30, 31, 90, 91)
    ]
    rows += [
        make_event(
            NOON + n * MINUTE,
            on="u",
            session=n,
            user="unknown",
            fields={"device": {"category": category}},
        )
        for n, category in enumerate([None, "mobile", "tablet", None])
    ]
    rows += [make_event(NOON, "newsletter_subscribe", on="e", user="eager")] * 2
    rows += [
        make_event(
            NOON + n * MINUTE,
            "view_item",
            on="b",
            session=n,
            user="browser",
            items=[item],
        )
        for n, item in enumerate(
            ["forgotten", "oldest", *[None] * 100, *["often"] * 98, "newest"]
        )
    ]
    profiles = build_profiles_by_customer(spark, rows)

    def get_metrics(customer, *columns):
        return [profiles[customer][column] for column in columns]

    assert get_metrics(
        "recent", *customers.RECENCY_BUCKETS, "days_since_last_session"
    ) == [2, 2, 2, 0]
    assert get_metrics(
        "recent", "engagement_time_avg", "total_transaction_value", "last_viewed_items"
    ) == [None, 0.0, ""]
    assert get_metrics(
        "unknown", "device_first", "device_last", "device_most_freq"
    ) == ["mobile", "tablet", None]
    assert get_metrics(
        "eager", "newsletter_subscription", "newsletter_subscription_at"
    ) == [2, None]
    assert get_metrics("browser", "last_viewed_items") == ["newest|often|oldest"]
    assert get_metrics("browser", "most_viewed_items") == ["often|newest|oldest"]


def test_channel_performance_counts_distinct_devices_and_preserves_null_revenue(spark):
    rows = [
        make_event(session=n, engagement_time_msec=millis)
        for n, millis in enumerate((10_000, 10_001, 30_001))
    ]
    rows += [make_event(on=None), make_purchase(NOON + DAY, 7.5, session=9)]
    assert_same_rows(
        channels.channel_performance(make_session_facts_df(spark, rows)),
        [
            (NOON.date(), None, None, "direct", 1, 4, 2, 1, 0, 0, None),
            (NOON.date() + DAY, None, None, "direct", 1, 1, 0, 0, 0, 1, 7.5),
        ],
    )
