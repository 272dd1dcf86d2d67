"""Test channel rules, parameter lookups and array functions as Column expressions and as SQL functions."""

from itertools import chain, product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from clickweave.functions import channels, lists
from clickweave.functions.channels import CHANNELS, channel_grouping
from clickweave.functions.money import to_cents
from clickweave.functions.params import (
    page_url,
    param_int,
    param_string,
    has_duplicate_key,
)
from clickweave.functions.registry import register_functions
from clickweave.functions.times import shard_date
from clickweave.marts import queries
from clickweave.marts.schemas import ID_LIST
from clickweave.operators.ranking import merge_id_lists, mode_per_group
from tests.builders import (
    MINUTE,
    NOON,
    make_event,
    make_events_df,
    param,
    table,
    write_data_dir,
)
from tests.comparison import DuckDBReference, assert_same_rows, collect_tuples

CHANNEL_CASES = [
    (None, None, None, "direct"),
    ("direct", "(not set)", "shop", "direct"),
    ("(direct)", "(none)", None, "(other)"),
    ("", None, None, "(other)"),
    ("google", "cpc", "spring_shop", "shopping_paid"),
    ("bing", "ppc", None, "search_paid"),
    ("Google", "cpc", None, "other_paid"),
    ("ig", "social_paid", None, "social_paid"),
    ("youtube", "paid_video", None, "video_paid"),
    ("partner", "cpm", None, "display"),
    ("google", "cpm", None, "search_paid"),
    (None, "paid", None, "other_paid"),
    ("partner", "unpaid", None, "(other)"),
    ("google", "shopping", None, "shopping_organic"),
    ("reddit.com", "referral", None, "social_organic"),
    ("tXco", "referral", None, "referral"),
    ("partner", "social-media", None, "social_organic"),
    ("google", "video", None, "video_organic"),
    ("google", "referral", None, "search_organic"),
    ("mail.google.com", "referral", None, "email"),
    ("partner", "e mail", None, "email"),
    ("partner", "affiliates", None, "affiliate"),
    ("radio", "audio", None, "audio"),
    (None, "sms", None, "sms"),
    ("app", "web-push", None, "mobile_push"),
    ("app", "notifications", None, "mobile_push"),
    ("app", "pushed", None, "(other)"),
]


def test_first_matching_rule_determines_channel(spark):
    register_functions(spark)
    df = table(spark, "a string, b string, c string, wanted string", CHANNEL_CASES)
    assert {channel for *_, channel in CHANNEL_CASES} == set(CHANNELS)
    for expr in (channel_grouping("a", "b", "c"), F.expr("channel_grouping(a, b, c)")):
        assert_same_rows(df.select("a", "b", "c", expr), CHANNEL_CASES)


def test_channel_grouping_matches_reference_for_all_known_and_near_miss_tags(
    spark, tmp_path
):
    tag_lists = (
        values
        for name, values in vars(channels).items()
        if isinstance(values, tuple) and name != "CHANNELS"
    )
    tags = {
        *chain(*tag_lists),
        *(tag for channel_case in CHANNEL_CASES for tag in channel_case[:2]),
        "ppc\n",
        "push\n",
        "x\npaid",
    }
    tag_combinations = product(tags, tags, (None, "shop"))
    rows = [
        make_event(source=source, medium=medium, campaign=campaign)
        for source, medium, campaign in tag_combinations
    ]
    data_dir = write_data_dir(tmp_path, web_events=rows)
    DuckDBReference(data_dir).check(
        queries.channel_grouping(spark, data_dir), "tag_channels"
    )


def make_events_with_params(spark, *param_lists):
    return make_events_df(
        spark, [make_event(fields={"event_params": params}) for params in param_lists]
    )


def test_param_lookup_uses_first_matching_key_without_fallback(spark):
    events = make_events_with_params(
        spark,
        None,
        [],
        [None, param(None, "x"), param("K", "x"), param("k", "a")],
        [param("k", 1)],
        [param("k", None), param("other", 1), param("k", "b")],
        [param("k", "a"), param("k", "b")],
    )
    assert collect_tuples(
        events.select(
            param_string("k").alias("a"),
            param_int("k").alias("b"),
            has_duplicate_key("k"),
        )
    ) == [
        (None, None, False),
        (None, None, False),
        ("a", None, False),
        (None, 1, False),
        (None, None, True),
        ("a", None, True),
    ]
    register_functions(spark)
    assert_same_rows(
        events.selectExpr(
            "param_string(event_params, 'k')", "param_int(event_params, 'k')"
        ),
        events.select(param_string("k"), param_int("k")),
    )


def test_strict_lookup_raises_only_when_requested_key_is_duplicated(spark):
    events = make_events_with_params(
        spark, [param("once", 1), param("twice", "a"), param("twice", "a")]
    )
    assert collect_tuples(events.select(param_int("once", strict=True))) == [(1,)]
    with pytest.raises(SparkRuntimeException, match="'twice' occurs more than once"):
        events.select(param_string("twice", strict=True)).collect()


def test_page_url_strips_query_string_and_fragment(spark):
    events = make_events_df(
        spark,
        [make_event(page_location=url) for url in ("/A?x#y", "/a#y?x", "?x", None)],
    )
    assert collect_tuples(events.select(page_url())) == [
        ("/A",),
        ("/a",),
        ("",),
        (None,),
    ]


def test_shard_date_parses_only_valid_eight_digit_dates(spark):
    suffixes = table(
        spark,
        "name string",
        [("20210310",), ("20210230",), ("intraday_20210310",), ("20210310\n",), ("",)],
    )
    assert collect_tuples(suffixes.select(shard_date("name"))) == [
        (NOON.date(),),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_half_cents_round_away_from_zero(spark):
    amounts = table(spark, "amount double", [(0.125,), (-0.125,), (19.99,), (None,)])
    assert collect_tuples(amounts.select(to_cents("amount"))) == [
        (13,),
        (-13,),
        (1999,),
        (None,),
    ]


def test_array_functions_match_grouped_aggregations(spark):
    register_functions(spark)
    rng = Random(3)

    def make_entries():
        return [
            (NOON + rng.randrange(3) * MINUTE, rng.choice([None, "", *"abcd"]))
            for _ in range(9)
        ]

    df = table(
        spark,
        f"key int, entries {ID_LIST}",
        [(key, make_entries()) for key in range(60)],
    )
    expected = merge_id_lists(df, ["key"], ["entries"], cap=3)
    for expr in (
        lists.dedup_array("entries", cap=3),
        F.expr("dedup_array(entries, 3)"),
    ):
        assert_same_rows(df.select("key", expr), expected)
    expected = mode_per_group(
        df.select("key", F.inline("entries")), ["key"], {"usual": "id"}
    )
    for expr in (
        lists.most_freq_value("entries.id"),
        F.expr("most_freq_value(entries.id)"),
    ):
        assert_same_rows(df.select("key", expr), expected)


def test_array_functions_handle_empty_arrays_nulls_and_ties(spark):
    register_functions(spark)
    results = spark.sql(
        """SELECT dedup_array(NULL) AS a, most_freq_value(array()) AS b,
            most_freq_value(array('x', NULL, NULL)) AS c, most_freq_value(array(NULL, 'y', 'x')) AS d"""
    )
    assert collect_tuples(results) == [((), None, None, "x")]


def test_first_channel_session_skips_ignored_referrers_but_not_untagged_hits(spark):
    register_functions(spark)
    hit_type = "struct<event_timestamp: bigint, source: string, medium: string, campaign: string, ignore_referrer: bigint>"
    ignored = (1, "bank", "referral", None, 0)
    untagged = (2, None, None, None, None)
    tagged = (3, "a", "b", "c", None)
    hit_arrays = ([tagged, None, ignored], [tagged, untagged], [ignored], None)
    df = table(spark, f"hits array<{hit_type}>", [(hits,) for hits in hit_arrays])
    for expr in (
        lists.first_channel_session("hits"),
        F.expr("first_channel_session(hits)"),
    ):
        assert collect_tuples(df.select(expr)) == [
            (("a", "b", "c"),),
            ((None, None, None),),
            (None,),
            (None,),
        ]


def test_sql_array_functions_accept_any_element_type(spark):
    register_functions(spark)
    results = spark.sql(
        """SELECT most_freq_value_any(array(10, 9, 10, 9, 1))::int AS a, most_freq_value_any(array('9', '10'))::string,
            most_freq_value_any(array(DATE '2021-03-10', NULL))::date, most_freq_value_any(array(1, NULL, NULL))::int,
            dedup_array_any(arrays_zip(array(early, late, late, early), array(9, 9, 10, 7)), 2).id::array<int>
        FROM VALUES (TIMESTAMP '2021-01-01', TIMESTAMP '2021-01-02') AS times(early, late)"""
    )
    assert collect_tuples(results.toDF(*"abcde")) == [
        (9, "10", NOON.date(), None, (10, 9))
    ]
