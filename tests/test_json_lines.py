"""The JSON loader on lines written by hand. All of them, the faulty ones too, are made up for the tests."""

import json

from clickweave.sources.json_lines import load_lines, parse_lines
from clickweave.sources.shards import Shards
from tests.builders import table
from tests.comparison import assert_same_rows


def make_json_line(**fields):
    return json.dumps({"event_timestamp": 1, "event_name": "page_view", **fields})


def make_lines_df(spark, lines, day="20210310"):
    return table(
        spark,
        "file_name string, line string",
        [(f"events_{day}-000.json", line) for line in lines],
    )


def test_string_fields_reject_objects_and_arrays_but_accept_json_strings(spark):
    expected_statuses = {
        make_json_line(event_name={"a": 1}): "invalid",
        make_json_line(user_pseudo_id={}): "invalid",
        make_json_line(geo={"country": ["x"]}): "invalid",
        make_json_line(device={"web_info": {"browser": []}}): "invalid",
        make_json_line(
            event_params=[None, {"key": "k", "value": {"string_value": {"a": 1}}}]
        ): "invalid",
        make_json_line(user_id={"a": 1, "b": 2}).replace('"b"', '"a"'): "invalid",
        make_json_line(
            event_name='{"a":1}', geo={"country": '["x"]', "city": None}
        ): "loaded",
        make_json_line(items=[None, {}], unknown={"a": [1]}): "loaded",
    }
    assert_same_rows(
        parse_lines(make_lines_df(spark, expected_statuses)).select("line", "status"),
        expected_statuses.items(),
    )


def test_reloading_corrected_file_clears_its_quarantine_and_preserves_other_days(
    spark, folder
):
    shards = Shards(folder / "shards")
    quarantine = folder / "quarantine"
    malformed_batch = make_lines_df(spark, [make_json_line(), "{cut"]).union(
        make_lines_df(spark, ["other day"], "20210311")
    )
    for batch in (
        malformed_batch,
        make_lines_df(spark, [make_json_line(), make_json_line(user_id="a")]),
    ):
        load_lines(batch, shards, quarantine)
    assert_same_rows(
        spark.read.parquet(quarantine.path).select("line"), [("other day",)]
    )
    assert shards.read().count() == 2
