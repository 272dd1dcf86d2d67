"""End-to-end CLI tests, from JSON ingestion to SQL queries over the stored tables."""

import json
import re
from pathlib import Path

import pytest

from clickweave.catalog import QUERY_REGISTRY
from clickweave.cli import main
from tests.builders import make_event, write_data_dir
from tests.comparison import assert_same_rows


def test_end_to_end_from_json_lines_to_sql(spark, tmp_path, capsys):
    # All three lines are synthetic; the last one is deliberately truncated.
    lines = [
        json.dumps(make_event(user="a", source="Bing", medium="cpc")),
        json.dumps(make_event(on=None)),
        '{"event_na',
    ]
    (tmp_path / "events_20210310-000.json").write_text("\n".join(lines))
    shards_arg = f"--shards={tmp_path}/shards"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"

    assert (
        main(
            [
                "load-json",
                f"{tmp_path}/*.json",
                shards_arg,
                f"--quarantine={tmp_path}/rejected",
            ]
        )
        == 0
    )
    rejected = spark.read.parquet(f"{tmp_path}/rejected").select(
        "file_name", "line", "reason"
    )
    assert_same_rows(rejected, [("events_20210310-000.json", lines[-1], "malformed")])

    assert main(["freshness", shards_arg, "--checked-at=2021-03-11T06:00"]) == 0
    assert main(["freshness", shards_arg, "--checked-at=2021-03-11T06:01"]) == 1

    assert main(["run", shards_arg, warehouse_arg, "--today=2021-03-11"]) == 0
    assert "fail  fct_sessions.fpc_id not_null: 1 in 2" in capsys.readouterr().out
    assert (
        main(["test", warehouse_arg]),
        main(["test", warehouse_arg, "--select=marketing"]),
    ) == (1, 0)

    statement = "SELECT customer_id, channel_grouping('x', session_medium, 'shop') FROM sessions_with_customer"
    assert main(["sql", warehouse_arg, statement, f"--save={tmp_path}/answer"]) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), [("a", "shopping_paid")])

    assert main(["status", warehouse_arg]) == 0
    assert f"{tmp_path}/warehouse/dim_customer/a" in capsys.readouterr().out
    assert (
        main(["query", "customer_first_last", warehouse_arg])
        == main(["sql", warehouse_arg, "FROM core.dim_customer"])
        == 0
    )
    assert capsys.readouterr().out.count("search_paid") == 4

    statement = "SELECT param_string(event_params, 'source') AS source FROM staged_events WHERE fpc_id = 'd1'"
    assert main(["sql", warehouse_arg, shards_arg, statement]) == 0
    assert "Bing" in capsys.readouterr().out

    assert (
        main(
            [
                "stream",
                "staged-events",
                f"--source={tmp_path}/shards",
                f"--output-dir={tmp_path}/job",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/job/staged_events").count() == 2


def test_registered_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERY_REGISTRY
    )
    data_dir_arg = f"--data-dir={write_data_dir(tmp_path, web_events=[make_event()])}"
    assert main(["query", "stage_events", data_dir_arg, "--today=2021-03-10"]) == 0
    assert "d1.1" in capsys.readouterr().out


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(QUERY_REGISTRY)


@pytest.mark.parametrize(
    ("command", "reason"),
    [
        (
            "query stage_events --data-dir={} --cutoff=2021-03-10",
            "does not take cutoff",
        ),
        ("query stage_events --warehouse={}", "needs a data folder"),
        ("query channel_rollup --warehouse={}", "no published fct_sessions"),
        ("test --warehouse={}", "does not exist"),
        ("run --warehouse={} --mode=backfill", "needs an execution date"),
    ],
)
def test_invalid_command_exits_with_error_message(
    spark, tmp_path, capsys, command, reason
):
    with pytest.raises(SystemExit, match="2"):
        main([arg.format(tmp_path / "missing") for arg in command.split()])
    assert reason in capsys.readouterr().err
