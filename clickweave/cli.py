"""The ``clickweave`` CLI. Uses the master set by ``spark-submit``, and otherwise runs in local mode."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from clickweave.catalog import QUERY_REGISTRY
from clickweave.functions.registry import register_functions
from clickweave.marts.staging import create_staged_view
from clickweave.marts.warehouse import Warehouse
from clickweave.plans.daily import (
    TABLE_SELECTIONS,
    LoadMode,
    RunConfig,
    check_source_freshness,
    run_data_tests,
    run_daily,
)
from clickweave.plans.erasure import erase_ids
from clickweave.quality.dictionary import load_dictionary
from clickweave.quality.fields import create_documented_views
from clickweave.quality.freshness import ERROR_AFTER_HOURS, WARN_AFTER_HOURS
from clickweave.sources import json_lines
from clickweave.sources.inputs import Dataset
from clickweave.sources.schemas import INPUT_TABLES
from clickweave.sources.shards import Shards
from clickweave.spark import build_session, build_local_session
from clickweave.storage.folders import Folder
from clickweave.streaming import live_jobs, shard_jobs
from clickweave.streaming.feed import LiveFeed

# Maps each streaming job name to its (job class, source class).
STREAM_JOBS = {
    "staged-events": (shard_jobs.StagedEvents, Shards),
    "sessions": (shard_jobs.SessionsJob, Shards),
    "channel-performance": (shard_jobs.ChannelPerformanceJob, Shards),
    "distinct-events": (live_jobs.EventDedupJob, LiveFeed),
    "device-owners": (live_jobs.DeviceOwnerJob, LiveFeed),
    "active-devices": (live_jobs.ActiveDevicesJob, LiveFeed),
    "visits": (live_jobs.VisitWindowsJob, LiveFeed),
    "cart-outcomes": (live_jobs.CartOutcomesJob, LiveFeed),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.action is _cmd_list:
        return _cmd_list()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickweave").setLevel(logging.INFO)
    try:
        return options.action(_get_spark_session(options.local_cores), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"clickweave: {error}\n")


def _get_spark_session(local_cores: int | None) -> SparkSession:
    return SparkSession.getActiveSession() or (
        build_local_session(local_cores) if local_cores else build_session()
    )


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the core tables from the shards. Stale sources and failed tests are reported but do not fail the run."""
    config = RunConfig(
        **_get_provided_options(options, *(field.name for field in fields(RunConfig)))
    )
    shards = Shards(Folder(spark, options.shards)) if options.shards else None
    _print_test_results(
        run_daily(shards, Warehouse(Folder(spark, options.warehouse)), config).tests
    )
    return 0


def _cmd_test(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the uniqueness and not-null tests on the stored tables. Exits with 1 if any fails."""
    results = run_data_tests(
        Warehouse(_require_folder(spark, options.warehouse)), options.select
    )
    _print_test_results(results)
    return int(any(result.failures for result in results))


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show unpublished attempts and the current published location of each table."""
    warehouse = Warehouse(_require_folder(spark, options.warehouse)).snapshot()
    for attempt in warehouse.attempts():
        if "reason" in attempt:
            print(
                f"attempt {attempt['attempt']} {attempt['outcome']}: {attempt['reason'].splitlines()[0]}"
            )
    for name in TABLE_SELECTIONS["all"]:
        print(
            f"{name:24} {warehouse.table(name).folder.path if warehouse.built_by(name) else 'not published'}"
        )
    return 0


def _cmd_freshness(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the age of the latest shard. Exits with 1 if it exceeds the error threshold."""
    shards = Shards(Folder(spark, options.shards))
    result = check_source_freshness(
        shards, options.checked_at, options.warn_after_hours, options.error_after_hours
    )
    print(f"{result.status}: the newest shard is {result.age_hours} hours old")
    return int(result.status == "error")


def _cmd_load_json(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load events_yyyyMMdd*.json files into their daily shards and quarantine invalid lines."""
    lines = json_lines.read_lines(spark, options.files)
    parsed = json_lines.load_lines(
        lines, Shards(Folder(spark, options.shards)), Folder(spark, options.quarantine)
    )
    parsed.groupBy("status").count().show()
    return 0


def _cmd_erase(spark: SparkSession, options: argparse.Namespace) -> int:
    """Permanently erase the requested customers and devices from the shards, and rebuild the core tables."""
    shards = Shards(_require_folder(spark, options.shards))
    warehouse = Warehouse(_require_folder(spark, options.warehouse))
    requests = spark.read.schema(INPUT_TABLES["erasure_requests"]).parquet(
        options.requests
    )
    rebuild_config = RunConfig(options.today, LoadMode.FULL, options.start_date)
    return _output_result(
        erase_ids(shards, warehouse, requests, rebuild_config).where("rows_erased > 0"),
        options,
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job, resuming from its last checkpoint."""
    job_cls, source_cls = STREAM_JOBS[options.job]
    source = source_cls(_require_folder(spark, options.source))
    job = job_cls(Folder(spark, options.output_dir))
    limits = {"max_bytes": max_bytes} if (max_bytes := job.batch_bytes()) else {}
    job.start(
        source.stream(options.max_files, **limits), options.every
    ).awaitTermination()
    return 0


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a Spark SQL statement over the stored tables, with the clickweave SQL functions registered."""
    register_functions(spark)
    warehouse = Warehouse(_require_folder(spark, options.warehouse)).snapshot()
    warehouse.create_views()
    create_documented_views(warehouse, load_dictionary(options.dictionary))
    if options.shards:
        create_staged_view(
            Shards(_require_folder(spark, options.shards)).read(),
            options.start_date,
            options.today,
        )
    return _output_result(spark.sql(options.statement), options)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in query over a data directory or the stored tables of a warehouse."""
    query = QUERY_REGISTRY[options.name]
    dataset = Dataset(
        options.data_dir,
        **_get_provided_options(options, "start_date", "today", "warehouse"),
    )
    query_kwargs = _get_provided_options(options, "output_dir", "cutoff", "dictionary")
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{options.name} does not take {', '.join(sorted(unsupported))}"
        )
    return _output_result(query(spark, dataset, **query_kwargs), options)


def _cmd_list() -> int:
    """List the built-in queries."""
    for name, query in QUERY_REGISTRY.items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")
    return 0


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict:
    return {
        name: value
        for name in names
        if (value := getattr(options, name, None)) is not None
    }


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"{path} does not exist")
    return folder


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)
    return 0


def _print_test_results(results: Sequence[Row]) -> None:
    for result in results:
        test_label = f"{result.table_name}.{result.column_name} {result.test_name}"
        print(
            f"{result.status}  {test_label}: {result.failures} in {result.rows_checked}"
        )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    parser = argparse.ArgumentParser(
        prog="clickweave", description="Web analytics on Apache Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    shards, warehouse, selection, date_range, output, dictionary = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    shards.add_argument(
        "--shards",
        required=True,
        help="the folder of the table_suffix=yyyyMMdd folders",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the core tables"
    )
    selection.add_argument("--select", choices=TABLE_SELECTIONS, default="all")
    date_range.add_argument(
        "--start-date",
        type=date.fromisoformat,
        default=RunConfig.start_date,
        help="the first shard to use",
    )
    date_range.add_argument("--today", type=date.fromisoformat, default=now.date())
    dictionary.add_argument(
        "--dictionary",
        metavar="FILE",
        help="a data dictionary to use instead of the built-in one",
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    output.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    run = add_command("run", _cmd_run, warehouse, selection, date_range)
    run.add_argument("--shards", help="needed if sessions_grouped is selected")
    run.add_argument("--mode", type=LoadMode, choices=list(LoadMode))
    run.add_argument(
        "--execution-date",
        type=date.fromisoformat,
        help="the day that a backfill rebuilds",
    )
    run.add_argument(
        "--look-back",
        action=argparse.BooleanOptionalAction,
        help="keep sessions whole across shards",
    )
    run.add_argument("--days-per-commit", type=int)
    run.add_argument(
        "--ignore-future-days",
        action="store_true",
        help="start from the newest stored day up to today",
    )
    run.add_argument(
        "--allow-emptying",
        action="store_true",
        help="publish a full refresh even if it empties a table",
    )
    run.add_argument(
        "--checked-at", type=_parse_timestamp, help="the time of the freshness check"
    )
    run.add_argument("--name", help="give a stopped run's name to resume it")

    add_command("test", _cmd_test, warehouse, selection)
    add_command("status", _cmd_status, warehouse)

    freshness = add_command("freshness", _cmd_freshness, shards)
    freshness.add_argument("--checked-at", type=_parse_timestamp, default=now)
    freshness.add_argument("--warn-after-hours", type=float, default=WARN_AFTER_HOURS)
    freshness.add_argument("--error-after-hours", type=float, default=ERROR_AFTER_HOURS)

    load_json = add_command("load-json", _cmd_load_json, shards)
    load_json.add_argument(
        "files",
        help="a file, folder or pattern; it must hold all files of the days it covers",
    )
    load_json.add_argument(
        "--quarantine", required=True, help="the folder for rejected lines"
    )

    add_command(
        "erase", _cmd_erase, shards, warehouse, date_range, output
    ).add_argument("requests", help="a Parquet table")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--source", required=True, help="the folder of the shards, or of the live feed"
    )
    stream.add_argument(
        "--output-dir",
        required=True,
        help="the folder for this job's table and checkpoint",
    )
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without one, catch up and stop",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to read in one batch"
    )

    sql = add_command("sql", _cmd_sql, warehouse, date_range, output, dictionary)
    sql.add_argument("statement")
    sql.add_argument(
        "--shards",
        help="also offer the events of these shards, as the view staged_events",
    )

    query = add_command("query", _cmd_query, output, dictionary)
    query.add_argument("name", choices=QUERY_REGISTRY, metavar="name")
    query.add_argument(
        "--data-dir", help="the folder of web_events.parquet and the other inputs"
    )
    query.add_argument(
        "--output-dir", help="where a query that stores tables or models keeps them"
    )
    query.add_argument(
        "--warehouse",
        help="take sessions and customers from these stored tables, not from events",
    )
    query.add_argument("--start-date", type=date.fromisoformat)
    query.add_argument("--today", type=date.fromisoformat)
    query.add_argument("--cutoff", type=date.fromisoformat)

    add_command("list", _cmd_list)
    return parser
