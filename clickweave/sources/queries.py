"""Query entry points that ingest an export into daily shards."""

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources import json_lines
from clickweave.sources.inputs import DatasetLike, Dataset, read_input
from clickweave.sources.shards import Shards, compute_daily_volumes
from clickweave.storage.folders import resolve_output_folder


def shard_scan(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write the export as daily shards and report each day's volume to help detect missing shards."""
    data = Dataset.of(data)
    shards = Shards.lay_out(
        read_input(spark, data, "web_events"),
        resolve_output_folder(spark, output_dir) / "shards",
    )
    return compute_daily_volumes(shards, data.start_date, data.today)


def json_export_load(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Load a JSON Lines export into daily shards, quarantine rejected lines, and report each line's status."""
    output = resolve_output_folder(spark, output_dir)
    lines = read_input(spark, data, "export_lines")
    return json_lines.build_load_report(
        json_lines.load_lines(lines, Shards(output / "shards"), output / "quarantine")
    )
