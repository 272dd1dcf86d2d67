"""Fault injection for the full refresh: trigger three failure modes and report the published state after each attempt."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import shard_suffix
from clickweave.marts import schemas
from clickweave.marts.warehouse import DateRange, Warehouse
from clickweave.plans.daily import (
    DailyLoad,
    RefreshRejectedError,
    RunConfig,
    run_data_tests,
)
from clickweave.plans.inventory import build_table_inventory
from clickweave.sources.schemas import SESSION_EVENT
from clickweave.sources.shards import Shards
from clickweave.storage.folders import materialize, scratch_folder


class _UnreadableFileLoad(DailyLoad):
    """A load whose last shard includes an extra, corrupt file that is written to scratch space."""

    def read_events(self, first: date, last: date) -> DataFrame:
        spark = self.shards.folder.spark
        corrupt_shards = Shards(scratch_folder(spark, "spoilt"), SESSION_EVENT)
        spark.sql("SELECT 'made up for the drill: this is no Parquet file'").write.text(
            _last_shard_path(corrupt_shards, self.run)
        )
        return super().read_events(first, last).unionByName(corrupt_shards.read())


class _FailingProfileWriteLoad(DailyLoad):
    """A load whose Spark job fails while writing ``dim_customer``."""

    def build(self, name: str, days: DateRange, upstream: Warehouse) -> DataFrame:
        df = super().build(name, days, upstream)
        error_col = F.raise_error(
            F.concat(F.lit("the drill breaks this write at row "), "id")
        ).cast("string")
        failing_df = df.sparkSession.range(1, numPartitions=1).select(
            error_col.alias("customer_id")
        )
        return (
            df.unionByName(failing_df, allowMissingColumns=True)
            if name == "dim_customer"
            else df
        )


def run_publish_drill(
    shards: Shards,
    warehouse: Warehouse,
    baseline_run: RunConfig,
    current_run: RunConfig,
) -> DataFrame:
    """Refresh with ``baseline_run``, attempt ``current_run`` under three injected faults, then run it normally.

    The faults are a corrupt shard file, a write failure and an empty source. They are set up in scratch
    space, so ``shards`` is not modified.
    """
    attempts = (
        (DailyLoad, shards, baseline_run),
        (_UnreadableFileLoad, shards, current_run),
        (_FailingProfileWriteLoad, shards, current_run),
        (DailyLoad, _make_empty_shards(shards, current_run), current_run),
        (DailyLoad, shards, current_run),
    )
    published_states = []
    for attempt_number, (load_cls, source, run) in enumerate(attempts, 1):
        with suppress(RefreshRejectedError, PySparkException, Py4JJavaError):
            list(
                load_cls(
                    source, warehouse, replace(run, name=f"{run.name}-{attempt_number}")
                ).commits()
            )
            run_data_tests(warehouse)
        published_states.append(materialize(_get_published_state(warehouse)))
    return reduce(DataFrame.union, published_states)


def _make_empty_shards(shards: Shards, run: RunConfig) -> Shards:
    empty_shards = Shards(scratch_folder(shards.folder.spark, "hollow"))
    shards.read().drop(shards.partition).limit(0).write.parquet(
        _last_shard_path(empty_shards, run)
    )
    return empty_shards


def _last_shard_path(shards: Shards, run: RunConfig) -> str:
    return (shards.folder / f"{shards.partition}={shard_suffix(run.today)}").path


def _get_published_state(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    latest_attempt = warehouse.attempts()[-1]
    published_attempt = F.coalesce(
        *(
            F.when(F.col("table_name") == name, snapshot.built_by(name))
            for name in schemas.TABLES
        )
    )
    return build_table_inventory(snapshot, ()).select(
        F.lit(latest_attempt["attempt"]).alias("attempt"),
        "table_name",
        F.lit(latest_attempt["outcome"]).alias("outcome"),
        published_attempt.cast("int").alias("published_attempt"),
        "row_count",
        "transactions",
    )
