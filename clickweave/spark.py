"""SparkSession builders and configuration helpers."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Results do not depend on any of these settings, including the time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip whole-stage codegen when a generated method is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off-heap, and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A daily run needs more generated classes than the default 100, and would keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In memory, events and sessions take over ten times their size on disk.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("clickweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Small tasks would otherwise spend their time zeroing 64 MB pages, and small files would not be split.
        "spark.buffer.pageSize": "2m",
        "spark.sql.files.openCostInBytes": "512k",
        # Opening files costs more than writing them when partitions are small, so keep all cores writing.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # Listing a few hundred local folders on the driver is faster than starting a job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with additional SQL settings that are isolated from concurrent jobs."""
    cloned_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session to read files in tasks small enough to sort in memory and to balance across cores."""
    return clone_session(spark, _SMALL_TASK_SETTINGS)


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` bound to a cloned session with ``settings`` applied."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    cloned_session = clone_session(spark, settings)
    rows.createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
