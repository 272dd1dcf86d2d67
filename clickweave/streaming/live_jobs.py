"""Streaming jobs on the live feed. All state is in built-in aggregations, which pre-aggregate before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickweave.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    micros_between,
    utc_date,
)
from clickweave.marts.identity import MAX_CUSTOMERS_PER_DEVICE
from clickweave.marts.staging import get_visitor_events
from clickweave.marts.warehouse import DatePartitionedTable
from clickweave.quality.traffic import INACTIVITY_TIMEOUT
from clickweave.sources.schemas import LIVE_EVENT
from clickweave.storage.folders import Folder, materialize
from clickweave.storage.tables import MergingTable, Table, to_ddl
from clickweave.streaming.feed import arrives_within, with_arrival_watermark
from clickweave.streaming.jobs import StreamJob, for_each_batch

# Allowed lateness for the event table and for the live reports, respectively.
DEDUP_LATENESS = 72 * HOUR
REPORT_LATENESS = HOUR

# Length and slide interval of the sliding window used to count active devices.
ACTIVE_WINDOW_DURATION = 30 * MINUTE
ACTIVE_SLIDE_DURATION = 5 * MINUTE

# An item counts as abandoned if it is not purchased within this time of being added to the cart.
PURCHASE_TIMEOUT = HOUR

# Cart additions are grouped into time buckets of this length and resolved together.
CART_BUCKET_DURATION = 10 * MINUTE


class EventDedupJob(StreamJob):
    """Deduplicate events from the feed. Rows that arrive too late go to a separate partition.

    The state holds each event's time and SHA-256 digest until any further duplicate would be too late.
    """

    def __init__(self, folder: Folder, lateness: int = DEDUP_LATENESS):
        super().__init__(
            folder,
            Table(
                folder / "live_events",
                f"{LIVE_EVENT}, too_late boolean, arrival_date date",
            ),
        )
        self.lateness = lateness

    def read(self) -> DataFrame:
        return self.table.read().where("NOT too_late").drop("too_late")

    def set_aside(self) -> DataFrame:
        """Return the rows that arrived too late, including duplicates."""
        return self.table.read().where("too_late").drop("too_late")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        payload = F.to_json(
            F.struct(*source.drop("arrived_at").columns), {"ignoreNullFields": "false"}
        )
        rows = source.withColumns(
            {
                "too_late": ~arrives_within(self.lateness),
                "arrival_date": utc_date("arrived_at"),
            }
        )
        deduplicated = (
            with_arrival_watermark(rows.where("NOT too_late"), source, self.lateness)
            .withColumn("digest", F.unhex(F.sha2(payload, 256)))
            .dropDuplicates(["event_time", "digest"])
            .select(*rows.columns)
        )
        return self._append(
            deduplicated.union(rows.where("too_late")), "too_late", "arrival_date"
        )


class DeviceOwnerJob(StreamJob):
    """Track the latest signed-in customer per device. A device with more than ``max_customers`` has no owner.

    The state has one row per device and customer, so a shared device's customers are never collected under one key.
    """

    table: MergingTable

    COLUMNS = {
        "fpc_id": "string",
        "customer_id": "string",
        "customers": "bigint",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
    }

    def __init__(self, folder: Folder, max_customers: int = MAX_CUSTOMERS_PER_DEVICE):
        super().__init__(
            folder,
            MergingTable(
                folder / "device_owners", to_ddl(self.COLUMNS), self._per_device
            ),
        )
        self.max_customers = max_customers

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        event_time = F.timestamp_micros("event_timestamp")
        links = (
            get_visitor_events(source)
            .where("fpc_id IS NOT NULL AND user_id IS NOT NULL")
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("fpc_id", F.col("user_id").alias("customer_id"))
            .agg(
                _is_new_group().cast("bigint").alias("customers"),
                F.min(event_time).alias("first_seen_at"),
                F.max(event_time).alias("last_seen_at"),
            )
        )
        return for_each_batch(links, self._store)

    def _store(self, links: DataFrame, change_id: str) -> None:
        self.table.add(materialize(self._per_device(links)), change_id)

    def _per_device(self, partials: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_seen_at", "customer_id"))
        return partials.groupBy("fpc_id").agg(
            F.when(
                F.sum("customers") <= self.max_customers, latest["customer_id"]
            ).alias("customer_id"),
            F.sum("customers").alias("customers"),
            F.min("first_seen_at").alias("first_seen_at"),
            latest["last_seen_at"].alias("last_seen_at"),
        )


class ActiveDevicesJob(StreamJob):
    """Update exact counts of active devices, events and purchases per country and sliding window every micro-batch."""

    table: DatePartitionedTable

    COLUMNS = {
        "window_start": "timestamp",
        "country": "string",
        "active_devices": "bigint",
        "events": "bigint",
        "purchases": "bigint",
    }

    def __init__(self, folder: Folder, lateness: int = REPORT_LATENESS):
        super().__init__(
            folder,
            DatePartitionedTable(folder / "active_devices", self.COLUMNS, "date"),
        )
        self.lateness = lateness

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # Each window has one group per device, counted when first seen, plus a null-device group for the totals.
        groups = (
            _get_on_time_events(source, self.lateness)
            .withColumn(
                "fpc_id", F.expr("explode(array_distinct(array(NULL, fpc_id)))")
            )
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(
                F.window(
                    "event_time",
                    format_interval(ACTIVE_WINDOW_DURATION),
                    format_interval(ACTIVE_SLIDE_DURATION),
                ),
                F.lower("geo.country").alias("country"),
                "fpc_id",
            )
            .agg(_is_new_group().alias("is_new"), *_event_counts())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "active_devices": F.expr("int(is_new AND fpc_id IS NOT NULL)"),
                }
            )
        )
        return for_each_batch(groups, self._store)

    def _store(self, groups: DataFrame, change_id: str) -> None:
        keys = ["window_start", "country"]

        def aggregate_by_window(partials: DataFrame) -> DataFrame:
            running_totals = (
                F.max(name).alias(name) for name in ("events", "purchases")
            )
            windows = partials.groupBy(*keys).agg(
                F.sum("active_devices").alias("active_devices"), *running_totals
            )
            return windows.withColumn("date", utc_date("window_start"))

        updates = materialize(aggregate_by_window(groups))
        self.table.upsert(
            change_id,
            updates,
            keys,
            lambda existing, new: aggregate_by_window(existing.unionByName(new)),
        )


class VisitWindowsJob(StreamJob):
    """Sessionize each device's events into visits, split by more than ``gap`` of inactivity.

    A visit is appended once no on-time event can extend it.
    """

    def __init__(
        self,
        folder: Folder,
        gap: int = INACTIVITY_TIMEOUT,
        lateness: int = REPORT_LATENESS,
    ):
        schema = "fpc_id string, started_at timestamp, ended_at timestamp, events bigint, purchases bigint, date date"
        super().__init__(folder, Table(folder / "visits", schema))
        self.gap, self.lateness = gap, lateness

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        event_time = F.timestamp_micros("event_timestamp")
        visits = (
            _get_on_time_events(source, self.lateness)
            .where("fpc_id IS NOT NULL")
            .groupBy(
                "fpc_id", F.session_window("event_time", format_interval(self.gap))
            )
            .agg(
                F.min(event_time).alias("started_at"),
                F.max(event_time).alias("ended_at"),
                *_event_counts(),
            )
        )
        return self._append(
            visits.drop("session_window").withColumn("date", utc_date("started_at")),
            "date",
        )


class CartOutcomesJob(StreamJob):
    """Append each cart addition's final outcome: purchased on the same device within ``timeout``, or abandoned.

    A stream-stream join would pair every addition with every purchase of the item on a high-volume device.
    Instead, additions are grouped into time buckets. The state keeps all purchases within the bucket, but only
    the first purchase in the ``timeout`` period after it.
    """

    def __init__(
        self,
        folder: Folder,
        timeout: int = PURCHASE_TIMEOUT,
        lateness: int = REPORT_LATENESS,
    ):
        schema = "fpc_id string, added_at timestamp, item_id string, purchased_at timestamp, abandoned boolean"
        super().__init__(
            folder, Table(folder / "cart_outcomes", f"{schema}, date date")
        )
        self.wait, self.lateness = timeout, lateness

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # An addition's position in the merged timeline, minus the additions before it, indexes its next purchase.
        timeline = "sort_array(transform(additions, t -> (t, 0 AS kind)) || transform(purchases, t -> (t, 1 AS kind)))"
        positions = f"array_compact(transform({timeline}, (entry, place) -> if(entry.kind = 0, place, NULL)))"
        next_purchases = f"transform({positions}, (place, number) -> coalesce(get(purchases, place - number), later))"
        within_timeout = micros_between("added_at", "purchased_at") <= self.wait
        outcomes = (
            self._slices(source)
            .withColumn("next", F.expr(next_purchases))
            .selectExpr(
                "fpc_id",
                "item_id",
                "inline(arrays_zip(additions, next)) AS (added_at, purchased_at)",
            )
            .withColumn("purchased_at", F.when(within_timeout, F.col("purchased_at")))
            .withColumns(
                {"abandoned": F.isnull("purchased_at"), "date": utc_date("added_at")}
            )
        )
        return self._append(outcomes, "date")

    def _slices(self, source: DataFrame) -> DataFrame:
        """Collect sorted ``additions`` and ``purchases`` timestamps per device, item and time bucket.

        ``later`` is the time of the first purchase after the bucket.
        """
        is_purchase = F.col("event_name") == "purchase"
        event_time = F.timestamp_micros("event_timestamp")
        item_ids = F.when(is_purchase, F.col("items.item_id")).otherwise(
            F.slice("items.item_id", 1, 1)
        )
        in_bucket = micros_between("window.start", event_time) < CART_BUCKET_DURATION
        return (
            _get_on_time_events(source, self.lateness)
            .where("fpc_id IS NOT NULL AND event_name IN ('add_to_cart', 'purchase')")
            .withColumn("item_id", F.explode(F.array_compact(item_ids)))
            .withColumn(
                "window",
                F.window(
                    "event_time",
                    format_interval(CART_BUCKET_DURATION + self.wait),
                    format_interval(CART_BUCKET_DURATION),
                ),
            )
            .where(is_purchase | in_bucket)
            .groupBy("window", "fpc_id", "item_id")
            .agg(
                F.sort_array(F.collect_set(F.when(~is_purchase, event_time))).alias(
                    "additions"
                ),
                F.sort_array(
                    F.collect_set(F.when(is_purchase & in_bucket, event_time))
                ).alias("purchases"),
                F.min(F.when(~in_bucket, event_time)).alias("later"),
            )
        )


def _get_on_time_events(feed: DataFrame, lateness: int) -> DataFrame:
    return with_arrival_watermark(
        get_visitor_events(feed).where(arrives_within(lateness)), feed, lateness
    )


def _event_counts() -> tuple[Column, Column]:
    return F.count("*").alias("events"), F.count_if(
        F.col("event_name") == "purchase"
    ).alias("purchases")


def _is_new_group() -> Column:
    """Return whether an updated group first appeared in the current micro-batch.

    ``batch_time`` is the micro-batch timestamp, which is checkpointed, so the result is stable across retries.
    """
    return F.min("batch_time") == F.max("batch_time")
