"""Audits of the raw export: broken tracking, duplicate events, late-arriving rows and split sessions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import shard_date, utc_date
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize

# Size in 64-bit words of the Bloom filter that flags duplicate candidates. It does not grow with the event count.
_FILTER_WORDS = 1 << 19


def profile_params(events: DataFrame) -> DataFrame:
    """Profile the frequency and value types of each parameter, per event name."""
    # Flag each event's first parameter and each key's first occurrence within an event. Counting these flags
    # counts events without needing an event ID, and yields the totals per event name in the same scan.
    params = events.selectExpr(
        "event_name",
        "event_params.key AS keys",
        "posexplode_outer(event_params) AS (place, entry)",
    ).selectExpr(
        "event_name",
        "entry.key AS param_key",
        "entry.value.*",
        "zeroifnull(place) = 0 AS opens_event",
        "array_position(keys, entry.key) = place + 1 AS opens_key",
        "array_contains(slice(keys, place + 2, array_size(keys)), entry.key) AS comes_again",
    )
    by_value = params.groupBy("event_name", "param_key", "string_value").agg(
        F.count_if("opens_event").alias("opened_events"),
        F.count_if("opens_key").alias("events"),
        F.expr("count_if(opens_key AND comes_again) AS repeated_events"),
        *(
            F.count(f"{value_type}_value").alias(f"{value_type}_values")
            for value_type in ("string", "int", "double")
        ),
    )
    count_columns = (
        "opened_events",
        "events",
        "repeated_events",
        "string_values",
        "int_values",
        "double_values",
    )
    by_key = materialize(
        by_value.groupBy("event_name", "param_key").agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count("string_value").alias("distinct_strings"),
            F.max(F.length("string_value")).alias("max_length"),
        )
    )
    totals = by_key.groupBy("event_name").agg(
        F.sum("opened_events").alias("all_events")
    )
    return join_lookup(
        by_key.where("param_key IS NOT NULL"), totals, "event_name"
    ).selectExpr(
        "event_name",
        "param_key",
        "events",
        "repeated_events",
        "events / all_events AS coverage",
        "string_values",
        "int_values",
        "double_values",
        "distinct_strings",
        "max_length",
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping each in its earliest shard with its occurrence count in ``copies``.

    Events have no ID, so rows are compared on every other column. The comparison uses actual values
    rather than a hash, so a collision can never merge different events. Existing ``copies`` counts are
    summed, so the job can be rerun on its own output.

    Only duplicate candidates (rows that may share device, timestamp and event name) are shuffled.
    ``events`` is scanned three times, so it should be materialized.
    """
    copies = F.col("copies") if "copies" in events.columns else F.lit(1)
    columns = events.drop("copies").columns
    # Put the timestamp first so Spark's sort can resolve almost every comparison on a single numeric value.
    dedup_columns = sorted(
        set(columns) - {"table_suffix"},
        key=lambda name: (name != "event_timestamp", name),
    )
    unique_events, candidates = _split_duplicate_candidates(
        events.withColumn("copies", copies)
    )
    deduplicated = candidates.groupBy(*dedup_columns).agg(
        F.min("table_suffix").alias("table_suffix"), F.expr("sum(copies) copies")
    )
    return unique_events.unionByName(
        deduplicated.hint("rebalance", "table_suffix")
    ).select(*columns, "copies")


def _split_duplicate_candidates(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into unique rows and duplicate candidates. A saturated Bloom filter only adds false positives."""
    digest = F.xxhash64("user_pseudo_id", "event_timestamp", "event_name")
    word_index = F.expr(f"pmod(_digest, {_FILTER_WORDS})").alias("_word")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    hashed = events.withColumn("_digest", digest)
    duplicate_digests = hashed.groupBy("_digest").count().where("count > 1")
    bloom_filter = materialize(
        duplicate_digests.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_marks"))
    )
    joined = hashed.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = F.zeroifnull("_marks").bitwiseAND(bit_mask) == bit_mask
    return joined.where(~is_candidate).select(*events.columns), joined.where(
        is_candidate
    ).select(*events.columns)


def lateness(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Count the staged events of each named batch by shard and by lag in days from UTC event date to shard date."""
    labelled = (
        events.withColumn("delivery", F.lit(name)) for name, events in batches.items()
    )
    event_date = utc_date(F.timestamp_micros("event_timestamp")).alias("event_date")
    counts = (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("table_suffix", "delivery", event_date)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.expr("count_if(event_name = 'purchase') AS purchases"),
        )
    )
    # Each shard now has one row per batch and event date, so the window partitions stay small.
    shard_total = F.sum("events").over(Window.partitionBy("table_suffix"))
    return counts.select(
        "table_suffix",
        "delivery",
        F.datediff(shard_date("table_suffix"), "event_date").alias("lag_days"),
        "events",
        "sessions",
        "purchases",
        (F.col("events") / shard_total).alias("share"),
    ).where("lag_days IS NOT NULL")


def find_cross_shard_sessions(staged: DataFrame) -> DataFrame:
    """Find sessions that span multiple shards, and count their events and purchases outside the first shard."""
    per_shard = (
        staged.where("session_id IS NOT NULL")
        .groupBy("session_id", "table_suffix")
        .agg(
            F.min("event_timestamp").alias("first_micros"),
            F.max("event_timestamp").alias("last_micros"),
            F.count("*").alias("events"),
            F.expr("count_if(event_name = 'purchase') AS purchases"),
        )
    )
    per_session = per_shard.groupBy("session_id").agg(
        F.min("table_suffix").alias("first_shard"),
        F.max("table_suffix").alias("last_shard"),
        F.count("*").alias("shards"),
        F.timestamp_micros(F.min("first_micros")).alias("session_start_at"),
        F.timestamp_micros(F.max("last_micros")).alias("session_end_at"),
        F.sum("events").alias("events"),
        (F.sum("events") - F.min_by("events", "table_suffix")).alias("events_outside"),
        (F.sum("purchases") - F.min_by("purchases", "table_suffix")).alias(
            "purchases_outside"
        ),
    )
    crosses_midnight = utc_date("session_start_at") != utc_date("session_end_at")
    return per_session.where("shards > 1").withColumn(
        "crosses_midnight", crosses_midnight
    )
