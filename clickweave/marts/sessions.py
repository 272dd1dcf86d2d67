"""Session aggregation: one row per device and logged session number.

Null ids also form groups, so session keys can be heavily skewed: all events without consent share one, as do
all events that a server-side relay sends without a session number. A large session's events are never
collected into one row. Instead, each session has a *summary* in which every column is mergeable: scalars by
min, max or sum, and lists by keeping their latest entries. Spark partially aggregates within each task before
the shuffle, and stored summaries can be updated incrementally without rereading earlier events.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.channels import channel_grouping
from clickweave.functions.params import first_item_field, param_int, param_string
from clickweave.marts import schemas
from clickweave.operators.joins import join_null_safe
from clickweave.operators.ranking import MAX_LIST_SIZE, latest_per_id, top_k_per_group
from clickweave.storage.folders import materialize

SESSION_KEY = ("fpc_id", "session_id")

ID_LISTS = ("customer_id", "gclid", "transaction_id")
INTERACTIONS = "item_interactions"
LISTS = (*ID_LISTS, INTERACTIONS)

# Events that can determine a session's channel, and events that count as item interactions.
CHANNEL_EVENTS = ("page_view", "user_engagement", "scroll")
INTERACTION_EVENTS = ("view_item", "add_to_cart")

# Session columns that are the lower-cased value of an export field.
LOWERCASE_FIELDS = {
    "user_source": "traffic_source.source",
    "user_medium": "traffic_source.medium",
    "user_campaign": "traffic_source.name",
    "os": "device.operating_system",
    "browser": "device.web_info.browser",
    "country": "geo.country",
    "city": "geo.city",
}

_CHANNEL_FIELDS = ("source", "medium", "campaign")
_ITEM_FIELDS = ("item_id", "item_category")
_INTERACTION_FIELDS = ("event_timestamp", "event_name", *_ITEM_FIELDS)

# Sessions are exploded into parts before shuffling: one row per list entry, plus one for the scalar columns.
_PART_FIELDS = ("time", "id", *_ITEM_FIELDS)
_SCALARS = "singles"

# Maximum number of events whose list entries are collected into one row.
EVENTS_PER_CHUNK = 10_000
# The equivalent limit when the hot devices are unknown and every session has to be chunked.
EVENTS_PER_BATCH = 250_000

# Aggregate function used for each scalar column when merging a session's summaries.
_MERGE_AGGREGATES = {
    **dict.fromkeys(("session_start_at", "first_hit"), "min"),
    **dict.fromkeys(
        ("session_engaged", "session_engagement_time", "user_first_touch_at", "device"),
        "max",
    ),
    **dict.fromkeys((*LOWERCASE_FIELDS, *LISTS), "max"),
    **dict.fromkeys(
        ("newsletter_subscription", "transactions", "transaction_value"), "sum"
    ),
}


def group_sessions(
    staged_df: DataFrame, whole_lists: Sequence[str] = LISTS
) -> DataFrame:
    """Build ``sessions_grouped`` from staged events. See ``summarize_sessions`` for ``whole_lists``."""
    return add_derived_columns(summarize_sessions(staged_df, whole_lists)).selectExpr(
        *schemas.SESSIONS_GROUPED
    )


def group_stored_sessions(
    staged_df: DataFrame, events: DataFrame, piece_size: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Return the same rows as ``group_sessions``, computed with ``summarize_stored_events``."""
    return add_derived_columns(
        summarize_stored_events(staged_df, events, piece_size)
    ).selectExpr(*schemas.SESSIONS_GROUPED)


def session_facts(grouped_df: DataFrame) -> DataFrame:
    """Build ``fct_sessions`` by flattening and classifying each grouped session's first channel."""
    return add_channel_grouping(grouped_df).selectExpr(*schemas.FCT_SESSIONS)


def summarize_sessions(
    staged_df: DataFrame,
    whole_lists: Sequence[str] = LISTS,
    least: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute one mergeable summary per session in a single pass over the events.

    Lists named in ``whole_lists`` keep their latest ``MAX_LIST_SIZE`` entries. The others keep only their
    latest entry, which is enough for most reports and avoids ranking and an extra shuffle.
    ``least`` maps extra column names to expressions, each aggregated to its minimum per session.
    """
    entries = {name: _list_entry(name) for name in LISTS if name not in whole_lists}
    latest_only = {
        name: F.when(entry.isNotNull(), F.array(entry))
        for name, entry in entries.items()
    }
    scalars = {**_scalar_columns(), **latest_only, **(least or {})}
    if whole_lists:
        merged_df = _merge_parts(
            _explode_events(staged_df, scalars, whole_lists), list(scalars), whole_lists
        )
    else:
        merged_df = (
            staged_df.withColumns(scalars)
            .groupBy(*SESSION_KEY)
            .agg(*map(_merge_expr, scalars))
        )
    return merged_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in latest_only}
    )


def extract_event_values(staged_df: DataFrame) -> DataFrame:
    """Extract each event's session scalars and at most one entry per list. Supports streaming DataFrames.

    Exploding a single-element array keeps the codegen methods short, as in ``_explode_events``.
    """
    scalars = _scalar_columns()
    exploded_df = staged_df.withColumns(scalars).withColumn(
        "once", F.explode(F.lit([1]))
    )
    return exploded_df.select(
        *SESSION_KEY, *scalars, *(_list_entry(name).alias(name) for name in LISTS)
    )


def summarize_stored_events(
    staged_df: DataFrame, events: DataFrame, piece_size: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Return the same rows as ``summarize_sessions``, with one shuffle instead of three for most sessions.

    ``staged_df`` must derive from the stored ``events``, whose device column alone identifies hot devices (over
    ``piece_size`` events). Only their sessions can be large, so only those are summarized in chunks and merged.
    """
    device_counts_df = events.groupBy(F.col("user_pseudo_id").alias("fpc_id")).count()
    hot_devices_df = materialize(
        device_counts_df.where(F.col("count") > piece_size).selectExpr(
            "fpc_id", "true AS busy"
        )
    )
    values_df = join_null_safe(
        extract_event_values(staged_df), hot_devices_df, ["fpc_id"], "left"
    )
    summaries = _summarize_chunks(
        values_df, F.when(F.col("busy"), _batch_number(piece_size))
    )
    if not hot_devices_df.isEmpty():
        summaries = summaries.where("busy IS NULL").unionByName(
            merge_summaries(summaries.where("busy"))
        )
    return summaries.drop("busy")


def summarize_event_values(
    values_df: DataFrame, piece_size: int = EVENTS_PER_BATCH
) -> DataFrame:
    """Return the same rows as ``summarize_sessions`` from one scan of the ``extract_event_values`` output.

    A partial summary is materialized per session and batch of ``piece_size`` rows, so the result is cheap to reread.
    Only sessions spanning several batches are merged. Event order does not affect the result, but time-ordered
    input leaves few sessions to merge.
    """
    partials_df = materialize(_summarize_chunks(values_df, _batch_number(piece_size)))
    split_keys_df = materialize(
        partials_df.groupBy(*SESSION_KEY).count().where("count > 1").drop("count")
    )
    if split_keys_df.isEmpty():
        return partials_df
    complete_df, split_df = (
        join_null_safe(partials_df, split_keys_df, SESSION_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return complete_df.unionByName(materialize(merge_summaries(split_df)))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each session's summaries into one. Caller-defined columns are aggregated with ``min``."""
    scalars = [name for name in summaries.columns if name not in (*SESSION_KEY, *LISTS)]
    return _merge_parts(_explode_summaries(summaries), scalars, LISTS)


def add_derived_columns(summaries: DataFrame) -> DataFrame:
    """Add ``session_channel`` and ``user_channel_grouping`` to fully merged summaries."""
    return summaries.withColumns(
        {
            "session_channel": F.col("first_hit").dropFields("event_timestamp"),
            "user_channel_grouping": channel_grouping(
                "user_source", "user_medium", "user_campaign"
            ),
        }
    )


def add_channel_grouping(grouped_df: DataFrame) -> DataFrame:
    """Flatten ``session_channel`` into columns and derive ``session_channel_grouping`` from them."""
    fields = {
        f"session_{field}": F.col("session_channel")[field] for field in _CHANNEL_FIELDS
    }
    return grouped_df.withColumns(fields).withColumn(
        "session_channel_grouping", channel_grouping(*fields)
    )


def get_first_channels(
    staged_df: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Return the source, medium and campaign of each group's earliest channel event without ``ignore_referrer``."""
    first_hits_df = staged_df.groupBy(*keys).agg(
        F.min(channel_candidate()).alias("hit")
    )
    fields = (f"hit.{field}" for field in _CHANNEL_FIELDS)
    return first_hits_df.select(
        *keys, *fields, F.isnotnull("hit").alias("has_candidate")
    )


def rank_identifiers(staged_df: DataFrame, cap: int = MAX_LIST_SIZE) -> DataFrame:
    """Return each session's latest customer, ad click and transaction ids, one row per id."""
    ids_df = (
        staged_df.select(
            *SESSION_KEY, *(_list_entry(name).alias(name) for name in ID_LISTS)
        )
        .unpivot(list(SESSION_KEY), list(ID_LISTS), "id_type", "entry")
        .where(F.isnotnull("entry"))
        .select(*SESSION_KEY, "id_type", "entry.*")
    )
    ranked_df = latest_per_id(ids_df, [*SESSION_KEY, "id_type"], cap)
    return ranked_df.select(*SESSION_KEY, "id_type", "position", "id", "timestamp")


def rank_interactions(staged_df: DataFrame, cap: int = MAX_LIST_SIZE) -> DataFrame:
    """Return each session's latest item views and cart additions, one row per event."""
    interactions_df = (
        staged_df.where(F.col("event_name").isin(*INTERACTION_EVENTS))
        .select(*SESSION_KEY, _list_entry(INTERACTIONS).alias("entry"))
        .select(*SESSION_KEY, "entry.*")
    )
    ranked_df = top_k_per_group(
        interactions_df, SESSION_KEY, list(map(F.desc, _INTERACTION_FIELDS)), cap
    )
    return ranked_df.select(*SESSION_KEY, "position", *_INTERACTION_FIELDS)


def channel_candidate() -> Column:
    """Build an event's channel struct, or null if ineligible. A session uses the minimum, even if it is untagged."""
    is_eligible = (
        F.col("event_name").isin(*CHANNEL_EVENTS)
        & param_int("ignore_referrer").isNull()
    )
    tags = (F.lower(param_string(field)).alias(field) for field in _CHANNEL_FIELDS)
    return F.when(is_eligible, F.struct("event_timestamp", *tags))


def latest_id(id_list: str) -> Column:
    """Return the latest id in one of a session's id lists, or null."""
    return F.get(id_list, 0)["id"]


def viewed_items() -> Column:
    """Return the distinct, non-null ids of the items viewed in a session."""
    views = F.filter(INTERACTIONS, lambda entry: entry["event_name"] == "view_item")
    return F.array_distinct(F.array_compact(views["item_id"]))


def _scalar_columns() -> dict[str, Column]:
    event_name = F.col("event_name")
    engaged = param_string("session_engaged")
    # A failed try_cast costs an exception per row, so exclude non-numeric strings such as "true" first.
    engaged_number = F.when(
        engaged.rlike(r"^\s*[+-]?[0-9]+\s*$"), engaged.try_cast("bigint")
    )
    return {
        "session_start_at": F.timestamp_micros("event_timestamp"),
        "first_hit": channel_candidate(),
        "session_engaged": F.coalesce(engaged_number, F.lit(0)),
        "session_engagement_time": param_int("engagement_time_msec") / 1000,
        "user_first_touch_at": F.timestamp_micros("user_first_touch_timestamp"),
        "device": F.col("device.category"),
        **{column: F.lower(field) for column, field in LOWERCASE_FIELDS.items()},
        "newsletter_subscription": (event_name == "newsletter_subscribe").cast(
            "bigint"
        ),
        "transactions": (event_name == "purchase").cast("bigint"),
        "transaction_value": F.col("ecommerce.purchase_revenue"),
    }


def _entry_id(list_name: str) -> Column:
    """Return the id that an event adds to a list, or null if none. Interactions use the event name as their id."""
    event_name = F.col("event_name")
    match list_name:
        case "customer_id":
            return F.col("user_id")
        case "gclid":
            return F.when(event_name == "page_view", param_string("gclid"))
        case "transaction_id":
            return F.col("ecommerce.transaction_id")
        case "item_interactions":
            return F.when(event_name.isin(*INTERACTION_EVENTS), event_name)
    raise ValueError(f"unknown list '{list_name}': choose from {', '.join(LISTS)}")


def _list_entry(name: str) -> Column:
    """Build an event's entry for a session list, or null if it has none. Entries sort by timestamp first."""
    entry_id = _entry_id(name)
    return F.when(
        entry_id.isNotNull(),
        _build_entry(name, F.col("event_timestamp"), entry_id, first_item_field),
    )


def _build_entry(
    name: str, time: Column, entry_id: Column, item: Callable[[str], Column]
) -> Column:
    if name in ID_LISTS:
        return F.struct(
            F.timestamp_micros(time).alias("timestamp"), entry_id.alias("id")
        )
    item_fields = (item(field).alias(field) for field in _ITEM_FIELDS)
    return F.struct(
        time.alias("event_timestamp"), entry_id.alias("event_name"), *item_fields
    )


def _batch_number(size: int) -> Column:
    """Return a batch id shared by at most ``size`` consecutive rows of a partition."""
    return F.expr(f"monotonically_increasing_id() div {size}")


def _summarize_chunks(values_df: DataFrame, piece: Column) -> DataFrame:
    """Compute one summary per session and chunk. The chunk id ``piece`` must split up large sessions."""
    scalars = [name for name in values_df.columns if name not in (*SESSION_KEY, *LISTS)]
    aggregated_df = (
        values_df.withColumn("piece", piece)
        .groupBy(*SESSION_KEY, "piece")
        .agg(
            *map(_merge_expr, scalars),
            *(
                F.sort_array(F.collect_list(name), asc=False).alias(name)
                for name in LISTS
            ),
        )
    )

    def deduplicate_ids(name: str) -> Column:
        ids = F.slice(F.array_distinct(f"{name}.id"), 1, MAX_LIST_SIZE)
        return F.transform(
            ids,
            lambda entry_id: F.get(
                name, F.array_position(f"{name}.id", entry_id).cast("int") - 1
            ),
        )

    capped_lists = {name: deduplicate_ids(name) for name in ID_LISTS} | {
        INTERACTIONS: F.slice(INTERACTIONS, 1, MAX_LIST_SIZE)
    }
    return aggregated_df.withColumns(capped_lists).drop("piece")


def _explode_events(
    staged_df: DataFrame, scalars: Mapping[str, Column], list_names: Sequence[str]
) -> DataFrame:
    """Explode each event into one row for its ``scalars`` and one per entry that it adds to the named lists.

    Spark generates separate methods for the work before and after the explode. Scalars are computed before
    and list entries after, because a single method doing both would be too large for the JVM to JIT-compile.
    """
    part = F.col("part")
    fields = {
        "time": F.col("event_timestamp"),
        "id": F.coalesce(
            *(F.when(part == name, _entry_id(name)) for name in list_names)
        ),
        **{
            field: F.when(part == INTERACTIONS, first_item_field(field))
            for field in _ITEM_FIELDS
        },
    }
    parts_df = staged_df.withColumns(scalars).withColumn(
        "part", F.explode(F.lit([_SCALARS, *list_names]))
    )
    return parts_df.withColumns(fields).where((part == _SCALARS) | F.isnotnull("id"))


def _explode_summaries(summaries: DataFrame) -> DataFrame:
    """Explode each summary into one row for its scalars and one per list entry."""
    interaction_sql = ", ".join(f"e.{field}" for field in _INTERACTION_FIELDS)
    part_exprs = (
        f"array(('{_SCALARS}', 0L, '', '', ''))",
        *(
            f"transform({name}, e -> ('{name}', unix_micros(e.timestamp), e.id, '', ''))"
            for name in ID_LISTS
        ),
        f"transform({INTERACTIONS}, e -> ('{INTERACTIONS}', {interaction_sql}))",
    )
    schema = "array<struct<part: string, time: bigint, id: string, item_id: string, item_category: string>>"
    return summaries.select(
        "*", F.inline(F.concat(*(F.expr(expr).cast(schema) for expr in part_exprs)))
    )


def _merge_expr(name: str) -> Column:
    return F.expr(f"{_MERGE_AGGREGATES.get(name, 'min')}({name}) AS {name}")


def _merge_parts(
    parts_df: DataFrame, scalars: Sequence[str], list_names: Sequence[str]
) -> DataFrame:
    """Aggregate each session's parts into one row of ``scalars`` and at most ``MAX_LIST_SIZE`` entries per list.

    Each list entry is a separate row, so the first shuffle distributes even a skewed session across all tasks,
    and the window group limit bounds the rows that each task sends to the second.
    """
    scalar_exprs = (
        f"if(part = '{_SCALARS}', {name}, NULL) AS {name}" for name in scalars
    )
    merge_exprs = [_merge_expr(name) for name in scalars]
    # Deduplicate ids, keeping the latest time. Duplicate interactions must be preserved, so track their count.
    interaction_time = F.when(F.col("part") == INTERACTIONS, F.col("time")).alias(
        "own_time"
    )
    distinct_df = (
        parts_df.selectExpr(*SESSION_KEY, "part", *_PART_FIELDS, *scalar_exprs)
        .groupBy(*SESSION_KEY, "part", interaction_time, "id", *_ITEM_FIELDS)
        .agg(F.max("time").alias("time"), F.count("*").alias("copies"), *merge_exprs)
    )
    latest_df = top_k_per_group(
        distinct_df,
        [*SESSION_KEY, "part"],
        list(map(F.desc, _PART_FIELDS)),
        MAX_LIST_SIZE,
    )
    return latest_df.groupBy(*SESSION_KEY).agg(
        *merge_exprs, *map(_collect_entries, list_names)
    )


def _collect_entries(name: str) -> Column:
    """Collect the retained entries of one list into an array, newest first."""
    is_in_list = F.col("part") == name
    entry = _build_entry(name, F.col("time"), F.col("id"), F.col)
    if name in ID_LISTS:
        entries = F.collect_list(F.when(is_in_list, entry))
    else:
        copies = F.array_repeat(
            entry, F.least("copies", F.lit(MAX_LIST_SIZE)).cast("int")
        )
        entries = F.flatten(F.collect_list(F.when(is_in_list, copies)))
    return F.slice(F.sort_array(entries, asc=False), 1, MAX_LIST_SIZE).alias(name)
