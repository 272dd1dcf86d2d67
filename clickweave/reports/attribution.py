"""Cross-device attribution of purchases to marketing channels."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.channels import DIRECT
from clickweave.functions.times import DAY, HOUR, micros_between
from clickweave.operators.sequences import add_window_columns, order_by_time

# Lookback window for last non-direct attribution, and half-life for time-decay attribution.
ATTRIBUTION_WINDOW = 90 * DAY
DECAY_HALF_LIFE = 7 * DAY

# The position-based model gives this weight to both the first and last touchpoint; the others share the rest.
ENDPOINT_WEIGHT = 0.4

# Removal effects below this are rounding noise.
MIN_REMOVAL_EFFECT = 1e-9

_TOUCH_ORDER = ("session_start_at", "session_id")


def build_touchpoints(attributed_sessions: DataFrame) -> DataFrame:
    """Convert sessions to touchpoints keyed by ``visitor``: the device's owner, or the device if it has none.

    ``attributed_sessions`` must include sessions on unowned devices. Sessions with a null id are dropped.
    """
    return attributed_sessions.where("session_id IS NOT NULL").selectExpr(
        "*",
        "coalesce('c:' || customer_id, 'd:' || fpc_id) AS visitor",
        "session_channel_grouping AS channel",
        "transactions > 0 AS converted",
        "if(transactions > 0, zeroifnull(transaction_value), 0) AS revenue",
    )


def attribute_last_non_direct(
    touchpoints: DataFrame, lookback: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each session to the visitor's last non-direct touchpoint within ``lookback``, or else to itself."""
    current_touchpoint = F.struct(*_TOUCH_ORDER, "channel", "session_campaign")
    non_direct_cols = {"origin": F.when(F.col("channel") != DIRECT, current_touchpoint)}
    within_lookback = (
        micros_between("origin.session_start_at", "session_start_at") <= lookback
    )
    return (
        add_window_columns(
            touchpoints,
            order_by_time(["visitor"], *_TOUCH_ORDER),
            latest=non_direct_cols,
        )
        .withColumn(
            "credited",
            F.when(within_lookback, F.col("origin")).otherwise(current_touchpoint),
        )
        .selectExpr(
            "session_id",
            "channel AS session_channel",
            "credited.session_id AS credited_session_id",
            "credited.channel AS credited_channel",
            "credited.session_campaign AS credited_campaign",
            "transactions",
        )
    )


def build_journeys(
    touchpoints: DataFrame, *, collapse_repeats: bool = False
) -> DataFrame:
    """Split each visitor's touchpoints into journeys, starting a new one after every purchase.

    ``collapse_repeats`` merges consecutive touchpoints of the same channel into one step. Paths are built per
    time slice and then concatenated, so no task collects all touchpoints of a long journey, only its path strings.
    """
    sequenced = add_window_columns(
        touchpoints,
        order_by_time(["visitor"], *_TOUCH_ORDER),
        totals={"purchases": F.col("converted").cast("int")},
        previous={"came_from": F.when(~F.col("converted"), F.col("channel"))},
        slice_as="slice",
    )
    is_step = (
        ~F.col("came_from").eqNullSafe(F.col("channel"))
        if collapse_repeats
        else F.lit(True)
    )
    steps = F.sort_array(
        F.collect_list(F.when(is_step, F.struct(*_TOUCH_ORDER, "channel")))
    )
    segments = sequenced.groupBy(
        "visitor", F.expr("purchases - int(converted) + 1 AS journey_number"), "slice"
    ).agg(
        F.max("converted").alias("converted"),
        F.count("*").alias("touches"),
        F.array_join(steps["channel"], ">").alias("path"),
        F.min("session_start_at").alias("started_at"),
        F.max("session_start_at").alias("ended_at"),
        F.sum("revenue").alias("revenue"),
    )
    return segments.groupBy("visitor", "journey_number").agg(
        F.max("converted").alias("converted"),
        F.sum("touches").alias("touches"),
        F.expr(
            "array_join(sort_array(collect_list((slice, path)) FILTER (WHERE path <> '')).path, '>') AS path"
        ),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("revenue").alias("revenue"),
    )


def compute_path_performance(touchpoints: DataFrame) -> DataFrame:
    """Compute the conversion rate and average time to conversion for each channel path."""
    hours_to_convert = F.when(
        F.col("converted"), micros_between("started_at", "ended_at") / HOUR
    )
    return (
        build_journeys(touchpoints, collapse_repeats=True)
        .groupBy("path")
        .agg(
            F.expr("regexp_count(path, '>') + 1 AS steps"),
            F.count("*").alias("journeys"),
            F.count_distinct("visitor").alias("visitors"),
            F.count_if("converted").alias("conversions"),
            F.expr("count_if(converted) / count(*) AS conversion_rate"),
            F.sum("revenue").alias("revenue"),
            F.avg(hours_to_convert).alias("avg_hours"),
        )
    )


def compute_rule_based_attribution(touchpoints: DataFrame) -> DataFrame:
    """Compute conversions and revenue per channel under six rule-based attribution models."""
    conversion_cols = {
        "goal": F.when(F.col("converted"), F.struct(*_TOUCH_ORDER, "revenue"))
    }
    with_next_conversion = add_window_columns(
        touchpoints,
        order_by_time(["visitor"], *_TOUCH_ORDER, newest_first=True),
        latest=conversion_cols,
    )
    half_lives = (
        micros_between("session_start_at", "goal.session_start_at") / DECAY_HALF_LIFE
    )
    per_channel = (
        with_next_conversion.where("goal IS NOT NULL")
        .groupBy(F.col("goal.session_id").alias("journey"), "channel")
        .agg(
            F.count("*").alias("touches"),
            F.sum(F.pow(0.5, half_lives)).alias("weight"),
            F.min(F.struct(*_TOUCH_ORDER)).alias("earliest"),
            F.count_if("converted").alias("closes"),
            F.max("goal.revenue").alias("revenue"),
        )
    )
    # Each journey now has one row per channel, so window partitions stay small regardless of touchpoint count.
    journey_window = Window.partitionBy("journey")
    with_journey_totals = per_channel.withColumns(
        {
            "opens": (F.col("earliest") == F.min("earliest").over(journey_window)).cast(
                "int"
            ),
            "all_touches": F.sum("touches").over(journey_window),
            "all_weight": F.sum("weight").over(journey_window),
            "channels": F.count("*").over(journey_window),
        }
    )
    middle_share = "(touches - opens - closes) / (all_touches - 2)"
    models = {
        "first": "opens",
        "last": "closes",
        "linear": "touches / all_touches",
        "position": f"""if(all_touches <= 2, touches / all_touches,
            {ENDPOINT_WEIGHT} * (opens + closes) + (1 - 2 * {ENDPOINT_WEIGHT}) * ({middle_share}))""",
        "time_decay": "weight / all_weight",
        "equal_channel": "1 / channels",
    }
    return (
        with_journey_totals.selectExpr(
            "channel",
            "revenue",
            *(f"double({rule}) AS {name}" for name, rule in models.items()),
        )
        .unpivot(["channel", "revenue"], list(models), "model", "credit")
        .groupBy("model", "channel")
        .agg(
            F.sum("credit").alias("conversions"),
            F.expr("sum(credit * revenue) AS revenue"),
        )
    )


def compute_markov_attribution(touchpoints: DataFrame) -> DataFrame:
    """Attribute conversions and revenue to channels by their removal effect in a Markov chain of touchpoints.

    Spark counts the transitions. The chain has one state per channel (at most 18), so the driver solves it exactly.
    """
    lag_cols = {"came_from": F.when(~F.col("converted"), F.col("channel"))}
    transitions = (
        add_window_columns(
            touchpoints, order_by_time(["visitor"], *_TOUCH_ORDER), previous=lag_cols
        )
        .groupBy("came_from", "channel")
        .agg(F.count("*"), F.count_if("converted"), F.sum("revenue"))
        .collect()
    )
    channels = sorted({row.channel for row in transitions})
    # State 0 is the start of a journey.
    state_index = {channel: i for i, channel in enumerate([None, *channels])}
    transition_counts = np.zeros((len(state_index), len(state_index)))
    conversions = np.zeros(len(state_index))
    revenue = 0.0
    for (
        previous_channel,
        channel,
        count,
        conversion_count,
        transition_revenue,
    ) in transitions:
        transition_counts[state_index[previous_channel], state_index[channel]] = count
        conversions[state_index[channel]] += conversion_count
        revenue += transition_revenue
    effects = _compute_removal_effects(transition_counts, conversions)
    shares = effects / (effects.sum() or 1)
    columns = (
        transition_counts.sum(axis=0)[1:].astype(int),
        effects,
        shares * conversions.sum(),
        shares * revenue,
    )
    return touchpoints.sparkSession.createDataFrame(
        list(zip(channels, *(column.tolist() for column in columns))),
        "channel string, touches bigint, removal_effect double, conversions double, revenue double",
    )


def _compute_removal_effects(
    transition_counts: np.ndarray, conversions: np.ndarray
) -> np.ndarray:
    """Return the relative drop in conversion probability from removing each state except the start state."""
    if not conversions.any():
        return np.zeros(len(transition_counts) - 1)
    outgoing_counts = transition_counts.sum(axis=0)
    outgoing_counts[0] = transition_counts[0].sum()
    identity = np.eye(len(transition_counts))

    def conversion_probability(state_mask: np.ndarray) -> float:
        return np.linalg.solve(
            identity - transition_counts * state_mask / outgoing_counts[:, None],
            conversions / outgoing_counts,
        )[0]

    baseline = conversion_probability(np.ones(len(transition_counts)))
    effects = np.array(
        [
            1 - conversion_probability(1 - removal_mask) / baseline
            for removal_mask in identity[1:]
        ]
    )
    return np.where(effects < MIN_REMOVAL_EFFECT, 0.0, effects)
