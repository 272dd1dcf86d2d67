"""Probabilistic identity resolution: link devices with no sign-in history to known customers.

Each session yields *signals*: its ad clicks, its location, and the items and categories viewed from that location.
Each signal of an anonymous session is matched to the nearest preceding and following known customer with the same
signal. The cost is therefore linear in the number of signals, however many people share a city or a popular item.

To get labeled training data, the newest device of about half the customers is *masked* (``on_trial``) and treated
as anonymous. If it is the customer's only device, it has no correct match, just like an unknown visitor's device. The
probabilities therefore account for unknown visitors, at roughly the share of customers who have a single device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import HOUR, micros_between
from clickweave.learning.regression import fit_glm_with_prior
from clickweave.marts.identity import SESSION_ORDER
from clickweave.operators.joins import join_lookup
from clickweave.operators.ranking import top_k_per_group
from clickweave.operators.sequences import add_window_columns, order_by_time
from clickweave.storage.folders import materialize

# The session columns that signals are derived from.
SIGNAL_COLUMNS = ("gclid", "item_interactions", "country", "city")

# Placeholders that a tracker sends when the city is unknown.
UNKNOWN_CITIES = ("", "(not set)")

# A candidate's prior odds are its support divided by that of all other candidates, plus 1 for an unknown visitor.
_PRIOR_LOG_ODDS = "ln(support / (device_support - support + 1))"
PRIOR_EXAMPLES = 10

_SIGNALS = {
    "click": "gclid.id",
    "place": "array(place)",
    "category": "transform(views.item_category, category -> place || '/' || lower(category))",
    "item": "transform(views.item_id, item -> place || '/' || item)",
}
_FEATURES = (
    "ln(support)",
    "ln(device_support)",
    "log1p(hours_apart)",
    *(f"log1p({signal_type}_pointers)" for signal_type in _SIGNALS),
)


def link_devices(attributed_sessions: DataFrame) -> DataFrame:
    """Return the most likely ``customer_id`` and its ``probability`` for each anonymous device with a signal match.

    ``attributed_sessions`` must include sessions on unowned devices. The result also counts matches per signal type.
    """
    sessions = materialize(attributed_sessions.where("fpc_id IS NOT NULL"))
    pairs = materialize(
        _aggregate_evidence(_find_candidate_customers(_extract_signals(sessions)))
    )
    device_totals = pairs.groupBy("fpc_id").agg(
        F.sum("support").alias("device_support")
    )
    pairs = join_lookup(pairs, device_totals, "fpc_id")

    train_pairs = materialize(pairs.where("owner IS NOT NULL"))
    label = "owner = customer_id"
    model = fit_glm_with_prior(
        train_pairs,
        _PRIOR_LOG_ODDS,
        _FEATURES,
        label,
        "binomial",
        prior_examples=PRIOR_EXAMPLES,
    )
    scored = model.transform(pairs.where("owner IS NULL")).withColumnRenamed(
        "prediction", "probability"
    )
    best_matches = top_k_per_group(
        scored, ["fpc_id"], [F.desc("probability"), "customer_id"], 1
    )
    return best_matches.select(
        "fpc_id",
        "customer_id",
        "probability",
        *(f"{signal_type}_pointers" for signal_type in _SIGNALS),
    )


def _assign_device_roles(sessions: DataFrame) -> DataFrame:
    """Return anonymous and owned devices, flagging masked ones as ``on_trial``. Public devices are excluded."""
    devices = (
        sessions.groupBy("fpc_id", "customer_id")
        .agg(
            F.bool_or("signed_in").alias("signed_in"),
            F.min("session_start_at").alias("first_seen"),
        )
        .where("customer_id IS NOT NULL OR NOT signed_in")
    )
    latest_devices = (
        devices.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("max((first_seen, fpc_id)).fpc_id AS fpc_id"))
        .withColumn("on_trial", F.xxhash64("customer_id") % 2 == 0)
    )
    return (
        devices.select("fpc_id")
        .join(latest_devices.drop("customer_id"), "fpc_id", "left")
        .fillna(False)
    )


def _extract_signals(sessions: DataFrame) -> DataFrame:
    """Return one row per session and shared signal, with the number of distinct ``devices`` that share the signal."""
    location = F.when(
        ~F.col("city").isin(*UNKNOWN_CITIES), F.concat_ws("/", "country", "city")
    )
    map_entries = ", ".join(
        f"'{signal_type}', array_distinct(array_compact({expr}))"
        for signal_type, expr in _SIGNALS.items()
    )
    signals = materialize(
        join_lookup(sessions, _assign_device_roles(sessions), "fpc_id")
        .withColumns(
            {
                "place": location,
                "views": F.expr(
                    "filter(item_interactions, i -> i.event_name = 'view_item')"
                ),
            }
        )
        .selectExpr(
            *SESSION_ORDER,
            "customer_id AS owner",
            "on_trial",
            f"explode(map({map_entries})) AS (kind, clues)",
        )
        .withColumn("clue", F.explode("clues"))
        .drop("clues")
    )
    device_counts = signals.groupBy("kind", "clue").agg(
        F.count_distinct("fpc_id").alias("devices")
    )
    return join_lookup(signals, device_counts.where("devices > 1"), ["kind", "clue"])


def _find_candidate_customers(signals: DataFrame) -> DataFrame:
    """Match each signal on an anonymous or masked device to the nearest preceding and following known customer.

    Masked devices are hidden only from each other, so masking removes no matches from anonymous devices.
    """
    is_owned = F.isnotnull("owner")
    is_masked = F.col("on_trial")
    candidate = F.struct(
        F.col("owner").alias("customer_id"), F.col("session_start_at").alias("seen_at")
    )
    for direction, newest_first in (("before", False), ("after", True)):
        ordering = order_by_time(
            ["kind", "clue"], *SESSION_ORDER, newest_first=newest_first
        )
        nearest = {
            direction: F.when(is_owned, candidate),
            f"untried_{direction}": F.when(is_owned & ~is_masked, candidate),
        }
        signals = add_window_columns(signals, ordering, latest=nearest)
    candidates_sql = (
        "if(on_trial, array(untried_before, untried_after), array(before, after))"
    )
    return signals.where(is_masked | ~is_owned).selectExpr(
        "*", f"inline(array_compact({candidates_sql}))"
    )


def _aggregate_evidence(matches: DataFrame) -> DataFrame:
    """Aggregate matches per device and candidate customer, weighting ``support`` by inverse device frequency."""
    inverse_frequency = 1 / F.col("devices")
    return matches.groupBy("fpc_id", "owner", "customer_id").agg(
        F.sum(inverse_frequency).alias("support"),
        (F.min(F.abs(micros_between("seen_at", "session_start_at"))) / HOUR).alias(
            "hours_apart"
        ),
        *(
            F.count_if(F.col("kind") == signal_type).alias(f"{signal_type}_pointers")
            for signal_type in _SIGNALS
        ),
    )
