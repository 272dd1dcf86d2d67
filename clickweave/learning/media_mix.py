"""Media mix model that estimates each paid campaign's incremental revenue from daily totals, without user tracking.

Daily revenue is modelled as a baseline with trend and weekly seasonality, plus one effect per campaign. Spend has
a lagged effect (adstock, or carry-over) and diminishing returns (saturation), as in Jin et al., "Bayesian Methods
for Media Mix Modeling with Carryover and Shape Effects" (2017). The estimates are associations: they are causal
only to the extent that spend was not itself driven by demand.

In a search over many response curves, one always fits noise slightly better than the baseline. Some weeks are therefore
held out from model selection, and effects are reported only if the model significantly beats the baseline on them.
"""

import sys
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.params import is_real_transaction_id
from clickweave.functions.times import shard_date, utc_date
from clickweave.operators.ranking import top_k_per_group
from clickweave.storage.folders import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Response curve search grid: the fraction of an effect that remains after one day, and the spend at which half of
# the maximum effect is reached, as a multiple of the campaign's average spend per active day.
ADSTOCK_RATES = (0.0, 0.3, 0.5, 0.7, 0.85)
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)

# Candidate ridge penalties. If spend has no predictive power, the infinite penalty is selected and all effects are 0.
PENALTIES = (0.01, 0.1, 1.0, 10.0, np.inf)

# Number of contiguous cross-validation folds used to compare response curves and penalties.
FOLDS = 5

# One week in every TEST_WEEK_INTERVAL is held out. The holdout improvement must exceed CLEAR_MARGIN standard errors.
TEST_WEEK_INTERVAL = 4
CLEAR_MARGIN = 3

# Family-wise error rate of the confidence intervals, Bonferroni-corrected across campaigns and response curves.
ERROR_RATE = 0.05

_FIT_SCHEMA = """
    campaign_id bigint, spend double, incremental_revenue double, revenue_low double, revenue_high double,
    marginal_revenue double, supported boolean, carry_over double, half_saturation double,
    selection_error double, holdout_error double, baseline_error double
"""


def daily_revenue(staged: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return purchase ``revenue`` per UTC ``date`` with a delivered shard, deduplicating orders by transaction ID."""
    is_purchase = F.col("event_name") == "purchase"
    order_id = F.when(
        is_purchase & is_real_transaction_id("ecommerce.transaction_id"),
        F.col("ecommerce.transaction_id"),
    )
    day = utc_date(F.timestamp_micros("event_timestamp"))
    revenue = F.when(is_purchase, F.col("ecommerce.purchase_revenue"))
    subtotals = materialize(
        staged.groupBy("table_suffix", day.alias("date"), order_id.alias("order")).agg(
            F.max(revenue).alias("once"), F.sum(revenue).alias("revenue")
        )
    )
    orders = (
        subtotals.where("order IS NOT NULL")
        .groupBy("order")
        .agg(F.min("date"), F.max("once"))
        .drop("order")
    )
    delivered_dates = subtotals.select(
        shard_date("table_suffix").alias("date"), F.lit(0.0)
    ).distinct()
    return (
        subtotals.where("order IS NULL")
        .select("date", "revenue")
        .union(orders)
        .union(delivered_dates)
        .where(F.col("date").between(start_date, end_date))
        .groupBy("date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(delivered_dates, "date", "left_semi")
    )


def daily_spend(clicks: DataFrame) -> DataFrame:
    """Return each campaign's ``spend`` per UTC ``date``. ``clicks`` must already be deduplicated."""
    day = utc_date("clicked_at").alias("date")
    return clicks.groupBy("campaign_id", day).agg(
        (F.sum("cost_micros") / 1_000_000).alias("spend")
    )


def estimate_campaign_effects(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return each campaign's spend and ``incremental_revenue`` over the dates in ``revenue``, using the best-fit curve.

    ``holdout_error`` is the RMSE on the holdout weeks, and ``baseline_error`` is the RMSE without media. Unless the
    improvement is significant, ``supported`` is false and all effects are 0. ``revenue_low`` and ``revenue_high`` are
    confidence bounds; the upper bound is infinite if there are too few days of data. ``marginal_return`` is the revenue
    from one more unit of spend. Each response curve is fitted in its own task, on one value per day and campaign.
    """
    fits = (
        spend.where("spend > 0")
        .unionByName(
            revenue.withColumn("campaign_id", F.lit(0)), allowMissingColumns=True
        )
        .withColumns(
            {
                "day": F.unix_date("date"),
                "carry_over": F.explode(F.lit(list(ADSTOCK_RATES))),
            }
        )
        .withColumn("half_saturation", F.explode(F.lit(list(HALF_SATURATIONS))))
        .groupBy("carry_over", "half_saturation")
        .applyInPandas(_fit_response_curve, _FIT_SCHEMA)
    )
    return top_k_per_group(
        fits, ["campaign_id"], ["selection_error", "carry_over", "half_saturation"], 1
    ).selectExpr(
        "campaign_id",
        "spend",
        "incremental_revenue",
        "revenue_low",
        "revenue_high",
        "supported",
        "try_divide(incremental_revenue, spend) AS return_on_spend",
        "try_divide(marginal_revenue, spend) AS marginal_return",
        "carry_over",
        "half_saturation",
        "holdout_error",
        "baseline_error",
    )


def _fit_response_curve(shape: tuple[float, float], rows: pd.DataFrame) -> pd.DataFrame:
    adstock_rate, half_saturation = shape
    revenue = rows.dropna(subset="revenue").groupby("day").revenue.sum()
    spend = (
        rows.dropna(subset="spend")
        .groupby(["day", "campaign_id"])
        .spend.sum()
        .unstack()
    )
    if revenue.empty or spend.empty:
        return pd.DataFrame()
    days = revenue.index.to_numpy()
    target = revenue.to_numpy()
    # Prepend a day with no spend so the adstock recurrence starts from zero.
    scaled_spend = (
        (spend / spend.mean())
        .reindex(range(rows.day.min() - 1, rows.day.max() + 1))
        .fillna(0)
    )
    adstock = (
        scaled_spend.ewm(alpha=1 - adstock_rate, adjust=False)
        .mean()
        .loc[days]
        .to_numpy()
    )
    response = adstock / (adstock + half_saturation)
    controls = np.column_stack([days - days.mean(), np.eye(7)[days % 7]])
    weeks = (days - days.min()) // 7
    is_holdout = weeks % TEST_WEEK_INTERVAL == TEST_WEEK_INTERVAL - 1

    def compute_squared_errors(
        train_mask: np.ndarray, eval_mask: np.ndarray, penalty: float
    ) -> np.ndarray:
        baseline, effects = _fit(
            controls[train_mask], response[train_mask], target[train_mask], penalty
        )
        return (target - controls @ baseline - response @ effects)[eval_mask] ** 2

    def cross_validate(penalty: float) -> float:
        folds = (np.arange(len(days)) * FOLDS // len(days) == i for i in range(FOLDS))
        return sum(
            compute_squared_errors(
                ~is_holdout & ~fold, ~is_holdout & fold, penalty
            ).sum()
            for fold in folds
        )

    cv_errors = {penalty: cross_validate(penalty) for penalty in reversed(PENALTIES)}
    penalty = min(cv_errors, key=cv_errors.get)
    model_errors, baseline_errors = (
        compute_squared_errors(~is_holdout, is_holdout, p) for p in (penalty, np.inf)
    )
    gains = baseline_errors - model_errors
    is_significant = len(gains) >= 7 and gains.mean() > CLEAR_MARGIN * gains.std(
        ddof=1
    ) / np.sqrt(len(gains))

    effects = _fit(controls, response, target, penalty if is_significant else np.inf)[1]
    low, high = _jackknife_intervals(controls, response, target, weeks)
    return pd.DataFrame(
        {
            "campaign_id": spend.columns,
            "spend": spend.reindex(days).sum().to_numpy(),
            "incremental_revenue": effects * response.sum(axis=0),
            "revenue_low": np.clip(low, 0, effects * response.sum(axis=0)),
            "revenue_high": np.maximum(high, effects * response.sum(axis=0)),
            "marginal_revenue": effects * (response * (1 - response)).sum(axis=0),
            "supported": is_significant,
            "carry_over": adstock_rate,
            "half_saturation": half_saturation,
            "selection_error": cv_errors[penalty],
            "holdout_error": np.sqrt(model_errors.sum() / max(len(gains), 1)),
            "baseline_error": np.sqrt(baseline_errors.sum() / max(len(gains), 1)),
        }
    )


def _jackknife_intervals(
    controls: np.ndarray, media: np.ndarray, target: np.ndarray, weeks: np.ndarray
) -> np.ndarray:
    """Return confidence bounds on each campaign's revenue from a leave-one-week-out jackknife of the OLS estimate."""
    design = np.column_stack([media, controls])
    n_campaigns = media.shape[1]
    if len(target) < 2 * design.shape[1]:
        return np.array([[0], [np.inf]])
    masks = [weeks != week for week in np.unique(weeks)]
    revenues = np.array(
        [np.linalg.lstsq(design[mask], target[mask])[0][:n_campaigns] for mask in masks]
    ) * media.sum(0)
    z_score = NormalDist().inv_cdf(
        1 - ERROR_RATE / 2 / n_campaigns / len(ADSTOCK_RATES) / len(HALF_SATURATIONS)
    )
    return revenues.mean(axis=0) + np.outer(
        [-z_score, z_score], revenues.std(axis=0) * np.sqrt(len(masks) - 1)
    )


def _fit(
    controls: np.ndarray, media: np.ndarray, target: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit least squares by coordinate descent, with an unconstrained baseline and non-negative ridge media effects."""
    pinv = np.linalg.pinv(controls)
    columns = (media - controls @ (pinv @ media)).T
    residual = target - controls @ (pinv @ target)
    squared_norms = (columns**2).sum(axis=1)
    effects, max_step = np.zeros(len(columns)), np.inf
    while max_step > 1e-8 * np.abs(target).max(initial=0):
        max_step = 0.0
        for campaign in np.flatnonzero(squared_norms > 1e-12):
            estimate = (
                columns[campaign] @ residual / squared_norms[campaign]
                + effects[campaign]
            ) / (1 + penalty)
            step = max(estimate, 0) - effects[campaign]
            effects[campaign] += step
            residual -= step * columns[campaign]
            max_step = max(max_step, abs(step))
    return pinv @ (target - media @ effects), effects
