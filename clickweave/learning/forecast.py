"""Forecast daily sessions per channel with a single Poisson regression over all channels.

Channels share the site-wide trend and weekly seasonality, and deviate from that seasonality only as far as
their own counts support. This partial pooling lets low-volume channels borrow strength from high-volume ones.
"""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.channels import CHANNELS
from clickweave.functions.times import ONE_DAY
from clickweave.marts.channels import count_daily_sessions
from clickweave.storage.folders import materialize

log = logging.getLogger(__name__)

FORECAST_DAYS = 14

# Half-life of the exponential time decay applied to sample weights.
HALF_LIFE_DAYS = 28

# Length of the trailing window that sets the forecast's starting level.
RECENT_DAYS = 14

# A day's weight is halved when site-wide sessions differ by OUTLIER_FACTOR from their rolling median over +/- NEARBY_DAYS.
# An isolated outage then barely affects the fit, while a sustained drop soon shifts the median and gets full weight.
OUTLIER_FACTOR = 2
NEARBY_DAYS = 7

# Prior strength: an effect estimated from this many sessions is shrunk by half.
PRIOR_SESSIONS = 10


def forecast_sessions(
    sessions: DataFrame, train_end_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return a ``forecast`` per channel and day after ``train_end_date``, trained only on data through that date.

    ``actual`` is the observed session count for the day. ``naive`` is the seasonal naive baseline: the latest
    count for the same weekday in the training period.
    """
    counts = count_daily_sessions(
        sessions, None, train_end_date + horizon_days * ONE_DAY
    )
    panel = materialize(
        counts.where(F.col("first_date") <= train_end_date)
        .withColumn("ahead", F.datediff("date", F.lit(train_end_date)))
        .withColumn("site_sessions", F.sum("sessions").over(Window.partitionBy("date")))
    )
    last_week_sessions = F.max(F.when(F.col("ahead").between(-6, 0), F.col("sessions")))
    weekday_window = Window.partitionBy("channel", F.weekday("date"))
    with_naive = panel.withColumn(
        "naive", F.zeroifnull(last_week_sessions.over(weekday_window))
    )
    predictions = _fit_predict(_weight_history(panel), with_naive.where("ahead > 0"))
    return predictions.selectExpr(
        "channel", "date", "sessions AS actual", "naive", "prediction AS forecast"
    )


def _weight_history(panel: DataFrame) -> DataFrame:
    """Return the training rows with a ``weight`` that decays with age and is reduced on site-wide outlier days."""
    observed = panel.where("ahead <= 0")
    site_totals = observed.select("date", "site_sessions").distinct()
    windowed = site_totals.selectExpr(
        "site_sessions",
        f"explode(sequence(date - {NEARBY_DAYS}, date + {NEARBY_DAYS})) AS date",
    )
    rolling_medians = windowed.groupBy("date").agg(
        F.median("site_sessions").alias("usual")
    )
    log_ratio = f"log({OUTLIER_FACTOR}, (site_sessions + {PRIOR_SESSIONS}) / (usual + {PRIOR_SESSIONS}))"
    weighted = observed.join(rolling_medians, "date").withColumn(
        "trust", F.expr(f"1 / (1 + pow({log_ratio}, 4))")
    )
    history = materialize(
        weighted.withColumn(
            "weight", F.col("trust") * F.pow(2.0, F.col("ahead") / HALF_LIFE_DAYS)
        )
    )
    if (
        outlier_dates := history.where("trust < 0.5")
        .select("date")
        .distinct()
        .collect()
    ):
        log.info(
            "these days are unusual and count less: %s",
            ", ".join(sorted(str(day) for (day,) in outlier_dates)),
        )
    return history


def _fit_predict(history: DataFrame, future: DataFrame) -> DataFrame:
    total_weight, has_variance, mean = history.selectExpr(
        "sum(weight)", "min(sessions) < max(sessions)", "avg(sessions)"
    ).first()
    if not has_variance:
        return future.withColumn("prediction", F.lit(mean or 0.0))
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="sessions",
        weightCol="weight",
        regParam=PRIOR_SESSIONS / (total_weight * mean),
        tol=0.01,
    )
    features = _build_features()
    return regression.fit(history.withColumn("features", features)).transform(
        future.withColumn("features", features)
    )


def _build_features() -> Column:
    """Build the feature vector: trend, recent level, channel, weekday and the channel-weekday interaction.

    Features with a larger scale are regularized less.
    """
    channel = F.array_position(F.lit(list(CHANNELS)), F.col("channel")) - 1
    weekday = F.weekday("date")

    def one_hot(index: Column, size: int, scale: float) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)),
            lambda i: (i == index).cast("double") * scale,
        )

    return array_to_vector(
        F.concat(
            F.array(
                F.col("ahead") / HALF_LIFE_DAYS,
                (F.col("ahead") > -RECENT_DAYS).cast("double"),
            ),
            one_hot(channel, len(CHANNELS), 10),
            one_hot(weekday, 7, 1),
            one_hot(channel * 7 + weekday, len(CHANNELS) * 7, 0.5),
        )
    )
