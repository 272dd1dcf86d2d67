"""Purchase propensity, churn and revenue models for each customer's next 30 days.

Training examples are customer snapshots from earlier dates, labelled with the outcomes between the snapshot date and
the cutoff, up to 30 days. Each model uses the customer's historical rates as a prior and adjusts it as far as the
training data supports, so it can rank customers with either a week or years of history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import ONE_DAY, utc_date
from clickweave.learning.regression import make_sql_transformer, fit_glm_with_prior
from clickweave.storage.folders import Folder, materialize

HORIZON_DAYS = 30

# Session columns that ``build_customer_snapshots`` needs in addition to the start time and purchase columns.
INPUT_COLUMNS = ("session_engaged", "item_interactions")

# Training snapshots are taken this many days before the cutoff. Offsets beyond the available history yield no rows.
SNAPSHOT_OFFSET_DAYS = (7, 14, 21, 30, 40, 50)

# Strength of the historical-rate prior, as an equivalent number of training examples.
PRIOR_EXAMPLES = 300

# Aggregates over a customer's daily activity; ``age`` is 1 on the day before the snapshot date.
_HISTORY_AGGREGATES = {
    "days_idle": "min(bigint(age))",
    "days_known": "max(least(age, 30))",
    "sessions_30d": "sum(if(age <= 30, sessions, 0))",
    "recent_days": "sum(pow(0.5, age / 7))",
    "active_days": "sum(pow(0.5, age / 30))",
    "visits": "sum(pow(0.5, age / 30) * sessions)",
    "engaged_sessions": "sum(pow(0.5, age / 30) * engaged)",
    "cart_sessions": "sum(pow(0.5, age / 30) * carting)",
    "buying_sessions": "sum(pow(0.5, age / 30) * buying)",
    "past_value": "sum(value)",
    "past_sales": "sum(sales)",
    "past_sales_value": "sum(sales_value)",
}

# Scale each aggregate up to compensate for limited site history, so features are comparable across snapshot dates.
# The log transform keeps outliers, such as a very large shared account, from dominating the fit.
_OBSERVED_FRACTION = "(1 - pow(0.5, history / 30))"
_FEATURES = (
    "log1p(days_idle)",
    *(
        f"log1p({name} * 30 / least(history, 30))"
        for name in ("days_known", "sessions_30d")
    ),
    "log1p(recent_days / (1 - pow(0.5, history / 7)))",
    f"log1p(active_days / {_OBSERVED_FRACTION})",
    *(
        f"log1p({kind}_sessions / {_OBSERVED_FRACTION})"
        for kind in ("engaged", "cart", "buying")
    ),
)

# Priors over the horizon, from each customer's historical rates. A customer with no history is assumed to visit once
# a month, add to cart on two visits in five, and purchase on one in five.
_PRIOR_VISITS = f"horizon * (visits + 0.5) / (30 / ln(2) * {_OBSERVED_FRACTION} + 15)"
_PRIOR_SALES = (
    f"ln({_PRIOR_VISITS} * ((cart_sessions + buying_sessions) / 3 + 1) / (visits + 5))"
)
_PRIOR_LOG_ODDS = {"purchased": _PRIOR_SALES, "churned": f"-ln({_PRIOR_VISITS})"}

_OUTCOMES = {
    "purchased": "count_if(ahead AND buying > 0) > 0",
    "churned": "count_if(ahead) = 0",
    "actual_sales": "sum(if(ahead, sales, 0))",
    "actual_value": "sum(if(ahead, value, 0))",
}


def build_customer_snapshots(
    sessions: DataFrame, cutoff: date, offset_days: Sequence[int] = SNAPSHOT_OFFSET_DAYS
) -> DataFrame:
    """Return each known customer's history and outcomes as of ``cutoff`` and earlier dates (flagged ``is_example``).

    ``sessions`` comes from ``identity.attribute_sessions``. ``history`` is the number of days of site data at the
    snapshot date, and ``horizon`` is the outcome window in days. Training outcome windows always end before the cutoff.
    """
    daily_activity = sessions.groupBy(
        "customer_id", utc_date("session_start_at").alias("day")
    ).agg(
        F.count("*").alias("sessions"),
        F.expr("count_if(session_engaged = 1) AS engaged"),
        F.expr(
            "count_if(array_contains(item_interactions.event_name, 'add_to_cart')) AS carting"
        ),
        F.expr("count_if(transactions > 0) AS buying"),
        F.expr("count_if(transaction_value > 0) AS sales"),
        F.expr("sum(greatest(transaction_value, 0)) AS sales_value"),
        F.expr("zeroifnull(sum(transaction_value)) AS value"),
    )
    daily_activity = materialize(daily_activity)
    (first_day,) = daily_activity.agg(F.min("day")).first()
    days_to_cutoff = F.nullif(F.datediff(F.lit(cutoff), "as_of"), F.lit(0))
    # There is one row per customer and day. Repartition before the explode to avoid shuffling a copy per snapshot.
    return (
        daily_activity.repartition("customer_id")
        .withColumn(
            "as_of",
            F.explode(
                F.lit([cutoff - offset * ONE_DAY for offset in (0, *offset_days)])
            ),
        )
        .withColumn("horizon", F.least(days_to_cutoff, F.lit(HORIZON_DAYS)))
        .selectExpr(
            "*", "datediff(as_of, day) AS age", "age BETWEEN 1 - horizon AND 0 AS ahead"
        )
        .groupBy("customer_id", "as_of", "horizon")
        .agg(
            *(
                F.expr(f"{expr} FILTER (WHERE age > 0) AS {name}")
                for name, expr in _HISTORY_AGGREGATES.items()
            ),
            *(F.expr(f"{expr} AS {name}") for name, expr in _OUTCOMES.items()),
        )
        .where("days_idle IS NOT NULL")
        .withColumns(
            {
                "history": F.datediff("as_of", F.lit(first_day)),
                "is_example": F.col("as_of") < cutoff,
            }
        )
    )


def fit_propensity_model(train_df: DataFrame, outcome: str) -> PipelineModel:
    """Fit a logistic regression whose ``prediction`` is the probability of ``purchased`` or ``churned``."""
    return _fit(train_df, _PRIOR_LOG_ODDS[outcome], outcome, "binomial", "prediction")


def fit_value_model(
    train_df: DataFrame, scoring_df: DataFrame, prior_sales: int = 5
) -> PipelineModel:
    """Fit a model whose ``prediction`` is expected revenue: a Poisson sales count times the average sale value.

    Each customer's average is shrunk toward the mean of ``scoring_df``, with a pseudo-count of ``prior_sales`` sales.
    """
    (mean_value,) = scoring_df.selectExpr(
        "zeroifnull(try_divide(sum(past_sales_value), sum(past_sales)))"
    ).first()
    count_model = _fit(
        train_df, _PRIOR_SALES, "actual_sales", "poisson", "expected_sales"
    )
    sale_value = f"(past_sales_value + {prior_sales * mean_value}D) / (past_sales + {prior_sales})"
    return PipelineModel(
        [
            *count_model.stages,
            make_sql_transformer(f"expected_sales * {sale_value} AS prediction"),
        ]
    )


def save_and_reload_model(model: PipelineModel, folder: Folder) -> PipelineModel:
    """Save a model and reload it as a scoring job would."""
    model.write().overwrite().save(folder.path)
    return PipelineModel.load(folder.path)


def _fit(
    train_df: DataFrame, prior: str, outcome: str, family: str, prediction: str
) -> PipelineModel:
    options = {
        "prior_examples": PRIOR_EXAMPLES,
        "weight": f"horizon / {HORIZON_DAYS}",
        "prediction": prediction,
    }
    return fit_glm_with_prior(train_df, prior, _FEATURES, outcome, family, **options)
