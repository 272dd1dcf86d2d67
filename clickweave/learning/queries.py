"""Queries that run the models on a data folder. Known outcomes are returned alongside the predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.times import ONE_DAY, utc_midnight
from clickweave.learning import (
    forecast,
    linking,
    media_mix,
    outlook,
    recommendations,
    segments,
)
from clickweave.marts import customers
from clickweave.marts.loading import load_attributed, load_sessions, load_staged
from clickweave.marts.sessions import INTERACTIONS
from clickweave.operators.similarity import find_similar_sets
from clickweave.sources.inputs import (
    DatasetLike,
    Dataset,
    deduplicate_clicks,
    read_input,
)
from clickweave.storage.folders import materialize, resolve_output_folder
from clickweave.storage.tables import overwrite_table


def purchase_propensity(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train and save a model, then score each customer's purchase probability for the 30 days from ``cutoff``."""
    scored = _score_propensity(spark, data, output_dir, cutoff, "purchased")
    return scored.selectExpr(
        "customer_id", "sessions_30d", "purchased", "prediction AS score"
    )


def customer_churn_risk(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train and save a model, then score each customer's probability of no visits in the 30 days from ``cutoff``."""
    scored = _score_propensity(spark, data, output_dir, cutoff, "churned")
    return scored.selectExpr(
        "customer_id", "days_idle", "churned", "prediction AS risk"
    )


def customer_value_forecast(
    spark: SparkSession, data: DatasetLike, cutoff: date | None = None
) -> DataFrame:
    """Predict each customer's revenue for the 30 days from ``cutoff``."""
    train_df, scoring_df = _build_train_and_score_sets(spark, data, cutoff)
    scored = outlook.fit_value_model(train_df, scoring_df).transform(scoring_df)
    return scored.selectExpr(
        "customer_id", "past_value", "actual_value", "prediction AS predicted_value"
    )


def customer_segments(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Assign each customer to one of five behavioural segments, and write the segment sizes and centroids."""
    data = Dataset.of(data)
    measures = customers.lifetime_measures() | customers.recency_measures(data.today)
    sessions = load_attributed(spark, data)
    profiles = materialize(
        customers.aggregate_by_customer(
            sessions, {name: measures[name] for name in segments.MEASURES}
        )
    )
    assignments = segments.assign_segments(profiles)
    overwrite_table(
        segments.describe_segments(assignments),
        resolve_output_folder(spark, output_dir) / "segments",
    )
    return assignments.drop("point")


def similar_customers(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find up to five similar customers (Jaccard >= 0.25) for each customer with at least three viewed items."""
    history = recommendations.item_history(load_attributed(spark, data, INTERACTIONS))
    customer_items = materialize(
        history.selectExpr("customer_id AS owner", "item_id AS item")
    )
    similar_pairs = find_similar_sets(
        customer_items, threshold=0.25, partners=5, min_size=3
    )
    return similar_pairs.toDF(
        "customer_id", "other_customer_id", "shared_items", "jaccard"
    )


def item_recommendations(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Write each customer's top ten recommendations of unseen items, based on sessions before ``cutoff``."""
    cutoff = cutoff or Dataset.of(data).cutoff
    train_sessions = load_attributed(spark, data, INTERACTIONS).where(
        F.col("session_start_at") < utc_midnight(cutoff)
    )
    top_items = recommendations.recommend(recommendations.item_history(train_sessions))
    return overwrite_table(
        top_items, resolve_output_folder(spark, output_dir) / "recommendations"
    )


def channel_sessions_forecast(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Forecast each channel's sessions for the last two complete weeks, using only earlier data."""
    data = Dataset.of(data)
    train_end_date = data.today - (forecast.FORECAST_DAYS + 1) * ONE_DAY
    return forecast.forecast_sessions(load_sessions(spark, data), train_end_date)


def anonymous_device_linking(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Link devices with no sign-ins to their most likely known customer, with the match probability."""
    return linking.link_devices(
        load_attributed(spark, data, *linking.SIGNAL_COLUMNS, keep_unowned=True)
    )


def media_mix_model(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Estimate each paid campaign's incremental revenue from daily spend, with adstock and saturation."""
    data = Dataset.of(data)
    spend = media_mix.daily_spend(
        deduplicate_clicks(read_input(spark, data, "ad_clicks"))
    )
    revenue = media_mix.daily_revenue(
        load_staged(spark, data), data.start_date, data.today - ONE_DAY
    )
    return media_mix.estimate_campaign_effects(spend, revenue)


def _build_train_and_score_sets(
    spark: SparkSession, data: DatasetLike, cutoff: date | None
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots and split them into training and scoring sets."""
    cutoff = cutoff or Dataset.of(data).cutoff
    snapshots = materialize(
        outlook.build_customer_snapshots(
            load_attributed(spark, data, *outlook.INPUT_COLUMNS), cutoff
        )
    )
    return snapshots.where("is_example"), snapshots.where("NOT is_example")


def _score_propensity(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None,
    cutoff: date | None,
    outcome: str,
) -> DataFrame:
    train_df, scoring_df = _build_train_and_score_sets(spark, data, cutoff)
    folder = resolve_output_folder(spark, output_dir) / f"{outcome}_model"
    return outlook.save_and_reload_model(
        outlook.fit_propensity_model(train_df, outcome), folder
    ).transform(scoring_df)
