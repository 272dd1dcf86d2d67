"""Campaign incrementality, measured with matched-market holdout experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize


def compute_campaign_lift(
    markets: DataFrame, spend: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute each tested campaign's incremental revenue, incremental ROAS and the standard error of that ROAS.

    Inputs are deduplicated, and a pair only counts on dates when both markets report revenue. The standard error is
    that of a ratio of sums over independent pairs, so it requires at least two pairs.
    """
    pairs = materialize(_compute_pair_differences(markets, spend, sales))
    totals = pairs.groupBy("campaign_id").agg(
        F.count("*").alias("pairs"),
        (F.sum("cost_micros") / 1_000_000).alias("spend"),
        (F.sum("gain_cents") / 100).alias("incremental_revenue"),
    )
    totals = totals.withColumn(
        "return_on_spend", F.expr("if(spend > 0, incremental_revenue / spend, NULL)")
    )
    residual = "gain_cents / 100 - return_on_spend * cost_micros / 1000000"
    standard_error = f"try_divide(sqrt(sum(pow({residual}, 2)) * try_divide(pairs, pairs - 1)), spend) AS standard_error"
    return (
        join_lookup(pairs, totals, "campaign_id")
        .groupBy(*totals.columns)
        .agg(F.expr(standard_error))
    )


def _compute_pair_differences(
    markets: DataFrame, spend: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute treatment-minus-holdout revenue and campaign spend per market pair, in integer cents and micros."""
    pair_markets = markets.where(
        "twin_id IS NOT NULL AND withheld_campaign_id IS NOT NULL"
    ).selectExpr(
        "market_id AS pair",
        "withheld_campaign_id AS campaign_id",
        "stack(2, twin_id, 1, market_id, -1) AS (side, sign)",
    )
    revenue = (
        sales.selectExpr("market_id AS side", "sales_date AS date", "revenue_cents")
        .dropna()
        .distinct()
    )
    costs = spend.selectExpr(
        "market_id AS side", "spend_date AS date", "campaign_id", "cost_micros"
    ).distinct()
    daily_differences = (
        join_lookup(pair_markets, revenue, "side")
        .transform(join_lookup, costs, ["side", "date", "campaign_id"], "left")
        .groupBy("pair", "campaign_id", "date")
        .agg(
            F.count("*").alias("sides"),
            F.expr("sum(sign * revenue_cents) AS gain_cents"),
            F.expr("sum(sign * zeroifnull(cost_micros)) AS cost_micros"),
        )
    )
    complete_days_by_pair = daily_differences.where("sides = 2").groupBy(
        "pair", "campaign_id"
    )
    return complete_days_by_pair.agg(
        *(F.sum(name).alias(name) for name in ("gain_cents", "cost_micros"))
    )
