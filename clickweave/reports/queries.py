"""Query entry points that run the reports on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickweave.defaults import REPORT_WINDOW
from clickweave.functions.times import ONE_DAY
from clickweave.marts import customers
from clickweave.marts.loading import (
    load_attributed,
    load_identities,
    load_owners,
    load_sessions,
    load_staged,
    load_warehouse_snapshot,
)
from clickweave.marts.sessions import INTERACTIONS
from clickweave.marts.staging import in_shard_range
from clickweave.marts.warehouse import Warehouse
from clickweave.plans.daily import LoadMode, RunConfig, run_daily
from clickweave.reports import (
    attribution,
    campaigns,
    channels,
    devices,
    estimates,
    experiments,
    lifecycle,
    pages,
    periods,
    products,
)
from clickweave.sources.inputs import (
    DatasetLike,
    Dataset,
    get_latest_orders,
    deduplicate_clicks,
    read_input,
)
from clickweave.sources.schemas import MARKET_TABLES
from clickweave.sources.shards import Shards
from clickweave.storage.folders import materialize, resolve_output_folder
from clickweave.storage.tables import overwrite_table


def channel_performance_with_live(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Extend daily channel performance to the current day using the live feed, without double-counting any day."""
    data = Dataset.of(data)
    events, live_events = (
        read_input(spark, data, name) for name in ("web_events", "live_events")
    )
    return channels.compute_performance_with_live(
        events, live_events, data.start_date, data.today
    )


def channel_rollup(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute exact users, sessions and conversion by month, channel and device type, with all subtotals."""
    return channels.compute_subtotals(load_sessions(spark, data))


def warehouse_period_report(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Compare the last four weeks with the previous four, per channel, for new, returning and unknown customers.

    The report reads only warehouse tables. If the dataset has no warehouse, one is built first for its date range.
    A plain folder path uses the dates in ``REPORT_WINDOW``.
    """
    data = data if isinstance(data, Dataset) else Dataset(data, *REPORT_WINDOW)
    warehouse = load_warehouse_snapshot(
        spark, data, "fct_sessions", "dim_customer_identity", "dim_customer"
    )
    if warehouse is None:
        warehouse = Warehouse(resolve_output_folder(spark, output_dir))
        events = read_input(spark, data, "web_events").where(
            in_shard_range(data.start_date, data.today)
        )
        shards = Shards.lay_out(events, warehouse.root / "shards")
        run_daily(
            shards, warehouse, RunConfig(data.today, LoadMode.FULL, data.start_date)
        )
    return periods.compare_periods(warehouse, data.today)


def purchase_funnel(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Count sessions at each funnel step (item view, cart, checkout, purchase) per channel and device type."""
    return channels.build_purchase_funnel(load_staged(spark, data))


def last_non_direct_channel(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Attribute each session to a channel, crediting direct sessions to the last non-direct channel within 90 days."""
    return attribution.attribute_last_non_direct(
        _load_touchpoints(spark, data, "session_campaign")
    )


def conversion_journeys(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Split each visitor's sessions, across devices, into journeys that end in a purchase or are still open."""
    return attribution.build_journeys(_load_touchpoints(spark, data))


def conversion_paths(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute the conversion rate and time to purchase for each channel path."""
    return attribution.compute_path_performance(_load_touchpoints(spark, data))


def multi_touch_attribution(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Attribute conversions and revenue to channels using six rule-based models."""
    return attribution.compute_rule_based_attribution(_load_touchpoints(spark, data))


def markov_attribution(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Attribute conversions and revenue to channels by their Markov chain removal effect."""
    return attribution.compute_markov_attribution(_load_touchpoints(spark, data))


def campaign_return_on_spend(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute cost, revenue and ROAS per campaign and click date, joining sessions to clicks on click id."""
    clicks = deduplicate_clicks(read_input(spark, data, "ad_clicks"))
    return campaigns.return_on_spend(load_sessions(spark, data), clicks)


def campaign_lift_test(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Estimate each regional campaign's incremental revenue and its uncertainty using holdout markets."""
    return experiments.compute_campaign_lift(
        *(read_input(spark, data, name) for name in MARKET_TABLES)
    )


def offline_conversion_export(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Match each back-office order to the last preceding ad click and write a CSV upload for the ad network."""
    conversions = materialize(
        campaigns.match_offline_conversions(
            get_latest_orders(read_input(spark, data, "shop_orders")),
            load_identities(spark, data, ["gclid"]),
            deduplicate_clicks(read_input(spark, data, "ad_clicks")),
        )
    )
    campaigns.write_conversion_upload(
        conversions, resolve_output_folder(spark, output_dir) / "offline_conversions"
    )
    return conversions


def rolling_active_users(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute exact counts of new and 1-, 7- and 28-day active devices and customers for each complete day."""
    data = Dataset.of(data)
    attributed = load_attributed(spark, data, keep_unowned=True)
    return lifecycle.count_active_users(
        attributed, data.start_date, data.today - ONE_DAY
    )


def cohort_retention(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute retention and cumulative revenue per customer for weekly cohorts."""
    return lifecycle.build_weekly_cohorts(load_attributed(spark, data))


def acquisition_channel_value(
    spark: SparkSession, data: DatasetLike, cutoff: date | None = None
) -> DataFrame:
    """Compare acquisition channels by purchases and time to first purchase in each customer's first 30 days."""
    return lifecycle.compute_acquisition_value(
        load_attributed(spark, data), cutoff or Dataset.of(data).cutoff
    )


def newsletter_conversion(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Count newsletter subscribers per channel and how many purchase within 30 days of subscribing."""
    return lifecycle.compute_subscriber_outcomes(
        load_attributed(spark, data, "newsletter_subscription")
    )


def rfm_segments(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, relative to all buyers."""
    data = Dataset.of(data)
    measures = customers.purchase_measures() | customers.recency_measures(data.today)
    return lifecycle.compute_rfm_scores(
        customers.aggregate_by_customer(load_attributed(spark, data), measures)
    )


def customer_profile_snapshots(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time snapshots of the main customer measures for each past Monday."""
    data = Dataset.of(data)
    snapshots = lifecycle.build_weekly_snapshots(
        load_attributed(spark, data), data.start_date, data.today
    )
    return overwrite_table(
        snapshots,
        resolve_output_folder(spark, output_dir) / "customer_snapshots",
        "snapshot_date",
    )


def cross_device_transitions(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Count device transitions between each customer's consecutive sessions, and those that end in a purchase."""
    return devices.count_device_transitions(load_attributed(spark, data, "device"))


def device_owner_history(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Build the history of signed-in customers on each device as validity intervals."""
    return devices.build_owner_history(load_sessions(spark, data))


def identity_components(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Resolve households as the connected components of the customer-device sign-in graph."""
    return devices.resolve_households(load_staged(spark, data))


def landing_page_performance(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Aggregate sessions, bounces and conversions per landing page and channel."""
    return pages.summarize_landing_pages(load_staged(spark, data))


def page_flow(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Count page transitions within sessions, including entries and exits."""
    return pages.add_transition_shares(
        pages.count_page_transitions(load_staged(spark, data))
    )


def page_rank(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute each page's PageRank, weighted by page transition counts."""
    return pages.rank_pages(pages.count_page_transitions(load_staged(spark, data)))


def site_search_performance(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Summarize site search terms and how often each is followed by an item view or a purchase."""
    return pages.summarize_search_terms(load_staged(spark, data))


def item_performance(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Aggregate impressions, views, cart additions and sales per item, and rank items within their catalog category."""
    return products.build_item_report(
        load_staged(spark, data), read_input(spark, data, "product_catalog")
    )


def cart_abandonment_audience(
    spark: SparkSession,
    data: DatasetLike,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write the items that customers added to the cart in the last 30 days and have not purchased since."""
    audience = products.find_abandoned_items(
        load_staged(spark, data),
        load_owners(spark, data),
        read_input(spark, data, "product_catalog"),
        since or Dataset.of(data).cutoff,
    )
    return overwrite_table(
        audience, resolve_output_folder(spark, output_dir) / "cart_abandonment_audience"
    )


def item_co_views(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find the ten items most often viewed in the same session as each item."""
    return products.find_co_viewed_items(load_sessions(spark, data, [INTERACTIONS]))


def basket_itemsets(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find frequent itemsets of up to four items purchased together, with their lift."""
    return products.find_co_purchased_items(load_staged(spark, data))


def approx_channel_users(
    spark: SparkSession, data: DatasetLike, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per channel and day, week or month from stored daily sketches."""
    sketches = estimates.build_daily_user_sketches(load_sessions(spark, data))
    return estimates.estimate_users_per_period(
        overwrite_table(
            sketches, resolve_output_folder(spark, output_dir) / "user_sketches", "date"
        )
    )


def approx_engagement_quantiles(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Estimate the median and upper quantiles of session engagement time per channel and device type."""
    return estimates.estimate_engagement_quantiles(load_sessions(spark, data))


def approx_top_pages(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Estimate each month's most viewed pages without keeping a count for every URL."""
    return estimates.estimate_frequent_pages(
        pages.get_page_views(load_staged(spark, data))
    )


def approx_audience_overlap(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Estimate audience overlap as the number of devices shared by each pair of channels."""
    return estimates.estimate_audience_overlap(load_sessions(spark, data))


def _load_touchpoints(
    spark: SparkSession, data: DatasetLike, *columns: str
) -> DataFrame:
    return attribution.build_touchpoints(
        load_attributed(spark, data, *columns, keep_unowned=True)
    )
