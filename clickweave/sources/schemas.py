"""Explicit input schemas, which avoid a schema inference pass and keep shard names as strings."""

PARAM_LIST = "array<struct<key: string, value: struct<string_value: string, int_value: bigint, double_value: double>>>"

EVENT = f"""
    user_pseudo_id string,
    user_id string,
    event_timestamp bigint,
    event_name string,
    event_params {PARAM_LIST},
    user_first_touch_timestamp bigint,
    traffic_source struct<source: string, medium: string, name: string>,
    device struct<category: string, operating_system: string, web_info: struct<browser: string>>,
    geo struct<country: string, city: string>,
    ecommerce struct<transaction_id: string, purchase_revenue: double>,
    items array<struct<item_id: string, item_category: string, price: double, quantity: bigint>>
"""

SHARD_EVENT = f"table_suffix string, {EVENT}"

# Read schema for building sessions. Spark cannot prune nested fields of an array when an element is selected
# from it, so fields that sessions do not use are omitted from the schema.
SESSION_EVENT = SHARD_EVENT.replace(", double_value: double", "").replace(
    ", price: double, quantity: bigint", ""
)

LIVE_EVENT = f"arrived_at timestamp, {EVENT}"

INPUT_TABLES = {
    "web_events": SHARD_EVENT,
    "late_events": SHARD_EVENT,
    "live_events": LIVE_EVENT,
    "export_lines": "line_id bigint, file_name string, line string",
    "ad_clicks": """
        gclid string, clicked_at timestamp, campaign_id bigint, campaign_name string, cost_micros bigint
    """,
    "shop_orders": """
        order_id bigint, revision int, transaction_id string, customer_id string,
        ordered_at timestamp, updated_at timestamp, order_status string, amount_cents bigint
    """,
    "erasure_requests": "request_id bigint, requested_at timestamp, id_type string, id_value string",
    "product_catalog": """
        item_id string, item_name string, item_category string, item_brand string, list_price double
    """,
    "ad_markets": "market_id bigint, households bigint, twin_id bigint, withheld_campaign_id bigint",
    "market_spend": "market_id bigint, spend_date date, campaign_id bigint, cost_micros bigint",
    "market_sales": "market_id bigint, sales_date date, revenue_cents bigint, discount_percent bigint",
}

MARKET_TABLES = ("ad_markets", "market_spend", "market_sales")
