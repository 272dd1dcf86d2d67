"""Generate a synthetic dataset with a high rate of edge cases.

Timestamps are coarse-grained and ids come from small pools, so ties, boundary values and shared ids are frequent.
Every nullable field is sometimes null. All data is synthetic, including the malformed JSON lines.
"""

import json
from datetime import UTC, datetime
from random import Random

from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    make_live_event,
    make_event,
    param,
    write_data_dir,
)

BASE_TIME = datetime(2021, 1, 1)

# Offsets from the start date: clustered around the start, backfill, cutoff and today, and spaced 30 and 90 days apart.
DAY_OFFSETS = (
    -1,
    0,
    1,
    7,
    29,
    30,
    31,
    60,
    72,
    73,
    74,
    89,
    90,
    91,
    108,
    109,
    110,
    112,
    113,
    115,
    116,
    117,
    118,
    119,
    120,
)
HOUR_OFFSETS = (0, 0.5, 1, 1.5, 23, 23.5)
EVENT_OFFSETS = (
    0 * SECOND,
    0 * SECOND,
    0 * SECOND,
    MICROSECOND,
    -MICROSECOND,
    MINUTE,
    30 * MINUTE,
    HOUR,
)

EVENT_NAMES = ("page_view",) * 4 + ("view_item",) * 5 + ("add_to_cart", "purchase") * 2
RARE_EVENT_NAMES = (
    "begin_checkout",
    "view_item_list",
    "newsletter_subscribe",
    "scroll",
    "user_engagement",
    "Page_View",
)
ITEM_IDS = (
    None,
    "",
    "a",
    "A",
    "a|b",
    "é",
    "～",
    "\U0001f600",
    *(f"i{number}" for number in range(10)),
)
CATEGORIES = (None, "", "x", "X", "y|z")
CLICK_IDS = ("", *(f"g{number}" for number in range(12)))
TRANSACTION_IDS = (None, "", "(not set)", *(f"t{number}" for number in range(60)))
DEVICE_IDS = (None, "", "c1", "D1", *(f"d{number}" for number in range(60)))
CUSTOMER_IDS = (
    "",
    "C1",
    "c1 ",
    "～",
    "\U0001f600",
    *(f"c{number}" for number in range(28)),
)

PARAMS = {
    "source": (
        None,
        "",
        "Google",
        "direct",
        "(direct)",
        "fb",
        "reddit.com",
        "E-Mail",
        "Ünï",
    ),
    "medium": (None, "", "CPC", "(none)", "organic", "referral", "web-push", " cpm"),
    "campaign": (None, "Shop", "brand", 7),
    "gclid": (None, *CLICK_IDS),
    "session_engaged": ("1", "0", " 1 ", "1.0", "2", "-1", "true", "", 1),
    "engagement_time_msec": (None, 0, 10_000, 10_001, 30_000, 45_500),
    "ignore_referrer": (None, None, 0, 1, "true"),
    "page_location": ("/", "/a", "/a?x#y", "/a#y?x", "/A", "/b", "?q", ""),
    "traffic_type": (None, None, "Internal", "production", "internal", "development"),
    "search_term": (None, " ", "Lamp", " lamp ", "rug"),
    "value": (1.5, None),
    None: ("no key",),
}


def write_edge_case_dataset(path, seed=1):
    rng = Random(seed)
    daily_events = (
        [row for _ in range(260) for row in _random_session(rng)]
        + _make_oversized_session()
        + _make_high_activity_customer()
    )
    daily_events += rng.sample(daily_events, 60)
    late_events = rng.sample(daily_events, 40) + [
        row for _ in range(50) for row in _random_session(rng)
    ]
    rng.shuffle(daily_events)
    recent_events = [
        row for row in daily_events + late_events if row["table_suffix"] >= "20210419"
    ]
    delays = (
        0 * SECOND,
        SECOND,
        SECOND,
        -5 * HOUR,
        HOUR,
        HOUR + MICROSECOND,
        72 * HOUR,
        72 * HOUR + MICROSECOND,
    )
    return write_data_dir(
        path,
        web_events=daily_events,
        late_events=late_events,
        live_events=[
            make_live_event(row, rng.choice(delays)) for row in recent_events * 2
        ],
        export_lines=_make_export_lines(rng, daily_events[:60]),
        ad_clicks=[_random_click(rng, gclid) for gclid in CLICK_IDS[:-2]] * 2,
        shop_orders=[
            _random_order(rng, order_id, revision)
            for order_id in range(80)
            for revision in range(order_id % 3 + 1)
        ]
        * 2,
        erasure_requests=_make_privacy_requests(),
        product_catalog=[
            _random_product(rng, item_id) for item_id in (*ITEM_IDS[1:-3], "never seen")
        ],
        **_random_markets(rng),
    )


def _random_timestamp(rng):
    return BASE_TIME + rng.choice(DAY_OFFSETS) * DAY + rng.choice(HOUR_OFFSETS) * HOUR


def _random_struct(rng, **fields):
    """Return a struct with each field sampled from its candidate values, or occasionally null."""
    return (
        None
        if rng.random() < 0.15
        else {name: rng.choice(values) for name, values in fields.items()}
    )


def _random_session(rng):
    start = _random_timestamp(rng)
    device_index = rng.randrange(len(DEVICE_IDS))
    session_id = rng.choice((None, -1, 1, *[start.toordinal() * 24 + start.hour] * 9))
    # Most devices have one or two customers. Every ninth is a shared kiosk, and the last few are always anonymous.
    customer_offsets = range(6) if device_index % 9 == 8 else (0, 0, 0, 0, 1)
    customer_ids = [
        CUSTOMER_IDS[(device_index // 2 + offset) % len(CUSTOMER_IDS)]
        for offset in customer_offsets
    ]
    user_ids = (
        None,
        rng.choice((None, *customer_ids)),
        rng.choice((None, None, None, *customer_ids)),
    )
    user_ids = (None,) if device_index > 54 else user_ids
    return [
        _random_event(
            rng,
            start + rng.choice(EVENT_OFFSETS),
            DEVICE_IDS[device_index],
            session_id,
            rng.choice(user_ids),
        )
        for _ in range(rng.choice((1, 2, 3, 5, 12)))
    ]


def _random_event(rng, event_time, device_id, session_id, user_id):
    row = make_event(
        event_time,
        rng.choice(EVENT_NAMES + RARE_EVENT_NAMES),
        on=device_id,
        session=session_id,
        user=user_id,
    )
    keys = [*rng.choices(list(PARAMS), k=5), "page_location"]
    params = [
        *row["event_params"],
        *(param(key, rng.choice(PARAMS[key])) for key in keys),
        None,
    ]
    rng.shuffle(params)
    items = [
        _random_struct(
            rng,
            item_id=ITEM_IDS,
            item_category=CATEGORIES,
            price=(None, 2.5),
            quantity=(None, 0, 3),
        )
        for _ in range(rng.choice((0, 1, 1, 2, 6)))
    ]
    shard = (event_time + rng.choice((HOUR,) * 9 + (DAY, 3 * DAY))).strftime("%Y%m%d")
    return row | {
        "table_suffix": rng.choice(
            (shard,) * 60 + (f"intraday_{shard}", "20210230", f"{shard}_copy")
        ),
        "event_params": rng.choice((params,) * 20 + (None, [])),
        "items": rng.choice((items,) * 9 + (None,)),
        "user_first_touch_timestamp": rng.choice((None, -1, row["event_timestamp"])),
        "traffic_source": _random_struct(
            rng, source=PARAMS["source"], medium=PARAMS["medium"], name=(None, "Shop")
        ),
        "device": _random_struct(
            rng,
            category=(None, None, "", "mobile", "Mobile"),
            operating_system=(None, None, "iOS", "IOS"),
            web_info=(None, {}, {"browser": "Édge"}, {"browser": "Safari"}),
        ),
        "geo": _random_struct(
            rng, country=(None, "", "Östland", "östland"), city=(None, "Ashby", "Brill")
        ),
        "ecommerce": _random_struct(
            rng,
            transaction_id=TRANSACTION_IDS,
            purchase_revenue=(None, None, 0.0, 0.125, -0.125, 20.5),
        ),
    }


def _make_oversized_session():
    """Build a session whose ids and interactions exceed every list size limit, with three per timestamp."""
    start = BASE_TIME + 117 * DAY - 20 * SECOND
    return [
        make_event(
            start + i // 3 * SECOND,
            name,
            on="robot",
            user=f"r{i}",
            gclid=f"g{i}",
            items=[f"i{i % 7}"],
        )
        for i in range(130)
        for name in ("page_view", "view_item")
    ]


def _make_high_activity_customer():
    """Build events for a customer who exceeds the profile's session and device limits."""
    return [
        make_event(
            BASE_TIME + n // 2 * 18 * HOUR,
            "view_item",
            on=f"e{n % 103}",
            session=n,
            user="regular",
            items=[item_id],
        )
        for n, item_id in enumerate(
            ["old"] * 25 + [f"i{number % 11}" for number in range(215)]
        )
    ]


def _make_export_lines(rng, events):
    def make_json_variants(row):
        text = json.dumps(
            {name: value for name, value in row.items() if name != "table_suffix"}
        )
        overrides = (
            {"event_timestamp": "7"},
            {"event_timestamp": 1.5},
            {"event_name": None},
            {"geo": 3},
            {"extra": [1]},
        )
        overrides += ({"user_id": {"a": 1}}, {"items": [{"item_id": []}]})
        edge_case_lines = (
            text[:-3],
            f"[{text}]",
            f"{text} x",
            text + text,
            "",
            "null",
            f" \t{text} ",
        )
        return [text] * 6 + [
            *edge_case_lines,
            *(json.dumps(json.loads(text) | override) for override in overrides),
        ]

    file_names = (
        "events_20210301-000.json",
        "events_20210302-001.json",
        "old_events_20210301.json",
    )
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(file_names),
            "line": make_json_variants(row)[line_id % 20],
        }
        for line_id, row in enumerate(events)
    ]


def _random_click(rng, gclid):
    clicked_at = _random_timestamp(rng).replace(tzinfo=UTC)
    cost = rng.choice((None, 0, 1_500_000))
    return {
        "gclid": gclid,
        "clicked_at": clicked_at,
        "campaign_id": rng.randrange(3),
        "cost_micros": cost,
    }


def _random_order(rng, order_id, revision):
    ordered_at = _random_timestamp(rng).replace(tzinfo=UTC)
    return {
        "order_id": order_id,
        "revision": revision,
        "transaction_id": rng.choice((*TRANSACTION_IDS, "untracked")),
        "customer_id": rng.choice((None, *CUSTOMER_IDS)),
        "ordered_at": ordered_at,
        "updated_at": ordered_at,
        "order_status": rng.choice(
            ("placed", "shipped", "Cancelled", "cancelled", "refunded")
        ),
        "amount_cents": rng.choice((None, 13, 2050)),
    }


def _make_privacy_requests():
    ids = [
        *(("customer", customer_id) for customer_id in ("c2", "c2", None, "")),
        ("device", "d7"),
        ("Device", "d8"),
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": BASE_TIME.replace(tzinfo=UTC),
            "id_type": id_type,
            "id_value": id_value,
        }
        for request_id, (id_type, id_value) in enumerate(ids)
    ]


def _random_product(rng, item_id):
    return {
        "item_id": item_id,
        "item_name": "thing",
        "item_category": rng.choice((None, "", "x")),
        "list_price": None,
    }


def _random_markets(rng):
    """Build markets with missing, shared or self-referencing ``twin_id``, and daily rows with gaps, nulls and duplicates."""
    market_dates = [
        (market_id, (BASE_TIME + day * DAY).date())
        for market_id in range(14)
        for day in range(5)
    ]
    holdout_assignments = [
        (7, 1),
        (8, 1),
        (8, 1),
        (9, 2),
        (4, 3),
        (99, 4),
        (10, None),
        (None, 1),
    ]
    spend = [
        {
            "market_id": market_id,
            "spend_date": day,
            "campaign_id": campaign_id,
            "cost_micros": cost,
        }
        for market_id, day in market_dates
        for campaign_id in (1, 2, 3)
        if (cost := rng.choice((None, 0, 250_000 * market_id))) != 0
    ]
    sales = [
        {
            "market_id": market_id,
            "sales_date": day,
            "revenue_cents": rng.choice((None, 0, 1999, 5000, 12_345)),
        }
        for market_id, day in rng.sample(market_dates, 60)
    ]
    markets = [
        {
            "market_id": market_id,
            "households": market_id * 900 or None,
            "twin_id": twin_id,
            "withheld_campaign_id": campaign_id,
        }
        for market_id, (twin_id, campaign_id) in enumerate(holdout_assignments)
    ]
    return {
        "ad_markets": markets,
        "market_spend": spend + spend[::3],
        "market_sales": sales + sales[::3],
    }
