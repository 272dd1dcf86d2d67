"""Builders for small test input tables. All ids, addresses and amounts built by the tests are synthetic."""

from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.defaults import START_DATE, TODAY
from clickweave.marts import identity, sessions
from clickweave.marts.staging import stage_events
from clickweave.sources.schemas import INPUT_TABLES
from clickweave.storage.folders import materialize

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2021, 3, 10, 12)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def param(key, value):
    """Build an ``event_params`` entry, storing the value in the field that matches its type."""
    value_field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {value_field: value} if value_field else None}


def make_event(
    event_time=NOON,
    name="page_view",
    *,
    on="d1",
    session=1,
    user=None,
    items=None,
    fields=None,
    **params,
):
    """Build an event at a UTC time, in that day's shard. ``on`` is the device id; ``fields`` sets any other column."""
    return {
        "table_suffix": event_time.strftime("%Y%m%d"),
        "user_pseudo_id": on,
        "user_id": user,
        "event_timestamp": (event_time - EPOCH) // MICROSECOND,
        "event_name": name,
        "event_params": [
            param(key, value)
            for key, value in {"ga_session_id": session, **params}.items()
        ],
        "items": items
        and [{"item_id": item} if isinstance(item, str) else item for item in items],
        **(fields or {}),
    }


def make_purchase(event_time, revenue, transaction_id=None, **event_kwargs):
    purchase_fields = {
        "ecommerce": {"transaction_id": transaction_id, "purchase_revenue": revenue}
    }
    return make_event(event_time, "purchase", **event_kwargs) | purchase_fields


def make_live_event(event, delay=SECOND):
    """Convert an event to a live feed row that arrives ``delay`` after its event time."""
    return event | {
        "arrived_at": (EPOCH + event["event_timestamp"] * MICROSECOND + delay).replace(
            tzinfo=UTC
        )
    }


@cache
def _arrow_schema(schema):
    return to_arrow_schema(StructType.fromDDL(schema))


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries."""
    column_names = _arrow_schema(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _arrow_schema(schema)))


def make_events_df(spark, rows, name="web_events"):
    return table(spark, INPUT_TABLES[name], rows)


def make_staged_df(spark, rows):
    return stage_events(make_events_df(spark, rows), START_DATE, TODAY)


def make_session_facts_df(spark, rows):
    return sessions.session_facts(sessions.group_sessions(make_staged_df(spark, rows)))


def make_attributed_sessions_df(spark, rows, keep_unowned=False):
    facts = materialize(make_session_facts_df(spark, rows))
    owners = identity.device_owners(identity.links_from_sessions(facts))
    return identity.attribute_sessions(facts, owners, keep_unowned=keep_unowned)


def write_data_dir(path, **tables):
    """Write all input tables to ``path`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), _arrow_schema(schema)),
            path / f"{name}.parquet",
        )
    return str(path)
