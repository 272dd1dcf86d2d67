"""Test queries with non-default date ranges and with stored tables as input instead of events."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickweave.defaults import START_DATE, TODAY
from clickweave.marts import queries as marts
from clickweave.sources.inputs import Dataset
from tests.builders import DAY, MICROSECOND, write_data_dir
from tests.comparison import collect_dicts

# Shift from 2021 to 2024 by whole weeks to preserve the day of the week.
DATE_SHIFT = 157 * 7 * DAY


def shift_date(value):
    if isinstance(value, dict):
        return {key: shift_date(item) for key, item in value.items()}
    if isinstance(value, list):
        return list(map(shift_date, value))
    return value + DATE_SHIFT if isinstance(value, date) else value


@pytest.fixture(scope="module")
def moved(tables, tmp_path_factory):
    """The smallest dataset with all events shifted forward by three years."""
    source_dir = tables("sf0.001")
    events, catalog = (
        pq.read_table(f"{source_dir}/{name}.parquet")
        for name in ("web_events", "product_catalog")
    )
    rows = events.to_pylist()
    for row in rows:
        row["table_suffix"] = (
            f"{row['table_suffix'][:-8]}{date.fromisoformat(row['table_suffix'][-8:]) + DATE_SHIFT:%Y%m%d}"
        )
        for column in ("event_timestamp", "user_first_touch_timestamp"):
            row[column] = row[column] and row[column] + DATE_SHIFT // MICROSECOND
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("moved"),
        web_events=rows,
        product_catalog=catalog.to_pylist(),
    )
    return Dataset(data_dir, START_DATE + DATE_SHIFT, TODAY + DATE_SHIFT)


def test_warns_when_date_range_has_no_events(spark, moved, caplog):
    assert collect_dicts(marts.stage_events(spark, moved.folder)) == []
    assert "no events in the shards from 2021-01-01 to 2021-05-01" in caplog.text
