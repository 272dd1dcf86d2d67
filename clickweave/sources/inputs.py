"""Readers for a data folder that stores each input table as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.defaults import LAST_MONTH, START_DATE, TODAY
from clickweave.sources.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Dataset:
    """Input locations and date range for a query. A plain path is treated as a folder with the default dates.

    folder: location of the input tables. Optional for queries that can read from ``warehouse``.
    start_date, today: inclusive shard date range. Recency and "the last month" are relative to ``today``.
    warehouse: read sessions, identities and profiles in full from these tables instead of deriving them from events.
    """

    folder: str | None = None
    start_date: date = START_DATE
    today: date = TODAY
    warehouse: str | None = None

    def __post_init__(self) -> None:
        if self.start_date > self.today:
            raise ValueError(
                f"the start date {self.start_date} lies after today, {self.today}"
            )

    @classmethod
    def of(cls, data: "Data") -> "Dataset":
        return data if isinstance(data, cls) else cls(str(data))

    @property
    def cutoff(self) -> date:
        """The boundary date between historical data and the last month."""
        return self.today - LAST_MONTH


DatasetLike = str | Dataset


def read_input(
    spark: SparkSession, data: DatasetLike, table_name: str, schema: str | None = None
) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema, or with the subset given in ``schema``."""
    folder = Dataset.of(data).folder
    if folder is None:
        raise ValueError(f"this query reads {table_name}, so it needs a data folder")
    return spark.read.schema(schema or INPUT_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def get_latest_orders(order_log: DataFrame) -> DataFrame:
    """Return the record with the highest revision for each order."""
    state = F.struct(*(name for name in order_log.columns if name != "order_id"))
    latest = order_log.groupBy("order_id").agg(
        F.max_by(state, "revision").alias("state")
    )
    return latest.select("order_id", "state.*")


def deduplicate_clicks(click_report: DataFrame) -> DataFrame:
    """Deduplicate ad clicks across overlapping report extracts. Null costs default to 0."""
    cost = F.coalesce("cost_micros", F.lit(0)).alias("cost_micros")
    return click_report.select("gclid", "clicked_at", "campaign_id", cost).distinct()
