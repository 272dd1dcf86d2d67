"""Warehouse table statistics, computed from the stored files for post-load reconciliation."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickweave.marts import schemas
from clickweave.marts.warehouse import DatePartitionedTable, Warehouse


def build_daily_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row and transaction counts per table and date. An unpartitioned table gets one row with a null date."""
    return reduce(
        DataFrame.unionByName,
        (_compute_table_stats(warehouse, name) for name in schemas.TABLES),
    )


def build_table_inventory(
    warehouse: Warehouse, test_results: Iterable[Row]
) -> DataFrame:
    """Return row, day and transaction counts per table, with its number of failed tests in ``test_results``."""
    failed_test_counts = Counter(
        result.table_name for result in test_results if result.failures
    )

    def summarize_table(name: str) -> DataFrame:
        is_partitioned = isinstance(warehouse.table(name), DatePartitionedTable)
        has_transactions = _transactions_column(name) is not None
        return _compute_table_stats(warehouse, name).agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.when(F.lit(is_partitioned), F.count("date")).alias("days"),
            F.when(F.lit(has_transactions), F.zeroifnull(F.sum("transactions"))).alias(
                "transactions"
            ),
            F.lit(failed_test_counts[name]).cast("bigint").alias("failed_tests"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, schemas.TABLES))


def _transactions_column(name: str) -> str | None:
    return next(
        (
            column
            for column in ("transactions", "total_transactions")
            if column in schemas.TABLES[name]
        ),
        None,
    )


def _compute_table_stats(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table(name)
    transactions_col = _transactions_column(name)
    partition_cols = (
        [table.partition] if isinstance(table, DatePartitionedTable) else []
    )
    transactions = (
        F.zeroifnull(F.sum(transactions_col))
        if transactions_col
        else F.lit(None).cast("bigint")
    )
    stats_df = (
        table.read()
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("row_count"), transactions.alias("transactions"))
    )
    date_col = F.col(partition_cols[0]) if partition_cols else F.lit(None).cast("date")
    return stats_df.select(
        F.lit(name).alias("table_name"),
        date_col.alias("date"),
        "row_count",
        "transactions",
    )
