"""Split rows into contiguous shards of nearly equal byte size using global prefix sums."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import to_numpy
from clickweave.llm.frames import unique_column_name
from clickweave.storage.folders import materialize

# Size of the length header stored with each record's text.
_HEADER_BYTES = 8


def record_size(text: Column | str) -> Column:
    """Return a text's stored size in bytes, including the header. A null text counts as the header only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _HEADER_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, *, order_by: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, ordered by ``order_by``.

    The cumulative ``size`` is split into equal ranges, and each row is assigned to the range containing its midpoint.
    A shard therefore deviates from its target size by at most the size of the largest row, and a shard next to a very
    large row may be empty. Only per-partition totals and per-shard counts are collected to the driver.

    Every row is assigned, including duplicates, and identical texts are not co-located. Null keys sort first, ties are
    broken by size, and sizes that are null or below 1 are treated as 1. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_column = unique_column_name(df, "place")
    sized_df = df.withColumn(temp_column, F.greatest(size.cast("long"), F.lit(1))).drop(
        "shard", "slot"
    )
    sorted_df = sized_df.repartitionByRange(order_by, temp_column).sortWithinPartitions(
        order_by, temp_column
    )
    # Range bounds are sampled, so materialize the rows to keep the partitioning stable across task retries.
    fields = (
        F.spark_partition_id().alias("part"),
        F.col(temp_column).alias("size"),
        _partition_offsets(temp_column).alias("before"),
    )
    materialized_df = materialize(sorted_df.withColumn(temp_column, F.struct(*fields)))
    position = F.col(temp_column)

    total_rows = (
        materialized_df.groupBy(position.part)
        .agg(F.sum(position.size), F.count("*"))
        .collect()
    )
    partition_totals = np.zeros(
        (max((partition_id for partition_id, _, _ in total_rows), default=0) + 1, 2),
        np.int64,
    )
    for partition_id, *totals in total_rows:
        partition_totals[partition_id] = totals
    byte_offsets, row_offsets = (
        list(accumulate(column, initial=0)) for column in partition_totals.T.tolist()
    )
    doubled_midpoint = (
        2 * (_lookup_by_index(byte_offsets, position.part) + position.before.bytes)
        + position.size
    ).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(2 * max(byte_offsets[-1], 1))
    ).cast("int")

    shard_counts = dict(materialized_df.groupBy(shard).count().collect())
    shard_offsets = list(
        accumulate(
            (shard_counts.get(shard_id, 0) for shard_id in range(num_shards)), initial=0
        )
    )
    slot = (
        _lookup_by_index(row_offsets, position.part)
        + position.before.rows
        - _lookup_by_index(shard_offsets, shard)
    )
    return materialized_df.withColumns({"shard": shard, "slot": slot}).drop(temp_column)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    order_by: str = "doc_id",
    text_column: str = "text"
) -> None:
    """Write the documents and their slots to a new Parquet table partitioned by shard."""
    sharded_df = assign_shards(
        docs, num_shards, record_size(text_column), order_by=order_by
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _lookup_by_index(values: list[int], index: Column) -> Column:
    return F.from_json(F.lit(str(values)), "array<long>")[index]


def _partition_offsets(size_column: str) -> Column:
    """Return the number of ``bytes`` and ``rows`` preceding each row in its partition."""

    @F.arrow_udf("bytes long, rows long")
    def running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_before = rows_before = 0
        for sizes in map(to_numpy, batches):
            totals = [
                bytes_before + np.cumsum(sizes) - sizes,
                rows_before + np.arange(len(sizes)),
            ]
            yield pa.StructArray.from_arrays(totals, ["bytes", "rows"])
            bytes_before = bytes_before + sizes.sum()
            rows_before = rows_before + len(sizes)

    return running_totals.asNondeterministic()(size_column)
