"""Cluster bucketed candidates into connected components, without requiring a bucket or component to fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import coalesce_batches, to_numpy
from clickweave.llm.frames import count_partitions_needed
from clickweave.operators.graphs import connected_components
from clickweave.operators.joins import join_lookup

TILE_KEYS = ("bucket", "low_block", "high_block")
EDGE_SCHEMA = "id long, other long"

_EDGES_PER_TASK = 1 << 20


def assign_cross_group_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each bucket's members to tiles so that every pair from different groups shares a tile.

    ``members`` has ``bucket``, ``id``, ``group`` and ``weight``. Each bucket is split into blocks with a total weight
    of about ``capacity``. A row is assigned a ``block`` and replicated to each of its tiles. A tile is identified by
    ``TILE_KEYS`` and holds one or two blocks. Each pair is compared exactly once, provided two-block tiles only compare
    across blocks. The blocks of a bucket's largest group by weight are never paired with each other, so the cost is
    linear for a skewed bucket with one huge group and a few other members.
    """
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_weights = group_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, group)) AS main"), F.expr("sum(weight) AS total")
    )
    block_counts = bucket_weights.where("main.weight < total").selectExpr(
        "bucket",
        "main.group AS main_group",
        f"if(total <= {capacity}, 0, ceil(main.weight / {capacity})) AS main_blocks",
        f"ceil((total - main.weight) / {capacity}) AS other_blocks",
    )
    block_expr = """if(group = main_group AND main_blocks > 0,
                  other_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), other_blocks))"""
    partner_expr = "explode(sequence(0L, other_blocks + if(block < other_blocks, main_blocks, 0) - 1))"
    assigned = join_lookup(members, block_counts, "bucket").withColumn(
        "block", F.expr(block_expr)
    )
    return assigned.withColumn("partner", F.expr(partner_expr)).selectExpr(
        *members.columns,
        "block",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in the materialized ``edges`` to the minimum id of its ``component``. That minimum has no row.

    Each task first contracts its own edges into star graphs, so the global search needs only a few iterations.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _EDGES_PER_TASK):
            ids, endpoints = np.unique(
                np.stack([to_numpy(batch["id"]), to_numpy(batch["other"])]),
                return_inverse=True,
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "other": ids[
                        union_edges(np.arange(len(ids)), *endpoints.reshape(2, -1))
                    ],
                }
            )

    coalesced_edges = edges.select("id", "other").coalesce(
        count_partitions_needed(edges.count(), _EDGES_PER_TASK)
    )
    return connected_components(
        coalesced_edges.mapInArrow(contract_to_stars, EDGE_SCHEMA)
    ).toDF("id", "component")


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a copy of a union-find forest in which each node points to the minimum index in its component."""
    roots = roots.copy()
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
