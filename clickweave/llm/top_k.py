"""Exact top-k inner-product search with cover trees over both the queries and the data.

Both trees share a top-level set of centres, which partitions the vectors into *cells* across the cluster. An initial
search of each query's own cell gives a lower bound on its kth score. Each group of queries then searches only the cells
whose score upper bound, derived from the covering radius, reaches the group's lowest kth score. Below that level, each
task builds trees for one query block and one data block and prunes node pairs in the same way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.arrays import padded_matrix, to_numpy
from clickweave.llm.cover_tree import (
    LOWEST_SCORE,
    DualTreeSearch,
    select_centres,
    score_bounds,
)
from clickweave.llm.frames import (
    is_finite_vector,
    deduplicate_by_id,
    count_partitions_needed,
)
from clickweave.storage.folders import materialize, materialized

_SAMPLE_PER_CELL = 16
_TILE_KEYS = ("cell", "data_block", "query_block")


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


@materialized
def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    block_size: int = 8192,
    max_cells: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``rank``, id and ``score`` of the top ``k`` data rows by inner product for each ``query_id``.

    Both inputs hold integer vectors, and scores are exact. A query never matches the row with its own id, and ties are
    broken by the smaller id. If there are fewer than ``k`` candidates, all are returned. Up to ``max_cells`` centres
    are chosen from a sample of 16 vectors per cell; neither the centres nor ``block_size`` affect the result.

    Shorter vectors are zero-padded. A vector is dropped if it is null, contains a null, or has a norm large enough to
    overflow a score. Ids are integers; rows with a null id are dropped, and rows that share an id are deduplicated by
    keeping the greatest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        materialize(_select_valid_vectors(df, id_column, vector_column))
        for df in (queries, data)
    )
    dim = queries.union(data).agg(F.max(F.size("vector"))).first()[0] or 1
    num_cells = min(
        count_partitions_needed(data.count(), block_size // 2 + 1), max_cells
    )
    sample = (
        data.orderBy(F.xxhash64("id"))
        .limit(num_cells * _SAMPLE_PER_CELL)
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = padded_matrix(sample, dim) if len(sample) else np.zeros((1, dim))
    centres = points[select_centres(points, num_cells, np.inf)[0]]
    queries, data = (materialize(_assign_cells(df, centres)) for df in (queries, data))

    data_stats, query_stats = (
        _compute_cell_stats(df, len(centres)) for df in (data, queries)
    )
    data_blocks = -(-data_stats["size"] // block_size)
    same_cell_mask = np.diag(query_stats["size"] > 0)
    initial_matches = _search(
        queries,
        data,
        _build_search_plan(
            same_cell_mask, query_stats["size"], data_blocks, block_size, 1
        ),
        k,
    )
    lower_bounds = initial_matches.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score"
    )
    queries = materialize(
        queries.join(lower_bounds, "id", "left").withColumn(
            "floor", F.coalesce("score", "floor")
        )
    )

    query_stats = _compute_cell_stats(queries, len(centres))
    search_mask = (
        score_bounds(centres, query_stats["radius"], centres, data_stats["radius"])
        >= query_stats["worst"][:, None]
    )
    matches = _search(
        queries,
        data,
        _build_search_plan(
            search_mask, query_stats["size"], data_blocks, block_size, None
        ),
        k,
    )
    return matches.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return deduplicate_by_id(vectors, "id", "vector").where(
        "aggregate(vector, 0D, (total, x) -> total + pow(x, 2)) < 9e18"
    )


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's ``cell``, the ``distance`` to it, and a ``floor`` initialized to the lowest score."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = padded_matrix(batch["vector"], centres.shape[1])
            cells = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            distances = np.linalg.norm(points - centres[cells], axis=1)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    assigned = vectors.mapInArrow(
        assign, "id long, vector array<long>, cell long, distance double"
    )
    return assigned.withColumn("floor", F.lit(LOWEST_SCORE))


def _compute_cell_stats(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Return each cell's row count (``size``), covering ``radius`` and minimum ``floor`` (``worst``)."""
    stats = np.zeros(
        num_cells, [("size", np.int64), ("radius", float), ("worst", np.int64)]
    )
    for cell, *values in (
        vectors.groupBy("cell")
        .agg(F.count("*"), F.max("distance"), F.min("floor"))
        .collect()
    ):
        stats[cell] = tuple(values)
    return stats


def _build_search_plan(
    search_mask: np.ndarray,
    query_counts: np.ndarray,
    data_blocks: np.ndarray,
    block_size: int,
    max_blocks: int | None,
) -> pa.Table:
    """Return a row per pair of non-empty query and data cells in ``search_mask``, with the data cell's block counts."""
    query_cell, data_cell = np.nonzero(
        search_mask & np.outer(query_counts > 0, data_blocks > 0)
    )
    query_blocks = -(-(query_counts @ search_mask) // block_size)
    block_counts = {
        "data_blocks": data_blocks[data_cell],
        "searched_blocks": data_blocks.clip(0, max_blocks)[data_cell],
    }
    return pa.table(
        {
            "home": query_cell,
            "cell": data_cell,
            "query_blocks": query_blocks[data_cell],
            **block_counts,
        }
    )


def _search(queries: DataFrame, data: DataFrame, plan: pa.Table, k: int) -> DataFrame:
    """Return each query's top ``k`` matches in its planned cells. ``plan`` has at most ``max_cells`` squared rows."""

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        if len(query_table) and len(data_table):
            vectors = [
                side["vector"].combine_chunks() for side in (query_table, data_table)
            ]
            dim = max(1, *(np.diff(side.offsets).max() for side in vectors))
            query_points, data_points = (
                padded_matrix(side, dim, np.int64) for side in vectors
            )
            query_ids, lower_bounds, data_ids = map(
                to_numpy, (query_table["id"], query_table["floor"], data_table["id"])
            )
            matches = DualTreeSearch(
                query_points, query_ids, lower_bounds, data_points, data_ids, k
            ).run()
        return pa.table(list(matches), names=["query_id", "id", "score"])

    plan_df = data.sparkSession.createDataFrame(plan)
    query_df = queries.withColumnRenamed("cell", "home").join(
        F.broadcast(plan_df), "home"
    )
    query_df = query_df.withColumn(
        "query_block", F.expr("pmod(xxhash64(id), query_blocks)")
    )
    query_df = query_df.withColumn(
        "data_block", F.expr("explode(sequence(0L, searched_blocks - 1))")
    )
    cells_df = data.sparkSession.createDataFrame(
        plan.group_by(plan.column_names[1:]).aggregate([])
    )
    data_df = data.join(F.broadcast(cells_df), "cell").withColumn(
        "data_block", F.expr("pmod(xxhash64(id), data_blocks)")
    )
    data_df = data_df.where("data_block < searched_blocks")
    data_df = data_df.withColumn(
        "query_block", F.expr("explode(sequence(0L, query_blocks - 1))")
    )

    tiles = query_df.select(*_TILE_KEYS, "id", "vector", "floor").groupBy(*_TILE_KEYS)
    tiles = tiles.cogroup(
        data_df.select(*_TILE_KEYS, "id", "vector").groupBy(*_TILE_KEYS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = tiles.applyInArrow(
        search_tile, "query_id long, id long, score long"
    ).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k)
