"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by float64 cosine similarity.

Candidate pairs exist only within a task. Each is counted in the first table where it collides, so tasks emit only link
counts and a spanning forest. Two optimizations keep large duplicate groups cheap: identical vectors are hashed once,
and vectors within half the threshold angle of a hot bucket's centroid form a *clique*, whose pairs skip verification.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import (
    Lists,
    run_start_mask,
    padded_matrix,
    chunk_slices,
    to_numpy,
    align_batches_to_groups,
)
from clickweave.llm.cross_polytope import (
    CrossPolytopeHash,
    probes_collide,
    normalize_rows,
)
from clickweave.llm.frames import is_finite_vector, deduplicate_by_id
from clickweave.llm.linking import (
    TILE_KEYS,
    components,
    union_edges,
    assign_cross_group_tiles,
)
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize, materialized

# Number of vector components a task rotates or multiplies at a time.
_COMPONENTS_PER_STEP = 1 << 21
# Cosine margin that keeps a clique's radius below half the threshold angle despite rounding error.
_ROUNDING_MARGIN = 1e-9


@materialized
def embedding_components(
    embeddings: DataFrame,
    *,
    cosine: float = 0.93,
    recall: float = 0.99,
    probes: int = 4,
    block_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (lowest id in its connected component) and ``kept`` flag.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``cosine``; without a
    label column, only the dimension must match. There are no false positives. A pair exactly at the threshold is found
    with probability ``recall``, and closer pairs with higher probability. Every vector is indexed. ``block_size`` sets
    the tile size.

    Identical vectors are linked. A vector has no links if its label is null, or if it is null, empty, all zeros or
    contains a null or non-finite component. Ids are integers; rows with a null id are dropped, and duplicate ids keep
    the greatest vector. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    label = F.col(label_column) if label_column else F.lit(0)
    df = embeddings.select(F.col(id_column).cast("long"), label, vector_column).toDF(
        "id", "label", "vector"
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite_vector("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(salt), "label", "vector").alias(salt)
            for salt in ("high", "low")
        )
    )
    df = deduplicate_by_id(df, "id", "vector").withColumn(
        "digest", F.when(is_valid, digest)
    )

    num_vectors, dimensions = (
        df.where(is_valid).agg(F.count("*"), F.max(F.size("vector"))).first()
    )
    lsh = CrossPolytopeHash.tuned(dimensions or 1, num_vectors, cosine, recall, probes)
    grouped = df.where(is_valid).groupBy("label", "vector", "digest")
    points_df = materialize(
        _add_lsh_buckets(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies")), lsh
        )
    )
    cliques_df = materialize(_find_cliques(points_df, cosine, block_size))
    points_df = points_df.join(cliques_df, "id", "left").withColumn(
        "group", F.coalesce("clique", "id")
    )

    edges_df = materialize(_find_verified_edges(points_df, lsh, cosine, block_size))
    roots_df = components(edges_df.select("id", "other").union(cliques_df))
    groups_df = points_df.groupBy("group").agg(F.sum("copies").alias("group_size"))
    links_df = edges_df.groupBy("id").agg(F.sum("links").alias("links"))
    stats_df = join_lookup(
        points_df.join(links_df, "id", "left").join(roots_df, "id", "left"),
        groups_df,
        "group",
    ).selectExpr(
        "digest",
        "group_size - 1 + zeroifnull(links) AS links",
        "coalesce(component, id) AS component",
    )
    component = F.coalesce("component", "id")
    return join_lookup(df.select("id", "digest"), stats_df, "digest", "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _add_lsh_buckets(points_df: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    """Add a ``buckets`` array, ordered by table. Vectors with different labels or dimensions get different buckets."""
    batch_size = max(
        1, _COMPONENTS_PER_STEP // (lsh.width * lsh.tables * lsh.rotations)
    )

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array, salts: pa.Array) -> pa.Array:
        matrices = (
            padded_matrix(vectors[i : i + batch_size], lsh.width)
            for i in range(0, len(vectors), batch_size)
        )
        buckets = np.concatenate(
            [lsh.buckets(normalize_rows(matrix)) for matrix in matrices]
        )
        buckets += to_numpy(salts)[:, None, None]
        return Lists(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
        ).to_list()

    return points_df.withColumn(
        "buckets", compute_buckets("vector", F.xxhash64("label", F.size("vector")))
    ).drop("label")


def _find_cliques(
    points_df: DataFrame, cosine: float, hot_bucket_threshold: int
) -> DataFrame:
    """Return each ``id`` near the centroid of its largest hot bucket, with the lowest such id as its ``clique``."""
    entries_df = points_df.select("id", F.explode("buckets").alias("bucket"))
    hot_df = (
        entries_df.groupBy("bucket")
        .count()
        .where(F.col("count") > hot_bucket_threshold)
    )
    largest_df = (
        join_lookup(entries_df, hot_df, "bucket")
        .groupBy("id")
        .agg(F.max(F.struct("count", "bucket")).alias("most"))
    )
    members_df = points_df.join(largest_df, "id").selectExpr(
        "id", "most.bucket", f"{_unit_vector_sql('vector')} AS unit"
    )
    sums_df = (
        members_df.select("bucket", F.posexplode("unit"))
        .groupBy("bucket", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids_df = sums_df.groupBy("bucket").agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    centroids_df = centroids_df.selectExpr(
        "bucket", f"{_unit_vector_sql('centre')} AS centre"
    )
    similarity = F.expr(
        "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )
    in_clique = similarity >= math.cos(math.acos(cosine) / 2) + _ROUNDING_MARGIN
    core_df = materialize(
        join_lookup(members_df, centroids_df, "bucket")
        .where(in_clique)
        .select("id", "bucket")
    )
    return join_lookup(
        core_df, core_df.groupBy("bucket").agg(F.min("id").alias("clique")), "bucket"
    ).select("id", "clique")


def _unit_vector_sql(vector: str) -> str:
    """Build a SQL expression that L2-normalizes a vector. A zero vector yields null components."""
    finish_lambda = f"norm -> transform({vector}, x -> try_divide(x, norm))"
    return f"aggregate({vector}, 0D, (norm, x) -> hypot(norm, x), {finish_lambda})"


def _find_verified_edges(
    points_df: DataFrame, lsh: CrossPolytopeHash, cosine: float, block_size: int
) -> DataFrame:
    """Verify candidates and return rows of ``id``, a count of cross-group ``links`` and a connected ``other`` id."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, *TILE_KEYS):
            ids, first_rows, row_to_point = np.unique(
                to_numpy(tiles["id"]), return_index=True, return_inverse=True
            )
            unit_vectors = normalize_rows(
                padded_matrix(tiles["vector"].take(first_rows), lsh.width)
            )
            copies = to_numpy(tiles["copies"])[first_rows]
            link_counts = np.zeros_like(ids)
            roots = np.arange(len(ids))
            for pairs in _candidate_pairs(tiles, lsh):
                left, right = row_to_point[pairs]
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= cosine
                )
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = union_edges(roots, left, right)
            yield pa.record_batch(
                {"id": ids, "links": link_counts, "other": ids[roots]}
            ).filter(link_counts > 0)

    # Most buckets have no candidate pairs, so drop them before joining in the vectors.
    entries_df = points_df.select(
        "id",
        "group",
        F.posexplode("buckets").alias("probe", "bucket"),
        F.lit(1).alias("weight"),
    )
    tiles_df = assign_cross_group_tiles(entries_df, block_size).join(
        points_df.select("id", "copies", "vector", "buckets"), "id"
    )
    return (
        tiles_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(verify_pairs, "id long, links long, other long")
    )


def _candidate_pairs(
    tiles: pa.RecordBatch, lsh: CrossPolytopeHash
) -> Iterator[np.ndarray]:
    """Yield (query, target) row indices of the candidate pairs assigned exclusively to these tiles."""
    ids, groups, blocks, low, high = (
        to_numpy(tiles[name]) for name in ("id", "group", "block", *TILE_KEYS[1:])
    )
    table, probe = np.divmod(to_numpy(tiles["probe"]), lsh.probes)
    buckets = to_numpy(tiles["buckets"].flatten()).reshape(
        len(tiles), lsh.tables, lsh.probes
    )
    tile_idx = np.cumsum(run_start_mask(to_numpy(tiles["bucket"]), low, high)) - 1
    primary_rows = Lists.of_lengths(np.arange(len(tiles)), np.bincount(tile_idx)).where(
        probe == 0
    )
    for query_slice in chunk_slices(
        primary_rows.lengths[tile_idx], max(1, _COMPONENTS_PER_STEP // lsh.width)
    ):
        candidates = primary_rows.take(tile_idx[query_slice])
        query, target = pairs = np.stack(
            [query_slice.start + candidates.owners, candidates.values]
        )
        belongs_to_tile = (low[query] == high[query]) | (
            blocks[query] != blocks[target]
        )
        pairs = pairs[:, belongs_to_tile & (groups[query] != groups[target])]
        for prev_table in range(lsh.tables - 1):
            query, target = pairs
            seen = (prev_table < table[query]) & probes_collide(
                buckets[query, prev_table], buckets[target, prev_table]
            )
            pairs = pairs[:, ~seen]
        # If both vectors probe each other's primary bucket, keep only the pair whose query has the lower id.
        query, target = pairs
        is_mutual = (
            buckets[target, table[query]] == buckets[query, table[query], :1]
        ).any(axis=1)
        yield pairs[:, ~is_mutual | (ids[query] < ids[target])]
