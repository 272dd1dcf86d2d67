import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from clickweave.definitions import load_sql
from clickweave.llm import queries
from clickweave.llm.cover_tree import LOWEST_SCORE, CoverTree, DualTreeSearch
from clickweave.llm.top_k import quantize, top_inner_products
from tests.llm import corpus
from tests.llm.corpus import make_df, collect_sorted_tuples

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())})


def brute_force(query_rows, candidate_rows, k):
    matches = []
    for query_id, query_vector in query_rows:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(matches, key=repr)


def make_clustered_vectors(rng, num_vectors, dimensions=6):
    centres = rng.integers(-300, 300, (12, dimensions))
    return centres[rng.integers(0, 12, num_vectors)] + rng.integers(
        -9, 10, (num_vectors, dimensions)
    )


@pytest.mark.parametrize("block_size", [8192, 60])
def test_top_k_is_exact_with_ties_and_duplicates_across_block_sizes(spark, block_size):
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [
            make_clustered_vectors(rng, 600),
            rng.integers(-1, 2, (200, 6)),
            np.full((400, 6), 150),
        ]
    )
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors.tolist()))
    embeddings = corpus.with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    matches = top_inner_products(
        embeddings.where("vec_id % 5 = 0"), embeddings, 5, block_size=block_size
    )
    assert collect_sorted_tuples(matches) == brute_force(
        [row for row in rows if row[0] % 5 == 0], rows, 5
    )


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    valid_vectors = [
        [1.0, -0.001],
        [],
        [0.5],
        [0.0, 0.0, 2.0],
        [2.0**22, 1 / 256],
        [2.0**22, 2 / 256],
        [2.0**22, 3 / 256],
    ]
    rows = list(
        enumerate([*valid_vectors, None, [1.0, None], [math.nan], [-math.inf], [1e300]])
    )
    embeddings = make_df(spark, [*rows, rows[0], (None, [1.0])], schema).withColumn(
        "embedding", quantize("embedding", 256)
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in enumerate(valid_vectors)
    ]
    assert collect_sorted_tuples(
        top_inner_products(embeddings, embeddings, 10)
    ) == brute_force(quantized_rows, quantized_rows, 10)


@pytest.mark.parametrize(
    "asking, offered",
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_matches_without_queries_or_candidates(spark, asking, offered):
    assert (
        top_inner_products(
            make_df(spark, asking, VECTORS_SCHEMA),
            make_df(spark, offered, VECTORS_SCHEMA),
            5,
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(load_sql("nearest_embeddings")).fetchall()
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, tables("sf0.1"))
    ) == sorted(expected, key=repr)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        make_clustered_vectors(np.random.default_rng(5), 2000), leaf_size=8
    )
    for node in np.flatnonzero(tree.child_counts)[:, None]:
        children = tree.children(node)
        radius = tree.radii[node[0]]
        centres = tree.centres[children]
        assert (centres[0] == tree.centres[node[0]]).all() and (
            tree.members(children) == tree.members(node)
        ).all()
        assert (
            np.linalg.norm(tree.points[tree.members(node)] - centres[0], axis=1).max()
            <= radius + 1e-9
        )
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ].min()
            > radius / 1.3
        )


def test_dual_tree_search_prunes_most_pairs_on_clustered_data():
    vectors = make_clustered_vectors(np.random.default_rng(6), 8000)
    ids = np.arange(len(vectors))
    search = DualTreeSearch(
        vectors[:2000], ids[:2000], np.full(2000, LOWEST_SCORE), vectors, ids, 3
    )
    query_indices, _, scores = search.run()
    inner_products = vectors[:2000] @ vectors.T
    np.fill_diagonal(inner_products, LOWEST_SCORE)
    assert (
        scores.reshape(-1, 3) == np.sort(inner_products)[query_indices[::3], :-4:-1]
    ).all()
    assert search.scored < 0.25 * inner_products.size
