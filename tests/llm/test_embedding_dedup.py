import math

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_collide,
    normalize_rows,
)
from clickweave.llm.embedding_dedup import embedding_components
from tests.llm import corpus
from tests.llm.corpus import make_df, collect_sorted_tuples

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_similar_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = corpus.find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return sorted(
        (
            (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
            for vec_id, degree in degrees
        ),
        key=repr,
    )


@pytest.mark.parametrize("block_size", [512, 24])
def test_edges_are_counted_once_across_tiles_cliques_and_duplicates(spark, block_size):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(40, 48)))
    tight_cluster = make_similar_vectors(
        rng, centres[[0] * 120], rng.uniform(0.975, 0.9999, (120, 1))
    )
    loose_clusters = make_similar_vectors(
        rng, centres[rng.integers(0, 8, 160)], rng.uniform(0.9, 0.99, (160, 1))
    )
    vectors = np.concatenate(
        [
            centres,
            tight_cluster,
            loose_clusters * 1e30,
            centres[[0] * 30 + [1] * 3],
            loose_clusters[:5] * 1e-30,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    embeddings = corpus.with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    assert collect_sorted_tuples(
        embedding_components(embeddings, recall=0.999999, block_size=block_size)
    ) == brute_force(rows)


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    similar_vectors = make_similar_vectors(
        rng, base_vectors, np.repeat([[0.9301], [0.9299]], 1000, axis=0)
    )
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(np.concatenate([base_vectors, similar_vectors]))
    ]
    actual = collect_sorted_tuples(
        embedding_components(make_df(spark, rows, VECTORS_SCHEMA))
    )
    expected = brute_force(rows)
    assert all(
        row == expected_row or row[1] == 0
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.97 * sum(row[1] for row in expected)
        == 0.97 * 2000
    )


def test_invalid_or_mismatched_vectors_and_labels_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1, 2], None),
        ([1, 2], None),
        ([1, 2], 2),
        ([1, 2, 0], 1),
    ]
    rows = [(10 + i, *row) for i, row in enumerate(singletons)]
    rows += [
        (1, [1, 2], 1),
        (1, [1, 2], 1),
        (2, [2, 4], 1),
        (2, [-1, 0], 1),
        (None, [1, 2], 1),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((10 + i, 0, 10 + i, True) for i in range(len(singletons))),
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                embedding_components(make_df(spark, rows, VECTORS_SCHEMA))
            )
        )
        == expected
    )


def test_empty_input_returns_no_components(spark):
    assert embedding_components(make_df(spark, [], VECTORS_SCHEMA)).count() == 0


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


@pytest.mark.parametrize("vectors", [100, 10**10])
def test_lsh_tuning_maintains_recall_across_dataset_sizes(vectors):
    rng = np.random.default_rng(3)
    lsh = CrossPolytopeHash.tuned(64, vectors, 0.93, 0.99, 4)
    base_vectors = normalize_rows(rng.normal(size=(500, 64)))
    base_buckets = lsh.buckets(base_vectors)
    similar_buckets = lsh.buckets(make_similar_vectors(rng, base_vectors, 0.93))
    assert (
        np.any(
            [
                probes_collide(base_buckets[:, table], similar_buckets[:, table])
                for table in range(lsh.tables)
            ],
            axis=0,
        ).mean()
        >= 0.97
    )
