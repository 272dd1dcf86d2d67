"""Brute-force reference implementations for results that have no SQL definition."""

from collections import Counter

import numpy as np


def page_rank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def conversion_probability(journeys, removed_channel=None):
    """Compute conversion probability by iterating the Markov chain of (channels, converted) journeys to convergence."""
    transition_counts = Counter()
    outgoing_counts = Counter()
    for channels, converted in journeys:
        transition_counts.update(zip(["start", *channels], [*channels, converted]))
        outgoing_counts.update(["start", *channels])
    state_probs, converted = {"start": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-14:
        next_probs = Counter()
        for (source, target), count in transition_counts.items():
            next_probs[target] += (
                state_probs.get(source, 0) * count / outgoing_counts[source]
            )
        converted += next_probs[True]
        state_probs = {
            state: prob
            for state, prob in next_probs.items()
            if state not in (True, False, removed_channel)
        }
    return converted


def assert_similar_pairs(actual, sets_by_id, threshold, max_neighbours):
    """Assert that (id, other id, overlap, jaccard) rows are correct and complete, up to ``max_neighbours`` per id."""
    expected = {
        (left_id, right_id, overlap, overlap / len(left_set | right_set))
        for left_id, left_set in sets_by_id.items()
        for right_id, right_set in sets_by_id.items()
        if left_id != right_id
        and (overlap := len(left_set & right_set))
        and overlap / len(left_set | right_set) >= threshold
    }
    assert set(actual) <= expected and len(set(actual)) == len(actual)
    assert all(
        count <= max_neighbours for count in Counter(row[0] for row in actual).values()
    )
    assert len(actual) == sum(
        min(count, max_neighbours)
        for count in Counter(row[0] for row in expected).values()
    )


def roc_auc(scores, labels):
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels])) / 2 + 0.5
