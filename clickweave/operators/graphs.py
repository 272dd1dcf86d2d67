"""Iterative graph algorithms built on joins and aggregations. Adjacency lists are never collected into a row."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import IterationCheckpoint, materialize

# Number of power iterations planned as one job before checkpointing truncates the lineage.
_ITERATIONS_PER_JOB = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node id of its ``component``.

    The minimum node itself has no row. Implements the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
    and a chain of n nodes converges in O(log n) iterations rather than O(n).
    """
    endpoints = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    checkpoint = IterationCheckpoint()
    oriented_edges = checkpoint.store(oriented_edges.where("high <> low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint.store(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores are proportional to the expected visits of random walks that start once at every node and terminate
    instead of teleporting, so each iteration is a single join and sum. The limit is extrapolated every few
    iterations, until the L1 error of the scores is guaranteed to be within ``tolerance``.
    """
    out_weights_df = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_edges = join_lookup(edges, out_weights_df, "source").selectExpr(
        "source AS node", "target", f"{damping}D * weight / outgoing"
    )
    # A self-loop with a null probability carries each node's earlier iterates forward.
    transitions_df = materialize(
        damped_edges.union(nodes.selectExpr("node", "node", "NULL")).toDF(
            "node", "target", "chance"
        )
    )
    visits_df = nodes.selectExpr("node", "1D AS visits")
    error_bound = math.inf
    total = 0.0
    checkpoint = IterationCheckpoint()
    while error_bound > tolerance * total:
        visits_df, residual, total = _extrapolate(
            checkpoint.store(_run_power_iterations(visits_df, transitions_df))
        )
        # Each iteration shrinks the residual by the damping factor, and normalization can double the error.
        error_bound = 2 * residual * damping / (1 - damping)
    return visits_df.select("node", (F.col("visits") / total).alias("score"))


def _run_power_iterations(visits_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Return each node's visits initially and after each iteration, as columns ``visits_0``, ``visits_1``, etc."""
    iterates_df = visits_df.toDF("node", "visits_0")
    for step in range(_ITERATIONS_PER_JOB):
        previous_visits = (
            F.expr(f"max(visits_{n}) FILTER (WHERE chance IS NULL) AS visits_{n}")
            for n in range(step + 1)
        )
        next_visits = F.expr(
            f"1 + zeroifnull(sum(visits_{step} * chance)) AS visits_{step + 1}"
        )
        iterates_df = (
            join_lookup(transitions_df, iterates_df, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(*previous_visits, next_visits)
        )
    return iterates_df


def _extrapolate(iterates_df: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the minimum-residual combination of the iterates, its L1 residual and its total visits.

    Uses reduced rank extrapolation (Sidi, 2008), falling back to the last iterate if that has a smaller residual.
    """
    steps = range(1, _ITERATIONS_PER_JOB + 1)
    iterates = [f"visits_{n}" for n in steps]
    deltas = [f"(visits_{n} - visits_{n - 1})" for n in steps]
    gram_exprs = (
        f"array({', '.join(f'sum({a} * {b})' for b in deltas)})" for a in deltas
    )
    gram = np.nan_to_num(
        np.array(iterates_df.selectExpr(*gram_exprs).first(), dtype=float)
    )
    # Least squares with weights constrained to sum to 1, parameterized as offsets from the last iterate.
    *other_weights, last_weights = np.eye(len(steps))
    directions = np.array(other_weights) - last_weights
    fitted_weights = (
        last_weights
        + np.linalg.lstsq(
            directions @ gram @ directions.T, -directions @ gram @ last_weights
        )[0]
        @ directions
    )

    def build_weighted_sum(terms: list[str], weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight}D * {term}" for term, weight in zip(terms, weights.tolist())
        )

    metric_exprs = (
        f"array(sum(abs({build_weighted_sum(deltas, w)})), sum({build_weighted_sum(iterates, w)}))"
        for w in (fitted_weights, last_weights)
    )
    metrics = np.nan_to_num(
        np.array(iterates_df.selectExpr(*metric_exprs).first(), dtype=float)
    ).tolist()
    (residual, total), weights = min(
        zip(metrics, (fitted_weights, last_weights)), key=lambda candidate: candidate[0]
    )
    return (
        iterates_df.selectExpr(
            "node", f"{build_weighted_sum(iterates, weights)} AS visits"
        ),
        residual,
        total,
    )


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(has_lesser) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
