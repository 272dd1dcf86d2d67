"""Log-likelihood ratio scores of terms and term pairs against a binary label."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import Lists
from clickweave.llm.frames import count_partitions_needed, sum_column
from clickweave.storage.folders import materialize

# Terms are partitioned into blocks of about this many occurrences. Each task scores one tile (a pair of blocks).
_BLOCK_OCCURRENCES = 1_000_000


def score_terms(examples: DataFrame, count: int, positive_count: int) -> DataFrame:
    """Compute the ``evidence`` of each ``term`` from materialized rows of ``example`` id, ``label`` and ``terms``.

    The evidence is the greater of the term's own score and its best pair score. Pairs must meet a significance
    threshold corrected for multiple comparisons, and are scored only on examples without a significant term that
    perfectly predicts the positive label.
    """
    counts = _count_terms(_explode_terms(examples))
    positive, size = F.col("positive"), F.col("size")
    split_ll = _log_likelihood(positive, size) + _log_likelihood(
        positive_count - positive, count - size
    )
    scores = materialize(
        counts.withColumn(
            "evidence",
            split_ll - _log_likelihood(F.lit(positive_count), F.lit(max(count, 1))),
        )
    )
    threshold = 2 * math.log(max(scores.count(), 2))

    perfect_predictors = materialize(
        scores.where((positive == size) & (F.col("evidence") >= threshold)).select(
            "term"
        )
    )
    covered_ids = materialize(
        _explode_terms(examples)
        .join(perfect_predictors, "term", "left_semi")
        .select("example")
        .distinct()
    )
    pair_scores = _score_term_pairs(
        _explode_terms(examples.join(covered_ids, "example", "left_anti")), threshold
    )
    return (
        scores.select("term", "evidence")
        .union(pair_scores)
        .groupBy("term")
        .agg(F.max("evidence").alias("evidence"))
    )


def _score_term_pairs(occurrences: DataFrame, least: float) -> DataFrame:
    """Return the best pair ``evidence`` of each ``term`` per tile, dropping scores below ``least``."""
    positive_terms = materialize(
        occurrences.where("label = 1").select("term").distinct()
    )
    counts = _count_terms(occurrences.join(positive_terms, "term", "left_semi"))
    # A pair's score is bounded by the label entropy of each term's examples, so this pruning is lossless.
    candidates = materialize(
        counts.where(-_log_likelihood(F.col("positive"), F.col("size")) >= least)
    )
    num_blocks = count_partitions_needed(
        sum_column(candidates, F.col("size")), _BLOCK_OCCURRENCES
    )

    def score_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("example")
        term_lists = Lists.of_list(tile["terms"].combine_chunks())
        terms, term_indices = np.unique(term_lists.values, return_inverse=True)
        example_indices = np.unique(tile["example"].to_numpy(), return_inverse=True)[1][
            term_lists.owners
        ]
        anchors = np.flatnonzero(terms % num_blocks == tile["low"][0].as_py())
        scores = _best_pair_scores(
            term_indices,
            example_indices,
            tile["label"].to_numpy()[term_lists.owners],
            anchors,
        )
        return pa.table(
            {"term": terms[scores >= least], "evidence": scores[scores >= least]}
        )

    by_block = occurrences.join(candidates, "term", "left_semi").withColumn(
        "block", F.pmod("term", F.lit(num_blocks))
    )
    block_terms = by_block.groupBy("example", "label", "block").agg(
        F.collect_list("term").alias("terms")
    )
    replicated = block_terms.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        score_tile, "term long, evidence double"
    )


def _best_pair_scores(
    terms: np.ndarray,
    example_indices: np.ndarray,
    labels: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    """Return each term's highest score over the pairs that include one of the ``anchors``.

    Occurrences must be sorted by ``example_indices``. Each term of a pair is scored on the examples containing the
    other, and the pair gets the lower score, so a predictive term does not inflate terms that merely co-occur with it.
    """
    term_counts = np.bincount(terms)
    examples = Lists.of_lengths(
        labels * len(term_counts) + terms, np.bincount(example_indices)
    )
    inverted_index = Lists.of_lengths(example_indices[np.argsort(terms)], term_counts)

    def count_by_label(term_lists: Lists) -> np.ndarray:
        return np.bincount(term_lists.values, minlength=2 * len(term_counts)).reshape(
            2, -1
        )

    def log_lik(counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    marginal = count_by_label(examples)
    base_ll = log_lik(marginal)
    best_scores = np.zeros(len(term_counts))
    for anchor in anchors:
        joint = count_by_label(examples.take(inverted_index[anchor]))
        evidence = log_lik(joint) + np.minimum(
            log_lik(marginal[:, [anchor]] - joint) - base_ll[anchor],
            log_lik(marginal - joint) - base_ll,
        )
        evidence[anchor] = evidence.max()
        best_scores = np.maximum(best_scores, evidence)
    return best_scores


def _explode_terms(examples: DataFrame) -> DataFrame:
    return examples.select("example", "label", F.explode("terms").alias("term"))


def _count_terms(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("term").agg(
        F.sum("label").alias("positive"), F.count("*").alias("size")
    )


def _log_likelihood(positive: Column, size: Column) -> Column:
    return sum(
        F.when(count > 0, count * F.log(count / size)).otherwise(0)
        for count in (positive, size - positive)
    )
