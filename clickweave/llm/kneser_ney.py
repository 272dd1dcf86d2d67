"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts and derives the weights. A model is two sorted hash arrays, since

    P(c | context) = weight(context + c) + backoff(context) * P(c | context without its first character).

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to one space.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.arrays import (
    Lists,
    coalesce_batches,
    mix64,
    text_batches,
    to_numpy,
    window_hashes,
)
from clickweave.storage.folders import materialize

# The probability mass that the empty context reserves for unseen characters is spread over an alphabet of this size.
_ALPHABET_SIZE = 1000
_COUNTS_PER_DISPATCH = 400_000
# Bytes per code point in a serialized n-gram.
_CODE_BYTES = 4


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams: ``distinct`` rows of code points, and each text's ``sequence`` of row indices."""

    distinct: np.ndarray
    sequence: Lists


def character_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract the n-gram ending at each character of each normalized text. Texts without letters yield none."""
    padding = " " * order
    padded = [f"{padding}{text} " for text in texts.to_pylist()]
    raw = Lists.of_lengths(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32),
        list(map(len, padded)),
    )
    unique_codes = np.flatnonzero(np.bincount(raw.values))
    char_map = np.zeros(unique_codes[-1] + 1, np.uint32)
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    for code in unique_codes.tolist():
        category = unicodedata.category(chr(code))[0]
        char_map[code], is_letter[code] = (
            ord(chr(code).lower()[0] if category in "LM" else " "),
            category == "L",
        )

    codes = char_map.take(raw.values)
    is_target = codes != ord(" ")
    is_target[1:] |= is_target[:-1].copy()
    is_target &= np.repeat(raw.sums(is_letter.take(raw.values)), raw.lengths)
    keep_mask = is_target.copy()
    keep_mask[raw.offsets[:-1, None] + np.arange(order)] = True
    codes = codes[keep_mask]
    starts = np.flatnonzero(is_target[keep_mask]) - order + 1

    hashes = window_hashes(
        mix64(np.arange(char_map.max() + 1)).take(codes),
        range(order),
        len(codes) - order + 1,
    )
    encoded = pa.array(hashes.take(starts)).dictionary_encode()
    indices = to_numpy(encoded.indices)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[indices] = starts
    lengths = np.add.reduceat(is_target, raw.offsets[:-1], dtype=np.int64)
    return NGrams(
        sliding_window_view(codes, order)[distinct_starts],
        Lists.of_lengths(indices, lengths),
    )


class HashArray(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    weights: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, ngrams: Lists, weights: np.ndarray) -> "CharacterModel":
        """Build a model from n-grams of any length. A context's remaining probability mass is its backoff weight."""
        ngram_hashes, context_hashes = np.empty((2, len(ngrams)), np.uint64)
        for length in np.unique(ngrams.lengths):
            rows = np.flatnonzero(ngrams.lengths == length)
            codes = ngrams.take(rows).values.reshape(-1, length)
            ngram_hashes[rows], context_hashes[rows] = _row_hashes(codes), _row_hashes(
                codes[:, :-1]
            )
        sort_order = np.argsort(ngram_hashes)
        contexts, context_indices = np.unique(
            context_hashes[sort_order], return_inverse=True
        )
        backoffs = np.maximum(
            1 - np.bincount(context_indices, weights[sort_order]), np.finfo(float).eps
        )
        return cls(
            HashArray(ngram_hashes[sort_order], weights[sort_order]),
            HashArray(contexts, backoffs),
        )


def probabilities(models: list[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and each row of code points."""
    probs = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for start in reversed(range(ngrams.shape[1])):
        hashes, first_rows, inverse = np.unique(
            _row_hashes(ngrams[:, start:]), return_index=True, return_inverse=True
        )
        contexts = _row_hashes(ngrams[first_rows, start:-1])
        for model, model_probs in zip(models, probs):
            model_probs *= model.backoffs.get(contexts, 1)[inverse]
            model_probs += model.weights.get(hashes, 0)[inverse]
    return probs


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in the ``text`` column, per ``language`` and ``fold``."""
    keys = ["language", "fold", "gram"]

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(list)
        for row, group in enumerate(
            zip(batch["language"].to_pylist(), batch["fold"].to_pylist())
        ):
            groups[group].append(row)
        for group, rows in groups.items():
            distinct, sequence = character_ngrams(batch["text"].take(rows), order)
            ngrams = Lists(
                distinct.ravel(), np.arange(len(distinct) + 1) * order
            ).to_binary()
            labels = (pa.repeat(value, len(ngrams)) for value in group)
            yield pa.record_batch(
                [*labels, ngrams, np.bincount(sequence.values)], names=[*keys, "count"]
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            counts for batch in text_batches(batches) for counts in count_batch(batch)
        )
        for counts in coalesce_batches(batch_counts, _COUNTS_PER_DISPATCH):
            summed = (
                pa.table(counts)
                .group_by(keys, use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from summed.select([*keys, "count_sum"]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "language string, fold long, gram binary, count_sum long"
    )
    return partial_counts.groupBy(*keys).agg(F.sum("count_sum").alias("count"))


def estimate_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Estimate one model per language from ``count_ngrams`` output, with at most ``max_grams`` n-grams in total.

    Continuation counts, context totals and discounts are computed before pruning, and nothing is pruned if all n-grams
    fit. Otherwise, the largest (language, length) tables keep their most frequent n-grams within the budget left by
    the smaller tables, and the pruned probability mass backs off to the shorter context.
    """
    highest_order = counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        *(
            F.substring("gram", 1 + _CODE_BYTES * start, _CODE_BYTES * order)
            for start in range(order - 1)
        )
    )
    distinct_suffixes = counts.select(
        "language", F.explode(suffixes).alias("gram")
    ).distinct()
    continuations = distinct_suffixes.groupBy(
        "language", F.expr(f"substr(gram, {1 + _CODE_BYTES}) AS gram")
    ).count()
    # Each context partition has at most one row per character. Levels bucket the counts on a log scale.
    context_window = Window.partitionBy(
        "language", F.expr(f"substr(gram, 1, length(gram) - {_CODE_BYTES})")
    )
    stat_columns = {
        "total": F.sum("count").over(context_window),
        "size": F.length("gram"),
        "level": F.floor(4 * F.log2("count")),
    }
    ngrams = materialize(highest_order.union(continuations).withColumns(stat_columns))

    levels = ngrams.groupBy("language", "size", "level").agg(
        F.count("*").alias("grams")
    )
    table_window = Window.partitionBy("language", "size")
    n1, n2 = (
        F.zeroifnull(
            F.sum(F.when(F.col("level") == level, F.col("grams"))).over(table_window)
        )
        for level in (0, 4)
    )
    ranked = levels.withColumns(
        {
            "discount": (n1 + 1) / (n1 + 2 * n2 + 2),
            "kept": F.sum("grams").over(table_window.orderBy(F.desc("level"))),
        }
    )
    # Allocate the budget evenly across tables, so whatever a small table does not use goes to the others.
    ranked = ranked.withColumn(
        "used", F.sum("grams").over(Window.orderBy("kept", "size", "language"))
    )
    # Every retained level has at least one n-gram, so the broadcast side has at most ``max_grams`` rows.
    retained_ngrams = ngrams.join(
        F.broadcast(ranked.where(F.col("used") <= max_grams)),
        ["language", "size", "level"],
    )
    weights = retained_ngrams.selectExpr(
        "language", "gram", "(count - discount) / total AS weight"
    ).toArrow()

    models = {}
    for language in sorted(weights["language"].unique().to_pylist()):
        language_weights = weights.filter(pc.field("language") == language)
        codes = Lists.of_binary(language_weights["gram"].combine_chunks(), np.uint32)
        models[language] = CharacterModel.of(
            codes, language_weights["weight"].to_numpy()
        )
    return models


def _row_hashes(codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        hashes = mix64(hashes + column)
    return hashes
