"""Language identification by minimum cross-entropy over character models, with rejection of poorly fitting texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import text_chunk_slices
from clickweave.llm.frames import sanitize_text
from clickweave.llm.kneser_ney import (
    CharacterModel,
    character_ngrams,
    count_ngrams,
    estimate_models,
    probabilities,
)
from clickweave.storage.folders import materialize, scratch_scope

UNDETERMINED = "und"

# One in this many training texts is held out, as fold 0, to calibrate rejection.
_HELD_OUT_INTERVAL = 10
# Text length, in characters, at which cross-entropy is assumed to have twice the variance it has for very long texts.
_NOISY_LENGTH = 100
_PREDICTION_SCHEMA = "language string, score double, rejected boolean, cross_entropy double, characters long"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language ``models``, their baseline bits per character (``usual``), and the ``tolerance`` above baseline."""

    order: int
    models: dict[str, CharacterModel]
    usual: dict[str, float] = field(default_factory=dict)
    tolerance: float = np.inf

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the language prediction for the whole text.

        - ``language``: the language with the lowest ``cross_entropy``, in bits per character over the text's
          ``characters``. Ties resolve to the first language.
        - ``rejected``: whether the cross-entropy exceeds the language's baseline by more than the tolerance.
        - ``score``: the predicted language's normalized tempered likelihood, from 0 to 1, with a penalty that halves
          it at the rejection threshold.

        Null texts and texts without letters are ``UNDETERMINED`` and rejected, with score 0. If there are no models,
        all other texts are also undetermined, but not rejected.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [self.judge(texts[rows]) for rows in text_chunk_slices(texts)]
                )

        return identify_language(sanitize_text(text))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Compute the predictions described in ``identify`` for an Arrow batch of texts."""
        distinct, sequence = character_ngrams(texts, self.order)
        languages = np.array(list(self.models) or [UNDETERMINED], object)
        lengths = np.maximum(sequence.lengths, 1)
        entropies = np.zeros((len(languages), len(texts)))
        for entropy, probs in zip(
            entropies, probabilities(list(self.models.values()), distinct)
        ):
            entropy[:] = sequence.sums(-np.log2(probs).take(sequence.values)) / lengths

        best_indices = entropies.argmin(axis=0)
        min_entropies = entropies.min(axis=0)
        is_empty = sequence.lengths == 0
        baselines = np.array(
            [self.usual.get(language, np.inf) for language in languages]
        )[best_indices]
        scaled_excess = (
            np.maximum(min_entropies - baselines, 0)
            / np.sqrt(1 + _NOISY_LENGTH / lengths)
            / self.tolerance
        )
        # Characters are far from independent, so evidence is assumed to grow with the square root of the length.
        scores = np.exp2(-(scaled_excess**2)) / np.exp2(
            (min_entropies - entropies) * np.sqrt(lengths)
        ).sum(axis=0)
        is_undetermined = is_empty | (not self.models)
        predictions = {
            "language": pa.array(
                np.where(is_undetermined, UNDETERMINED, languages[best_indices]),
                pa.string(),
            ),
            "score": np.where(is_undetermined, 0, scores),
            "rejected": is_empty | (scaled_excess > 1),
            "cross_entropy": pa.array(min_entropies, mask=is_undetermined),
            "characters": sequence.lengths,
        }
        return pa.record_batch(predictions).to_struct_array()


def train(
    docs: DataFrame,
    *,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection: float = 0.001,
    min_tolerance: float = 1.5,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Train one ``order``-gram model per label on all labelled texts, and calibrate the rejection threshold.

    For calibration, a tenth of each label's texts are held out along with their duplicates and scored by models
    trained on the rest. A language's baseline is the median cross-entropy of its correctly classified held-out texts.
    If there are none, as for a label with a single text, it is the larger of the median baseline of the other
    languages and the median over its own texts under the final models. Every language can therefore reject outliers.

    The tolerance is the ``1 - false_rejection`` quantile of the held-out texts' excess over baseline. It is raised to
    ``min_tolerance`` bits only if it is not positive, or if there are too few distinct texts to estimate that quantile
    (fewer than ``1 / false_rejection``).

    Rows with a null label, null text or no letters are ignored, and duplicate rows count once per occurrence.
    Other columns are ignored. Empty input returns an identifier with no models.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs grams of at least two characters")
    texts = docs.select(
        F.col(label_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    with scratch_scope():
        texts = _assign_folds(texts.where("language IS NOT NULL"))
        counts = materialize(count_ngrams(texts, order))
        calibration_identifier = LanguageIdentifier(
            order, estimate_models(counts.where("fold > 0"), order, max_grams)
        )
        final_identifier = LanguageIdentifier(
            order, estimate_models(counts, order, max_grams)
        )
        held_out = _predict_labelled_texts(
            texts.where("fold = 0"),
            calibration_identifier.models,
            calibration_identifier,
        )
        baselines = _median_cross_entropies(held_out.where("language = label"))
        if uncalibrated := final_identifier.models.keys() - baselines.keys():
            pooled_baseline = median(baselines.values() or [0.0])
            baselines |= {
                language: max(entropy, pooled_baseline)
                for language, entropy in _median_cross_entropies(
                    _predict_labelled_texts(texts, uncalibrated, final_identifier)
                ).items()
            }
        baseline_map = F.map_from_arrays(
            F.lit(list(baselines)).cast("array<string>"),
            F.lit(list(baselines.values())),
        )
        excess = (F.col("cross_entropy") - baseline_map[F.col("language")]) / F.sqrt(
            1 + _NOISY_LENGTH / F.col("characters")
        )
        num_distinct = held_out.select("cross_entropy", "characters").distinct().count()
        (tolerance,) = held_out.agg(
            F.zeroifnull(F.percentile_approx(excess, 1 - false_rejection, 100_000))
        ).first()
    if num_distinct * false_rejection < 1 or tolerance <= 0:
        tolerance = max(tolerance, min_tolerance)
    return LanguageIdentifier(order, final_identifier.models, baselines, tolerance)


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, *, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that the identifier rejects, leaving the rest unchanged. Each text is classified independently."""
    return docs.where(~identifier.identify(text_column).rejected)


def _assign_folds(texts: DataFrame) -> DataFrame:
    """Add a ``fold`` column: 0 for held-out texts and 1 for training texts.

    Each language gets at least one training text and, if it has another distinct text, at least one held-out text.
    """
    digest = F.xxhash64("text")
    split_key = F.struct(
        F.pmod(digest, F.lit(_HELD_OUT_INTERVAL)).alias("part"), digest.alias("digest")
    )
    texts_with_letters = texts.where(F.col("text").rlike(r"\p{L}"))
    key_bounds = materialize(
        texts_with_letters.groupBy("language").agg(
            F.min(split_key).alias("first"), F.max(split_key).alias("last")
        )
    )
    is_held_out = ((split_key["part"] == 0) | (split_key == F.col("first"))) & (
        split_key != F.col("last")
    )
    fold = F.when(is_held_out, 0).otherwise(1).cast("long")
    return texts.join(F.broadcast(key_bounds), "language", "left").select(
        "language", "text", fold.alias("fold")
    )


def _predict_labelled_texts(
    texts: DataFrame, labels: Iterable[str], identifier: LanguageIdentifier
) -> DataFrame:
    """Return the ``label`` and prediction fields for each text that contains a letter and has one of ``labels``."""
    selected = texts.where(F.col("language").isin(sorted(labels)))
    predictions = selected.select(
        F.col("language").alias("label"), identifier.identify("text").alias("guess")
    )
    return materialize(predictions.select("label", "guess.*")).where(
        "cross_entropy IS NOT NULL"
    )


def _median_cross_entropies(predictions: DataFrame) -> dict[str, float]:
    return dict(
        predictions.groupBy("label")
        .agg(F.percentile_approx("cross_entropy", 0.5))
        .collect()
    )
