"""Toxicity scoring with a factorization machine over hashed terms.

The model has a weight for each term and each pair of terms, so it can learn that an insult and the name of a group are
toxic together even if each is harmless alone. Features are binary (term presence) and are not normalized by text
length, so a toxic sentence is not diluted by a long document around it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import Lists, text_batches, text_chunk_slices, to_numpy
from clickweave.llm.factorization import FactorizationMachine, TrainingConfig
from clickweave.llm.frames import deduplicate_by_id, sanitize_text
from clickweave.llm.term_evidence import score_terms
from clickweave.llm.words import WordCache
from clickweave.storage.folders import materialize, scratch_scope

THRESHOLD = 0.7

# A word is a run of letters and digits, or a single character of a script that is written without spaces.
_WORD_PATTERN = r"(?V1)[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]|[\w--[_\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]+"
# Word prefixes of these lengths are also terms, so inflected forms share weights.
_STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of hashed ``terms``. The vocabulary size bounds the model size."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text scores as having no known terms."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            term_to_index = {
                term.tobytes(): np.int64(index).tobytes()
                for index, term in enumerate(self.terms)
            }
            extract_features = _make_term_extractor(
                lambda term: term_to_index.get(term, b"")
            )
            for texts in batches:
                scores = [
                    self.machine.probabilities(extract_features(texts[chunk]))
                    for chunk in text_chunk_slices(texts)
                ]
                yield pa.array(np.concatenate([[], *scores]))

        return toxicity(sanitize_text(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 20_000,
    max_terms: int = 2048,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    The model is fitted on at most ``examples_per_class`` documents per class, sampled by id hash and reweighted to the
    original class proportions. Its features are the ``max_terms`` terms most predictive of the label, alone or paired
    with any other term.

    Null ids and null labels are ignored, and a document with both labels is treated as toxic. Documents are
    deduplicated by id, keeping the greatest text, and identical examples count once. With fewer than two classes, all
    texts get the same score, which is 0.5 if there are no labels. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    with scratch_scope():
        doc_labels = materialize(
            doc_labels.join(texts.select("id").distinct(), "id", "left_semi")
        )
        class_sizes = dict(doc_labels.groupBy("label").count().collect())
        non_toxic, toxic = (
            doc_labels.where(F.col("label") == label)
            .orderBy(F.xxhash64("id"), "id")
            .limit(examples_per_class)
            for label in (0, 1)
        )
        sample = deduplicate_by_id(texts, "id", "text").join(
            F.broadcast(non_toxic.union(toxic)), "id"
        )
        examples = (
            sample.drop("id")
            .distinct()
            .mapInArrow(_extract_terms, "label int, terms array<long>")
        )
        examples = materialize(
            examples.withColumn("example", F.monotonically_increasing_id())
        )
        terms, evidence = _select_top_terms(examples, max_terms)
        features, targets = _collect_examples(examples, terms)

    class_weights = np.array(
        [max(class_sizes.get(label, 0) / examples_per_class, 1) for label in (0, 1)]
    )
    sample_weights = class_weights[targets] / class_weights.min()
    penalty_factors = evidence.max(initial=1) / (evidence + 1)
    return ToxicityModel(
        terms, training.fit(features, targets, sample_weights, penalty_factors)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Each row is scored on its text alone."""
    return docs.where(model.score(text_column) < threshold)


def _make_term_extractor(
    encode: Callable[[bytes], bytes],
) -> Callable[[pa.Array], Lists]:
    """Build a function that maps each text to a set of term ids by applying ``encode`` to each term's 64-bit hash."""
    find_words = regex.compile(_WORD_PATTERN).findall

    def encode_token(token: str) -> bytes:
        words = find_words(token.casefold())
        stems = [
            f"{word[:length]}*"
            for word in words
            for length in _STEM_LENGTHS
            if len(word) > length
        ]
        return b"".join(
            [encode(xxhash.xxh3_64_digest(term.encode())) for term in words + stems]
        )

    cache = WordCache(lambda tokens: map(encode_token, tokens), np.int64)
    return lambda texts: cache.expand(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    ).as_sets()


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extract_hashes = _make_term_extractor(bytes)
    for batch in text_batches(batches):
        yield pa.record_batch(
            {"label": batch["label"], "terms": extract_hashes(batch["text"]).to_list()}
        )


def _select_top_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most associated with either label, in ascending hash order, and their log-likelihood ratios."""
    count, toxic_count = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    term_scores = score_terms(examples, count, toxic_count)
    top_terms = term_scores.orderBy(F.desc("evidence"), "term").limit(
        max_terms if 0 < toxic_count < count else 0
    )
    return tuple(map(to_numpy, top_terms.toArrow().sort_by("term").columns))


def _collect_examples(
    examples: DataFrame, terms: np.ndarray
) -> tuple[Lists, np.ndarray]:
    """Collect each example's feature indices and label to the driver, in an order independent of partitioning."""

    def index_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_lists = Lists.of_list(batch["terms"])
            indices = to_numpy(
                pc.index_in(term_lists.values, value_set=pa.array(terms)).fill_null(-1)
            )
            features = Lists(indices, term_lists.offsets).where(indices >= 0)
            yield pa.record_batch(
                {"label": batch["label"], "features": features.to_list()}
            )

    indexed = examples.mapInArrow(index_terms, "label int, features array<int>")
    table = (
        indexed.withColumn("order", F.xxhash64("label", "features"))
        .toArrow()
        .sort_by("order")
    )
    return Lists.of_list(table["features"].combine_chunks()), table["label"].to_numpy()
