"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve their
input columns, including extra ones. The two filters evaluate each row on its text alone, so duplicate rows and null
ids pass through them; later stages drop null ids and deduplicate by id. Long texts are not truncated, ties are broken
by the lowest id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import jaccard, language, queries, substrings, toxicity
from clickweave.llm.frames import use_small_batches
from clickweave.llm.inputs import read_table
from clickweave.storage.folders import IterationCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null or empty text is scored as having no terms."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the corpus languages."""
    use_small_batches(spark)
    return language.drop_unidentified(docs, queries.language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts are not clustered."""
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop documents that lose all their text."""
    use_small_batches(spark)
    return substrings.remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences. Null or empty text yields only the end token."""
    use_small_batches(spark)
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
