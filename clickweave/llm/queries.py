"""Queries that run each corpus operator with its production parameters on a full table in a data directory.

When an operator's output is as large as its input, the query returns counts and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import (
    language,
    packing,
    sentence_pieces,
    sharding,
    substrings,
    toxicity,
)
from clickweave.llm.chat import format_conversations, summarize_conversations
from clickweave.llm.chat_layouts import normalize_turns, build_record
from clickweave.llm.embedding_dedup import embedding_components
from clickweave.llm.frames import resolve_tokenizer_path
from clickweave.llm.inputs import is_held_out, read_table
from clickweave.llm.jaccard import jaccard_components
from clickweave.llm.top_k import quantize, top_inner_products


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return sentence_pieces.round_trip(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, returning removal counts and a digest of the rest."""
    docs_with_spans = substrings.with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = F.coalesce("text", F.lit(""))
    return docs_with_spans.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (removed, span) -> removed + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(substrings.bytes_outside_spans(text, F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to contiguous shards balanced by byte size. The ``law`` column names the balancing strategy."""
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    # Adding a shard recomputes all contiguous shard boundaries, so there is no stable assignment for ``grown_shard``.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = sharding.assign_shards(manifest_df, num_shards, F.col("size"))
    return sharded_df.select(
        *manifest_df.columns, strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language_identifier(docs).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    detail_columns = ("guess.score", "guess.rejected", "guess.cross_entropy")
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("guess.language").alias("lang_pred"),
        *detail_columns
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, by quantized inner product, of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format a table with one row per message, then summarize the turns and loss mask of the formatted output."""
    turns = normalize_turns(
        messages, build_record(messages), position_column="turn", role_names={}
    )
    return summarize_conversations(format_conversations(turns))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def language_identifier(docs: DataFrame) -> language.LanguageIdentifier:
    """Train a language identifier on the documents that are not held out."""
    return language.train(docs.where(~is_held_out()))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
