"""Near-duplicate clustering with an exact n-gram Jaccard self-join based on parity sketches.

1. Documents with identical shingle sets are deduplicated, with the minimum id as their representative.
2. Within each size band, sketches are joined on equal blocks. Prefix filtering keeps only each set's rarest blocks,
   as few as the pigeonhole principle allows, so widely shared boilerplate generates no candidates.
3. Candidates are verified in tiles of bounded size: first by Hamming distance, then by exact set comparison. A tile
   skips pairs it already knows are connected and returns a spanning forest, so pairs are never materialized.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.arrays import (
    Lists,
    group_starts,
    text_batches,
    to_numpy,
    align_batches_to_groups,
)
from clickweave.llm.frames import with_shuffle_cleanup, deduplicate_by_id
from clickweave.llm.linking import (
    EDGE_SCHEMA,
    TILE_KEYS,
    components,
    assign_cross_group_tiles,
)
from clickweave.llm.parity_sketch import (
    align_sketches,
    build_block_keys,
    build_folded_sketches,
    max_symmetric_difference,
    shingle_sets,
)
from clickweave.llm.postings import Postings, find_shared_postings
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize, materialized

# Fixed overhead added to a set's shingle count when sizing tiles, which bounds the number of tiny sets per tile.
_SET_WEIGHT = 200
# Tile size for the first, linear pass over an oversized bucket, as a fraction of the block capacity.
_FIRST_PASS_SHARE = 0.125


@with_shuffle_cleanup
@materialized
def jaccard_components(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingles are its distinct n-grams of
    ``shingle_words`` words, compared by 64-bit hash. Two documents are linked if the Jaccard similarity of their
    shingle sets is at least ``threshold``. There are no false negatives at any threshold, but pruning is only
    effective above about 0.6. ``block_shingles`` controls the tile size and does not affect the result.

    A text shorter than ``shingle_words`` has one shingle. Null or blank texts have none and match nothing. Long texts
    are not truncated. Ids must be integers. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    texts = deduplicate_by_id(texts, "id", "text")

    summaries = materialize(_summarize_sets(texts, shingle_words, ratio))
    originals = (
        summaries.where("size > 0").groupBy("digest").agg(F.min("id").alias("original"))
    )
    summaries = materialize(
        join_lookup(summaries, originals, "digest", "left").drop("digest")
    )
    candidates = _find_candidate_buckets(
        texts, summaries.where("id = original"), shingle_words, ratio
    )
    sets = materialize(
        _build_shingle_sets(texts.join(candidates, "id", "left_semi"), shingle_words)
    )
    clusters = _cluster_candidates(
        candidates, sets, ratio, block_shingles
    ).withColumnRenamed("id", "original")
    return join_lookup(summaries, clusters, "original", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "original", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one row per ``jaccard_components`` cluster: the document with the minimum id, with all its columns."""
    clusters = jaccard_components(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicates = (
        clusters.toDF("id", "size", "component")
        .where("id <> component")
        .select(F.col("id").alias(id_column))
    )
    docs = deduplicate_by_id(docs, id_column, text_column)
    return docs.join(duplicates, docs[id_column] == duplicates[id_column], "left_anti")


def _summarize_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's ``size``, ``digest`` and the number of keys prefix filtering may drop per band (``spare``)."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            set_indices, _, prefix_lengths, keys = build_block_keys(sets, threshold)
            spare_counts = Lists.of_lengths(
                keys.lengths - prefix_lengths,
                np.bincount(set_indices, minlength=len(sets)),
            ).to_list()
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sets.lengths,
                    "digest": digests,
                    "spare": spare_counts,
                }
            )

    return texts.mapInArrow(
        summarize, "id long, size long, digest binary, spare array<long>"
    )


@materialized
def _find_candidate_buckets(
    texts: DataFrame, originals: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign distinct shingle sets to buckets so that every similar pair shares at least one bucket."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        set_indices, band_offsets, _, keys = build_block_keys(
            shingle_sets(batch["text"], shingle_words), threshold
        )
        doc_ids = to_numpy(batch["id"])[set_indices]
        return {
            "key": keys.values,
            "doc": np.repeat(doc_ids, keys.lengths),
            "lift": np.repeat(band_offsets, keys.lengths),
        }

    # Keys with the same minimum document id share a bucket, so a set lands in a few buckets rather than one per key.
    shared_postings = find_shared_postings(
        texts, build_postings, {"lift": np.int8}
    ).withColumnsRenamed({"doc": "id", "first_doc": "bucket"})
    frequency_window = Window.partitionBy("id", "lift").orderBy(F.desc("count"), "key")
    ranked = shared_postings.join(originals, "id").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    prefix_postings = ranked.where("rank > spare[lift]")
    members = materialize(
        prefix_postings.select(
            "bucket", "id", (F.col("size") + _SET_WEIGHT).alias("weight")
        ).distinct()
    )
    bucket_weights = members.groupBy("bucket").agg(
        F.sum("weight").alias("bucket_weight")
    )
    return join_lookup(members, bucket_weights, "bucket").where(
        "weight < bucket_weight"
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_and_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sketches = build_folded_sketches(sets).to_binary()
            yield pa.record_batch(
                {"id": batch["id"], "sketch": sketches, "shingles": sets.to_binary()}
            )

    return texts.mapInArrow(
        shingle_and_sketch, "id long, sketch binary, shingles binary"
    )


def _cluster_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, capacity: int
) -> DataFrame:
    """Return the connected components of the candidates' similarity graph.

    A bucket within ``capacity`` is a single tile. An oversized bucket is first hashed into overlapping tiles, which
    connects its near duplicates at linear cost. Groups that remain disconnected are then compared exhaustively.
    """
    num_tiles_expr = f"if(bucket_weight <= {capacity}, 1, ceil(2 * bucket_weight / {capacity * _FIRST_PASS_SHARE}))"
    tile_expr = f"explode(array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(id, bucket, draw), {num_tiles_expr}))))"
    first_pass_tiles = candidates.selectExpr(
        "bucket", "id", "id AS group", f"{tile_expr} AS low_block", "0L AS high_block"
    )
    edges = materialize(_find_spanning_edges(first_pass_tiles, sets, threshold))
    clusters = components(edges)

    oversized = candidates.where(F.col("bucket_weight") > capacity).join(
        clusters, "id", "left"
    )
    members = oversized.selectExpr(
        "bucket", "id", "coalesce(component, id) AS group", "weight"
    )
    second_pass_tiles = materialize(assign_cross_group_tiles(members, capacity))
    if second_pass_tiles.isEmpty():
        return clusters
    return components(
        edges.union(
            materialize(_find_spanning_edges(second_pass_tiles, sets, threshold))
        )
    )


def _find_spanning_edges(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *TILE_KEYS):
            sketches, shingles = (
                list(Lists.of_binary(batch[name], np.uint64))
                for name in ("sketch", "shingles")
            )
            old_groups = to_numpy(batch["group"])
            new_groups = old_groups.copy()
            for start, stop in pairwise([*group_starts(batch, *TILE_KEYS), len(batch)]):
                _merge_similar(
                    new_groups[start:stop],
                    align_sketches(sketches[start:stop]),
                    shingles[start:stop],
                    threshold,
                )
            yield pa.record_batch({"id": old_groups, "other": new_groups}).filter(
                old_groups != new_groups
            )

    tiled_sets = tiles.select(*TILE_KEYS, "id", "group").join(sets, "id")
    return (
        tiled_sets.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "id")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def _merge_similar(
    groups: np.ndarray,
    sketches: np.ndarray,
    sets: list[np.ndarray],
    threshold: Fraction,
) -> None:
    """Update ``groups`` in place so that sets transitively connected by similarity share a group id."""
    sizes = np.array([len(shingles) for shingles in sets])
    for i, shingles in enumerate(sets[:-1]):
        candidates = i + np.flatnonzero(groups[i:] != groups[i])
        max_diffs = max_symmetric_difference(sizes[i], sizes[candidates], threshold)
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = (
            np.maximum(hamming, np.abs(sizes[candidates] - sizes[i])) <= max_diffs
        )
        for j, max_diff in zip(
            candidates[within_bound].tolist(), max_diffs[within_bound].tolist()
        ):
            if (
                groups[j] != groups[i]
                and len(np.setxor1d(shingles, sets[j], assume_unique=True)) <= max_diff
            ):
                low, high = sorted((groups[i], groups[j]))
                groups[groups == high] = low
