"""Pack tokenized documents into training sequences using best-fit vector bin packing.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_sequences`` assigns each chunk a sequence and offset,
and ``assemble_sequences`` concatenates the chunks of each sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.llm.arrays import Lists, concat_ranges, text_batches
from clickweave.llm.frames import (
    deduplicate_by_id,
    count_partitions_needed,
    unique_column_name,
    sanitize_text,
)
from clickweave.llm.tokenizing import make_batch_tokenizer
from clickweave.storage.folders import materialize

# Merge fan-in: the number of pools whose underfilled sequences are combined into one pool in the next pass.
_POOLS_PER_MERGE = 8


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits on tokens, documents and attention cost, and their ``weights`` in the best-fit score.

    A chunk's attention cost is its length squared. ``attention`` is a fraction of the cost of one full-length chunk.
    At 1, it affects which sequence is chosen but adds no constraint beyond the token limit.
    """

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError("limits must be positive and weights must not be negative")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_tokens: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``max_tokens``.

    Each row has the document id, the chunk index (``piece``), its ``start`` offset in the document's tokens, its
    ``length``, and its token ``ids`` encoded as little-endian uint32.

    A null or empty text yields one chunk containing only ``end_id``. Document ids must be integers. Rows with a null
    id are dropped, and duplicate ids keep the maximum text. Other columns are ignored. Empty input yields no chunks.
    """
    # Ship the tokenizer definition in the closure, so its file need not exist on the executors.
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = None
        for batch in text_batches(batches):
            tokenize = tokenize or make_batch_tokenizer(tokenizer_definition)
            tokens = tokenize(batch["text"])
            doc_lengths = tokens.lengths + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            token_ids = Lists.of_lengths(
                np.insert(tokens.values, tokens.offsets[1:], end_id).astype("<u4"),
                lengths,
            )
            metadata = {
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    **metadata,
                    "ids": token_ids.to_binary(),
                }
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    chunks = deduplicate_by_id(texts, "id", "text").mapInArrow(
        chunk_partition, "id long, piece int, start long, length long, ids binary"
    )
    return chunks.withColumnRenamed("id", id_column)


def pack_sequences(
    chunks: DataFrame,
    capacity: Capacity = Capacity(),
    *,
    pool_size: int = 4096,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks are hash-partitioned into pools of about ``pool_size``, so all pools have the same length distribution. The
    least full sequences of several pools are then repacked together in successive passes until one pool remains. Ties
    in length are broken by id, so the result is independent of input partitioning. A chunk that exceeds a limit by
    itself gets its own sequence. Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_pools = count_partitions_needed(chunks.count(), pool_size)
    pool_column = unique_column_name(chunks, "pool")
    repack_column = unique_column_name(chunks, "loose")
    sort_keys = [
        ("length", "descending"),
        (id_column, "ascending"),
        ("piece", "ascending"),
    ]
    added_columns = ["sequence_id", "offset", repack_column]

    def with_assignments(
        pool: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        needs_repack = _find_underfilled(
            pool["length"].to_numpy(),
            sequence_ids,
            capacity,
            pool_size / _POOLS_PER_MERGE,
        )
        return pa.table(
            [*pool.columns, sequence_ids, offsets, needs_repack],
            names=[*pool.column_names, *added_columns],
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(sort_keys)
        sequence_ids, offsets = best_fit(pool["length"].to_numpy(), capacity)
        return with_assignments(
            pool, sequence_ids * num_pools + pool[pool_column][0].as_py(), offsets
        )

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(sort_keys)
        assignments = _repack(
            *(pool[name].to_numpy() for name in ("length", "sequence_id", "offset")),
            capacity,
        )
        return with_assignments(pool.drop(added_columns), *assignments)

    pooled = chunks.withColumn(
        pool_column, F.pmod(F.xxhash64(id_column, "piece"), F.lit(num_pools))
    )
    schema = StructType(
        [
            *pooled.schema,
            *StructType.fromDDL(
                f"sequence_id long, offset long, {repack_column} boolean"
            ),
        ]
    )
    packed = pooled.groupBy(pool_column).applyInArrow(pack_pool, schema)
    finalized = []
    remaining_pools = num_pools
    while remaining_pools > 1:
        packed = materialize(packed)
        remaining_pools = count_partitions_needed(remaining_pools, _POOLS_PER_MERGE)
        finalized.append(packed.where(~F.col(repack_column)))
        merged = packed.where(F.col(repack_column)).withColumn(
            pool_column, F.col(pool_column) % remaining_pools
        )
        packed = merged.groupBy(pool_column).applyInArrow(repack_pool, schema)
    return reduce(DataFrame.union, finalized, packed).drop(pool_column, repack_column)


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Concatenate each sequence's token ``ids``, and list its ``documents`` and ``lengths`` for the attention mask."""
    chunk = F.struct("offset", F.col(id_column).alias("document"), "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
        "pieces.document AS documents",
        "pieces.length AS lengths",
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return their sequence ids and offsets.

    Among the sequences where it fits all three limits, a chunk goes to the one that minimizes the weighted norm of
    the residual capacities, each normalized by its limit. If it fits nowhere, a new sequence is opened.
    """
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2],
        float,
    )
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index, demand in enumerate(demands):
        candidates = (residuals[0, :num_sequences] >= demand[0]).nonzero()[0]
        target = num_sequences
        if len(candidates):
            slack = residuals.take(candidates, axis=1) - demand[:, None]
            norms = np.where(
                np.minimum(slack[1], slack[2]) >= 0, weights @ (slack * slack), np.inf
            )
            best = norms.argmin()
            if norms[best] < np.inf:
                target = candidates[best]
        num_sequences = max(num_sequences, target + 1)
        sequence_ids[chunk_index], offsets[chunk_index] = (
            target,
            limits[0] - residuals[0, target],
        )
        residuals[:, target] -= demand
    return sequence_ids, offsets


def _find_underfilled(
    lengths: np.ndarray,
    sequence_ids: np.ndarray,
    capacity: Capacity,
    target_count: float,
) -> np.ndarray:
    """Flag the chunks of underfilled sequences, taking whole sequences, least full first, to reach ``target_count``."""
    _, sequence_indices, chunk_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    token_counts = np.bincount(sequence_indices, lengths)
    fill_order = np.argsort(token_counts, kind="stable")
    preceding_chunks = np.cumsum(chunk_counts[fill_order]) - chunk_counts[fill_order]
    return np.isin(
        sequence_indices,
        fill_order[
            (preceding_chunks < target_count)
            & (token_counts[fill_order] < capacity.tokens)
        ],
    )


def _repack(
    lengths: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: Capacity,
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign packed chunks, reusing the existing sequence ids and never increasing the number of sequences.

    Repacking nearly full sequences can make the result worse, so best-fit is tried on all sequences, then the less
    full half, and so on. The packing with the fewest sequences is chosen; ties favor the least fragmented free space.
    """
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    selected = np.argsort(np.bincount(sequence_indices, lengths), kind="stable")
    packings = [np.stack([sequence_indices, offsets])]
    while len(selected) > 1:
        repack_mask = np.isin(sequence_indices, selected)
        new_indices, new_offsets = best_fit(lengths[repack_mask], capacity)
        if new_indices.max() < len(selected):
            packings.append(packings[0].copy())
            packings[-1][:, repack_mask] = np.sort(selected)[new_indices], new_offsets
        selected = selected[: (len(selected) + 1) // 2]
    best = min(
        packings,
        key=lambda packing: (
            len(np.unique(packing[0])),
            -(np.bincount(packing[0], lengths) ** 2).sum(),
        ),
    )
    return unique_ids[best[0]], best[1]
