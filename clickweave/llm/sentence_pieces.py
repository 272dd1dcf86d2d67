"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding starts from single characters. A priority queue holds the adjacent pairs that form a vocabulary piece, ordered
by highest score and then leftmost position, and pairs are merged until it is empty. Texts are first split at boundaries
that no piece can span, so the merge loop runs once per distinct fragment. The ``sentencepiece`` library is used to load
the model and validate the results.

All three transforms return one row per input row, even if row ids are null or duplicated. They keep the id column and
drop the other input columns. Null texts and token id lists are treated as empty, long ones are not truncated, and empty
input produces empty output.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from clickweave.llm.arrays import Lists, list_lengths, chunk_slices, text_chunk_slices
from clickweave.llm.frames import sanitize_text
from clickweave.llm.words import WordCache

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_IDS_PER_STEP = 1 << 20


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text into token ``ids``, without BOS or EOS tokens.

    Every distinct fragment and the first full text of each batch are validated against the library. A mismatch fails
    the job, for example when the model uses a different algorithm or normalizes its input.
    """

    def encode_batch(codec: SentencePieceCodec, texts: pa.Array) -> Iterator[tuple]:
        return (
            (row_slice, codec.encode(texts[row_slice]).to_list())
            for row_slice in text_chunk_slices(texts)
        )

    return _apply_codec(
        docs,
        id_column,
        sanitize_text(text_column),
        model_path,
        encode_batch,
        "ids array<int>",
    )


def decode(
    encoded_df: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Convert token ids to ``decoded`` text. Null entries are skipped and out-of-vocabulary ids decode as unknown."""

    def decode_batch(codec: SentencePieceCodec, id_lists: pa.Array) -> Iterator[tuple]:
        for row_slice in chunk_slices(list_lengths(id_lists), _IDS_PER_STEP):
            yield row_slice, codec.decode(Lists.of_list(id_lists[row_slice]))

    return _apply_codec(
        encoded_df,
        id_column,
        F.array_compact(ids_column),
        model_path,
        decode_batch,
        "decoded string",
    )


def round_trip(
    docs: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode each text in one pass, returning its token ``ids`` and the ``decoded`` text."""

    def round_trip_batch(codec: SentencePieceCodec, texts: pa.Array) -> Iterator[tuple]:
        for row_slice in text_chunk_slices(texts):
            ids = codec.encode(texts[row_slice])
            yield row_slice, ids.to_list(), codec.decode(ids)

    return _apply_codec(
        docs,
        id_column,
        sanitize_text(text_column),
        model_path,
        round_trip_batch,
        "ids array<int>, decoded string",
    )


def _apply_codec(
    df: DataFrame,
    id_column: str,
    source: Column,
    model_path: str,
    process_batch: Callable,
    output_ddl: str,
) -> DataFrame:
    # Ship the model in the task closure so its file does not need to exist on the executors.
    model = Path(model_path).read_bytes()
    schema = StructType([df.schema[id_column], *StructType.fromDDL(output_ddl)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or SentencePieceCodec(model)
            for row_slice, *results in process_batch(codec, batch["source"]):
                yield pa.record_batch(
                    [batch["id"][row_slice], *results], names=schema.names
                )

    return df.select(F.col(id_column).alias("id"), source.alias("source")).mapInArrow(
        process_partition, schema
    )


class SentencePieceCodec:
    """Encodes and decodes batches of texts within one task."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        self._is_control = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_mergeable = ~(
            self._is_control
            | is_byte
            | processor.is_unknown(ids)
            | processor.is_unused(ids)
        )
        self._byte_ids = {
            int(pieces[token_id][1:-1], 16): token_id
            for token_id in np.flatnonzero(is_byte).tolist()
        }
        if len(self._byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        scores = processor.get_score(ids)
        self._ids = {
            pieces[token_id]: token_id
            for token_id in np.flatnonzero(is_mergeable).tolist()
        }
        self._costs = {
            piece: -scores[token_id] for piece, token_id in self._ids.items()
        }

        surfaces = {token_id: piece.encode() for piece, token_id in self._ids.items()}
        piece_bytes = Lists.of_binary(pa.array(surfaces.values(), pa.binary()))
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        pair_starts = np.flatnonzero(np.diff(piece_bytes.owners) == 0)
        self._may_cut[
            piece_bytes.values[pair_starts], piece_bytes.values[pair_starts + 1]
        ] = False

        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in ids], pa.large_binary()
        )
        self._opens_word = is_mergeable & np.array(
            [piece.startswith(" ") for piece in pieces]
        )
        self._fragments = WordCache(self._encode_fragments, np.int32)

    def encode(self, texts: pa.Array) -> Lists:
        ids = self._fragments.expand(self._cut(texts))
        _check_matches_library(ids[0].tolist(), self._library.encode(texts[0].as_py()))
        return ids

    def decode(self, ids: Lists) -> pa.Array:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        ids = Lists(np.where(in_vocab, ids.values, self._library.unk_id()), ids.offsets)
        texts = None if self._is_control[ids.values].any() else self._join_valid(ids)
        if texts is None:
            texts = pa.array(map(self._join_any, ids), pa.string())
        _check_matches_library(
            texts[0].as_py(), self._library.decode(ids[0].tolist()) or ""
        )
        return texts

    def merge(self, fragment: str) -> list[int]:
        """Apply BPE merges to a fragment in priority order and return its token ids."""
        costs, size = self._costs, len(fragment)
        # The symbol starting at position ``i`` ends at ``ends[i]``. The previous symbol starts at ``prev_starts[i]``.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (costs[pair], left, left + 1, left + 2)
            for left in range(size - 1)
            if (pair := fragment[left : left + 2]) in costs
        ]
        heapify(merge_heap)
        while merge_heap:
            _, left, middle, end = heappop(merge_heap)
            if ends[left] != middle or ends[middle] != end:
                continue
            ends[left], ends[middle], prev_starts[end] = end, 0, left
            if left and (pair := fragment[prev_starts[left] : end]) in costs:
                heappush(merge_heap, (costs[pair], prev_starts[left], left, end))
            if end < size and (pair := fragment[left : ends[end]]) in costs:
                heappush(merge_heap, (costs[pair], left, end, ends[end]))
        ids, start = [], 0
        while start < size:
            symbol, start = fragment[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        encoded = [self.merge(fragment) for fragment in fragments]
        # A newline is never part of a piece, so it stops the library's dummy prefix from merging with the fragment.
        prefix_length = len(self._library.encode("\n"))
        expected = self._library.encode(
            [f"\n{fragment}" for fragment in fragments], num_threads=1
        )
        _check_matches_library(encoded, [ids[prefix_length:] for ids in expected])
        return [array("i", ids).tobytes() for ids in encoded]

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Prefix each non-empty text with a space and split it between bytes that are never adjacent in a piece."""
        text_bytes = Lists.of_binary(pc.replace_substring(texts, _SPACE_MARKER, " "))
        is_nonempty = text_bytes.lengths > 0
        data = np.insert(
            text_bytes.values, text_bytes.offsets[:-1][is_nonempty], ord(" ")
        )
        offsets = Lists.of_lengths(data, text_bytes.lengths + is_nonempty).offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = Lists(data, boundaries).to_binary().view(pa.string())
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(boundaries, offsets), pa.int32()), fragments
        )

    def _join_valid(self, ids: Lists) -> pa.Array | None:
        """Decode all texts in one vectorized pass, or return ``None`` if byte pieces produce any invalid UTF-8."""
        pieces = Lists.of_binary(self._surfaces.take(ids.values))
        offsets = pieces.offsets[ids.offsets]
        has_leading_space = ids.lengths > 0
        has_leading_space[has_leading_space] = self._opens_word[
            ids.values[ids.offsets[:-1][has_leading_space]]
        ]
        texts = Lists.of_lengths(
            np.delete(pieces.values, offsets[:-1][has_leading_space]),
            np.diff(offsets) - has_leading_space,
        )
        try:
            return texts.to_binary().cast(pa.string())
        except pa.ArrowInvalid:
            return None

    def _join_any(self, ids: np.ndarray) -> str:
        """Decode one text, dropping control tokens and substituting a replacement character for each invalid byte."""
        runs = [
            list(run)
            for is_control, run in groupby(ids.tolist(), self._is_control.__getitem__)
            if not is_control
        ]
        parts = (
            b"".join(self._surfaces.take(run).to_pylist()).decode(
                errors="surrogateescape"
            )
            for run in runs
        )
        text = re.sub("[\udc80-\udcff]", "�", "".join(parts))
        return text[1:] if runs and self._opens_word[runs[0][0]] else text


def _check_matches_library(actual: object, expected: object) -> None:
    if actual != expected:
        raise ValueError(
            "the sentencepiece library disagrees: is this a BPE model that leaves its input unchanged?"
        )
