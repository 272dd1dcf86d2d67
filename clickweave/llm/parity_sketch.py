"""Parity sketches of shingle sets, used to bound Jaccard similarity.

A sketch is a bit vector in which each shingle flips the bit indexed by its hash. Shared shingles cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference. The full sketch has one
bit per possible 64-bit hash and is stored as the sorted positions of its set bits. It is used in two ways:

- Split into blocks. Sketches that differ in at most d bits differ in at most d blocks, so block digests are join keys.
- XOR-folded to a few bits per shingle, which preserves the bound and takes only a few instructions to compare.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickweave.llm.arrays import (
    Lists,
    run_start_mask,
    mix64,
    concat_ranges,
    window_hashes,
)

# Using more blocks than the maximum number of differing bits lets a set skip its empty and most frequent blocks.
_BLOCKS_PER_DIFFERENCE = 1.7
_SPARE_BLOCKS = 32
_FOLDED_BITS_PER_SHINGLE = 4
# Words up to this length use vectorized hashing, eight bytes per step.
_SHORT_WORD_BYTES = 48


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. A shorter text is one shingle."""
    words = _word_hashes(texts)
    pad_counts = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded_hashes = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
    padded = Lists.of_lengths(padded_hashes, words.lengths + pad_counts)
    counts = np.maximum(padded.lengths - width + 1, 0)
    windows = window_hashes(padded_hashes, range(width), len(padded_hashes) - width + 1)
    return Lists.of_lengths(
        mix64(windows[concat_ranges(padded.offsets[:-1], counts)]), counts
    ).as_sets()


class BlockKeys(NamedTuple):
    """Join keys for shingle sets, with one entry per size band in which a set could have a match.

    A set's entries are contiguous, and ``lift`` is each entry's offset from the set's own band. ``needed`` is the
    prefix length: under any global key order, two similar sets share one of their first ``needed`` keys in some band.
    """

    owner: np.ndarray
    lift: np.ndarray
    needed: np.ndarray
    keys: Lists


def max_symmetric_difference(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which sets of these sizes still meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        (sizes + other_sizes) * (denominator - numerator) // (denominator + numerator)
    )


def build_block_keys(sets: Lists, threshold: Fraction) -> BlockKeys:
    """Build join keys from sketch blocks. Band b covers pairs whose larger set has a size in (2**(b-1), 2**b]."""
    max_match_sizes = sets.lengths * threshold.denominator // threshold.numerator
    base_bands = _ceil_log2(sets.lengths)
    band_counts = np.where(
        sets.lengths > 0, _ceil_log2(max_match_sizes) - base_bands + 1, 0
    )
    set_indices = np.repeat(np.arange(len(sets)), band_counts)
    band_offsets = concat_ranges(0, band_counts)
    bands = base_bands[set_indices] + band_offsets
    entries = sets.take(set_indices)
    band_limits = 1 << bands
    prefix_lengths = (
        max_symmetric_difference(
            entries.lengths,
            np.minimum(max_match_sizes[set_indices], band_limits),
            threshold,
        )
        + 1
    )
    block_counts = (
        _BLOCKS_PER_DIFFERENCE
        * max_symmetric_difference(band_limits, band_limits, threshold)
    ).astype(np.uint64) + _SPARE_BLOCKS

    is_block_start = run_start_mask(
        (entries.values >> 32) * np.repeat(block_counts, entries.lengths) >> 32
    )
    is_block_start[entries.offsets[:-1]] = True
    starts = np.flatnonzero(is_block_start)
    nonempty_blocks = Lists(
        np.bitwise_xor.reduceat(entries.values, starts),
        np.searchsorted(starts, entries.offsets),
    )
    # Sets with too few non-empty blocks may match only on empty ones. One sentinel key represents all empty blocks.
    is_sparse = nonempty_blocks.lengths < prefix_lengths
    digests = np.insert(
        nonempty_blocks.values, nonempty_blocks.offsets[1:][is_sparse], 0
    )
    key_counts = nonempty_blocks.lengths + is_sparse
    return BlockKeys(
        set_indices,
        band_offsets,
        prefix_lengths,
        Lists.of_lengths(digests ^ np.repeat(mix64(bands + 1), key_counts), key_counts),
    )


def build_folded_sketches(sets: Lists) -> Lists:
    """Build each set's sketch, XOR-folded to a power-of-two number of 64-bit words."""
    widths = 1 << _ceil_log2(sets.lengths * _FOLDED_BITS_PER_SHINGLE // 64 + 1)
    sketches = Lists.of_lengths(np.zeros(widths.sum(), np.uint64), widths)
    set_indices = sets.owners
    word_indices = sketches.offsets[set_indices] + (
        (sets.values >> 6).astype(np.int64) & widths[set_indices] - 1
    )
    np.bitwise_xor.at(sketches.values, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches


def align_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """XOR-fold sketches to the narrowest width among them and stack them as the rows of a matrix."""
    width = min(map(len, sketches))
    return np.array(
        [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches]
    )


def _word_hashes(texts: pa.Array) -> Lists:
    """Lowercase A to Z, split on ASCII whitespace and hash each word."""
    data = Lists.of_binary(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), "", " " * 8
        )
    )
    is_word_byte = (data.values != ord(" ")) & (
        (data.values < ord("\t")) | (data.values > ord("\r"))
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    )
    uint64_windows = np.ndarray(
        max(len(data.values) - 7, 0), "<u8", data.values, strides=(1,)
    )
    hashes, pending = mix64(stops - starts), np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        positions = starts[pending] + offset
        excess_bytes = positions + 8 - stops[pending]
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_windows[positions]
            << (8 * np.maximum(excess_bytes, 0)).view(np.uint64)
        )
        pending = pending[excess_bytes < 0]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data.values[starts[word] : stops[word]])
        for word in pending
    ]
    return Lists(hashes, np.searchsorted(starts, data.offsets))


def _ceil_log2(values: np.ndarray) -> np.ndarray:
    """Return the smallest non-negative integer e such that 2**e >= value, element-wise."""
    return np.frexp(np.maximum(values - 1, 0))[1].astype(np.int64)
