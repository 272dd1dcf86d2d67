"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from clickweave.llm.arrays import (
    run_start_mask,
    reduce_runs,
    chunk_slices,
    concat_ranges,
    to_numpy,
)

# Length of the q-grams that form the initial buckets: the number of bytes that can be compared as one uint64.
_Q = 8
# Approximate number of suffixes processed per bucket refinement step.
_SUFFIXES_PER_STEP = 1 << 15


def prefix_sort_keys(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as an integer that preserves their sort order, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(_Q, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted on at least the first ``depth`` bytes of each suffix.

    A suffix's pointer is the start of its bucket in the suffix array. Suffixes in a bucket that share their first
    ``offset`` bytes are further sorted by the pointers of the suffixes ``offset`` positions later. Pointers are updated
    immediately, so each refinement uses the results of all earlier ones, and the offset at least doubles on each pass.
    """
    qgrams = prefix_sort_keys(data)
    suffixes = np.argsort(qgrams)
    # Pointers past the end are negative so that a suffix sorts before any longer suffix it is a prefix of.
    pointers = np.concatenate((np.empty(len(data), np.int64), -1 - np.arange(depth)))
    starts, sizes = _split_buckets(
        suffixes, pointers, np.arange(len(data)), qgrams[suffixes]
    )
    offset = _Q
    while offset < depth and len(starts):
        chunks = chunk_slices(sizes, _SUFFIXES_PER_STEP)
        remaining = [
            _refine_buckets(suffixes, pointers, starts[chunk], sizes[chunk], offset)
            for chunk in chunks
        ]
        starts, sizes = map(np.concatenate, zip(*remaining))
        offset *= 2
    return suffixes


def min_doc_per_substring(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For the ``length``-byte substring at each of ``starts``, return the lowest document id among its occurrences."""
    substring_indices = np.full(len(data), -1)
    substring_indices[starts] = np.arange(len(starts))
    order = substring_indices[sort_suffixes(data, length)]
    order = order[order >= 0]
    windows = sliding_window_view(data, length)[starts[order]]
    substrings = pa.Array.from_buffers(
        pa.binary(length), len(order), [None, pa.py_buffer(windows)]
    )
    is_run_start = np.concatenate(
        ([True], to_numpy(pc.not_equal(substrings[1:], substrings[:-1])))
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = reduce_runs(np.minimum, doc_ids[order], is_run_start)
    return min_doc_ids


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    offset: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort buckets by the pointers ``offset`` positions ahead, and return the starts and sizes of those still tied."""
    slots = concat_ranges(starts, sizes)
    bucket_offsets = np.cumsum(sizes) - sizes
    next_pointers = pointers[offset:].take(suffixes.take(slots))
    # Skip buckets whose pointers are all equal at this offset, which is the common case in duplicated text.
    run_ids = np.cumsum(run_start_mask(next_pointers))
    needs_split = run_ids[bucket_offsets + sizes - 1] > run_ids[bucket_offsets]
    rows = concat_ranges(bucket_offsets[needs_split], sizes[needs_split])
    slots = slots[rows]
    keys = (
        np.repeat(np.flatnonzero(needs_split), sizes[needs_split]) * len(pointers)
        + next_pointers[rows]
    )
    order = np.argsort(keys)
    suffixes[slots] = suffixes[slots[order]]
    new_starts, new_sizes = _split_buckets(suffixes, pointers, slots, keys[order])
    return np.concatenate((starts[~needs_split], new_starts)), np.concatenate(
        (sizes[~needs_split], new_sizes)
    )


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Create a bucket for each run of equal keys, and return the starts and sizes of those with multiple suffixes."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    starts = slots[run_starts]
    sizes = np.diff(run_starts, append=len(keys))
    pointers[suffixes[slots]] = np.repeat(starts, sizes)
    return starts[sizes > 1], sizes[sizes > 1]
