"""NumPy views of Arrow data, and helpers for splitting a task's input into chunks of bounded size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
_TEXT_BYTES = 1 << 20


class Lists:
    """A ragged numeric array stored in a flat buffer: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Lists":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_list(cls, lists: pa.Array) -> "Lists":
        """Build from an Arrow list array, treating null lists as empty."""
        return cls.of_lengths(to_numpy(lists.flatten()), list_lengths(lists))

    @classmethod
    def of_binary(cls, strings: pa.Array, dtype: type = np.uint8) -> "Lists":
        """Build from a string or binary array, reinterpreting bytes as ``dtype`` and treating nulls as empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Lists":
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> "Lists":
        """Return each list deduplicated and sorted in ascending order."""
        sorted_lists = Lists(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_run_start = run_start_mask(sorted_lists.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_run_start)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` must have one element or row per value."""
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return totals

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        byte_offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return to_numpy(pc.list_value_length(lists).fill_null(0))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run delimited by ``is_run_start``, repeating the result for every value in the run."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, offsets: Iterable[int], count: int) -> np.ndarray:
    """For each of the first ``count`` positions, combine the ``hashes`` at the relative ``offsets`` into one hash."""
    combined = np.zeros(max(count, 0), np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + len(combined)]
        combined *= 0x9E3779B97F4A7C15
    return combined


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last row."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about 1 MB each, without splitting any text."""
    return chunk_slices(to_numpy(pc.binary_length(texts).fill_null(0)), _TEXT_BYTES)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about 1 MB in its ``text`` column."""
    release_memory()
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunk_slices(batch["text"])
    )
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and Arrow and NumPy do not share an allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until each has at least ``min_rows`` rows. The last batch may be smaller."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            merged = pa.concat_batches(pending)
            pending = []
            row_count = 0
            yield merged
    if row_count:
        yield pa.concat_batches(pending)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(group_starts(batch, *keys)[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def group_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*(to_numpy(batch[key]) for key in keys)))


def padded_matrix(
    vectors: pa.Array, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to ``width``."""
    lists = Lists.of_list(vectors)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.lengths[:, None]] = lists.values
    return matrix
