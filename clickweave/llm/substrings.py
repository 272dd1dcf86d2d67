"""Exact substring deduplication across documents using a sharded suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash of its substrings
of about half that length, so identical windows have identical anchors. Consecutive windows with the same anchor form a
*segment*. Segments whose anchor occurs in no other document cannot be duplicates. The rest are partitioned by a
``route`` key derived from their anchor's first occurrence. This keeps a copied passage together and sends identical
windows to the same suffix array shard, where bucket-pointer refinement sorts them next to each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.arrays import (
    Lists,
    run_start_mask,
    coalesce_batches,
    group_starts,
    list_lengths,
    mix64,
    chunk_slices,
    concat_ranges,
    text_batches,
    to_numpy,
    align_batches_to_groups,
    window_hashes,
)
from clickweave.llm.frames import (
    with_shuffle_cleanup,
    deduplicate_by_id,
    unique_column_name,
)
from clickweave.llm.postings import Postings, find_shared_postings
from clickweave.llm.suffix_sort import prefix_sort_keys, min_doc_per_substring
from clickweave.storage.folders import materialized

_WINDOWS_PER_SEGMENT = 64
# Compute anchors for this many windows at a time so the arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_SEGMENTS_PER_DISPATCH = 200_000
# Approximate maximum text size per route, and minimum text size per suffix sort.
_ROUTE_BYTES = 1 << 17
_SHARD_BYTES = 1 << 16

# A segment with null ``content`` is resolved: all of it is known to occur in a document with a lower id.
_SEGMENT_SCHEMA = "route long, doc long, start int, stop int, content binary"


@with_shuffle_cleanup
@materialized
def find_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    crowd: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``spans`` of each document that repeats text from a document with a lower id.

    A byte is repeated if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs in such a document.
    Spans are the sorted, maximal runs of these bytes, from ``start`` (inclusive) to ``stop`` (exclusive). ``crowd`` is
    the skew threshold: anchors with more segments are partitioned by window instead, which does not affect the result.

    Null, empty and too-short texts produce no spans, nor do repeats within a single document. Long texts are not
    truncated. Ids must be integers; rows with a null id are dropped, and the greatest text is used for duplicate ids.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc"),
        F.col(text_column).cast("binary").alias("text"),
    )
    texts = deduplicate_by_id(texts, "doc", "text").where(
        F.octet_length("text") >= min_bytes
    )

    shared_df = find_shared_postings(
        texts,
        lambda batch: _build_anchor_postings(batch, min_bytes),
        {"start": np.int32, "windows": np.int8},
    )
    # Bucket first occurrences by offset, narrowing the buckets as the anchor's segment count grows in powers of 16.
    bucket_width = F.ceil(_ROUTE_BYTES / F.pow(16, F.length(F.hex("count"))))
    route = F.when(
        F.col("count") <= crowd,
        F.xxhash64(
            "first_doc", bucket_width, F.floor(F.col("first_start") / bucket_width)
        ),
    )
    locations_by_doc = (
        shared_df.select("doc", "start", "windows", route.alias("route"))
        .repartition("doc")
        .groupBy("doc")
    )
    candidates_df = texts.join(
        locations_by_doc.agg(
            F.collect_list(F.struct("start", "windows", "route")).alias("places")
        ),
        "doc",
    )
    segments_df = candidates_df.mapInArrow(
        lambda batches: _dispatch_segments(batches, min_bytes), _SEGMENT_SCHEMA
    )
    partitioned_df = segments_df.repartition("route").sortWithinPartitions("route")
    runs_df = partitioned_df.mapInArrow(
        lambda batches: _find_repeated_runs(batches, min_bytes),
        "doc long, start int, stop int",
    )
    return _merge_runs_into_spans(runs_df).withColumnRenamed("doc", id_column)


def with_repeated_spans(
    docs: DataFrame,
    spans_column: str = "spans",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Deduplicate by id and add or replace ``spans_column`` with ``find_repeated_spans`` output, or an empty array."""
    spans_df = find_repeated_spans(
        docs, id_column=id_column, text_column=text_column, **options
    )
    docs = deduplicate_by_id(docs.drop(spans_column), id_column, text_column)
    join_key = unique_column_name(docs, "owner")
    joined_df = docs.join(
        spans_df.toDF(join_key, spans_column),
        F.col(id_column) == F.col(join_key),
        "left",
    )
    return joined_df.drop(join_key).withColumn(
        spans_column, F.coalesce(spans_column, F.array())
    )


def remove_repeated_spans(
    docs: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Remove repeated spans from each document and drop documents that are entirely repeated.

    Partially repeated characters are kept so texts remain valid UTF-8. Null and empty texts are unchanged.
    """
    spans_column = unique_column_name(docs, "spans")
    docs_with_spans = with_repeated_spans(
        docs, spans_column, text_column=text_column, **options
    )
    spans = F.col(spans_column)
    text = F.col(text_column)
    is_fully_repeated = F.exists(
        spans, lambda span: span.stop - span.start == F.octet_length(text)
    )
    remaining_text = bytes_outside_spans(text, spans, whole_characters=True).cast(
        "string"
    )
    return (
        docs_with_spans.where(~is_fully_repeated)
        .withColumn(text_column, remaining_text)
        .drop(spans_column)
    )


def bytes_outside_spans(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` not covered by the sorted ``spans``, or null if the text is null."""
    starts = F.array_prepend(F.transform(spans, lambda span: span.stop), 0)
    stops = F.array_append(
        F.transform(spans, lambda span: span.start), F.octet_length(text)
    )

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _utf8_boundary(data, start, -1)
                stop = _utf8_boundary(data, stop, 1)
            return data.substr(start + 1, stop - start).cast("string")

        return F.when(
            data.isNotNull(), F.array_join(F.zip_with(starts, stops, extract_gap), "")
        )

    # Bind the text as a lambda argument so it is copied once rather than once per gap.
    return F.transform(F.array(text.cast("binary")), concat_gaps)[0].cast("binary")


def _utf8_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        boundary = F.when(
            data.substr(candidate + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
            boundary,
        ).otherwise(candidate)
    return F.greatest(boundary, F.lit(0))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    words = mix64(prefix_sort_keys(data) >> 8 * max(8 - length, 0))
    return window_hashes(
        words, [*range(0, length - 8, 8), max(length - 8, 0)], len(data) - length + 1
    )


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    anchor_size = max(1, window_size // 2 - 1)
    min_hashes = _string_hashes(data, anchor_size)
    covered = 1
    hashes_per_window = window_size - anchor_size + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered = covered + shift
    return min_hashes


def _build_anchor_postings(batch: pa.RecordBatch, window_size: int) -> Postings:
    """Build one posting per segment. Texts must be at least ``window_size`` bytes long."""
    texts = Lists.of_binary(batch["text"])
    num_windows = len(texts.values) - window_size + 1
    start_limits = texts.offsets[1:] - window_size + 1
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
    anchor_runs = []
    for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
        scan_start = max(chunk_start - 1, 0)
        anchors = _window_anchors(
            texts.values[
                scan_start : chunk_start + _WINDOWS_PER_STEP + window_size - 1
            ],
            window_size,
        )
        run_starts = np.flatnonzero(
            run_start_mask(anchors)
            | is_boundary[scan_start : scan_start + len(anchors)]
        )[chunk_start - scan_start :]
        anchor_runs.append((scan_start + run_starts, anchors[run_starts]))
    starts, anchors = map(np.concatenate, zip(*anchor_runs))
    lengths = np.diff(starts, append=num_windows)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    # Skip windows that cross into the next text, and split long runs into multiple segments.
    segment_counts = np.where(
        starts < start_limits[text_indices], -(-lengths // _WINDOWS_PER_SEGMENT), 0
    )
    run_indices = np.repeat(np.arange(len(starts)), segment_counts)
    offsets_in_run = concat_ranges(0, segment_counts) * _WINDOWS_PER_SEGMENT
    return {
        "key": mix64(anchors)[run_indices],
        "doc": to_numpy(batch["doc"])[text_indices[run_indices]],
        "start": (starts - texts.offsets[text_indices])[run_indices] + offsets_in_run,
        "windows": np.minimum(
            lengths[run_indices] - offsets_in_run, _WINDOWS_PER_SEGMENT
        ),
    }


def _dispatch_segments(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Extract shared segments, buffering those with skewed anchors to deduplicate their windows before the shuffle."""
    skewed_batches = []
    for batch in text_batches(batches):
        segments, duplicate_runs = _deduplicate_segments(
            _extract_segments(batch, window_size)
        )
        yield from (
            segments.filter(segments["route"].is_valid()),
            _runs_to_resolved_segments(duplicate_runs),
        )
        skewed_batches.append(segments.filter(segments["route"].is_null()))
        if sum(map(len, skewed_batches)) >= _SEGMENTS_PER_DISPATCH:
            yield from _dispatch_skewed_segments(skewed_batches, window_size)
            skewed_batches = []
    yield from _dispatch_skewed_segments(skewed_batches, window_size)


def _dispatch_skewed_segments(
    skewed_batches: list[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for segments, duplicate_runs in map(
        _deduplicate_segments, coalesce_batches(skewed_batches, _SEGMENTS_PER_DISPATCH)
    ):
        yield _runs_to_resolved_segments(duplicate_runs)
        for row_slice in chunk_slices(
            Lists.of_binary(segments["content"]).lengths - window_size + 1,
            _SEGMENTS_PER_DISPATCH,
        ):
            windows, duplicate_runs = _deduplicate_segments(
                _split_into_windows(segments[row_slice], window_size)
            )
            yield from (windows, _runs_to_resolved_segments(duplicate_runs))


def _build_segment_batch(
    routes: pa.Array, docs: np.ndarray, starts: np.ndarray, contents: pa.Array
) -> pa.RecordBatch:
    spans = {
        "start": starts.astype(np.int32),
        "stop": (starts + Lists.of_binary(contents).lengths).astype(np.int32),
    }
    return pa.record_batch({"route": routes, "doc": docs, **spans, "content": contents})


def _extract_segments(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Extract each segment's text, merging adjacent segments on the same route. Skewed anchors have a null route."""
    locations = batch["places"].flatten()
    text_indices = np.repeat(np.arange(len(batch)), list_lengths(batch["places"]))
    texts = Lists.of_binary(batch["text"])
    positions = texts.offsets[text_indices] + to_numpy(locations.field("start"))
    order = np.argsort(positions)
    positions, routes = positions[order], locations.field("route").take(order)
    ends = positions + to_numpy(locations.field("windows"))[order]
    is_run_start = run_start_mask(
        text_indices, to_numpy(routes.fill_null(0))
    ) | to_numpy(routes.is_null())
    is_run_start[1:] |= positions[1:] != ends[:-1]
    data, text_indices, positions = (
        texts.values.tobytes(),
        text_indices[is_run_start],
        positions[is_run_start],
    )
    contents = [
        data[start : end + window_size - 1]
        for start, end in zip(positions, ends[np.roll(is_run_start, -1)])
    ]
    starts = positions - texts.offsets[text_indices]
    return _build_segment_batch(
        routes.filter(is_run_start),
        to_numpy(batch["doc"])[text_indices],
        starts,
        pa.array(contents, pa.binary()),
    )


def _extract_windows(
    segments: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the segments' byte buffer, and each window's buffer offset, document id and offset in that document."""
    contents = Lists.of_binary(segments["content"])
    window_counts = contents.lengths - window_size + 1
    docs = np.repeat(to_numpy(segments["doc"]), window_counts)
    starts = concat_ranges(to_numpy(segments["start"]), window_counts)
    return (
        contents.values,
        concat_ranges(contents.offsets[:-1], window_counts),
        docs,
        starts,
    )


def _split_into_windows(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, positions, docs, starts = _extract_windows(segments, window_size)
    contents = Lists(
        sliding_window_view(data, window_size)[positions].ravel(),
        np.arange(len(positions) + 1) * window_size,
    )
    routes = pa.array(_string_hashes(data, window_size)[positions].view(np.int64))
    return _build_segment_batch(routes, docs, starts, contents.to_binary())


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the segments with the lowest document id for their content, and the merged runs of the duplicates."""
    content_codes = to_numpy(segments["content"].dictionary_encode().indices)
    docs = to_numpy(segments["doc"])
    min_docs = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(min_docs, content_codes, docs)
    is_duplicate = docs > min_docs[content_codes]
    return segments.filter(~is_duplicate), _runs(
        *(to_numpy(segments[name])[is_duplicate] for name in ("doc", "start", "stop"))
    )


def _runs_to_resolved_segments(runs: pa.RecordBatch) -> pa.RecordBatch:
    return runs.add_column(0, "route", runs["doc"]).append_column(
        "content", pa.nulls(len(runs), pa.binary())
    )


def _runs(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent or overlapping intervals within each document. Intervals must not be nested."""
    order = np.lexsort((starts, docs))
    docs = docs[order]
    starts = starts[order].astype(np.int32)
    stops = stops[order].astype(np.int32)
    is_run_start = run_start_mask(docs)
    is_run_start[1:] |= starts[1:] > stops[:-1]
    return pa.record_batch(
        {
            "doc": docs[is_run_start],
            "start": starts[is_run_start],
            "stop": stops[np.roll(is_run_start, -1)],
        }
    )


def _find_repeated_runs(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort each shard and yield the runs of windows that also occur in a document with a lower id."""
    resolved_runs = []

    def split_off_resolved(batch: pa.RecordBatch) -> pa.RecordBatch:
        segments, duplicate_runs = _deduplicate_segments(
            batch.filter(batch["content"].is_valid())
        )
        resolved_runs.extend(
            (
                duplicate_runs,
                batch.filter(batch["content"].is_null()).select(
                    duplicate_runs.schema.names
                ),
            )
        )
        return segments

    for segments in align_batches_to_groups(map(split_off_resolved, batches), "route"):
        route_offsets = np.append(group_starts(segments, "route"), len(segments))
        for shard in chunk_slices(
            np.diff(Lists.of_binary(segments["content"]).offsets[route_offsets]),
            _SHARD_BYTES,
        ):
            data, positions, docs, starts = _extract_windows(
                segments[route_offsets[shard.start] : route_offsets[shard.stop]],
                window_size,
            )
            is_repeated = (
                min_doc_per_substring(data, positions, docs, window_size) < docs
            )
            yield _runs(
                docs[is_repeated],
                starts[is_repeated],
                starts[is_repeated] + window_size,
            )
        yield from resolved_runs
        resolved_runs.clear()
    yield from resolved_runs


def _merge_runs_into_spans(runs_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = runs_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("span", F.count_if("opens").over(window_spec))
    spans_df = numbered_df.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
