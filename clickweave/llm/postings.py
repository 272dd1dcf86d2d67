"""Find the few keys shared across documents in a corpus where most keys occur only once.

A posting consists of a hashed ``key``, the ``doc`` that contains it, and optional integer payload columns. A corpus
has about one posting per ten bytes, too many to shuffle as individual rows, so postings are shuffled as binary packets
and only the shared ones are expanded into rows.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweave.llm.arrays import (
    run_start_mask,
    coalesce_batches,
    reduce_runs,
    text_batches,
    to_numpy,
)
from clickweave.llm.frames import count_partitions_needed, sum_column
from clickweave.operators.joins import join_lookup
from clickweave.storage.folders import materialize

Postings = Mapping[str, np.ndarray]

# Keys are truncated to 48 bits. A collision only causes a false positive: a posting appears to be shared.
_KEY_MASK = (1 << 48) - 1
_POSTINGS_PER_DISPATCH = 1 << 19
# A key with more postings than this in one shuffle batch is a hot key, represented by a single weighted posting.
_POSTINGS_PER_KEY = 4
# Approximate amount of input text whose postings are shuffled to one group (route).
_TEXT_BYTES_PER_ROUTE = 4 << 20


def find_shared_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    payload_types: Mapping[str, type],
) -> DataFrame:
    """Return postings whose key occurs in multiple documents. Keys repeated within one document may also be included.

    ``build_postings`` generates the postings for a batch of ``texts``, including the columns in ``payload_types``.
    Each output row also has the posting ``count`` for its key, and ``first_*`` columns (such as ``first_doc``) taken
    from one of the key's postings with the lowest document id. To limit skew, each shuffle batch sends only a few
    postings to a key's group, however frequent the key is.
    """
    fields = {"key": np.int64, "doc": np.int64, **payload_types}
    schema = pa.schema(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in fields.items()}
    )
    record_dtype = np.dtype([*fields.items(), ("weight", np.int32)])
    key_stats_columns = [
        "count",
        *(f"first_{name}" for name in ("doc", *payload_types)),
    ]
    num_routes = count_partitions_needed(
        sum_column(texts, F.octet_length("text")), _TEXT_BYTES_PER_ROUTE
    )

    def build_postings_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        postings = dict(build_postings(batch))
        postings["key"] = postings["key"] & _KEY_MASK
        return pa.record_batch(
            [
                postings[name].astype(dtype, copy=False)
                for name, dtype in fields.items()
            ],
            schema,
        )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in coalesce_batches(
            map(build_postings_batch, text_batches(batches)), _POSTINGS_PER_DISPATCH
        ):
            yield _serialize_postings(postings, record_dtype, num_routes)

    def deserialize_and_filter(packets: pa.Table) -> pa.Table:
        planes = [
            np.frombuffer(data, np.uint8).reshape(record_dtype.itemsize, -1)
            for data in packets["packet"].to_pylist()
        ]
        return _filter_shared_postings(
            np.ascontiguousarray(np.hstack(planes).T).view(record_dtype).ravel()
        )

    grouped_packets = texts.mapInArrow(
        serialize_partition, "route long, packet binary"
    ).groupBy("route")
    shared_df = materialize(
        grouped_packets.applyInArrow(
            deserialize_and_filter,
            from_arrow_schema(
                _filter_shared_postings(np.empty(0, record_dtype)).schema
            ),
        )
    )
    zero_weight_df = shared_df.where("weight = 0").drop(*key_stats_columns)
    enriched_df = join_lookup(
        zero_weight_df,
        shared_df.where("weight > 1").select("key", *key_stats_columns).distinct(),
        "key",
    )
    return shared_df.where("weight > 0").unionByName(enriched_df).drop("weight")


def _find_repeated_keys(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys whose total weight exceeds 1, sorted by key, and a mask marking each run's start."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1)) | (weights > 1)[order]
    return order[is_repeated], is_run_start[is_repeated]


def _min_doc_rows(
    doc_ids: np.ndarray, rows: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """For each index in ``rows``, return the index of a row with the lowest document id in the same run."""
    is_min_doc = doc_ids[rows] == reduce_runs(np.minimum, doc_ids[rows], is_run_start)
    return reduce_runs(
        np.minimum, np.where(is_min_doc, rows, len(doc_ids)), is_run_start
    )


def _filter_shared_postings(records: np.ndarray) -> pa.Table:
    """Return one group's shared postings with their per-key statistics, followed by its zero-weight postings."""
    zero_weight_records, records = (
        records[records["weight"] == 0],
        records[records["weight"] > 0],
    )
    rows, is_run_start = _find_repeated_keys(
        np.ascontiguousarray(records["key"]), records["weight"]
    )
    first_records, records = (
        records[_min_doc_rows(records["doc"], rows, is_run_start)],
        records[rows],
    )
    counts = reduce_runs(np.add, records["weight"].astype(np.int64), is_run_start)
    is_shared = reduce_runs(
        np.logical_or,
        (records["doc"] != first_records["doc"]) | (records["weight"] > 1),
        is_run_start,
    )
    records, first_records = (
        np.concatenate((arr[is_shared], zero_weight_records))
        for arr in (records, first_records)
    )
    return pa.table(
        {
            **{name: records[name] for name in records.dtype.names},
            "count": np.pad(counts[is_shared], (0, len(zero_weight_records))),
            **{
                f"first_{name}": first_records[name]
                for name in records.dtype.names[1:-1]
            },
        }
    )


def _serialize_postings(
    postings: pa.RecordBatch, record_dtype: np.dtype, num_routes: int
) -> pa.RecordBatch:
    records = np.empty(len(postings), record_dtype)
    positions = np.arange(len(postings))
    for name in postings.schema.names:
        records[name] = to_numpy(postings[name])
    weights = np.ones_like(positions)
    rows, is_run_start = _find_repeated_keys(to_numpy(postings["key"]), weights)
    counts = reduce_runs(np.add, weights[rows], is_run_start)
    weights[rows] = np.where(
        counts > _POSTINGS_PER_KEY,
        counts * (rows == _min_doc_rows(records["doc"], rows, is_run_start)),
        1,
    )
    records["weight"] = weights
    # Zero-weight postings are already counted by a representative and only need storing, so their route can be salted.
    sort_keys = np.sort(
        (records["key"] + (weights == 0) * positions) % num_routes << 32 | positions
    )
    routes = sort_keys >> 32
    # Transpose into byte planes so the many identical high bytes are adjacent and compress well in the shuffle.
    planes = (
        records.view(np.uint8)
        .reshape(len(records), -1)
        .take(sort_keys & 0xFFFFFFFF, axis=0)
        .T
    )
    starts = np.flatnonzero(run_start_mask(routes))
    packets = [
        planes[:, start:stop].tobytes()
        for start, stop in pairwise([*starts, len(records)])
    ]
    return pa.record_batch(
        {"route": routes[starts], "packet": pa.array(packets, pa.binary())}
    )
