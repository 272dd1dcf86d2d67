import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.llm import queries
from clickweave.llm.substrings import (
    bytes_outside_spans,
    remove_repeated_spans,
    with_repeated_spans,
)
from clickweave.llm.suffix_sort import sort_suffixes
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)


def brute_force(rows, min_bytes=50):
    """Return each document's ID, its spans repeated from earlier documents, and the bytes outside those spans."""
    seen, results = set(), []
    for doc_id, text in sorted(corpus.deduplicate_by_id(rows).items()):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        seen.update(windows)
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sorted(results, key=repr)


def make_repetitive_corpus():
    generator = TextGenerator(3)
    passages = [generator.text(size) for size in (4, 7, 8, 9, 30, 80)]
    long_text = generator.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "y" * 49,
        "y" * 49,
        "é" * 40,
        "è" + "é" * 30,
    ]
    texts += [
        long_text,
        generator.edited(long_text, 300),
        f"{passages[4]}\n" * 20,
        f"{generator.text(12)}\n" * 20,
    ]
    for _ in range(120):
        parts = [
            generator.edited(passage, generator.random.randint(0, 1))
            for passage in generator.random.sample(passages, 2)
        ]
        texts.append(
            f"{generator.text(generator.random.randint(0, 9))}{parts[0]} {generator.text(3)} {parts[1]}"
        )
    return corpus.with_edge_case_ids(generator.numbered(texts))


@pytest.mark.parametrize("length, crowd", [(50, 2000), (50, 5), (9, 40)])
def test_spans_match_brute_force_across_anchor_skew_thresholds(spark, length, crowd):
    rows = make_repetitive_corpus()
    spans_df = with_repeated_spans(
        corpus.with_conflicting_columns(make_df(spark, rows)),
        min_bytes=length,
        crowd=crowd,
    )
    remaining_bytes = bytes_outside_spans(F.coalesce("text", F.lit("")), F.col("spans"))
    assert collect_sorted_tuples(
        spans_df.select("doc_id", "spans", remaining_bytes)
    ) == brute_force(rows, length)


def test_query_matches_brute_force(spark, tables):
    expected = []
    for doc_id, spans, remaining_bytes in brute_force(
        corpus.read_table_rows(tables("sf0.01"), "documents", "doc_id", "text")
    ):
        num_removed = sum(span["stop"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                num_removed + len(remaining_bytes),
                num_removed,
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, tables("sf0.01")))
        == expected
    )


def test_span_removal_respects_character_and_document_boundaries(spark):
    passage = "0123456789" * 6
    left = "abcdefghij" * 3
    right = "klmnopqrst" * 3
    rows = [
        (1, f"é{passage}😀"),
        (2, f"a©{passage}😁b"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "-" * 30 + left), (7, right + "+" * 30), (8, left + right)]
    cleaned_df = remove_repeated_spans(
        corpus.with_conflicting_columns(make_df(spark, rows))
    )
    expected = [
        (doc_id, "a©😁b" if doc_id == 2 else text, "extra")
        for doc_id, text in rows
        if doc_id != 3
    ]
    assert (
        collect_sorted_tuples(cleaned_df.select("doc_id", "text", "spans")) == expected
    )


def test_empty_input_returns_no_spans(spark):
    assert with_repeated_spans(make_df(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 11]),
        max_size=40,
    )
)
def test_full_depth_sort_returns_suffix_array(parts):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 8)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_multi_step_refinement_sorts_suffixes_of_long_near_duplicate_texts():
    generator = TextGenerator(14)
    text = generator.text(8000)
    data = (text + generator.edited(text, 60)).encode()
    prefixes = [
        data[start : start + 50]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(data[start : start + 50] for start in range(len(data)))
