from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickweave.llm import queries
from clickweave.llm.frames import resolve_tokenizer_path
from clickweave.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_sequences,
)
from clickweave.llm.tokenizing import make_batch_tokenizer
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)


def expected_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in corpus.deduplicate_by_id(rows).items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted(chunks, key=repr)


def collect_validated_sequences(packed_rows, max_tokens):
    """Group rows by sequence in offset order, asserting that they are contiguous and fit in ``max_tokens``."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row[-1]):
        assert (
            row[-1] == sum(previous[3] for previous in sequences[row[-2]])
            and row[-1] + row[3] <= max_tokens
        )
        sequences[row[-2]].append(row)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, name):
    generator = TextGenerator(5)
    texts = [
        generator.text(20_000),
        "a " * 63,
        "a " * 64,
        *EDGE_CASE_TEXTS,
        *(generator.text(n % 25) for n in range(300)),
    ]
    rows = corpus.with_edge_case_ids(generator.numbered(texts))
    chunks = tokenize_and_chunk(
        corpus.with_conflicting_columns(make_df(spark, rows)),
        resolve_tokenizer_path(name),
        end_id=1,
        max_tokens=64,
    )
    packed_df = pack_sequences(chunks, Capacity(tokens=64, documents=4), pool_size=200)
    packed_rows = collect_sorted_tuples(packed_df)
    assert [row[:5] for row in packed_rows] == expected_pieces(rows, name, 64)
    assert (
        collect_sorted_tuples(
            pack_sequences(
                chunks.repartition(5), Capacity(tokens=64, documents=4), pool_size=200
            )
        )
        == packed_rows
    )

    sequences = collect_validated_sequences(packed_rows, 64)
    assert max(map(len, sequences.values())) <= 4
    expected_sequences = [
        (
            sequence_id,
            b"".join(row[4] for row in members),
            [row[0] for row in members],
            [row[3] for row in members],
        )
        for sequence_id, members in sequences.items()
    ]
    assert collect_sorted_tuples(assemble_sequences(packed_df)) == sorted(
        expected_sequences, key=repr
    )


def test_query_produces_near_optimal_sequence_count(spark, tables):
    rows = corpus.read_table_rows(tables("sf0.01"), "documents", "doc_id", "text")
    expected = [
        (*chunk[:4], crc32(chunk[4]))
        for chunk in expected_pieces(rows, "word_bpe_49k.json", 4096)
    ]
    packed_rows = collect_sorted_tuples(
        queries.packed_documents(spark, tables("sf0.01"))
    )
    assert [row[:5] for row in packed_rows] == expected
    assert (
        len(collect_validated_sequences(packed_rows, 4096))
        <= sum(chunk[3] for chunk in expected) // 4096 + 2
    )


def test_partially_filled_sequences_are_repacked_across_pools(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "0L AS start", "1 + id % 39 AS length"
    )
    packed_rows = collect_sorted_tuples(
        pack_sequences(chunks, Capacity(tokens=512), pool_size=150)
    )
    assert [row[:4] for row in packed_rows] == collect_sorted_tuples(chunks)
    assert (
        len(collect_validated_sequences(packed_rows, 512))
        <= sum(row[3] for row in packed_rows) // 512 + 2
    )


def test_packing_preserves_extra_columns_and_handles_empty_input(spark):
    chunks = spark.sql(
        "SELECT 1L AS doc_id, 0 AS piece, 3L AS length, 'mine' AS pool, 'stale' AS offset"
    )
    assert collect_sorted_tuples(pack_sequences(chunks)) == [(1, 0, 3, "mine", 0, 0)]
    assert queries.packing_manifest(make_df(spark, [])).count() == 0


def test_best_fit_selects_sequence_using_capacity_weights():
    lengths = np.array([8, 3, 3, 3, 1])
    by_tokens, by_attention = (
        Capacity(tokens=10, weights=weights) for weights in ((1, 0, 0), (0, 0, 1))
    )
    assert best_fit(lengths, by_tokens)[0].tolist() == [0, 1, 1, 1, 1]
    assert best_fit(lengths, by_attention)[0].tolist() == [0, 1, 1, 1, 0]


def test_best_fit_respects_capacity_limits_and_isolates_oversized_chunks():
    lengths = np.sort(np.random.default_rng(0).geometric(0.05, 500).clip(1, 100))[::-1]
    sequence_ids, _ = best_fit(
        lengths, Capacity(tokens=100, documents=5, attention=0.3)
    )
    token_counts, doc_counts, attention_costs = (
        np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)
    )
    assert token_counts.max() == 100 and doc_counts.max() == 5
    assert attention_costs[doc_counts > 1].max() <= 3000 < attention_costs.max()


@pytest.fixture(scope="module")
def tokenizers():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    return Tokenizer.from_file(path), make_batch_tokenizer(
        Path(path).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n.,'!sJÉßµªÿ̌́1"), min_size=1, max_size=4))
def test_per_word_tokenization_matches_full_text_tokenization(tokenizers, texts):
    reference_tokenizer, tokenize = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in tokenize(pa.array(texts))] == expected
