from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickweave.llm import queries
from clickweave.llm.arrays import Lists
from clickweave.llm.frames import resolve_tokenizer_path
from clickweave.llm.sentence_pieces import SentencePieceCodec, decode, encode
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(Path(model).read_bytes())


def test_encode_and_decode_match_sentencepiece_for_every_row(spark, model, library):
    generator = TextGenerator(4)
    rows = corpus.with_edge_case_ids(
        generator.numbered(
            [generator.text(100_000), "".join(generator.words(5000)), *EDGE_CASE_TEXTS]
        )
    )
    encoded_df = encode(corpus.with_conflicting_columns(make_df(spark, rows)), model)
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert collect_sorted_tuples(encoded_df) == sorted(expected_ids, key=repr)
    expected_texts = [
        (doc_id, library.decode(ids) or "") for doc_id, ids in expected_ids
    ]
    assert collect_sorted_tuples(decode(encoded_df, model)) == sorted(
        expected_texts, key=repr
    )


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model, library):
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    encoded_df = make_df(
        spark, [(1, None), (2, [None, 264]), (3, [264, 99_999, -1])], schema
    )
    assert collect_sorted_tuples(decode(encoded_df, model)) == [
        (1, ""),
        (2, library.decode([264])),
        (3, library.decode([264, 0, 0])),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(make_df(spark, []), model), model).count() == 0


def test_query_digests_match_sentencepiece(spark, tables, library):
    expected = []
    for doc_id, text in corpus.read_table_rows(
        tables("sf0.001"), "documents", "doc_id", "text"
    ):
        ids = library.encode(text)
        digests = (
            sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.sentence_piece_digests(spark, tables("sf0.001"))
    ) == sorted(expected, key=repr)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r\taet.=-é"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece_for_arbitrary_texts(codec, library, texts):
    assert [ids.tolist() for ids in codec.encode(pa.array(texts))] == library.encode(
        texts
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 35, 28705]), max_size=8),
        min_size=1,
        max_size=3,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, lists):
    decoded = codec.decode(Lists.of_list(pa.array(lists, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in lists]


def test_encode_raises_when_merge_disagrees_with_sentencepiece(model, monkeypatch):
    monkeypatch.setattr(SentencePieceCodec, "merge", lambda self, fragment: [264])
    with pytest.raises(ValueError, match="disagrees"):
        SentencePieceCodec(Path(model).read_bytes()).encode(pa.array(["some words"]))
