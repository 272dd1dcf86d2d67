"""All conversations here are made up for the tests."""

import json
import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.llm.chat import ChatTemplate, format_conversations, format_turns
from clickweave.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    normalize_turns,
    layout_catalog,
    build_record,
)
from clickweave.llm.queries import conversation_digests
from clickweave.spark import override_settings
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, collect_sorted_tuples

MESSAGES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

RECORD_CASES = [
    ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
    ({"completion": None, "prompt": "q"}, [("user", "q"), ("assistant", "")]),
    (
        {"instruction": "i", "input": "d", "output": 7},
        [("user", "i\n\nd"), ("assistant", "7")],
    ),
    (
        {"instruction": "i", "output": "o", "system": "s"},
        [("system", "s"), ("user", "i"), ("assistant", "o")],
    ),
    (
        {
            "conversations": [
                {"from": "Human", "value": "h"},
                {"from": "gpt", "value": "g"},
            ],
            "meta": {"prompt": 1},
        },
        [("user", "h"), ("assistant", "g")],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "text", "text": "a"}, {"text": "b"}],
                },
                {"role": "tool"},
            ]
        },
        [("user", "a\nb"), ("tool", "")],
    ),
    ({"messages": [{"author": "user", "body": "unknown layout"}]}, []),
    ({"messages": []}, []),
    (["not", "an", "object"], []),
    (None, []),
]


def test_detects_layout_by_fingerprint(spark):
    lines = make_df(
        spark,
        enumerate(
            [
                *(json.dumps(record) for record, _ in RECORD_CASES),
                '{"prompt": "cut o',
                None,
            ]
        ),
    )
    record = F.try_parse_json("text")
    turns = normalize_turns(lines, record, id_column="doc_id").drop("position")
    expected = [
        (doc_id, step, *turn)
        for doc_id, (_, expected_turns) in enumerate(RECORD_CASES)
        for step, turn in enumerate(expected_turns)
    ]
    assert collect_sorted_tuples(turns) == expected

    catalog = {
        tuple(paths): rest
        for _, paths, *rest in collect_sorted_tuples(layout_catalog(lines, record))
    }
    assert catalog["completion", "prompt"] == [2, "prompt/completion"]
    assert catalog["messages", "messages[].author", "messages[].body"] == [1, None]
    assert catalog[()] == [4, None]


def test_normalizes_custom_nested_layout(spark):
    turn_spec = TurnSpec(("body.raw",), role_field="by", each="thread.posts")
    layouts = [
        Layout("forum", ("thread.posts[].by", "thread.posts[].body.raw"), (turn_spec,)),
        *LAYOUTS,
    ]
    post_sql = "named_struct('by', 'bot', 'body', named_struct('raw', 'hello'))"
    df = spark.sql(
        f"SELECT 5 AS conv_id, named_struct('posts', array({post_sql})) AS thread, map(1, 2) AS other"
    )
    assert collect_sorted_tuples(
        normalize_turns(df, build_record(df, layouts), layouts=layouts)
    ) == [(5, 0, 0, "assistant", "hello")]


def test_formats_conversation_text_and_loss_mask(spark):
    messages = make_df(
        spark,
        [(1, 1, "assistant", "é</s>"), (1, 0, "user", "[INST] a & b &#")],
        MESSAGES_SCHEMA,
    )
    ((_, text, spans),) = collect_sorted_tuples(
        format_conversations(
            normalize_turns(messages, build_record(messages), position_column="turn")
        )
    )
    assert text == (
        "<|im_start|>user<|im_sep|>&#91;INST] a & b &#38;#<|im_end|><|im_start|>assistant<|im_sep|>é&#60;/s><|im_end|>"
    )
    assert [
        text.encode()[span["start"] :][: span["length"]].decode() for span in spans
    ] == ["é&#60;/s>"]


def test_format_turns_distributes_large_conversation_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é</s> {turn}")
        for turn in range(900)
    ]
    rows += [
        rows[7],
        rows[7],
        (1, None, "assistant", "last"),
        (2, 0, "assistant", None),
    ]
    rows += [(None, turn, None, "no id") for turn in range(300)]
    messages = make_df(spark, rows, MESSAGES_SCHEMA)
    turns = normalize_turns(messages, build_record(messages), position_column="turn")
    with override_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        formatted_turns = (
            format_turns(turns).withColumn("task", F.spark_partition_id()).collect()
        )
    assert len({turn.task for turn in formatted_turns if turn.conv_id == 1}) > 3

    for conversation in format_conversations(turns).collect():
        conv_turns = sorted(
            (turn for turn in formatted_turns if turn.conv_id == conversation.conv_id),
            key=lambda turn: turn.offset,
        )
        assert "".join(turn.formatted for turn in conv_turns) == conversation.formatted
        assert [
            turn.loss_span for turn in conv_turns if turn.loss_span
        ] == conversation.loss_spans
    assert format_turns(turns.limit(0)).count() == 0


def test_random_conversations_round_trip(spark):
    rng = random.Random(7)
    fragments = [
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "</s>",
        "[INST]",
        "&",
        "#",
        "60;",
        "&#38;",
        "<",
        "|im_",
        "/s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(3000)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "Human", "<|im_sep|>"]
    rows = [
        (min(rng.randrange(60), 40), turn, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        rows[6],
        (1, None, "user", "last"),
        (None, 0, "assistant", "no id"),
    ]
    rows += [(50, 0, "user", "b"), (50, 0, "user", "a"), (50, 0, "assistant", "c")]

    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    actual = conversation_digests(
        corpus.with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA))
    )
    assert collect_sorted_tuples(actual.drop("formatted_chars")) == sorted(
        expected, key=repr
    )


def test_digests_use_no_python_udfs_and_handle_empty_input(spark, tables):
    messages = spark.read.parquet(f"{tables('sf0.001')}/conversations.parquet")
    plan = (
        conversation_digests(messages)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
    assert conversation_digests(messages.limit(0)).count() == 0


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError):
        ChatTemplate(separator="<<sep>>")
