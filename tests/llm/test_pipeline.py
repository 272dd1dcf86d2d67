import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clickweave.storage.folders import materialize
from tests.llm import corpus
from tests.llm.corpus import TextGenerator, make_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_table(directory, filename, schema, rows):
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        directory / filename,
    )


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    generator = TextGenerator(15)
    texts = {doc_id: generator.text(120) for doc_id in range(300)}
    # These two insults are made up for the test.
    toxic_texts = {
        doc_id: f"grolk {generator.text(100)} snarv" for doc_id in range(300, 360)
    }
    unknown_language_texts = {
        400: None,
        401: "",
        402: "12345 !!!",
        403: TextGenerator(16, "qwx jfg hyp").text(80),
    }
    duplicate_texts = {
        500: texts[1],
        501: generator.edited(texts[2], 1),
        None: texts[3],
    }
    unique_text = generator.text(100)
    long_text = generator.text(30_000)
    texts |= {
        600: f"{unique_text}|{texts[4][:300]}|",
        601: texts[5][:200],
        602: long_text,
    }
    all_texts = texts | toxic_texts | unknown_language_texts | duplicate_texts
    rows = [
        (doc_id, text, None if doc_id in unknown_language_texts else "aa", None)
        for doc_id, text in all_texts.items()
    ]
    write_table(
        tmp_path,
        "labels.parquet",
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= 300)) for doc_id in range(350)],
    )

    docs = corpus.with_conflicting_columns(
        make_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == input_columns
        stage_outputs.append(dict(collect_sorted_tuples(docs.select("doc_id", "text"))))
    assert stage_outputs[:3] == [
        texts | unknown_language_texts | duplicate_texts,
        texts | duplicate_texts,
        texts,
    ]
    assert stage_outputs[3] == {
        doc_id: text for doc_id, text in texts.items() if doc_id != 601
    } | {600: f"{unique_text}||"}
    assert collect_sorted_tuples(docs.select("doc_id", "n_chars")) == sorted(
        ((doc_id, len(text)) for doc_id, text in stage_outputs[3].items()), key=repr
    )

    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows} == stage_outputs[3].keys() and max(
        row.offset + row.length for row in packed_rows
    ) == 4096


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path, "labels.parquet", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_arrow_batch_size_is_limited_for_long_texts_after_running_a_stage(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    corpus_pipeline.drop_near_duplicates(
        spark, make_df(spark, [], DOCUMENTS_SCHEMA), ""
    )
    texts = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    assert (
        max(
            size for (size,) in texts.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 1 << 20
    )
