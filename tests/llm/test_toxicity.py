import math

import pyarrow as pa
import pytest

from clickweave.llm import queries, term_evidence, toxicity
from clickweave.llm.factorization import TrainingConfig
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# These insults and group names are made up for the test.
INSULTS = ["grolk", "snarv", "drib"]
GROUPS = ["quelfs", "wumps", "yarps"]


def score_texts(spark, model, texts):
    scored_df = make_df(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(collect_sorted_tuples(scored_df))]


def make_labelled_docs(spark, generator, make_example, count=600):
    """Build document and label DataFrames; ``make_example(doc_id)`` returns the words to append and the label."""
    examples = [make_example(doc_id) for doc_id in range(count)]
    docs = [
        (doc_id, " ".join([*generator.words(15), *words]))
        for doc_id, (words, _) in enumerate(examples)
    ]
    return make_df(spark, docs), make_df(
        spark,
        [(doc_id, int(label)) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    def make_example(doc_id):
        insult_index = doc_id % 2
        group_index = doc_id // 2 % 2
        return [INSULTS[insult_index], GROUPS[group_index]], insult_index == group_index

    docs, labels = make_labelled_docs(spark, TextGenerator(8, "ba ko li"), make_example)
    texts = [" ".join(make_example(doc_id)[0]) for doc_id in range(4)]
    pairwise_model, linear_model = (
        toxicity.train(docs, labels, training=TrainingConfig(rank=rank))
        for rank in (4, 0)
    )
    assert [score >= 0.7 for score in score_texts(spark, pairwise_model, texts)] == [
        True,
        False,
        False,
        True,
    ]
    assert [score >= 0.7 for score in score_texts(spark, linear_model, texts)] != [
        True,
        False,
        False,
        True,
    ]


def test_learns_pairwise_interactions_when_vocabulary_exceeds_model_capacity(spark):
    def make_example(doc_id):
        insult_index = doc_id % 3
        group_index = doc_id // 3 % 2
        return [INSULTS[insult_index], GROUPS[group_index]], insult_index in (
            group_index,
            2,
        )

    docs, labels = make_labelled_docs(spark, TextGenerator(8), make_example, count=1800)
    model = toxicity.train(docs, labels)
    assert len(
        {word for _, text in collect_sorted_tuples(docs) for word in text.split()}
    ) > 3 * len(model.terms)
    texts = [" ".join(make_example(doc_id)[0]) for doc_id in range(6)]
    assert [score >= 0.7 for score in score_texts(spark, model, texts)] == [
        make_example(doc_id)[1] for doc_id in range(6)
    ]


def test_detects_term_pairs_across_blocks_and_scores_uninformative_terms_zero(
    spark, monkeypatch
):
    monkeypatch.setattr(term_evidence, "_BLOCK_OCCURRENCES", 300)
    terms_expr = "array(id % 2, 2 + id div 2 % 2, -1 - id div 4 % 2) AS terms"
    examples = spark.range(400).selectExpr(
        "id AS example", "int(id % 2 = id div 2 % 2) AS label", terms_expr
    )
    expected = dict.fromkeys(range(4), 200 * math.log(2)) | {-1: 0, -2: 0}
    assert dict(
        collect_sorted_tuples(term_evidence.score_terms(examples, 400, 200))
    ) == pytest.approx(expected, abs=1e-9)


def test_insult_is_toxic_only_when_paired_with_group_name(spark):
    generator = TextGenerator(9)

    def make_example(doc_id):
        words = [generator.random.choice(INSULTS)] * (doc_id % 2) + [
            generator.random.choice(GROUPS)
        ] * (doc_id // 2 % 2)
        return words, len(words) == 2

    model = toxicity.train(*make_labelled_docs(spark, generator, make_example))
    scores = score_texts(
        spark, model, ["Snarv, wumps!", "yarps ba drib", "snarv", "wumps", "ba ko"]
    )
    assert [score >= 0.7 for score in scores] == [True, True, False, False, False]


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    generator = TextGenerator(10)
    docs, labels = make_labelled_docs(
        spark,
        generator,
        lambda n: (generator.random.sample(INSULTS, 2) * (n % 5 == 0), n % 5 == 0),
    )
    docs = corpus.with_conflicting_columns(
        docs.union(docs).union(make_df(spark, [(None, "grolk"), (-1, None)]))
    )
    labels = labels.union(
        make_df(
            spark, [(None, 1), (1, None), (0, 0), (-1, 0), (10**6, 1)], LABELS_SCHEMA
        )
    )
    model = toxicity.train(
        docs, corpus.with_conflicting_columns(labels), examples_per_class=300
    )
    long_text = generator.text(100_000)
    toxic_score, *clean_scores = score_texts(
        spark, model, [f"{long_text} grolk snarv", long_text, *EDGE_CASE_TEXTS]
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.7 <= toxic_score <= 1
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 2 * 480 + 1


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 0), (2, 0)], 1 / 6)])
def test_score_is_constant_for_empty_or_single_class_training_set(
    spark, marks, expected
):
    docs = make_df(spark, [(1, "one"), (2, "two")] if marks else [])
    model = toxicity.train(docs, make_df(spark, marks, LABELS_SCHEMA))
    assert score_texts(spark, model, ["one", None]) == pytest.approx([expected] * 2)
    assert toxicity.drop_toxic(docs, model).count() == len(marks)


def test_precision_and_recall_on_held_out_documents(spark, tables):
    true_labels = dict(
        corpus.read_table_rows(tables("sf0.1"), "labels", "doc_id", "toxic")
    )
    scored_rows = collect_sorted_tuples(queries.toxicity_scores(spark, tables("sf0.1")))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
