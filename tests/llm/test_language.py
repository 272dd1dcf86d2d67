from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import language, queries
from clickweave.llm.kneser_ney import count_ngrams, estimate_models, probabilities
from tests.llm import corpus
from tests.llm.corpus import TextGenerator, make_df, collect_sorted_tuples

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
SYLLABLES = {
    "aa": "ba be ko li mu na",
    "bb": "ré si ta vo zu ön",
    "cc": "ка но ми ту ра",
}


def get_ngram_probabilities(model, ngrams):
    return probabilities(
        [model], np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    )[0]


def reference_kneser_ney(texts, order):
    """Return an n-gram probability function using the recursive definition of interpolated Kneser-Ney."""
    padded = [f"{' ' * (order - 1)}{text} " for text in texts]
    counts = {
        order: Counter(
            text[i : i + order] for text in padded for i in range(len(text) - order + 1)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / 1000
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(frequency) for frequency in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        successor_counts = [
            count
            for candidate, count in ngram_counts.items()
            if candidate[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return compute_probability


def test_probabilities_match_reference_and_sum_to_one_after_pruning(spark):
    generator = TextGenerator(11)
    texts = [generator.text(12) for _ in range(20)]
    train_df = make_df(
        spark, [("aa", text) for text in texts], LABELLED_SCHEMA
    ).selectExpr("lang AS language", "text", "1L AS fold")
    full_model, pruned_model = (
        estimate_models(count_ngrams(train_df, 3), 3, limit)["aa"]
        for limit in (10_000, 120)
    )
    ngrams = [f"{a}{b}{c}" for a in " abq" for b in " aekéq" for c in " abilnöq"]
    assert get_ngram_probabilities(full_model, ngrams) == pytest.approx(
        list(map(reference_kneser_ney(texts, 3), ngrams))
    )
    assert len(pruned_model.weights.hashes) <= 120 < len(full_model.weights.hashes)
    for context in (" b", "ba", "qq"):
        assert get_ngram_probabilities(
            pruned_model, [context + chr(code_point) for code_point in range(1, 1001)]
        ).sum() == pytest.approx(1)


def test_unused_ngram_budget_is_reallocated_to_larger_language(spark):
    rows = [("aa", TextGenerator(11).text(500)), *((f"z{i}", "ab") for i in range(10))]
    counts = count_ngrams(
        make_df(spark, rows, LABELLED_SCHEMA).selectExpr(
            "lang AS language", "text", "1L AS fold"
        ),
        3,
    )

    def get_model_sizes(limit):
        return {
            lang: len(model.weights.hashes)
            for lang, model in estimate_models(counts, 3, limit).items()
        }

    full_sizes = get_model_sizes(100_000)
    assert get_model_sizes(sum(full_sizes.values())) == full_sizes
    pruned_sizes = get_model_sizes(sum(full_sizes.values()) - 1)
    assert pruned_sizes.pop("aa") < full_sizes.pop("aa") and pruned_sizes == full_sizes


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    generators = {
        lang: TextGenerator(12, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (lang, generator.text(5 + n))
        for lang, generator in generators.items()
        for n in range(60)
    ]
    rows += [
        rows[0],
        (None, "unlabelled words"),
        ("aa", None),
        ("dd", "123"),
        ("bb", ""),
    ]
    identifier = language.train(
        corpus.with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )
    assert list(identifier.models) == list(SYLLABLES)

    known_rows = [
        (lang, generator.text(size).upper() + "!")
        for lang, generator in generators.items()
        for size in (2, 50)
    ]
    known_rows.append(
        ("bb", f"{generators['aa'].text(2000)} {generators['bb'].text(100_000)}")
    )
    no_word_rows = [("und", text) for text in (None, "", " \n", "12 + 3 😀", "́")]
    unknown_rows = [
        (None, TextGenerator(13, syllables).text(40))
        for syllables in ("qwx jfg hyp", "αβ γδ λο", "ab eb ok il um")
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, known_rows + no_word_rows + unknown_rows, LABELLED_SCHEMA)
    )
    for expected, prediction in collect_sorted_tuples(
        docs.select("lang", identifier.identify("text"))
    ):
        assert prediction["language"] in ([expected] if expected else SYLLABLES)
        assert (
            prediction["rejected"]
            == (expected not in SYLLABLES)
            == (prediction["score"] < 0.5)
        )
        assert 0 <= prediction["score"] <= 1
    assert collect_sorted_tuples(
        language.drop_unidentified(docs, identifier).select("lang", "text")
    ) == sorted(known_rows, key=repr)


@pytest.mark.parametrize("others", [0, 100])
def test_single_document_language_accepts_training_text_and_rejects_unknown_script(
    spark, others
):
    generator = TextGenerator(17)
    rare_text = "the quick brown fox jumps over the lazy dog"
    rows = [("zz", rare_text), *(("aa", generator.text(50)) for _ in range(others))]
    identifier = language.train(make_df(spark, rows, LABELLED_SCHEMA))
    known_prediction, unknown_prediction = identifier.judge(
        pa.array([rare_text, TextGenerator(18, "αβ γδ λο").text(40)])
    ).to_pylist()
    assert (known_prediction["language"], known_prediction["rejected"]) == ("zz", False)
    assert (unknown_prediction["language"], unknown_prediction["rejected"]) == (
        "zz",
        True,
    ) and unknown_prediction["score"] < 0.5
    assert np.isfinite([identifier.usual[lang] for lang in identifier.models]).all()


def test_rare_language_is_calibrated_on_its_own_texts(spark):
    common_generator = TextGenerator(19, SYLLABLES["aa"])
    rare_generator = TextGenerator(20, " ".join("абвгдежзиклмнопрстуфхцчшщыэюя"))
    rows = [("aa", common_generator.text(50)) for _ in range(100)] + [
        ("zz", rare_generator.text(200)) for _ in range(3)
    ]
    identifier = language.train(make_df(spark, rows, LABELLED_SCHEMA))
    predictions = identifier.judge(
        pa.array([rare_generator.text(200), TextGenerator(18, "αβ γδ λο").text(40)])
    )
    assert predictions.field("rejected").to_pylist() == [False, True]


def test_large_training_set_calibrates_tolerance_and_rejects_mixed_language_texts(
    spark,
):
    known_generator = TextGenerator(21, SYLLABLES["aa"])
    unknown_generator = TextGenerator(22, SYLLABLES["bb"])
    identifier = language.train(
        make_df(
            spark,
            [("aa", known_generator.text(20)) for _ in range(12_000)],
            LABELLED_SCHEMA,
        )
    )
    monolingual_predictions = identifier.judge(
        pa.array([known_generator.text(20) for _ in range(2000)])
    )
    mixed_predictions = identifier.judge(
        pa.array(
            [
                f"{known_generator.text(200)} {unknown_generator.text(16)}"
                for _ in range(20)
            ]
        )
    )
    assert all(mixed_predictions.field("rejected").to_pylist())
    assert np.mean(monolingual_predictions.field("rejected").to_pylist()) <= 0.005


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("zz", "same text"), ("yy", "same text")], "yy")]
)
def test_handles_empty_training_set_and_tied_scores(spark, rows, expected):
    identifier = language.train(make_df(spark, rows, LABELLED_SCHEMA))
    ((prediction,),) = collect_sorted_tuples(
        make_df(spark, [(1, "same text")]).select(identifier.identify("text"))
    )
    assert (prediction["language"], prediction["rejected"]) == (expected, False)


def test_accuracy_on_held_out_documents(spark, tables):
    true_labels = dict(
        corpus.read_table_rows(tables("sf0.01"), "documents", "doc_id", "lang")
    )
    held_out = (
        queries.document_languages(spark, tables("sf0.01")).where("held_out").collect()
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        >= 0.99
    )
