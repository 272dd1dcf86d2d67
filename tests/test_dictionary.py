"""Test the data dictionary and the checks and catalog derived from it."""

from clickweave.quality import assertions, documentation
from clickweave.quality.dictionary import load_dictionary
from tests.builders import make_event, make_session_facts_df
from tests.comparison import assert_same_rows

DEFINITIONS = {
    "fct_sessions": "session_facts",
    "dim_customer_identity": "customer_identities",
    "dim_customer": "customer_profiles",
    "fct_channel_performance": "channel_performance",
}


def test_schema_drift_reports_undocumented_and_missing_columns(spark):
    drifted = make_session_facts_df(spark, [make_event()]).withColumnRenamed(
        "city", "town"
    )
    findings = documentation.compare_columns(
        {"fct_sessions": drifted}, load_dictionary()
    )
    actual = findings.where("column_name IN ('city', 'town', 'country')").select(
        "column_name", "status"
    )
    assert_same_rows(
        actual, [("city", "missing"), ("town", "undocumented"), ("country", "ok")]
    )


def test_custom_dictionary_defines_columns_and_tests(spark, tmp_path):
    (tmp_path / "own.toml").write_text(
        '[numbers]\ntests = { id = ["unique"] }\ncolumns = { id = "A number." }'
    )
    dictionary = load_dictionary(str(tmp_path / "own.toml"))
    tables = {"numbers": spark.range(2).union(spark.range(1))}
    assert_same_rows(
        documentation.compare_columns(tables, dictionary),
        [("numbers", "id", "ok", 3, 0)],
    )
    results = assertions.evaluate(tables, assertions.get_declared_tests(dictionary))
    assert_same_rows(results, [("numbers", "id", "unique", 3, 1, "fail")])
