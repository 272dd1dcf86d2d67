from collections import Counter
from zlib import crc32

import duckdb
import pytest

from clickweave.definitions import load_sql
from clickweave.llm import queries
from clickweave.llm.sharding import assign_shards, record_size, write_shards
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    collect_sorted_tuples,
)


def brute_force(rows, num_shards):
    doc_sizes = sorted(
        ((doc_id, len((text or "").encode()) + 8) for doc_id, text in rows),
        key=lambda r: (r[0] is not None, r),
    )
    total_bytes = sum(size for _, size in doc_sizes)
    prefix_sum = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size in doc_sizes:
        shard = (2 * prefix_sum + size) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, size, shard, shard_counts[shard]))
        prefix_sum, shard_counts[shard] = prefix_sum + size, shard_counts[shard] + 1
    return sorted(assignments, key=repr)


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_shard_assignment_uses_global_prefix_sums_across_partitions(spark, shards):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    generator = TextGenerator(6)
    rows = corpus.with_edge_case_ids(
        generator.numbered(
            [
                generator.text(3000),
                *EDGE_CASE_TEXTS,
                *(generator.text(n) for n in range(200)),
            ]
        )
    )
    sharded_df = assign_shards(
        corpus.with_conflicting_columns(make_df(session, rows)),
        shards,
        record_size("text"),
    )
    assert collect_sorted_tuples(
        sharded_df.select("doc_id", record_size("text"), "shard", "slot")
    ) == brute_force(rows, shards)
    assert collect_sorted_tuples(sharded_df.select("place", "size").distinct()) == [
        ("extra", "extra")
    ]


def test_written_shards_are_balanced_and_contain_all_documents_in_order(
    spark, tmp_path
):
    rows = list(enumerate(TextGenerator(7).text(20 + n % 9) for n in range(120)))
    write_shards(make_df(spark, rows[::-1]), str(tmp_path / "shards"), 4)
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [(row.doc_id, row.text) for row in written_rows] == rows
    shard_sizes = [
        sum(len(row.text.encode()) + 8 for row in written_rows if row.shard == shard)
        for shard in range(4)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        len(text.encode()) + 8 for _, text in rows
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_df(spark, []), 3, record_size("text")).count() == 0


def test_query_matches_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(load_sql("document_shards")).fetchall()
    sharded_df = queries.document_shards(spark, tables("sf0.01"))
    assert collect_sorted_tuples(sharded_df.drop("text_crc32")) == sorted(
        expected, key=repr
    )
    rows = corpus.read_table_rows(tables("sf0.01"), "documents", "doc_id", "text")
    assert dict(collect_sorted_tuples(sharded_df.select("doc_id", "text_crc32"))) == {
        doc_id: crc32(text.encode()) for doc_id, text in rows
    }
