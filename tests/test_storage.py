"""Tests for table storage, metadata records and scratch directories."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickweave.spark import override_settings
from clickweave.storage.folders import (
    IterationCheckpoint,
    materialize,
    materialized,
    scratch_folder,
    scratch_scope,
)
from clickweave.storage.tables import MergingTable, PartitionedTable, overwrite_table
from tests.builders import table
from tests.comparison import assert_same_rows

SCHEMA = "value int, part string"


@pytest.fixture
def stored(spark, folder):
    partitioned_table = PartitionedTable(folder / "table", SCHEMA, "part")
    partitioned_table.rewrite(
        table(spark, SCHEMA, [(1, "007"), (2, "a/b c"), (3, "z")])
    )
    return partitioned_table


def make_doubling_update(target_table):
    return lambda: (
        target_table.read()
        .where("part <> 'z'")
        .selectExpr("value * 2 AS value", "part"),
        target_table.partitions(),
    )


def test_missing_table_reads_as_empty(folder):
    missing_table = PartitionedTable(folder / "missing", SCHEMA, "part")
    assert (
        missing_table.read().columns,
        missing_table.read().count(),
        missing_table.newest(),
    ) == (["value", "part"], 0, None)


def test_replace_overwrites_only_partitions_present_in_input(spark, stored):
    stored.replace(table(spark, SCHEMA, [(8, "z"), (9, "zz")]))
    assert_same_rows(stored.read(), [(1, "007"), (2, "a/b c"), (8, "z"), (9, "zz")])
    assert stored.partitions() == ["007", "a/b c", "z", "zz"]


def test_apply_once_is_idempotent_and_can_empty_a_partition(stored):
    for _ in range(2):
        assert stored.apply_once("double", make_doubling_update(stored)) == [
            "007",
            "a/b c",
            "z",
        ]
    assert_same_rows(stored.read(), [(2, "007"), (4, "a/b c")])
    assert stored.newest() == "a/b c"


def test_interrupted_update_is_completed_before_next_update(stored, monkeypatch):
    original_replace = PartitionedTable.replace

    def replace_one_partition_then_fail(self, df, covering):
        original_replace(self, df.where("part = '007'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", replace_one_partition_then_fail)
        stored.apply_once("first", make_doubling_update(stored))
    for change_id in ("second", "first"):
        stored.apply_once(change_id, make_doubling_update(stored))
    assert_same_rows(stored.read(), [(4, "007"), (8, "a/b c")])


def test_conflicting_concurrent_write_fails_without_modifying_table(stored):
    def conflicting_update():
        stored.apply_once("faster", make_doubling_update(stored))
        return make_doubling_update(stored)()

    with pytest.raises(FileExistsError):
        stored.apply_once("slower", conflicting_update)
    assert_same_rows(stored.read(), [(2, "007"), (4, "a/b c")])


def test_failed_overwrite_preserves_existing_table(spark, folder):
    overwrite_table(spark.range(3), folder / "table")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        overwrite_table(spark.range(3).selectExpr("1 div id AS id"), folder / "table")
    assert spark.read.parquet((folder / "table").path).count() == 3


def test_small_changes_merge_idempotently_without_rewriting_base_files(spark, folder):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    def list_segment_files():
        return set(Path(folder.path).glob("segment-*/*.parquet"))

    totals_table = MergingTable(folder, "key bigint, value bigint", sum_by_key)
    totals_table.rewrite(spark.range(10_000).selectExpr("id AS key", "1L AS value"))
    base_files = list_segment_files()
    for change_id in (0, 1, 1, 2, 3, 0, 4):
        files_before = list_segment_files()
        totals_table.add(
            table(spark, totals_table.schema, [(7, 10), (-1 - change_id, 1)]),
            f"change-{change_id}",
        )
        assert (
            base_files <= list_segment_files()
            and spark.read.schema(totals_table.schema)
            .parquet(*map(str, list_segment_files() - files_before))
            .count()
            <= 6
        )
    assert_same_rows(
        totals_table.read().where("key < 0 OR value > 1"),
        [(7, 51), *((-1 - n, 1) for n in range(5))],
    )
    assert len({file.parent for file in list_segment_files()}) <= 5


def test_last_number_returns_highest_metadata_record_number(folder):
    for number in range(10):
        assert folder.last_number() == number
        folder.record(str(number + 1), None)


def test_metadata_record_cannot_be_overwritten(folder):
    folder.record("day", {"newest": None})
    with pytest.raises(FileExistsError):
        folder.record("day", 2)
    assert (folder.note("day"), folder.note("other")) == ({"newest": None}, None)


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_only_by_its_own_scope(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    outer = scratch_folder(spark, "outer")
    with scratch_scope():
        inner = scratch_folder(spark, "inner")
        assert materialize(spark.range(3)).count() == 3
    assert inner.path.startswith(str(tmp_path))
    assert outer.exists() and not inner.exists()


def test_scratch_folder_requires_shared_dir_except_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert scratch_folder(spark, "local").exists()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch_folder(spark, "cluster")


def test_intermediate_checkpoints_are_deleted_after_each_iteration_and_job(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)

    @materialized
    def add_three(df):
        checkpoint = IterationCheckpoint()
        for _ in range(3):
            df = checkpoint.store(df.selectExpr("id + 1 AS id"))
            assert len(list(tmp_path.glob("pass-*"))) == 1
        return df

    result_df = add_three(spark.range(1))
    assert len(list(tmp_path.iterdir())) == 1 and result_df.first().id == 3


def test_override_settings_restores_original_values(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile")
    original_values = [spark.conf.get(key, None) for key in keys]
    with override_settings(spark, dict.fromkeys(keys, "77")):
        assert [spark.conf.get(key) for key in keys] == ["77", "77"]
    assert [spark.conf.get(key, None) for key in keys] == original_values
