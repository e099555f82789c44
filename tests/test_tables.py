"""Tests for table storage, the commit journal and the shared scratch directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_executed_plan, collect_sorted_rows
from tiffinhouse.sources import files, scratch
from tiffinhouse.sources.journal import Journal
from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.upkeep import compact, find_unreferenced_folders


def test_failed_overwrite_preserves_existing_rows_and_next_write_succeeds(
    spark, warehouse
):
    warehouse.store("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.store(
            "numbers",
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('disk full')) AS id"
            ),
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(warehouse.store("numbers", spark.range(7, 8))) == [(7,)]


def test_reader_keeps_snapshot_and_table_can_be_overwritten_from_itself(
    spark, warehouse
):
    before_df = warehouse.store("numbers", spark.range(2))
    after_df = warehouse.store("numbers", before_df.selectExpr("id + 10 AS larger"))
    assert (
        collect_sorted_rows(before_df),
        collect_sorted_rows(after_df),
        after_df.columns,
    ) == ([(0,), (1,)], [(10,), (11,)], ["larger"])


def test_staged_write_is_not_visible_until_published(spark, warehouse):
    table = warehouse.table("numbers")
    staged_write = table.draft(spark.range(2))
    with pytest.raises(FileNotFoundError):
        warehouse.read("numbers")
    table.publish(staged_write, source="first")
    assert (warehouse.read("numbers").count(), warehouse.table("numbers").notes) == (
        2,
        {"source": "first"},
    )


def test_append_adds_new_columns_and_rejects_type_changes(spark, warehouse):
    table = (
        warehouse.table("numbers")
        .append(spark.range(1))
        .append(spark.range(1, 2).withColumn("Tip Size", lit(5)))
    )
    assert collect_sorted_rows(table.read()) == [(0, None), (1, 5)]
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert warehouse.read("numbers").count() == 2


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, warehouse):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]


def test_partition_pruning_applies_across_appends(spark, tmp_path):
    rows = [(date(2024, 1, 31), 1), (date(2024, 2, 1), 2), (None, 3)]
    path = str(tmp_path / "by [day]")
    for _ in range(2):
        Table(spark, path, "day").append(spark.createDataFrame(rows, "day date, n int"))
    stored_df = Table(spark, path).read()
    assert collect_sorted_rows(stored_df.filter("day IS NULL")) == [rows[2]] * 2
    assert collect_sorted_rows(stored_df.filter("day > '2024-01-31'")) == [rows[1]] * 2
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-01-31",
        get_executed_plan(stored_df.filter("day > '2024-01-31'")),
    )
    assert (
        len(compact(Table(spark, path)).folders) == 3
        and Table(spark, path, version=1).read().count() == 3
    )


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_table_uses_less_storage_than_default_parquet(spark, tmp_path, partition_by):
    df = spark.range(100_000, numPartitions=1).selectExpr("id", "id DIV 50000 AS day")
    df.write.parquet(str(tmp_path / "plain"), partitionBy=partition_by)
    table = Table(spark, str(tmp_path / "table"), partition_by).replace(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert (
        files.get_folder_size(spark, table.path)
        < files.get_folder_size(spark, str(tmp_path / "plain")) / 2
    )


def test_compaction_preserves_rows_and_metadata_and_deletes_no_files(spark, warehouse):
    table = warehouse.table("numbers")
    for start in range(3):
        table.append(spark.range(start, start + 1), last=start)
    assert compact(table, small_bytes=1).version == 3
    compact(table)
    assert (collect_sorted_rows(table.read()), len(table.folders), table.notes) == (
        [(0,), (1,), (2,)],
        1,
        {"last": 2},
    )
    assert collect_sorted_rows(table.read(table.noted_folders)) == [(2,)]
    assert [Path(path).exists() for path in find_unreferenced_folders(table)] == [
        True,
        True,
    ]


def test_journal_reopens_at_latest_version(spark, tmp_path):
    for version in range(1, 20):
        Journal(spark, str(tmp_path)).record({"number": version})
        reopened = Journal(spark, str(tmp_path))
        assert (reopened.version, reopened.state) == (version, {"number": version})


def test_list_tree_is_recursive_and_skips_hidden_files(spark, tmp_path):
    for name in ("a 100%.csv", "day=1/b[1].csv", "_SUCCESS", ".partial", "_work/c.csv"):
        files.write_text(spark, str(tmp_path / name), "x")
    assert files.list_tree(spark, str(tmp_path)) == ["a 100%.csv", "day=1/b[1].csv"]
    assert files.list_tree(spark, str(tmp_path / "absent")) == []


def test_materialized_files_are_written_to_scratch_root_and_deleted_on_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        path, *_ = df.inputFiles()
        assert scratch.get_scratch_root(spark).removeprefix(
            "file:"
        ) in path and files.exists(spark, path)
    assert not files.exists(spark, path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session({}))
