"""Tests for versioned table storage and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from cohortlens.sources import files
from cohortlens.sources.store import Table
from cohortlens.sources.workspace import resolve_output_folder, get_checkpoint_folder
from tests.support import values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def collect_ids(df):
    return [row_id for (row_id,) in values(df)]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert collect_ids(table.read()) == [0, 1]


def test_read_ignores_uncommitted_staged_files(spark, table):
    table.stage(spark.range(2))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    table.replace(spark.range(2), day="first")
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"), day="second")
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == ([0, 1], [10, 11])
    assert collect_ids(table.read(version=table.latest(day="first"))) == [0, 1]


def test_append_preserves_existing_rows(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1, 3))
    assert collect_ids(table.read()) == [0, 1, 1, 2]


def test_replace_partitions_overwrites_only_specified_partitions(spark, table):
    partition_expr = expr("id div 10")
    first_version = table.replace(spark.range(0, 30, 10), partition_expr)
    second_version = table.replace_partitions(
        spark.range(11, 40, 20), partition_expr, ["1", "2", "3"]
    )
    assert collect_ids(table.read()) == [0, 11, 31]
    assert collect_ids(table.read(["2", "3"])) == [31]
    assert collect_ids(table.read(["2"])) == []
    assert second_version.parts["0"] == first_version.parts["0"]


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(spark.range(1), col("id"), ["0"])


def test_registered_view_reflects_subsequent_writes(spark, table):
    table.replace(spark.range(2), col("id"))
    table.register("numbers")
    assert collect_ids(spark.table("numbers")) == [0, 1]
    Table(spark, table.path).replace_partitions(
        spark.range(5, 6), col("id"), ["1", "5"]
    )
    assert collect_ids(spark.table("numbers")) == [0, 5]
    table.replace(spark.range(0), col("id"))
    assert collect_ids(spark.table("numbers")) == []


def test_expire_deletes_only_folders_owned_by_current_job(spark, table, monkeypatch):
    prior_run_version = table.replace(spark.range(1), col("id"))
    monkeypatch.setattr(files, "_own_folders", set())
    owned_versions = [table.replace(spark.range(2), col("id")) for _ in range(2)]
    latest_version = table.replace_partitions(spark.range(1, 2), col("id"), ["1"])
    table.expire(keep=1)
    folder_exists = [
        [Path(f).exists() for f in table.folders(v)]
        for v in (prior_run_version, *owned_versions, latest_version)
    ]
    assert folder_exists == [[True], [False, False], [True, False], [True, True]]
    with pytest.raises(PermissionError):
        files.remove_owned_folder(spark, table.path)


def test_unused_folders_are_listed_but_not_deleted(spark, table):
    oldest_version, *_ = (table.replace(spark.range(1)) for _ in range(3))
    assert table.unused_folders(keep=2) == table.folders(oldest_version)
    assert Path(table.folders(oldest_version)[0]).exists()


def test_create_text_file_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text_file(spark, str(tmp_path), "note", "ação")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, str(tmp_path), "note", "other")
    assert files.read_text(spark, f"{tmp_path}/note") == "ação"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_output_defaults_to_unique_checkpoint_subfolder(spark):
    first_folder = resolve_output_folder(spark)
    second_folder = resolve_output_folder(spark)
    assert first_folder != second_folder
    assert first_folder.startswith(get_checkpoint_folder(spark))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert get_checkpoint_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
