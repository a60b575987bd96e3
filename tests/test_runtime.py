import os
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tastemesh.runtime import files, scratch
from tastemesh.runtime.limits import Limits, TableSize, estimate_task_count
from tastemesh.runtime.runs import RunFolder, RunMismatchError
from tests.helpers import rows, table


def mock_cluster_session(conf):
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session({}))


def test_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "/shared/checkpoints"})
    scratch.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_materialize_is_idempotent_and_records_size(spark):
    source_df = table(
        spark, "word string, vector array<double>", [("x" * 1000, [1.0] * 50)] * 3
    )
    materialized_df = scratch.materialize(source_df)
    assert scratch.materialize(materialized_df) is materialized_df
    assert scratch.get_size_upper_bound(materialized_df) == scratch.measure_size(
        source_df
    )
    assert scratch.get_size_upper_bound(materialized_df).rows == 3
    assert scratch.get_size_upper_bound(materialized_df).bytes > 3 * 1400


def test_checkpoint_can_be_joined_to_its_source(either):
    source_df = either.range(4).selectExpr("id % 2 AS key")
    counts_df = scratch.materialize(source_df.groupBy("key").count())
    assert rows(source_df.join(counts_df, "key", "left"), "count") == [(2,)] * 4


def test_empty_table_has_zero_size(spark):
    empty_df = spark.range(5).groupBy("id").count().filter("count > 1")
    assert scratch.get_size_upper_bound(scratch.materialize(empty_df)) == TableSize(
        0, 0
    )
    assert scratch.get_size_upper_bound(
        scratch.materialize(empty_df.limit(0))
    ) == TableSize(0, 0)


def test_task_count_scales_with_output_rows(spark):
    assert estimate_task_count(spark, 10) == 1
    assert estimate_task_count(spark, 5000 * Limits().task_rows) == 5000


def test_interrupted_write_leaves_no_visible_output(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), files.publishing(
        spark, f"{tmp_path}/out"
    ) as staging:
        spark.range(3).write.parquet(staging)
        raise KeyboardInterrupt
    assert files.list_child_names(spark, str(tmp_path)) == []


def test_publishing_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "out").write_text("keep")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, f"{tmp_path}/out", b"new")
    assert (tmp_path / "out").read_text() == "keep"


def test_rerun_reuses_completed_tables(spark, tmp_path):
    source_df = spark.range(3)
    RunFolder.open(spark, str(tmp_path), rows=source_df).table(
        "numbers", lambda: source_df
    )
    rerun = RunFolder.open(spark, str(tmp_path), rows=source_df.repartition(2))
    assert sorted(rows(rerun.table("numbers", pytest.fail))) == [(0,), (1,), (2,)]


def test_run_folder_rejects_changed_settings_or_input(spark, tmp_path):
    RunFolder.open(spark, str(tmp_path), rows=spark.range(3), n=10)
    with pytest.raises(RunMismatchError):
        RunFolder.open(spark, str(tmp_path), rows=spark.range(3), n=11)
    with pytest.raises(RunMismatchError):
        RunFolder.open(spark, str(tmp_path), rows=spark.range(1, 4), n=10)


def test_run_folder_detects_modified_file_of_same_size(spark, tmp_path):
    source = tmp_path / "two words.txt"
    openers = [
        lambda: RunFolder.for_files(spark, str(source), f"{tmp_path}/by_path"),
        lambda: RunFolder.open(
            spark, f"{tmp_path}/by_scan", rows=spark.read.text(str(source))
        ),
    ]
    source.write_text("1")
    os.utime(source, (0, 0))
    for open_run in openers * 2:
        open_run()
    source.write_text("2")
    for open_run in openers:
        with pytest.raises(RunMismatchError):
            open_run()


def test_size_estimates_do_not_compound_across_iterative_self_joins(spark):
    df = spark.range(5)
    for _ in range(8):
        df = scratch.materialize(df.join(df.toDF("id"), "id"))
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**71
    assert sorted(rows(df)) == [(n,) for n in range(5)]
    assert scratch.get_size_upper_bound(df).rows == 5
