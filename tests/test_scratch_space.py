"""Tests for peak disk usage during random walks and training. All rows are synthetic."""

from pathlib import Path

import numpy as np
from tastemesh.runtime import scratch
from tests.helpers import rows, table


def list_checkpoints(spark):
    return set(
        Path(scratch.get_shared_folder(spark).removeprefix("file:")).glob("rdd-*")
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_context_exit_removes_only_its_temporary_checkpoints(spark):
    existing_df = scratch.materialize(spark.range(3))
    initial_checkpoints = list_checkpoints(spark)
    with scratch.short_lived_checkpoints(spark) as materialize_durable:
        temp_df = scratch.materialize(scratch.materialize(existing_df).repartition(2))
        durable_df = materialize_durable(temp_df.filter("id > 0"))
        assert len(list_checkpoints(spark) - initial_checkpoints) == 2
    assert len(list_checkpoints(spark) - initial_checkpoints) == 1
    assert sorted(rows(durable_df)) == [(1,), (2,)] and existing_df.count() == 3
