"""Session helpers: the checkpoint folder, scratch folders and staging."""

from __future__ import annotations

import os

from incidentlens.session import checkpoint_root, scratch_path, stage
from incidentlens.sources.sink import path_exists, remove_own_folder
from tests.conftest import rows


def test_scratch_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_stage_writes_reads_back_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    staged, path = stage(df, "stage-test")
    assert sorted(rows(staged)) == sorted(rows(df))
    assert staged.inputFiles() and all(path in f for f in staged.inputFiles())
    assert path_exists(spark, path)
    remove_own_folder(spark, path)
    assert not path_exists(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
