"""Scratch folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from tidyflow.sources.workspace import path_exists, qualified, run_folder, shared_root


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_root(spark) == root
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root + "/job-") and second.startswith(root + "/job-")
    assert not path_exists(spark, first)


def test_qualified_paths_carry_their_scheme(spark, scratch):
    assert qualified(spark, scratch).startswith("file:/")
    assert path_exists(spark, scratch)
