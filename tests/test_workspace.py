"""Run folders live under the session's checkpoint folder and never collide."""

from __future__ import annotations

from tickerscope.workspace import checkpoint_root, run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/tickerscope/job/") and b.startswith(f"{root}/tickerscope/job/")
