"""Where jobs keep their working tables."""

from __future__ import annotations

from tallyline.session import shared_root, work_dir


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    assert root == (named.rstrip("/") if named else current.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{shared_root(spark)}/tallyline/job-")
