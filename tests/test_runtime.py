"""Where jobs write: the session's shared folder, a fresh folder per run."""

from __future__ import annotations

from storelytics.runtime import run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    path = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    assert configured and path == configured.rstrip("/")


def test_run_dirs_are_fresh_per_run(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and "/storelytics/job/" in a
