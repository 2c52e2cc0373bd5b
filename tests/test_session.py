"""Shared-folder helpers."""

from linkrank.session import ensure_checkpoint_dir, scratch_path, shared_dir


def test_uses_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert ensure_checkpoint_dir(spark)


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark):
    a, b = scratch_path(spark, "ranks"), scratch_path(spark, "ranks")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
