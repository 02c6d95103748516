"""Session helpers: the shared work folder and fresh output paths."""

from tidepool.session import new_work_path, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()


def test_work_paths_are_fresh_and_below_the_shared_dir(spark):
    first, second = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert first != second
    base = shared_dir(spark)
    assert first.startswith(base[len("file:"):] if base.startswith("file:") else base)
