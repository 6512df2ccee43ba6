"""The shared work folder and file-system listing."""

import os

from playlens import fs
from playlens.session import new_work_path, shared_dir


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    a, b = new_work_path(spark, "x"), new_work_path(spark, "x")
    assert a != b and a.startswith(base)


def test_listing_through_hadoop(spark, scratch):
    assert fs.child_dirs(spark, os.path.join(scratch, "missing")) == []
    spark.range(3).write.parquet(os.path.join(scratch, "t", "b=1"))
    os.makedirs(os.path.join(scratch, "t", "b=2"))
    open(os.path.join(scratch, "t", "file"), "w").close()
    assert fs.child_dirs(spark, os.path.join(scratch, "t")) == ["b=1", "b=2"]
    assert fs.exists(spark, os.path.join(scratch, "t", "b=1", "_SUCCESS"))
    assert not fs.exists(spark, os.path.join(scratch, "t", "b=2", "_SUCCESS"))
