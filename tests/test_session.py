"""Files the library writes on its own go under the session's checkpoint folder."""

import os

from tidemark.session import checkpoint_root, materialize, scratch_path


def test_scratch_and_materialize_use_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.replace("file:", "").startswith(conf.replace("file:", "").rstrip("/"))
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root)
    df = materialize(spark.range(10).toDF("n"))
    assert df.count() == 10
    local_root = root.replace("file:", "")
    assert any(files for _, _, files in os.walk(local_root))
