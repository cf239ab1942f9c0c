"""Tables that a run stores for its later steps."""

from __future__ import annotations

import time

from shoplens.llm.workspace import Workspace


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
    names = set()
    while files.hasNext():
        names.add(files.next().getName())
    return {name for name in names if name.startswith("shuffle_")}


def test_landing_leaves_no_shuffled_data(spark):
    before = _shuffle_files(spark)
    Workspace(spark, "workspace-test").land(spark.range(1000).repartition(3).groupBy("id").count(), "counts")
    deadline = time.time() + 10  # Spark deletes files in the background
    while (left := _shuffle_files(spark) - before) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
