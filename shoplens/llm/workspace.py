"""Durable tables of one run, kept in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under `spark.checkpoint.dir` for the tables of one run.

    A landed table cuts the lineage: what follows reads files that every
    executor can reach, so a lost executor costs a task, not the job.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/shoplens/llm/{job}-{uuid.uuid4().hex}"
        self._landed: set[str] = set()

    def folder(self, name: str) -> str:
        """Path for files that a step writes itself."""
        return f"{self.path}/{name}"

    def land(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet and return the stored table.

        What was shuffled for it is deleted at once, not when Spark next collects garbage.
        """
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(self.folder(name))
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        self._landed.add(name)
        return self.spark.read.schema(df.schema).parquet(self.folder(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this run landed and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self._landed.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(self.folder(name))
            path.getFileSystem(conf).delete(path, True)
