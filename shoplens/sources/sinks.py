"""Result sinks: plain tables, and keyed tables with upserts."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.session import delete_folder, list_folder, path_exists


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table as parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class KeyedTable:
    """A durable table with one row per key, such as the latest count of every hour.

    A change writes the whole table as a new version beside the old one, and
    readers take the newest complete version. So a result in use stays readable
    whatever later runs do. Of the versions that one run makes, the last two stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._made: list[str] = []

    def _newest(self) -> str | None:
        versions = [v for v in list_folder(self.spark, self.path) if path_exists(self.spark, f"{v}/_SUCCESS")]
        return max(versions, default=None)

    def read(self) -> DataFrame:
        newest = self._newest()
        return self.spark.read.schema(self.schema).parquet(newest) if newest else self.spark.createDataFrame([], self.schema)

    def upsert(self, rows: DataFrame, key: str) -> DataFrame:
        """Replace or add the rows of every key in `rows`, keep the others; returns the table.

        For tables of modest size, since it is written as one file.
        """
        rows = rows.select(*self.schema.names).persist()
        merged = self.read().join(rows.select(key), key, "left_anti").select(*self.schema.names).unionAll(rows)
        table = self.replace(merged.coalesce(1))
        rows.unpersist()
        return table

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make `rows` the whole table; returns it."""
        version = _new_folder(self.path, "version")
        rows.select(*self.schema.names).write.parquet(version)
        self._made.append(version)
        if len(self._made) > 2:
            delete_folder(self.spark, self._made.pop(0))
        return self.read()


def _new_folder(path: str, kind: str) -> str:
    """A new name under `path` that sorts after earlier ones."""
    return f"{path}/{kind}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def save_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a new folder under `path` and return the stored table.

    Reading the written table back cuts the lineage: consumers of the result
    never recompute the job, and a lost executor costs a re-read, not a rerun.
    A later run writes beside it, so a result in use stays readable.
    """
    run = _new_folder(path, "run")
    write_table(df, run, partition_by=partition_by)
    stored = df.sparkSession.read.schema(df.schema).parquet(run)
    return stored.select(*df.columns)
