"""Rows and marks that one micro-batch leaves for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timebins import duration_us
from shoplens.session import path_exists


class CarriedRows:
    """What later micro-batches still need, written anew by every batch.

    Batch n reads what batch n - 1 left in one of two folders, and writes the
    other. So only the rows of one batch are ever read, however old the stream
    is, and a batch that is run again after a failure finds what it had. What a
    batch doesn't pass on is gone for good.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{'odd' if batch_id % 2 else 'even'}"

    def left_by(self, batch_id: int) -> DataFrame:
        """Rows that this batch stored; none before the first. Only the latest two batches can be read."""
        if batch_id < 0 or not path_exists(self.spark, self._path(batch_id)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id))

    def store(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._path(batch_id))


class EventClock:
    """Largest event time of each input so far, from which a batch reads its watermark.

    A watermark is the largest event time of earlier batches minus the job's
    delay, as Structured Streaming defines it. Over several inputs, which may have
    a delay each, it is the smallest of theirs, and there is none until each has had a row. With
    `idle_batches`, an input that brought nothing in so many batches is left out
    until it brings rows again, so that the others' results don't wait for it.
    """

    SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("input", T.StringType()),
                           T.StructField("max_us", T.LongType()), T.StructField("last_fed", T.LongType())])

    def __init__(self, spark: SparkSession, folder: str, delay: str | dict[str, str], inputs: tuple[str, ...] = ("rows",),
                 idle_batches: int | None = None):
        self.marks = CarriedRows(spark, f"{folder}/clock", self.SCHEMA)
        self.delay_us = {name: duration_us(delay[name] if isinstance(delay, dict) else delay) for name in inputs}
        self.inputs, self.idle_batches = inputs, idle_batches

    def record(self, batch_id: int, ts: str, **inputs: DataFrame) -> None:
        """Note the event times of this batch's rows, late ones included."""
        earlier = {r.input: r for r in self.marks.left_by(batch_id - 1).collect()}
        rows = []
        for name in self.inputs:
            last = earlier.get(name)
            top = inputs[name].agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
            known = [t for t in (top, last and last.max_us) if t is not None]
            rows.append((batch_id, name, max(known, default=None), batch_id if top is not None else last and last.last_fed))
        self.marks.store(self.marks.spark.createDataFrame(rows, self.SCHEMA).coalesce(1), batch_id)

    def watermark(self, batch_id: int) -> int | None:
        """Watermark of this batch in epoch microseconds."""
        rows = self.marks.left_by(batch_id - 1).collect()
        if self.idle_batches and any(r.last_fed is not None for r in rows):
            rows = [r for r in rows if r.last_fed is not None and batch_id - r.last_fed <= self.idle_batches] or rows
        marks = [None if r.max_us is None else r.max_us - self.delay_us[r.input] for r in rows]
        return None if not marks or None in marks else min(marks)

    def last_batch(self) -> int:
        """The latest batch on record; -1 before the first."""
        return max((r.batch_id for batch in (0, 1) for r in self.marks.left_by(batch).collect()), default=-1)
