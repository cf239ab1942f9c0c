"""Windowed aggregations as continuous jobs.

Each job groups a stream by Spark's event-time `window` column (plus keys)
under a watermark, so Spark drops a row from exactly those windows whose end
the watermark has already reached, and evicts a window's state once it
closes. In append mode a window reaches the micro-batch function once, when
it closes; the function finishes it (ranking, distinct counting, renaming)
and stores the batch.

When a bounded input has been fully read, the windows after the last
watermark are still open in the state store. `final_result` reads them from
there and finishes them the same way, which is what the job would emit once
later event time closed them. Those rows are not stored, so a later run with
new input still emits each of those windows exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.streaming import runner


@dataclass(frozen=True)
class WindowedJob:
    """How one windowed job groups, aggregates and finishes its windows.

    group: grouping columns after `window` (names in the stream).
    counted: which rows count. The others still move the watermark: they share
        one group per window, which is dropped when the window closes. (Spark
        pushes a filter below the watermark, where dropped rows don't move it.)
    aggregate: (output column, aggregate expression, name of its buffer in state).
    finish: closed groups (window, group..., output column) -> result rows.
    """

    ts: str
    size: str
    slide: str | None
    delay: str
    group: tuple[str, ...]
    aggregate: tuple[str, Column, str]
    finish: Callable[[DataFrame], DataFrame]
    counted: Column

    def window(self) -> Column:
        if self.slide:
            return F.window(F.col(self.ts), self.size, self.slide)
        return F.window(F.col(self.ts), self.size)

    def aggregated(self, stream: DataFrame) -> DataFrame:
        name, expr, _ = self.aggregate
        keys = {key: F.when(F.col("_counted"), F.col(key)) for key in self.group}
        return (stream.withWatermark(self.ts, self.delay)
                .withColumn("_counted", F.coalesce(self.counted, F.lit(False))).withColumns(keys)
                .groupBy(self.window(), "_counted", *self.group)
                .agg(expr.alias(name)))

    def finished(self, closed: DataFrame) -> DataFrame:
        """Result rows of closed windows."""
        return self.finish(closed.where("_counted").drop("_counted"))

    def from_state(self, state: DataFrame) -> DataFrame:
        """Open groups in the state store, shaped like the aggregated stream."""
        name, _, buffer = self.aggregate
        return state.select("key.*", F.col(f"value.{buffer}").alias(name))


def start(job: WindowedJob, stream: DataFrame, folder: str,
          trigger: dict | None = None) -> None:
    """Run the job; closed windows land under `<folder>/out`."""
    runner.run(job.aggregated(stream), f"{folder}/checkpoint",
               runner.batch_writer(f"{folder}/out", job.finished), "append", trigger)


def final_result(spark: SparkSession, job: WindowedJob, stream: DataFrame, folder: str) -> DataFrame:
    """Closed windows as stored, plus the still-open windows finished from state."""
    finished_schema = job.finished(job.aggregated(stream)).schema
    emitted = runner.read_batches(spark, f"{folder}/out", finished_schema).drop(runner.BATCH_COL)
    state = runner.open_state(spark, f"{folder}/checkpoint")
    if state is None:
        return emitted
    return emitted.unionByName(job.finished(job.from_state(state)))
