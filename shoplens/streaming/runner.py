"""Running Structured Streaming jobs over the shop's tables.

A job reads a table folder as a file stream, keeps its offsets and operator
state in a checkpoint under the shared `spark.checkpoint.dir`, and lands each
micro-batch's output in its own folder (`<out>/batch_id=<n>`). A replayed
batch rewrites the same folder, so after a lost executor or a restart every
output row is stored exactly once.

By default a run processes everything that has arrived and stops
(`availableNow`), which suits scheduled incremental runs; pass another
trigger (for example `{"processingTime": "10 seconds"}`) to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import path_exists
from shoplens.sources.tables import SCHEMAS

BATCH_COL = "batch_id"
UNTIL_CAUGHT_UP = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table `name` under `root`, files taken in arrival order.

    The table may be a single parquet file or a folder of parts; the name is
    given as a one-choice glob ({name}) so both resolve. With
    `files_per_trigger`, each micro-batch takes at most that many new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


def batch_writer(out: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: finish a micro-batch and store it under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")

    return write


def run(query_df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None],
        output_mode: str = "append", trigger: dict | None = None,
        name: str | None = None) -> StreamingQuery:
    """Start a streaming query; with the default trigger, wait until it has caught up."""
    trigger = trigger or UNTIL_CAUGHT_UP
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write)
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger == UNTIL_CAUGHT_UP:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Every stored micro-batch output, with its batch id; empty before the first."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, out):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out)


def open_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame | None:
    """Rows held in a stateful operator's store as of the last committed batch.

    Rows are (key struct, value struct) as the operator keeps them. None when
    the query has committed no state yet.
    """
    if not path_exists(spark, f"{checkpoint}/state/{operator_id}"):
        return None
    return spark.read.format("statestore").option("operatorId", operator_id).load(checkpoint)
