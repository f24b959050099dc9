"""Streaming sinks that commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kithlex.storage.scratch import new_scratch_path
from kithlex.storage.store import Store, Table

BatchHandler = Callable[[DataFrame], object]


def build_upsert_writer(
    stream: DataFrame, store: Store, table: Table
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated rows into `table`."""
    return _build_writer(stream, store, lambda batch: store.write(table, batch))


def build_batch_writer(
    stream: DataFrame, store: Store, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that calls `handler` on each non-empty micro-batch in a store transaction.

    The batch is materialized first, so `handler` can read it repeatedly without rerunning the
    stream's stateful operators, and its joins use adaptive query execution as in a batch job.
    """

    def materialize_and_process(batch: DataFrame) -> None:
        path = new_scratch_path(store.spark, "batch")
        batch.write.parquet(path)
        materialized = store.spark.read.schema(batch.schema.toDDL()).parquet(path)
        if not materialized.isEmpty():
            handler(materialized)

    return _build_writer(stream, store, materialize_and_process)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume the stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _build_writer(
    stream: DataFrame, store: Store, handler: BatchHandler
) -> DataStreamWriter:
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # The query stopped between the store commit and the checkpoint commit. The batch
            # must still run to update the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        with store.change(batch_id):
            handler(batch)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .foreachBatch(commit_batch)
    )
