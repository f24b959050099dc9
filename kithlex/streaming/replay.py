"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kithlex.storage.store import Store
from kithlex.streaming.inbox import write_to_inbox, read_inbox_stream
from kithlex.streaming.sink import run_available_now

StreamJob = Callable[[DataFrame, Store], DataStreamWriter]


def replay(
    batches: Iterable[DataFrame], table_name: str, store: Store, job: StreamJob
) -> None:
    """Write each batch of the table to an inbox directory and restart the job to process it."""
    inbox_dir = f"{store.root}/inbox"
    for batch in batches:
        write_to_inbox(batch, inbox_dir, table_name)
        run_available_now(
            job(read_inbox_stream(store.spark, inbox_dir, table_name), store)
        )
