"""Helpers for starting streaming queries that write to the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourcast.session import materialize
from hourcast.sources.store import Store


def get_checkpoint_dir(store: Store, stream_name: str) -> str:
    return f"{store.root}/progress/{stream_name}"


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies `reduce` to each micro-batch and writes non-empty results.

    Each result is materialized so it is computed only once. `write_batch` must be idempotent,
    because the last batch may be replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reduced_df = materialize(reduce(batch_df))
        if not reduced_df.isEmpty():
            write_batch(reduced_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_dir(store, stream_name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode(mode).foreachBatch(process_batch).start()
