"""Hourly counts and sums, updated incrementally as records arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourcast.operators.operations import OperationContext, OperationFilter
from hourcast.operators.volumes import sum_metric_samples
from hourcast.settings import LOOKBACK_HOURS
from hourcast.sources.store import Store
from hourcast.streaming.counting import CountingStream
from hourcast.streaming.sinks import start_foreach_batch


def stream_counts(
    operations: DataFrame,
    context: OperationContext,
    store: Store,
    every: str | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    retire_before: date | None = None,
) -> StreamingQuery:
    """Maintain a running count of distinct operations per hour in `streamed_counts`.

    Rows loaded more than `lookback_hours` after the start of their hour are ignored. All other rows
    are counted regardless of delivery delay or order. If `retire_before` is set, keys from earlier
    days are first evicted from the streaming state, without affecting current or future counts.
    """
    source_args = operations, OperationFilter.of(context), lookback_hours
    stream = CountingStream(
        *source_args, store, "counts", store.streamed_counts, store.retired_count_keys
    )
    return stream.start(every, retire_before)


def stream_facts(
    operations: DataFrame,
    context: OperationContext,
    store: Store,
    every: str | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    retire_before: date | None = None,
) -> StreamingQuery:
    """Like `stream_counts`, but update the facts in `hourly_series`, preserving its forecasts."""
    source_args = operations, OperationFilter.of(context), lookback_hours
    stream = CountingStream(
        *source_args, store, "facts", store.hourly_series, store.retired_fact_keys
    )
    return stream.start(every, retire_before)


def stream_sums(
    samples: DataFrame, config: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly totals in `streamed_sums`, accepting arbitrarily late samples.

    Without a watermark Spark could never evict an hour's state, so the running totals are kept in
    the table itself. Each row stores the last batch ID applied to it, making replays idempotent.
    """
    table = store.streamed_sums

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        partitions = table.partitions_of(batch_df)
        existing_df = table.read(partitions).selectExpr(
            *table.key, "(fact, n_samples, batch_id) AS old"
        )
        totals_df = (
            batch_df.join(existing_df, list(table.key), "left")
            .filter(f"old IS NULL OR old.batch_id < {batch_id}")
            .selectExpr(
                *table.key,
                "fact + nvl(old.fact, 0) AS fact",
                "n_samples + nvl(old.n_samples, 0) AS n_samples",
                f"{batch_id}L AS batch_id",
            )
        )
        table.merge(totals_df, partitions=partitions)

    sum_per_hour = partial(sum_metric_samples, config=config)
    return start_foreach_batch(
        samples, store, "sums", upsert_totals, every, reduce=sum_per_hour
    )
