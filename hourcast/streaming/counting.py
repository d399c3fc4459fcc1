"""Streaming counts of distinct operations per hour, with one state lookup per incoming row.

Deduplication keys and running counts are kept in Spark's state store. There is no watermark, since
it would drop late rows from a stalled source and make every batch scan the whole state. Old days
are evicted only on request: their keys are copied to a `KeyArchive`, then a single catch-up run
evicts them using a watermark set by a marker row. Late keys for an archived day pass through the
state individually, with the eviction timestamp of the first unarchived hour, and their hours are
recounted from the archive.

Incoming rows must be joined to the lookup tables before the stateful operators. If a lookup is too
large to broadcast, each micro-batch is joined separately, with its own hot keys salted, and the
resulting keys feed the next batch through a staging folder (the inbox). If only the parent lookup
is too large, a batch holds just the keys that still need the parent check.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions.clock import EPOCH, HOUR, from_epoch_hours, midnight
from hourcast.operators.operations import (
    OPERATION_KEY,
    OperationFilter,
    arrived_too_late,
    local_hour,
)
from hourcast.session import (
    ROCKSDB_STATE_SETTINGS,
    temporary_conf_defaults,
    materialize,
)
from hourcast.sources.files import Folder
from hourcast.sources.layout import DEDUP_KEY_SCHEMA
from hourcast.sources.store import Store
from hourcast.sources.table import HourlyTable, Table
from hourcast.streaming.archive import KeyArchive
from hourcast.streaming.sinks import start_foreach_batch, get_checkpoint_dir

_MIN_HOUR_SENTINEL = -(2**31)


class CountingStream:
    """Upserts each hour's count into the `target` table as `fact` whenever the count changes."""

    def __init__(
        self,
        operations: DataFrame,
        rules: OperationFilter,
        lookback_hours: int,
        store: Store,
        name: str,
        target: HourlyTable,
        archive_table: Table,
    ) -> None:
        self._rules = rules.frozen()
        self._lookback_hours = lookback_hours
        _, process_lookup = self._rules.lookups
        self._arrivals = rules.candidates(operations)
        self._is_screened = process_lookup.fits
        if self._is_screened:
            self._arrivals = self._screened(self._arrivals)
        self._store = store
        self._name = name
        self._target = target
        self._archive = KeyArchive(archive_table)
        self._inbox = f"{store.root}/inboxes/{name}"

    def start(self, every: str | None, retire_before: date | None) -> StreamingQuery:
        should_evict = retire_before is not None and self._archive_state(retire_before)
        if every is None and self._rules.is_broadcast:
            return self._run(None, evict=should_evict)
        # Eviction must be limited to one catch-up run, and keys staged by a run need a second run.
        if should_evict or every is None:
            self._run(None, evict=should_evict).awaitTermination()
        return self._run(every, evict=False)

    def _run(self, every: str | None, evict: bool) -> StreamingQuery:
        # For checkpoint compatibility, all variants read the same three sources in the same order.
        markers = self._follow("markers", "hour INT")
        keys = self._follow("keys", DEDUP_KEY_SCHEMA)
        if self._rules.is_broadcast:
            keys = keys.unionByName(self._keys_in_time(self._arrivals))
        first_live_hour = self._first_live_hour()
        keys = keys.select("*", _eviction_timestamp(first_live_hour))
        markers = markers.select(_eviction_timestamp(_MIN_HOUR_SENTINEL))
        if evict:
            markers = markers.withWatermark("age", "0 seconds")
        late_key = F.when(
            F.col("hour") < first_live_hour, F.struct("ts", "event_id")
        ).alias("retired")
        updates = (
            markers.unionByName(keys, allowMissingColumns=True)
            .filter(F.unix_seconds("age") >= 3600 * first_live_hour)
            .dropDuplicates()
            .groupBy("age", "hour", "series_id", late_key)
            .count()
        )
        if not self._rules.is_broadcast:
            candidates = self._arrivals.select(F.struct("*").alias("unjudged"))
            updates = updates.unionByName(candidates, allowMissingColumns=True)
        # A streaming query keeps the configuration that it was started with.
        with temporary_conf_defaults(self._store.spark, ROCKSDB_STATE_SETTINGS):
            return start_foreach_batch(
                updates, self._store, self._name, self._apply, every, mode="update"
            )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._rules.is_broadcast:
            candidates = batch_df.filter("unjudged IS NOT NULL").select("unjudged.*")
            if not candidates.isEmpty():
                # The join shuffles the rows, so sort by hour to speed up state store lookups.
                keys = self._keys_in_time(candidates).orderBy("hour", *OPERATION_KEY)
                self._post(keys, f"keys/{batch_id}")
        counts = batch_df.filter("count IS NOT NULL AND retired IS NULL").select(
            "series_id",
            from_epoch_hours("hour").alias("ts"),
            F.col("count").alias("fact"),
        )
        late_keys = batch_df.filter("retired IS NOT NULL").select(
            "series_id", "retired.*", "hour"
        )
        if self._archive.end() and not late_keys.isEmpty():
            counts = materialize(
                counts.unionByName(self._archive.recount(late_keys, batch_id))
            )
        if partitions := self._target.partitions_of(counts):
            self._target.merge(counts, partitions=partitions)

    def _screened(self, candidates: DataFrame) -> DataFrame:
        """Return on-time keys that pass the process rules, pending the parent `category` check."""
        on_time_df = self._rules.by_process(candidates).filter(
            ~arrived_too_late(self._lookback_hours)
        )
        return on_time_df.select(
            *OPERATION_KEY, local_hour().alias("hour"), "parent_id", "category"
        )

    def _keys_in_time(self, candidates: DataFrame) -> DataFrame:
        keys = candidates if self._is_screened else self._screened(candidates)
        return self._rules.by_parent(keys).select(*OPERATION_KEY, "hour")

    def _archive_state(self, cutoff_date: date) -> bool:
        """Archive state store keys from before `cutoff_date` and return whether there were any."""
        spark = self._store.spark
        checkpoint_dir = get_checkpoint_dir(self._store, self._name)
        if not any(
            map(str.isdigit, Folder(spark, f"{checkpoint_dir}/commits").names())
        ):
            return False
        state_metadata = spark.read.format("state-metadata").load(checkpoint_dir)
        operator_ids = dict(
            state_metadata.select("operatorName", "operatorId").collect()
        )

        def read_expired_keys(operator: str) -> DataFrame:
            state = spark.read.format("statestore").load(
                checkpoint_dir, operatorId=operator_ids[operator]
            )
            is_expired = F.col("hour").between(
                self._first_live_hour(), _to_epoch_hour(cutoff_date) - 1
            )
            return state.select("key.*").filter(is_expired).drop("age")

        # Check the aggregation state: it covers the same hours as the far larger dedup state.
        if read_expired_keys("stateStoreSave").isEmpty():
            return False
        self._archive.add(read_expired_keys("dedupe"))
        marker = spark.range(1).select(F.lit(self._first_live_hour() - 1).alias("hour"))
        self._post(marker, f"markers/{cutoff_date}")
        return True

    def _first_live_hour(self) -> int:
        # A watermark cannot precede the epoch, so the last archived hour must not either.
        archive_end = self._archive.end()
        return (
            max(_to_epoch_hour(archive_end), 1) if archive_end else _MIN_HOUR_SENTINEL
        )

    def _post(self, df: DataFrame, folder: str) -> None:
        df.write.mode("append").parquet(f"{self._inbox}/{folder}")

    def _follow(self, folder: str, schema: str) -> DataFrame:
        return self._store.spark.readStream.schema(schema).parquet(
            f"{self._inbox}/{folder}/*"
        )


def _eviction_timestamp(min_hour: int) -> Column:
    """Convert `hour`, floored at `min_hour`, to the state key timestamp used for eviction.

    The result is independent of the session time zone.
    """
    return F.timestamp_seconds(
        F.greatest("hour", F.lit(min_hour)).cast("long") * 3600
    ).alias("age")


def _to_epoch_hour(day: date) -> int:
    return (midnight(day) - EPOCH) // HOUR
