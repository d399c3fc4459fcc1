"""Sketch-based summaries of raw feeds. Sketches are built before the shuffle and have a fixed
size, so a skewed process or item with a third of all rows costs no more to merge than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import from_epoch_seconds, interval_to_seconds
from hourcast.operators.calendar import with_calendar
from hourcast.operators.lookup import Lookup, join_lookups
from hourcast.operators.operations import (
    OperationContext,
    arrived_too_late,
    local_hour,
    local_time,
    get_processes_in_mode,
    filter_qualifying_operations,
)
from hourcast.operators.volumes import aggregate_per_hour

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
_SKETCH_BITS = 13

_SAMPLE_PERCENTILES = (1, 25, 50, 75, 99)
_DELAY_PERCENTILES = (50, 95, 99)


def approximate_counts(operations: DataFrame, context: OperationContext) -> DataFrame:
    """Count qualifying rows and estimate distinct operations per process and local hour."""
    sketch = F.hll_sketch_agg(F.xxhash64("ts", "event_id"), _SKETCH_BITS)
    return aggregate_per_hour(
        filter_qualifying_operations(operations, context),
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(sketch).alias("approx_fact"),
        hour=local_hour(),
    )


def profile_samples(
    samples: DataFrame, calendar: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate raw sample quantiles by item, weekend flag and hour (rank error 1/`accuracy`)."""
    valid_samples = samples.filter("sample_value IS NOT NULL").withColumn(
        "ts", from_epoch_seconds(F.col("epoch_s"))
    )
    fields = ["weekend", "hour"]
    groups = with_calendar(valid_samples, calendar, fields).groupBy("item_id", *fields)
    stats = groups.agg(
        F.count("*").alias("n"),
        _percentiles("sample_value", _SAMPLE_PERCENTILES, accuracy),
    )
    return _expand_percentiles(stats, "q", _SAMPLE_PERCENTILES)


def summarize_arrival_delays(
    operations: DataFrame, config: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate arrival delay quantiles in seconds for each process in `count` mode.

    Also counts the rows that arrived too late for the lookback window.
    """
    valid_operations = operations.filter("ts IS NOT NULL")
    processes = get_processes_in_mode(config, "count")
    stats = (
        join_lookups(valid_operations, Lookup(processes, "series_id"), spread_by=["ts"])
        .withColumn("delay", interval_to_seconds(F.col("loaded_at") - local_time()))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(arrived_too_late()).alias("n_too_late"),
            _percentiles("delay", _DELAY_PERCENTILES, accuracy),
        )
    )
    return _expand_percentiles(stats, "delay_q", _DELAY_PERCENTILES)


def _percentiles(column: str, percentiles: tuple[int, ...], accuracy: int):
    fractions = [percentile / 100 for percentile in percentiles]
    return F.percentile_approx(column, fractions, accuracy).alias("percentiles")


def _expand_percentiles(
    stats: DataFrame, prefix: str, percentiles: tuple[int, ...]
) -> DataFrame:
    columns = {
        f"{prefix}{p}": F.expr(f"percentiles[{index}]")
        for index, p in enumerate(percentiles)
    }
    return stats.withColumns(columns).drop("percentiles")
