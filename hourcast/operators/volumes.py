"""Aggregation of raw records into hourly volumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import (
    ALL_TIME,
    HOUR,
    Period,
    to_epoch_hours,
    from_epoch_hours,
    timestamp_literal,
)
from hourcast.operators.operations import (
    OperationContext,
    deduplicate_operations,
    local_hour,
    get_processes_in_mode,
)
from hourcast.session import materialize

_GRID_STEP_HOURS = 1024


def aggregate_per_hour(
    records: DataFrame, *aggregates: Column, hour: Column | None = None
) -> DataFrame:
    """Aggregate each process's records by the hour of `ts`, or by the epoch-hour column `hour`.

    Records with a null `ts` are dropped. The output `ts` is the start of the hour.
    """
    totals = (
        records.filter("ts IS NOT NULL")
        .groupBy("series_id", (to_epoch_hours() if hour is None else hour).alias("ts"))
        .agg(*aggregates)
    )
    return totals.withColumn("ts", from_epoch_hours("ts"))


def count_per_hour(records: DataFrame, hour: Column | None = None) -> DataFrame:
    return aggregate_per_hour(records, F.count("*").alias("fact"), hour=hour)


def sum_per_hour(records: DataFrame, value_col: str = "value") -> DataFrame:
    return aggregate_per_hour(
        records, F.coalesce(F.sum(value_col), F.lit(0)).alias("fact")
    )


def volumes_per_hour(records: DataFrame, mode: str) -> DataFrame:
    """Count or sum `(series_id, ts, value)` records per hour, depending on `mode`."""
    if mode not in ("count", "sum"):
        raise ValueError(f"mode must be 'count' or 'sum', not {mode!r}")
    return count_per_hour(records) if mode == "count" else sum_per_hour(records)


def count_operations(
    operations: DataFrame, context: OperationContext, period: Period = ALL_TIME
) -> DataFrame:
    """Count distinct qualifying operations per process and non-empty local hour in `period`."""
    filtered = operations.filter(
        get_source_period(context.config, "count", period).covers()
    )
    counts = count_per_hour(deduplicate_operations(filtered, context), local_hour())
    return counts.filter(period.covers())


def sum_metric_samples(
    samples: DataFrame, config: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Sum and count samples per sum-mode process and non-empty local hour in `period`.

    Offsets are whole hours, so samples can be pre-aggregated per item before the join to processes.
    """
    item_totals = (
        samples.filter(
            get_source_period(config, "sum", period).covers_epoch_seconds("epoch_s")
        )
        .groupBy("item_id", F.expr("CAST(floor(epoch_s / 3600) AS INT) AS source_hour"))
        .agg(
            F.expr("coalesce(sum(sample_value), 0) AS fact"),
            F.count("*").alias("n_samples"),
        )
    )
    local_hour = from_epoch_hours(F.expr("source_hour + offset_hours"))
    return (
        item_totals.join(get_processes_in_mode(config, "sum", "item_id"), "item_id")
        .select("series_id", local_hour.alias("ts"), "fact", "n_samples")
        .filter(period.covers())
    )


def fill_empty_hours(volumes: DataFrame) -> DataFrame:
    """Zero-fill missing hours between each process's first and last timestamps."""
    volumes = materialize(volumes)
    hour_ranges = volumes.groupBy("series_id").agg(
        to_epoch_hours(F.min("ts")).alias("first"),
        to_epoch_hours(F.max("ts")).alias("last"),
    )
    return _join_to_hour_grid(volumes, hour_ranges)


def fill_empty_hours_as_array(volumes: DataFrame) -> DataFrame:
    """Zero-fill missing hours and return one `hours` array per process.

    This is a single-aggregation variant of `fill_empty_hours` for short periods.
    """

    def build_entry(hour: Column) -> Column:
        fact = F.coalesce(F.try_element_at("facts", hour), F.lit(0))
        return F.struct(from_epoch_hours(hour).alias("ts"), fact.alias("fact"))

    fact_map = F.map_from_entries(
        F.collect_list(F.struct(to_epoch_hours(), "fact"))
    ).alias("facts")
    hour_range = F.sequence(F.min(to_epoch_hours()), F.max(to_epoch_hours())).alias(
        "span"
    )
    per_series = volumes.groupBy("series_id").agg(fact_map, hour_range)
    return per_series.select(
        "series_id", F.transform("span", build_entry).alias("hours")
    )


def fill_period(volumes: DataFrame, processes: DataFrame, period: Period) -> DataFrame:
    """Return a row per process for every hour starting in `period`, zero-filling missing hours."""
    if not (period.start and period.end):
        raise ValueError("filling a period needs both of its bounds")
    epsilon = HOUR.resolution
    hour_ranges = processes.select(
        "series_id",
        (to_epoch_hours(timestamp_literal(period.start - epsilon)) + 1).alias("first"),
        to_epoch_hours(timestamp_literal(period.end - epsilon)).alias("last"),
    )
    return _join_to_hour_grid(volumes, hour_ranges.filter("first <= last"))


def _join_to_hour_grid(volumes: DataFrame, ranges: DataFrame) -> DataFrame:
    # Explode in two steps to keep arrays small, even when a range covers many years.
    chunks = ranges.selectExpr(
        "*", f"explode(sequence(first, last, {_GRID_STEP_HOURS})) AS start"
    )
    hours = chunks.selectExpr(
        "series_id",
        f"explode(sequence(start, least(start + {_GRID_STEP_HOURS - 1}, last))) AS ts",
    )
    grid = hours.withColumn("ts", from_epoch_hours("ts"))
    return grid.join(volumes, ["series_id", "ts"], "left").fillna(0)


def get_source_period(config: DataFrame, mode: str, period: Period) -> Period:
    """Return the source time range that can map into the local `period`, for scan pruning."""
    if period == ALL_TIME:
        return period
    offsets = get_processes_in_mode(config, mode).selectExpr(
        "min(offset_hours)", "max(offset_hours)"
    )
    min_offset, max_offset = offsets.first()
    return period.moved(-(max_offset or 0), -(min_offset or 0))
