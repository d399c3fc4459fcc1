"""Select facts from the hourly table and reshape forecast rows into hourly rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import ALL_TIME, Period, add_hours, timestamp_literal
from hourcast.settings import BY_SERIES


def get_recorded_facts(series: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the hourly rows in `period` that have a non-null fact."""
    return (
        series.filter(period.covers())
        .filter("fact IS NOT NULL")
        .select("series_id", "ts", "fact")
    )


def get_facts_between(
    series: DataFrame, first: datetime | None = None, last: datetime | None = None
) -> DataFrame:
    """Return the facts from `first` to `last`, inclusive. Both bounds are optional."""
    facts = get_recorded_facts(series, Period(start=first))
    return facts.filter(F.col("ts") <= timestamp_literal(last)) if last else facts


def filter_by_processes(rows: DataFrame, processes: DataFrame) -> DataFrame:
    """Keep rows whose `series_id` appears in `processes`."""
    return rows.join(processes.select("series_id"), "series_id", "left_semi")


def value_frequencies(facts: DataFrame, keys: Sequence[str] = BY_SERIES) -> DataFrame:
    """Count the occurrences of each distinct fact value per group as `weight`."""
    return facts.groupBy(*keys, "fact").agg(F.count("*").alias("weight"))


def flatten_horizons(
    forecasts: DataFrame, keep: Sequence[str], **arrays: str
) -> DataFrame:
    """Explode one row per origin into one row per hour, with `horizon` and `ts` columns.

    Each keyword argument maps an output column to its per-horizon source array.
    """
    (first_name, first_array), *other_arrays = arrays.items()
    # Use an outer explode: an inner one adds an emptiness check that computes the array twice more.
    exploded = forecasts.select(
        "*", F.posexplode_outer(first_array).alias("horizon", "element")
    )
    return exploded.filter("horizon IS NOT NULL").select(
        *keep,
        "horizon",
        add_hours(F.col("origin"), F.col("horizon")).alias("ts"),
        F.col("element").alias(first_name),
        *(F.get(array, "horizon").alias(name) for name, array in other_arrays),
    )
