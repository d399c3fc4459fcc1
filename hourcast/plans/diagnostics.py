"""Diagnostic tables for exploratory analysis of all processes before modelling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.decomposition import decompose
from hourcast.operators.distribution import density, histogram
from hourcast.operators.stationarity import augmented_dickey_fuller
from hourcast.operators.windows import get_latest_facts, moving_average
from hourcast.session import run_concurrently
from hourcast.sources.table import Table

_FACT_SCHEMA = "ts TIMESTAMP_NTZ, fact DOUBLE"
_BIN_SCHEMA = (
    "bin BIGINT, n_bins BIGINT, bin_start DOUBLE, bin_end DOUBLE, n_rows BIGINT"
)
_STATIONARITY_SCHEMA = (
    "n BIGINT, used_lag INT, tau DOUBLE, p_value DOUBLE, stationary BOOLEAN"
)

# Maps each table name to its operator and schema (excluding the leading `series_id`).
DIAGNOSTICS = {
    "last_week": (get_latest_facts, f"{_FACT_SCHEMA}, recency INT"),
    "moving_average": (moving_average, f"{_FACT_SCHEMA}, moving_avg DOUBLE"),
    "components": (
        decompose,
        f"{_FACT_SCHEMA}, trend DOUBLE, seasonal DOUBLE, residual DOUBLE",
    ),
    "histogram": (histogram, _BIN_SCHEMA),
    "density": (density, "point_no INT, x DOUBLE, density DOUBLE"),
    "stationarity": (augmented_dickey_fuller, _STATIONARITY_SCHEMA),
}

_SUMMARIES = {
    "moving_average": (
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "max(moving_avg) AS peak_week_mean",
    ),
    "last_week": ("avg(fact) AS last_week_mean",),
    "components": (
        "max(seasonal) - min(seasonal) AS seasonal_range",
        "stddev_samp(residual) AS residual_std",
    ),
}


def get_diagnostic_table(spark: SparkSession, base_path: str, name: str) -> Table:
    _, schema = DIAGNOSTICS[name]
    return Table(spark, f"{base_path}/{name}", f"series_id STRING, {schema}")


def run_diagnostics(facts: DataFrame, base_path: str) -> DataFrame:
    """Write all `DIAGNOSTICS` tables under `base_path` and return one summary row per process."""
    spark = facts.sparkSession

    def write(name: str) -> DataFrame:
        operator, _ = DIAGNOSTICS[name]
        table = get_diagnostic_table(spark, base_path, name)
        table.overwrite(operator(facts))
        return table.read()

    results = dict(
        zip(
            DIAGNOSTICS,
            run_concurrently(spark, *(partial(write, n) for n in DIAGNOSTICS)),
        )
    )
    summary = results["stationarity"]
    for name, aggregates in _SUMMARIES.items():
        per_series = results[name].groupBy("series_id").agg(*map(F.expr, aggregates))
        summary = summary.join(per_series, "series_id", "left")
    return summary.select(
        "series_id",
        "n",
        "first_ts",
        "last_ts",
        "last_week_mean",
        "peak_week_mean",
        "seasonal_range",
        "residual_std",
        "stationary",
    )
