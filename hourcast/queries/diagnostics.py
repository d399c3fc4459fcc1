"""Time series diagnostics for each process."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import distribution, stationarity, windows
from hourcast.operators.decomposition import decompose
from hourcast.plans.diagnostics import run_diagnostics
from hourcast.queries.snapshot import Snapshot
from hourcast.session import new_scratch_path


def diagnose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostic tables and return one summary row per process."""
    return run_diagnostics(
        Snapshot(spark, data_dir).facts(), new_scratch_path(spark, "diagnostics")
    )


def find_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing hours, which reduce a process's usable training days."""
    return windows.find_gaps(Snapshot(spark, data_dir).series())


def last_week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 168 facts for each process."""
    return windows.get_latest_facts(Snapshot(spark, data_dir).facts())


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing one-week moving average over the full history."""
    return windows.moving_average(Snapshot(spark, data_dir).facts())


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the full history into trend, daily seasonality and residual."""
    return decompose(Snapshot(spark, data_dir).facts())


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of hourly volumes, with bins derived from each process's data."""
    return distribution.histogram(Snapshot(spark, data_dir).facts())


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each process's hourly volumes."""
    return distribution.density(Snapshot(spark, data_dir).facts())


def boxcox_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density after the fitted Box-Cox transform, to assess normality."""
    return distribution.transformed_density(Snapshot(spark, data_dir).facts())


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test for each process."""
    return stationarity.augmented_dickey_fuller(Snapshot(spark, data_dir).facts())


def stationarity_after_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each process for stationarity before and after hourly, daily or weekly differencing."""
    return stationarity.dickey_fuller_after_differencing(
        Snapshot(spark, data_dir).facts()
    )
