"""Data loading and feature engineering queries for model training."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.clock import HOUR, Period, timestamp_literal, midnight
from hourcast.operators import features, windows
from hourcast.operators.calendar import with_calendar
from hourcast.operators.series import get_facts_between
from hourcast.plans import training
from hourcast.queries.snapshot import AS_OF, Snapshot
from hourcast.settings import ForecastSpec

HISTORY_YEARS = 3

CATEGORICAL_COLUMNS = ("month", "weekday", "weekend")


def load_series_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load facts for the previous three years and this year's complete months, numbered by time."""
    snapshot = Snapshot(spark, data_dir, as_of)
    start = datetime(as_of.year - HISTORY_YEARS, 1, 1)
    end = midnight(snapshot.this_month) - HOUR
    return windows.with_row_number(get_facts_between(snapshot.series(), start, end))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features and the non-working-day flag for every stored hour."""
    snapshot = Snapshot(spark, data_dir)
    return with_calendar(
        snapshot.series().select("series_id", "ts"), snapshot.calendar()
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over the preceding 24 facts."""
    return windows.rolling_statistics(Snapshot(spark, data_dir).facts())


def seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply lag-24 differencing to remove daily seasonality."""
    return windows.seasonal_difference(Snapshot(spark, data_dir).facts())


def supervised_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features, 24 lags and 24 targets for every valid hourly forecast origin."""
    snapshot = Snapshot(spark, data_dir)
    spec = ForecastSpec(origin_hour=None)
    return features.build_supervised_matrix(snapshot.facts(), snapshot.calendar(), spec)


def flat_training_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flatten train and test days to one column per lag and target, for tools without arrays."""
    snapshot = Snapshot(spark, data_dir, as_of)
    matrix = features.build_supervised_matrix(snapshot.facts(), snapshot.calendar())
    return features.as_scalar_columns(
        features.with_split(matrix, timestamp_literal(snapshot.last_month))
    )


def supervised_matrix_custom(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build train and test rows with a 48-hour horizon, a 06:00 origin and one week of lags."""
    snapshot = Snapshot(spark, data_dir, as_of)
    fields = ("weekend", "quarter", "month", "week", "weekday")
    spec = ForecastSpec(
        lags=168, horizons=48, origin_hour=6, rolling=24, calendar=fields
    )
    matrix = features.build_supervised_matrix(
        snapshot.facts(), snapshot.calendar(), spec
    )
    return features.with_split(
        matrix, timestamp_literal(snapshot.last_month), spec.horizons
    ).select(
        "series_id",
        "origin",
        "split",
        *fields,
        *spec.rolling_columns,
        "lags",
        "targets"
    )


def split_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the usable train and test days per process for this month's model."""
    snapshot = Snapshot(spark, data_dir, as_of)
    origins = features.find_complete_origins(
        snapshot.facts(Period.before(snapshot.this_month))
    )
    return features.summarize_splits(
        features.with_split(origins, timestamp_literal(snapshot.last_month))
    )


def next_origin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per process for its next-day forecast."""
    snapshot = Snapshot(spark, data_dir)
    return features.build_next_origin_features(snapshot.facts(), snapshot.calendar())


def encode_categorical_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ordinal-encode month, weekday and the non-working flag using each process's train split."""
    snapshot = Snapshot(spark, data_dir, as_of)
    origins = features.with_split(
        features.find_complete_origins(snapshot.facts()),
        timestamp_literal(snapshot.last_month),
    )
    features_df = with_calendar(
        origins, snapshot.calendar(), CATEGORICAL_COLUMNS, ts="origin"
    )
    return features.encode_categories(features_df, CATEGORICAL_COLUMNS)


def prepare_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Persist and return this month's cleaned, transformed and split training set."""
    snapshot = Snapshot(spark, data_dir, as_of)
    training_set = training.prepare_training_set(
        snapshot.series(),
        snapshot.calendar(),
        snapshot.new_store(),
        snapshot.this_month,
    )
    base_columns = ("series_id", "origin", "split", "weekend", "month", "weekday")
    boxcox_columns = ("const", "unit AS scale", "best_lambda")
    return training_set.selectExpr(
        *base_columns, *boxcox_columns, "lags", "targets", "actuals"
    )
