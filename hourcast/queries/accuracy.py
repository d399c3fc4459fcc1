"""Accuracy reports for stored forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.clock import Period, timestamp_literal
from hourcast.operators import metrics
from hourcast.operators.features import with_split
from hourcast.plans.scoring import update_live_scores
from hourcast.queries.snapshot import AS_OF, Snapshot


def scorecard(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute RMSE, MAE, MAPE and R2 per process over complete days, last month vs. earlier."""
    forecasts = _load_forecasts_with_split(Snapshot(spark, data_dir, as_of))
    return metrics.pivot_splits(
        metrics.overall_scores(forecasts, ["series_id", "split"])
    )


def scorecard_by_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the scorecard by hour of day to show which hours are hard to predict."""
    forecasts = _load_forecasts_with_split(Snapshot(spark, data_dir, as_of))
    return metrics.horizon_scores(forecasts, ["series_id", "split"]).drop("n_unscored")


def maintain_horizon_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return `live_scores` after two incremental runs: midway through last month, and now."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    update_live_scores(
        snapshot.series(),
        store,
        Period.before(snapshot.last_month + timedelta(weeks=2)),
    )
    update_live_scores(snapshot.series(), store, Period.since(snapshot.last_month))
    return store.live_scores.read()


def monthly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast coverage, bias and error per process and month."""
    return metrics.monthly_accuracy(Snapshot(spark, data_dir).series())


def forecast_skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each process's forecasts with daily and weekly seasonal naive baselines."""
    return metrics.skill_against_naive(Snapshot(spark, data_dir).series())


def _load_forecasts_with_split(snapshot: Snapshot) -> DataFrame:
    series = snapshot.series().filter(Period.before(snapshot.this_month).covers())
    return with_split(
        metrics.get_stored_forecasts(series), timestamp_literal(snapshot.last_month)
    )
