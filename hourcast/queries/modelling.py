"""Training, tuning, publishing and forecasting."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import Period, midnight, month_start
from hourcast.operators.features import SPLITS, naive_forecast
from hourcast.operators.merge import preview_merge
from hourcast.operators.metrics import METRICS, find_high_error_processes
from hourcast.operators.series import filter_by_processes
from hourcast.operators.trials import SETTINGS, best_trials, plan_versions
from hourcast.plans import (
    backtest,
    bands,
    cycle,
    experiments,
    forecasting,
    training,
    tuning,
)
from hourcast.plans.artifacts import Artifacts
from hourcast.plans.release import release, retrain
from hourcast.queries.features import CATEGORICAL_COLUMNS
from hourcast.queries.snapshot import AS_OF, Snapshot
from hourcast.session import run_concurrently, new_scratch_path
from hourcast.settings import BoostingParams, ForecastSpec, Recipe

_MODEL_COLUMNS = ("model_name", "series_id", *SETTINGS)
_SCORE_COLUMNS = tuple(f"{metric}_{split}" for split in SPLITS for metric in METRICS)
_SCORECARD_COLUMNS = (
    "model_name",
    "series_id",
    "date_start_train",
    "n_train",
    "n_test",
    *_SCORE_COLUMNS,
)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and evaluate one model per process, using last month as the holdout set."""
    snapshot = Snapshot(spark, data_dir, as_of)
    scores = training.train_and_evaluate(
        snapshot.series(), snapshot.calendar(), snapshot.this_month
    )
    return scores.overall.select(*_SCORECARD_COLUMNS)


def strict_holdout_by_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each horizon against uncleaned facts, excluding the holdout month from all fitting.

    This estimates production accuracy, where outliers are not known in advance.
    """
    snapshot = Snapshot(spark, data_dir, as_of)
    series = snapshot.series()
    calendar = snapshot.calendar()
    return training.train_and_evaluate(
        series, calendar, snapshot.this_month, strict=True
    ).by_horizon


def full_fit_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train on the full history and return each process's in-sample scores and plan period."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return training.evaluate_full_fit(
        snapshot.series(), snapshot.calendar(), snapshot.this_month
    ).overall


def tune_hyperparameters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run this month's grid search (18 trials per process) and flag each process's best trial."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    store.model_trials.overwrite(snapshot.table("model_trials").distinct())
    trials = tuning.tune(
        snapshot.series(),
        snapshot.config(),
        snapshot.calendar(),
        store,
        snapshot.this_month,
    )
    return trials.select(
        *_MODEL_COLUMNS, "status", *_SCORE_COLUMNS, "fit_seconds", "is_best"
    )


def select_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the best-trials table from all recorded trials and return it."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store()
    tuning.select_best_trials(store, snapshot.table("model_trials"))
    return store.best_trials.read()


def plan_model_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List each monthly model version to date with its name, periods and best hyperparameters."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return plan_versions(
        snapshot.facts(),
        best_trials(snapshot.table("model_trials")),
        snapshot.this_month,
    )


def refit_and_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Release last month's version from its recorded trials and return its scores by horizon."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    tuning.select_best_trials(store, snapshot.table("model_trials"))
    scores = release(
        snapshot.series(),
        snapshot.config(),
        snapshot.calendar(),
        store,
        snapshot.last_month,
    )
    return scores.selectExpr(
        *_MODEL_COLUMNS, "split", "horizon", "n AS n_origins", *METRICS
    )


def forecast_next_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish this month's version, then generate and store today's 24 hourly forecasts."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    run_concurrently(
        spark,
        lambda: store.hourly_series.overwrite(snapshot.series()),
        lambda: snapshot.publish(store),
    )
    return forecasting.forecast_next_day(
        snapshot.config(), snapshot.calendar(), store, as_of
    )


def backcast_month(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish this month's version, then backcast every complete day of the month."""
    hourly_df = _run_backcast(Snapshot(spark, data_dir, as_of)).hours
    return hourly_df.select("series_id", "ts", "fact", "fact_clean", "predict")


def backcast_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return month-to-date backcast scores per process for this month's version."""
    return _run_backcast(Snapshot(spark, data_dir, as_of)).scores


def rebuild_forecast_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish this year's versions and backfill each month's forecasts with its own version.

    The last two days are skipped because their facts may still be revised.
    """
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    period = Period(snapshot.year_start, snapshot.today - timedelta(days=2))

    def publish_versions() -> None:
        # Run sequentially so Spark can clean up one version's temporary files while the next runs.
        for version in sorted({month_start(day) for day in period.days()}):
            snapshot.publish(store, version)

    run_concurrently(
        spark,
        lambda: store.hourly_series.overwrite(snapshot.series()),
        publish_versions,
    )
    return forecasting.rebuild_forecasts(
        snapshot.config(), snapshot.calendar(), store, period
    ).hours


def retrain_selected_processes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish this month's version, then retrain processes whose error last month exceeded 25%.

    Retraining uses shallower trees, more iterations and only the last two months of data. Returns
    the final artifacts and today's forecast for every published process.
    """
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    version = snapshot.this_month
    calendar = snapshot.calendar()
    snapshot.publish(store)
    last_month_series = snapshot.series().filter(
        Period.month(snapshot.last_month).covers()
    )
    high_error_processes = filter_by_processes(
        find_high_error_processes(last_month_series, 0.25), store.models.read()
    )
    recipe = Recipe(boosting=BoostingParams(tree_depth=4, iterations=200))
    train_start = midnight(month_start(version, -2))
    retrain_results = retrain(
        snapshot.series(),
        high_error_processes,
        calendar,
        store,
        version,
        recipe,
        train_start,
    )

    artifacts = Artifacts.load(store, version)
    previous_day = Period.trailing(snapshot.today, 24)
    matrix = artifacts.for_period(previous_day).matrix(
        snapshot.facts(previous_day), calendar, with_targets=False
    )
    n_facts = F.expr("aggregate(profile.fact_count, 0L, (total, n) -> total + n)")
    return (
        artifacts.models.join(retrain_results, "series_id", "left")
        .fillna(False, "retrained")
        .withColumn("n_profile_facts", n_facts)
        .select(
            "series_id", "retrained", *SETTINGS, "n_origins", "n_profile_facts", "const"
        )
        .join(
            artifacts.forecast(matrix).select("series_id", "predictions"),
            "series_id",
            "left",
        )
    )


def run_monthly_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh, tune, release and forecast on one store, from raw records to today's forecasts."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    cycle.initialize_store(snapshot, store)
    return cycle.run_cycle(snapshot, store, as_of).select(
        "series_id", "ts", "model_name", "fact_day_before", *SETTINGS, "predict"
    )


def upsert_naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a naive previous-day forecast for every process and return the full hourly table."""
    store = Snapshot(spark, data_dir).store_with_history()
    forecasting.store_naive_forecasts(store)
    return store.hourly_series.read()


def dry_run_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the naive forecast would insert or update, without writing them."""
    snapshot = Snapshot(spark, data_dir)
    return preview_merge(
        snapshot.series(), naive_forecast(snapshot.facts()), ["series_id", "ts"]
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the full history, retraining at each month start and scoring on that month."""
    snapshot = Snapshot(spark, data_dir)
    return backtest.run_monthly_backtest(snapshot.series(), snapshot.calendar())


def fit_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on each process's recorded facts and return the saved model's loss."""
    snapshot = Snapshot(spark, data_dir)
    forecasts = experiments.fit_store_and_predict(
        snapshot.facts(), snapshot.calendar(), snapshot.new_store()
    )
    return experiments.compute_training_losses(forecasts)


def predict_horizons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return 24 raw predictions from each process's saved model for every training and test day."""
    snapshot = Snapshot(spark, data_dir, as_of)
    forecasts = experiments.fit_store_and_predict(
        snapshot.facts(),
        snapshot.calendar(),
        snapshot.new_store(),
        split=snapshot.last_month,
    )
    return forecasts.select("series_id", "origin", "split", "actuals", "predictions")


def categorical_forecaster(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast from last month onward, treating calendar fields as categorical features."""
    snapshot = Snapshot(spark, data_dir, as_of)
    spec = ForecastSpec(calendar=CATEGORICAL_COLUMNS, categorical=CATEGORICAL_COLUMNS)
    return experiments.forecast_test_days(
        snapshot.facts(), snapshot.calendar(), snapshot.last_month, spec
    )


def pooled_forecaster(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast from last month onward with one model for all processes, including new ones."""
    snapshot = Snapshot(spark, data_dir, as_of)
    model_path = new_scratch_path(spark, "pooled")
    facts = snapshot.facts()
    calendar = snapshot.calendar()
    store = snapshot.new_store()
    return experiments.forecast_pooled(
        facts, calendar, store, snapshot.last_month, model_path
    )


def forecast_quantile_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast hourly lower, middle and upper quantiles, training on data before last month."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return bands.forecast_bands(
        snapshot.facts(), snapshot.calendar(), snapshot.new_store(), snapshot.last_month
    )


def band_calibration(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the empirical coverage and loss of each process's quantile forecasts."""
    return bands.score_bands(forecast_quantile_bands(spark, data_dir, as_of))


def next_day_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit and save quantile models on all data before this month, then forecast today's bands."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    history = snapshot.facts(Period.before(snapshot.this_month))
    bands.forecast_bands(history, snapshot.calendar(), store, snapshot.this_month)
    return bands.forecast_next_bands(
        snapshot.series(), snapshot.calendar(), store, as_of
    )


def _run_backcast(snapshot: Snapshot) -> forecasting.Backcast:
    store = snapshot.new_store()
    snapshot.publish(store)
    month_to_date = Period.since(snapshot.this_month)
    return forecasting.backcast(
        snapshot.series(),
        snapshot.calendar(),
        store,
        snapshot.this_month,
        month_to_date,
    )
