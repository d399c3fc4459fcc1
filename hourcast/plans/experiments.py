"""Baseline forecasters trained on recorded facts without cleaning or transformation."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import timestamp_literal
from hourcast.functions.numeric import to_count
from hourcast.models.binned_trees import BinnedTrees
from hourcast.models.per_series import fit_and_predict, fit_models, predict
from hourcast.models.pooled import POOLED_BOOSTING, fit_pooled, predict_pooled
from hourcast.operators.features import build_supervised_matrix, with_split
from hourcast.operators.series import flatten_horizons
from hourcast.plans.artifacts import with_recipe
from hourcast.session import materialize
from hourcast.settings import BoostingParams, ForecastSpec, Recipe
from hourcast.sources.store import Store

log = logging.getLogger(__name__)


def fit_store_and_predict(
    facts: DataFrame,
    calendar: DataFrame,
    store: Store,
    split: date | None = None,
    spec: ForecastSpec = ForecastSpec(),
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit, store and reload one model per process, then return raw predictions for every origin.

    Models are trained on the origins before `split`, or on all origins if `split` is None.
    """
    matrix = build_supervised_matrix(facts, calendar, spec)
    matrix = materialize(
        with_split(matrix, timestamp_literal(split or date.max), spec.horizons)
    )
    models = fit_models(matrix.filter("split = 'train'"), spec, boosting)
    store.raw_models.overwrite(
        with_recipe(models, Recipe(spec, boosting=boosting, clean=False))
    )
    return predict(matrix, store.raw_models.read(), spec).withColumnRenamed(
        "targets", "actuals"
    )


def compute_training_losses(forecasts: DataFrame) -> DataFrame:
    """Compute each model's loss and the loss of a baseline that predicts each horizon's mean.

    Loss is the square root of the squared errors summed over horizons and averaged over origins.
    """
    return (
        flatten_horizons(
            forecasts, ["series_id"], fact="actuals", predict="predictions"
        )
        .groupBy("series_id", "horizon")
        .agg(
            F.count("*").alias("n"),
            F.var_pop("fact").alias("variance"),
            F.expr("avg((fact - predict) * (fact - predict)) AS error"),
        )
        .groupBy("series_id")
        .agg(
            F.max("n").alias("n_origins"),
            F.expr("sqrt(sum(variance)) AS baseline_loss"),
            F.expr("sqrt(sum(error)) AS train_loss"),
        )
    )


def forecast_test_days(
    facts: DataFrame,
    calendar: DataFrame,
    split: date,
    spec: ForecastSpec = ForecastSpec(),
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train a model per process on data before `split` and return hourly test-set forecasts."""
    matrix = with_split(
        build_supervised_matrix(facts, calendar, spec),
        timestamp_literal(split),
        spec.horizons,
    )
    matrix = materialize(matrix).withColumn("actuals", F.col("targets"))
    forecasts = fit_and_predict(
        matrix, spec, boosting, keep=["origin", "split", "actuals"]
    )
    hourly = flatten_horizons(
        forecasts.filter("split = 'test'"),
        ["series_id"],
        fact="actuals",
        predict="predictions",
    )
    return hourly.select(
        "series_id", "ts", "fact", to_count(F.col("predict")).alias("predict")
    )


def forecast_pooled(
    facts: DataFrame,
    calendar: DataFrame,
    store: Store,
    split: date,
    model_path: str,
    boosting: BoostingParams = POOLED_BOOSTING,
) -> DataFrame:
    """Train one model on all processes before `split`, save it, and forecast later days with it.

    `model_path` must not already exist. `is_new` flags processes not seen during training. If no
    process has a complete training day, no model or forecasts are produced and the run is reported
    as failed.
    """
    matrix = materialize(
        with_split(build_supervised_matrix(facts, calendar), timestamp_literal(split))
    )
    train_df = matrix.filter("split = 'train'")
    test_df = matrix.filter("split = 'test'")
    if train_df.isEmpty():
        error = f"no model: no complete day before {split} to train on"
        log.warning(error)
        forecasts = facts.withColumn("predict", F.col("fact")).limit(0)
    else:
        fit_pooled(train_df, boosting).save(store.spark, model_path)
        error = None
        forecasts = predict_pooled(test_df, BinnedTrees.load(store.spark, model_path))
    report_df = store.spark.range(1).select(F.lit("pooled").alias("model"))
    store.report("train_pooled", split, report_df, F.lit(error), subject="model")
    train_processes = train_df.select(
        "series_id", F.lit(False).alias("is_new")
    ).distinct()
    return (
        forecasts.join(train_processes, "series_id", "left")
        .fillna({"is_new": True})
        .select("series_id", "ts", "is_new", "fact", "predict")
    )
