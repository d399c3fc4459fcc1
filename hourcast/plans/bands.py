"""Forecast bands: lower, median and upper hourly forecasts from quantile regression models."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import Period, timestamp_literal
from hourcast.functions.numeric import to_count
from hourcast.models.per_series import fit_models, predict
from hourcast.operators.features import build_supervised_matrix, with_split
from hourcast.operators.series import flatten_horizons, get_recorded_facts
from hourcast.plans.artifacts import collect_recipes, with_recipe
from hourcast.plans.forecasting import latest_origin
from hourcast.session import materialize
from hourcast.settings import BoostingParams, ForecastSpec, Recipe
from hourcast.sources.store import Store

LEVELS = (0.1, 0.5, 0.9)

# A tail quantile depends on a tenth of a leaf's samples, so leaves must be larger than for a mean.
BAND_BOOSTING = BoostingParams(
    tree_depth=3, iterations=100, learning_rate=0.05, min_leaf_rows=10
)


def band_column_name(level: float) -> str:
    """Return the column name for a quantile level, e.g. `p10` for 0.1 or `p97_5` for 0.975."""
    return f"p{100 * level:g}".replace(".", "_")


def forecast_bands(
    facts: DataFrame,
    calendar: DataFrame,
    store: Store,
    split: date,
    levels: Sequence[float] = LEVELS,
    boosting: BoostingParams = BAND_BOOSTING,
    spec: ForecastSpec = ForecastSpec(),
) -> DataFrame:
    """Train and store quantile models for each process on its recorded facts before `split`.

    Returns the output of `predict_bands` for all origins, using the reloaded models. A process with
    no origin before the split gets no model or output rows, and is reported.
    """
    matrix = build_supervised_matrix(facts, calendar, spec)
    matrix = materialize(with_split(matrix, timestamp_literal(split), spec.horizons))
    store.band_models.overwrite(
        fit_bands(matrix.filter("split = 'train'"), levels, boosting, spec)
    )
    models = store.band_models.read()
    model_counts = models.groupBy("series_id").count()
    outcomes = (
        facts.select("series_id").distinct().join(model_counts, "series_id", "left")
    )
    error = F.when(
        F.col("count").isNull(), "no complete day to train on, or unusable settings"
    )
    store.report("train_bands", split, outcomes, error)
    return predict_bands(matrix, models, levels, spec)


def forecast_next_bands(
    series: DataFrame, calendar: DataFrame, store: Store, as_of: datetime
) -> DataFrame:
    """Generate the daily forecast bands from the latest origin at `as_of` using the stored models.

    Quantile levels and the forecast spec are read from the models. A process needs gap-free history
    before the origin.
    """
    models = store.band_models.read()
    recipes = collect_recipes(models)
    levels = [recipe.boosting.quantile for recipe in recipes] or LEVELS
    spec = recipes[0].shape if recipes else ForecastSpec()
    lookback = Period.trailing(latest_origin(as_of, spec), spec.history_hours)
    matrix = build_supervised_matrix(
        get_recorded_facts(series, lookback), calendar, replace(spec, horizons=0)
    )
    bands = predict_bands(
        matrix.withColumn("split", F.lit("plan")), models, levels, spec
    )
    return bands.drop("split", "fact")


def fit_bands(
    matrix: DataFrame,
    levels: Sequence[float],
    boosting: BoostingParams,
    spec: ForecastSpec,
) -> DataFrame:
    """Fit one model per process and `level`, recording its loss and settings in `recipe`."""

    def fit_quantile(level: float) -> DataFrame:
        params = replace(boosting, loss="quantile", quantile=level)
        models = fit_models(matrix, spec, params).withColumn("level", F.lit(level))
        return with_recipe(models, Recipe(spec, boosting=params, clean=False))

    return reduce(DataFrame.union, map(fit_quantile, sorted(set(levels))))


def predict_bands(
    matrix: DataFrame, models: DataFrame, levels: Sequence[float], spec: ForecastSpec
) -> DataFrame:
    """Return `fact` and an integer volume forecast per level for each hour of a split matrix.

    Forecast columns are named by `band_column_name`. Quantiles are fitted independently and may
    cross. Sorting each hour's values fixes quantile crossing and cannot increase their total loss
    (Chernozhukov, Fernandez-Val and Galichon, 2010).
    """
    levels, origin_keys = sorted(set(levels)), ["series_id", "origin", "split"]
    band_cols = list(map(band_column_name, levels))
    exploded = matrix.withColumn("level", F.explode(F.lit(levels)))
    predictions = predict(exploded, models, spec, keys=("series_id", "level"))
    level_aggs = (
        F.max(F.when(F.col("level") == level, F.col("predictions"))) for level in levels
    )
    pivoted = predictions.groupBy(*origin_keys).agg(
        F.max("targets").alias("targets"), *map(Column.alias, level_aggs, band_cols)
    )
    bands = flatten_horizons(
        pivoted, origin_keys, **dict(zip(band_cols, band_cols)), fact="targets"
    )
    bands = bands.withColumn("ordered", F.sort_array(F.array(*band_cols)))
    volumes = (
        to_count(F.col("ordered")[i]).alias(name) for i, name in enumerate(band_cols)
    )
    return bands.select("series_id", "ts", "split", "fact", *volumes)


def score_bands(bands: DataFrame, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Compute coverage and mean `quantile_loss` per process, split and `level`.

    `n` is the number of hours. `below` and `at_or_below` are the fractions of facts below, and at
    or below, the forecast. The level should lie between them.
    """
    stack_args = ", ".join(
        f"{level}D, {band_column_name(level)}" for level in sorted(set(levels))
    )
    return (
        bands.selectExpr(
            "*", f"stack({len(set(levels))}, {stack_args}) AS (level, forecast)"
        )
        .withColumn("error", F.col("fact") - F.col("forecast"))
        .groupBy("series_id", "split", "level")
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(int(error < 0)) AS below"),
            F.expr("avg(int(error <= 0)) AS at_or_below"),
            F.expr(
                "avg(greatest(level * error, (level - 1) * error)) AS quantile_loss"
            ),
        )
    )
