"""Forecast accuracy metrics.

*Forecasts* have one row per origin with arrays `actuals` and `predictions`; *scored hours* have
one row per hour with `fact` and `predict`. A forecast with any null prediction is excluded from
all metrics, and is counted in both `n_unscored` and `n`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import to_epoch_hours
from hourcast.functions.numeric import array_squared_deviations, array_sum, round_score
from hourcast.functions.versions import model_name, model_periods
from hourcast.operators.features import SPLITS, build_origin_windows
from hourcast.operators.series import flatten_horizons
from hourcast.settings import BY_SERIES, ForecastSpec

METRICS = ("rmse", "mae", "mape", "r2")

# Seasonal naive baselines and their lags in hours.
_NAIVE_LAGS = {"yesterday": 24, "last_week": 168}
_SKILL_BLOCK_HOURS = 8192

_MACHINE_EPSILON = 2.0**-52
_CENTRING_STEP = 2.0**20


def relative_error(fact: Column, predict: Column) -> Column:
    """Return the absolute error relative to `fact + 1`, so idle hours do not dominate the mean."""
    return F.abs(fact - predict) / F.greatest(F.abs(fact + 1), F.lit(_MACHINE_EPSILON))


def r_squared(
    squared_error: Column, squared_deviation: Column, is_constant: Column
) -> Column:
    """Compute R-squared. Constant facts score 1 if predicted exactly, otherwise 0."""
    return F.when(is_constant, (squared_error == 0).cast("double")).otherwise(
        1 - F.try_divide(squared_error, squared_deviation)
    )


def filter_scored_hours(series: DataFrame) -> DataFrame:
    return series.filter("fact IS NOT NULL AND predict IS NOT NULL")


def get_stored_forecasts(series: DataFrame) -> DataFrame:
    """Return a forecast row for each day on which all 24 hours have a fact and a prediction."""
    days = build_origin_windows(
        filter_scored_hours(series), ForecastSpec(lags=0), ["fact", "predict"]
    )
    return days.withColumnsRenamed({"fact": "actuals", "predict": "predictions"})


def with_origin_scores(forecasts: DataFrame) -> DataFrame:
    """Add unrounded `mae`, `mse`, `mape` and `r2` per origin to a batch or streaming DataFrame."""

    def sum_errors(error_fn) -> Column:
        return array_sum(F.zip_with("actuals", "predictions", error_fn))

    n_hours = F.size("actuals")
    squared_error = sum_errors(
        lambda fact, predict: (fact - predict) * (fact - predict)
    )
    is_constant = F.expr("array_min(actuals) = array_max(actuals)")
    return forecasts.withColumns(
        {
            "mae": sum_errors(lambda fact, predict: F.abs(fact - predict)) / n_hours,
            "mse": squared_error / n_hours,
            "mape": sum_errors(relative_error) / n_hours,
            "r2": r_squared(
                squared_error, array_squared_deviations("actuals"), is_constant
            ),
        }
    )


def overall_scores(
    forecasts: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the origin count `n`, `METRICS` and `mse` per group, rounded to 2 decimals.

    `rmse` is the mean of the per-horizon RMSEs. `r2` is the mean of the per-origin values, so it
    measures the fit to the intraday pattern. `extra_cols` are aggregated with `max`.
    """
    extra_aggs = [F.max(name).alias(name) for name in extra_cols]
    horizon_totals = (
        _explode_forecast_hours(
            with_origin_scores(forecasts), [*keys, *extra_cols, "r2"]
        )
        .groupBy(*keys, "horizon")
        .agg(*_error_aggregates(), F.avg("r2").alias("r2"), *extra_aggs)
    )
    scores = horizon_totals.groupBy(*keys).agg(
        *extra_aggs,
        F.max("n").alias("n"),
        F.expr("max(n - scored) AS n_unscored"),
        F.expr("avg(sqrt(try_divide(squared, scored))) AS rmse"),
        F.expr("try_divide(sum(absolute), sum(scored)) AS mae"),
        F.expr("try_divide(sum(relative), sum(scored)) AS mape"),
        F.avg("r2").alias("r2"),
        F.expr("try_divide(sum(squared), sum(scored)) AS mse"),
    )
    return _round_scores(scores, (*METRICS, "mse"))


def horizon_scores(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the origin count `n` and `METRICS` per group and horizon, rounded to 2 decimals."""
    return pooled_scores(_explode_forecast_hours(forecasts, keys), [*keys, "horizon"])


def pooled_scores(hours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n` and `METRICS` per group of hours. `r2` requires at least two scored hours."""
    totals = hours.groupBy(*keys).agg(
        *_error_aggregates(),
        _sum_squared_deviations().alias("deviation"),
        F.expr("min(fact) = max(fact) AS is_constant"),
    )
    r2 = r_squared(F.col("squared"), F.col("deviation"), F.col("is_constant"))
    scores = totals.select(
        *keys,
        "n",
        F.expr("n - scored AS n_unscored"),
        F.expr("sqrt(try_divide(squared, scored)) AS rmse"),
        F.expr("try_divide(absolute, scored) AS mae"),
        F.expr("try_divide(relative, scored) AS mape"),
        F.when(F.expr("scored > 1"), r2).alias("r2"),
    )
    return _round_scores(scores, METRICS)


def pivot_splits(
    scores: DataFrame, keys: Sequence[str] = BY_SERIES, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot `train` and `test` scores into one row per group. An empty split has a count of 0."""
    counts = [f"coalesce(max(IF(split = '{s}', n, NULL)), 0) AS n_{s}" for s in SPLITS]
    values = [
        f"max(IF(split = '{s}', {m}, NULL)) AS {m}_{s}" for s in SPLITS for m in metrics
    ]
    return scores.groupBy(*keys).agg(*map(F.expr, counts + values))


def unscored_note(n_days: Column) -> Column:
    """Build the job report message for a process's unscored forecasts, or null if it has none."""
    return F.when(
        n_days > 0,
        F.concat(F.lit("forecasts with undefined hours, not scored: "), n_days),
    )


def find_high_error_processes(series: DataFrame, max_error: float) -> DataFrame:
    """Return processes whose WAPE (total absolute error / total absolute fact) exceeds the max."""
    grouped = filter_scored_hours(series).groupBy("series_id")
    has_high_error = F.expr("sum(abs(fact - predict))") > max_error * F.expr(
        "sum(abs(fact))"
    )
    return (
        grouped.agg(has_high_error.alias("is_bad")).filter("is_bad").select("series_id")
    )


def live_horizon_scores(series: DataFrame) -> DataFrame:
    """Score each monthly model by hour of day over its month in production."""
    hours = filter_scored_hours(series).withColumns(
        {"version": _month_start(), "horizon": F.hour("ts")}
    )
    version = F.col("version")
    return pooled_scores(hours, ["series_id", "version", "horizon"]).withColumns(
        {"model_name": model_name(version), **model_periods(version)}
    )


def monthly_accuracy(series: DataFrame) -> DataFrame:
    """Compute coverage, bias and unrounded errors of stored forecasts per process and month."""
    return (
        series.filter("fact IS NOT NULL")
        .groupBy("series_id", _month_start().alias("month_start"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count("predict").alias("n_scored"),
            F.expr("avg(predict - fact) AS bias"),
            F.expr("avg(abs(predict - fact)) AS mae"),
            F.expr("avg((predict - fact) * (predict - fact)) AS mse"),
            F.avg(relative_error(F.col("fact"), F.col("predict"))).alias("mape"),
        )
    )


def skill_against_naive(
    series: DataFrame, block_hours: int = _SKILL_BLOCK_HOURS
) -> DataFrame:
    """Compare the MAE of stored forecasts with the daily and weekly seasonal naive baselines.

    Only hours with all three forecasts are scored, and ties go to the simpler forecast. Each
    window partition covers about a year plus the preceding week.
    """
    max_lag = max(_NAIVE_LAGS.values())
    blocks_sql = f"sequence(floor(hour / {block_hours}), floor((hour + {max_lag}) / {block_hours}))"
    window = Window.partitionBy("series_id", "block").orderBy("hour")
    baselines = {
        name: F.max("fact").over(window.rangeBetween(-lag, -lag))
        for name, lag in _NAIVE_LAGS.items()
    }
    hours = (
        series.filter("fact IS NOT NULL")
        .select(
            "series_id",
            to_epoch_hours().alias("hour"),
            "fact",
            F.col("predict").alias("model"),
        )
        .withColumn("block", F.explode(F.expr(blocks_sql)))
        .withColumns(baselines)
        .filter(f"floor(hour / {block_hours}) = block")
        .dropna(subset=["model", *baselines])
    )
    mae_aggs = [
        F.expr(f"avg(abs(fact - {name})) AS mae_{name}")
        for name in ("model", *baselines)
    ]
    winner_sql = """CASE least(mae_model, mae_yesterday, mae_last_week)
        WHEN mae_yesterday THEN 'yesterday' WHEN mae_last_week THEN 'last_week' ELSE 'model' END"""
    scores = hours.groupBy("series_id").agg(F.count("*").alias("n"), *mae_aggs)
    return scores.withColumn("winner", F.expr(winner_sql))


def _explode_forecast_hours(
    forecasts: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    flagged = forecasts.withColumn("is_whole", F.forall("predictions", F.isnotnull))
    hours = flatten_horizons(
        flagged, [*keep_cols, "is_whole"], fact="actuals", predict="predictions"
    )
    return hours.withColumn("predict", F.when(F.col("is_whole"), F.col("predict")))


def _sum_squared_deviations() -> Column:
    """Compute the scored facts' sum of squared deviations from their mean in a single pass.

    A running mean loses precision on large, nearly equal values. To avoid this, they are centred
    on the nearest point of two offset grids; on at least one grid, all share the same point.
    """
    fact = F.col("fact")
    scaled = F.col("fact") / _CENTRING_STEP
    centred = (
        fact - _CENTRING_STEP * (F.rint(scaled - offset) + offset)
        for offset in (0, 0.5)
    )
    has_small_range = F.max(fact) - F.min(fact) < _CENTRING_STEP / 4
    return F.when(
        has_small_range & (F.min(F.abs(fact)) > _CENTRING_STEP),
        F.least(*(F.regr_sxx("predict", value) for value in centred)),
    ).otherwise(F.regr_sxx("predict", fact))


def _error_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.count("predict").alias("scored"),
        F.expr("sum(abs(fact - predict)) AS absolute"),
        F.expr("sum((fact - predict) * (fact - predict)) AS squared"),
        F.sum(relative_error(F.col("fact"), F.col("predict"))).alias("relative"),
    ]


def _round_scores(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return scores.withColumns({name: round_score(F.col(name)) for name in metrics})


def _month_start() -> Column:
    return F.trunc(F.to_date("ts"), "month")
