"""One distributed model for all processes, including those with too little history for their own.

Process volumes span twelve orders of magnitude, so each volume is normalized to its log ratio to
the typical volume of the hours before the origin. The horizon is a feature, which lets a
single-output learner predict a whole day.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.numeric import array_mean, to_count
from hourcast.models.binned_trees import BinnedTrees
from hourcast.operators.series import flatten_horizons
from hourcast.settings import BoostingParams

POOLED_BOOSTING = BoostingParams(
    tree_depth=8, iterations=5, learning_rate=0.3, min_leaf_rows=20
)

# About a million hourly rows, far more than the histogram counts a task emits per tree level.
ORIGINS_PER_TASK = 40_000

_ORIGIN_KEY = ("series_id", "origin")
_CALENDAR_FIELDS = ("weekend", "month", "weekday")

# Periods of the previous day whose means are features, as (most recent lag, number of lags).
_DAY_PARTS = {
    "evening": (1, 4),
    "afternoon": (5, 6),
    "morning": (11, 7),
    "night": (18, 7),
}

_VOLUME_FEATURES = ("level", "same_hour", "nearby_hours", *_DAY_PARTS)


def fit_pooled(
    matrix: DataFrame, boosting: BoostingParams = POOLED_BOOSTING
) -> BinnedTrees:
    """Train on every row of a matrix with 24 lags and 24 horizons.

    The row count only determines the number of partitions, which does not affect the model.
    """
    n_origins = matrix.count()
    if not n_origins:
        raise ValueError("no process has a complete day to train on")
    n_cores = matrix.sparkSession.sparkContext.defaultParallelism
    partitioned = matrix.repartition(
        max(math.ceil(n_origins / ORIGINS_PER_TASK), n_cores), *_ORIGIN_KEY
    )
    examples = _build_examples(partitioned).selectExpr(
        "xxhash64(series_id, ts) AS lot",
        "bins",
        "log1p(greatest(fact, 0)) - level AS label",
    )
    return BinnedTrees.fit(examples, boosting)


def predict_pooled(matrix: DataFrame, model: BinnedTrees) -> DataFrame:
    """Return one row per origin and hour, with its `fact` and a non-negative integer `predict`."""
    volume = F.expm1(model.predict(F.col("bins")) + F.col("level"))
    predictions = _build_examples(matrix).select(
        "series_id", "ts", "fact", volume.alias("predict")
    )
    return predictions.withColumn("predict", to_count(F.col("predict")))


def _with_lag_summaries(matrix: DataFrame) -> DataFrame:
    level = F.col("level")
    return (
        matrix.withColumn(
            "logs", F.expr("transform(lags, lag -> log1p(greatest(lag, 0)))")
        )
        .withColumn("level", array_mean("logs"))
        .withColumns(
            {
                name: array_mean(F.slice("logs", *lag_slice)) - level
                for name, lag_slice in _DAY_PARTS.items()
            }
        )
        .drop("lags")
    )


def _build_examples(matrix: DataFrame) -> DataFrame:
    prev_hour, same_hour, next_hour = (
        f"logs[pmod({23 + offset} - horizon, 24)]" for offset in (1, 0, -1)
    )
    # The median of three adjacent hours is robust to a single spike.
    median = f"greatest(least({prev_hour}, {next_hour}), least(greatest({prev_hour}, {next_hour}), {same_hour}))"
    passthrough_cols = ["series_id", *_CALENDAR_FIELDS, "logs", "level", *_DAY_PARTS]
    hourly_df = flatten_horizons(
        _with_lag_summaries(matrix), passthrough_cols, fact="targets"
    ).selectExpr(
        "*", f"{same_hour} - level AS same_hour", f"{median} - level AS nearby_hours"
    )
    bins = F.array(*_CALENDAR_FIELDS, "horizon", *map(_bin_index, _VOLUME_FEATURES))
    return hourly_df.select("series_id", "ts", "fact", "level", bins.alias("bins"))


def _bin_index(logarithm: str) -> Column:
    """Map a log-scale column to one of fewer than 200 fixed bins.

    The bin width is about 0.01 near zero and about a tenth of the value far from zero.
    """
    return F.rint(10 * F.asinh(8 * F.col(logarithm))).cast("int")
