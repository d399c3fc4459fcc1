"""Build one row per forecast origin, with features from its history and targets per horizon."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import add_hours, to_epoch_hours, from_epoch_hours
from hourcast.functions.numeric import (
    array_mean,
    array_squared_deviations,
    round_score,
    to_count,
)
from hourcast.operators.blocks import HourBlocks
from hourcast.operators.calendar import with_calendar
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.series import flatten_horizons
from hourcast.session import materialize
from hourcast.settings import BY_SERIES, ForecastSpec

SPLITS = ("train", "test")

# The values that each cyclic calendar field can take.
_CATEGORY_LEVELS = {
    "weekend": range(2),
    "quarter": range(1, 5),
    "month": range(1, 13),
    "week": range(1, 54),
    "weekday": range(7),
    "hour": range(24),
}


def build_origin_windows(
    df: DataFrame,
    spec: ForecastSpec,
    values: Sequence[str] = ("fact",),
    keys: Sequence[str] = BY_SERIES,
) -> DataFrame:
    """Return each complete origin for `spec`, with its window of hourly `values` as arrays."""
    return HourBlocks.pack(df, spec, values, keys).windows()


def find_complete_origins(
    facts: DataFrame, spec: ForecastSpec = ForecastSpec()
) -> DataFrame:
    """Return origins with no missing hours. Uses only daily counts if `spec` spans whole days."""
    if spec.origin_hour is None or spec.history_hours % 24 or spec.horizons % 24:
        return build_origin_windows(facts, spec, values=())
    history_days = spec.history_hours // 24
    horizon_days = spec.horizons // 24
    return (
        facts.groupBy(
            "series_id",
            F.floor((to_epoch_hours() - spec.origin_hour) / 24).alias("day"),
        )
        .count()
        .filter("count = 24")
        .selectExpr(
            "series_id",
            f"explode(sequence(day - {horizon_days} + 1, day + {history_days})) AS day",
        )
        .groupBy("series_id", "day")
        .count()
        .filter(f"count = {history_days + horizon_days}")
        .select(
            "series_id",
            from_epoch_hours(F.col("day") * 24 + spec.origin_hour).alias("origin"),
        )
    )


def horizon_values(window: Column | str, spec: ForecastSpec) -> Column:
    """Slice the forecast horizon from `window`, starting at the origin."""
    return F.slice(window, spec.history_hours + 1, spec.horizons)


def with_features(
    windows: DataFrame,
    calendar: DataFrame | None,
    spec: ForecastSpec,
    window: str = "fact",
) -> DataFrame:
    """Replace the `window` column with calendar fields, rolling statistics, `lags` and `targets`.

    `lags` starts at the hour before the origin, and `targets` starts at the origin hour.
    """

    def slice_history(hours: int) -> Column:
        return F.slice(window, spec.history_hours - hours + 1, hours)

    columns = {}
    if spec.rolling_columns:
        rolling_values = slice_history(spec.rolling)
        columns["rolling_mean"] = array_mean(rolling_values)
        columns["rolling_std"] = F.sqrt(
            array_squared_deviations(rolling_values) / (spec.rolling - 1)
        )
    columns["lags"] = F.reverse(slice_history(spec.lags))
    columns["targets"] = horizon_values(window, spec)
    enriched = with_calendar(windows, calendar, spec.calendar, ts="origin")
    return enriched.withColumns(columns).drop(window)


def build_supervised_matrix(
    facts: DataFrame, calendar: DataFrame | None, spec: ForecastSpec = ForecastSpec()
) -> DataFrame:
    """Build features and targets for every complete origin from the untransformed facts."""
    return with_features(build_origin_windows(facts, spec), calendar, spec)


def as_scalar_columns(
    matrix: DataFrame, spec: ForecastSpec = ForecastSpec()
) -> DataFrame:
    """Flatten the arrays into `lag_1`, ... and `fact_0`, ..., for tools that need flat tables."""
    lags = [f"lags[{index}] AS lag_{index + 1}" for index in range(spec.lags)]
    targets = [f"targets[{index}] AS fact_{index}" for index in range(spec.horizons)]
    return matrix.selectExpr("*", *lags, *targets).drop("lags", "targets")


def build_next_origin_features(
    facts: DataFrame, calendar: DataFrame | None, spec: ForecastSpec = ForecastSpec()
) -> DataFrame:
    """Build features for each process's latest origin with a complete history."""
    spec = replace(spec, horizons=0)
    latest_origins = (
        find_complete_origins(facts, spec)
        .groupBy("series_id")
        .agg(F.max("origin").alias("next"))
    )
    hours_before = to_epoch_hours("next") - to_epoch_hours()
    recent_facts = facts.join(
        materialize_with_join_hint(latest_origins), "series_id"
    ).filter(hours_before.between(1, spec.history_hours))
    return build_supervised_matrix(recent_facts, calendar, spec).drop("targets")


def naive_forecast(facts: DataFrame) -> DataFrame:
    """Use each process's latest complete day as the following day's forecast, as integer counts."""
    latest_features = build_next_origin_features(facts, None, ForecastSpec(calendar=()))
    predictions = flatten_horizons(
        latest_features.withColumn("yesterday", F.reverse("lags")),
        ["series_id"],
        predict="yesterday",
    )
    return predictions.select(
        "series_id", "ts", to_count(F.col("predict")).alias("predict")
    )


def feature_vector(spec: ForecastSpec) -> Column:
    """Assemble all features into one array, one-hot encoding the categorical fields."""
    feature_exprs = []
    for name in (*spec.calendar, *spec.rolling_columns):
        is_categorical = name in spec.categorical
        feature_exprs += (
            [f"{name} = {level}" for level in _CATEGORY_LEVELS[name]]
            if is_categorical
            else [name]
        )
    cast_exprs = ", ".join(f"CAST({expr} AS DOUBLE)" for expr in feature_exprs)
    return F.expr(f"concat(array({cast_exprs}), lags)")


def with_split(origins: DataFrame, split_at: Column, horizons: int = 24) -> DataFrame:
    """Add `split`: `test` at or after `split_at`, `train` if every target hour is before it.

    Origins whose targets span the split would leak test hours into training, so they are dropped.
    """
    origin = F.col("origin")
    split = F.when(origin >= split_at, "test").when(
        add_hours(origin, horizons - 1) < split_at, "train"
    )
    return origins.withColumn("split", split).filter("split IS NOT NULL")


def summarize_splits(origins: DataFrame) -> DataFrame:
    """Return the count, range and share of origins per process and split, even for empty splits."""
    split_aggs = [
        f"""('{split}' AS split,
             count_if(split = '{split}') AS n_origins,
             min(origin) FILTER (WHERE split = '{split}') AS first_origin,
             max(origin) FILTER (WHERE split = '{split}') AS last_origin)"""
        for split in SPLITS
    ]
    return (
        origins.groupBy("series_id")
        .agg(
            F.count("*").alias("total"),
            F.array(*map(F.expr, split_aggs)).alias("splits"),
        )
        .select("series_id", "total", F.inline("splits"))
        .withColumn("share_pct", round_score(F.expr("n_origins / total * 100")))
        .drop("total")
    )


def encode_categories(origins: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Ordinal-encode calendar fields using the distinct values in each process's training origins.

    Adds `<field>_levels`, the number of distinct values, and `<field>_code`, the value's zero-based
    rank among them. Values unseen in training get a code equal to `<field>_levels`.
    """
    origins = materialize(origins)
    category_aggs = [
        f"sort_array(collect_set(IF(split = 'train', {name}, NULL))) AS {name}_seen"
        for name in fields
    ]
    train_categories = materialize_with_join_hint(
        origins.groupBy("series_id").agg(*map(F.expr, category_aggs))
    )
    levels = [f"size({name}_seen) AS {name}_levels" for name in fields]
    codes = [
        f"CAST(array_position(array_append({name}_seen, {name}), {name}) - 1 AS INT) AS {name}_code"
        for name in fields
    ]
    return origins.join(train_categories, "series_id").selectExpr(
        *origins.columns, *levels, *codes
    )
