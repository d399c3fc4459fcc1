"""Preprocessing pipeline: outlier cleaning, Box-Cox transform, features and inverse transform.

Training and inference share `build_model_matrix` and `with_volumes` to avoid training/serving
skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.boxcox import boxcox, inverse_boxcox
from hourcast.functions.clock import Period
from hourcast.functions.numeric import to_count
from hourcast.operators.blocks import HourBlocks
from hourcast.operators.boxcox import BOXCOX_PARAMETERS, fit_boxcox
from hourcast.operators.features import horizon_values, with_features
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import (
    CHUNK_ROWS,
    ROWS_PER_TASK,
    dealt,
    count_longest_and_total,
)
from hourcast.operators.outliers import (
    is_fine_grained,
    clean_and_profile,
    clean_outliers,
    clean_with_profile,
    fit_seasonal_profile,
)
from hourcast.operators.series import get_recorded_facts
from hourcast.settings import BY_SERIES, ForecastSpec, Recipe

# Added before flooring so that floating-point error in the Box-Cox round trip cannot turn n into n - 1.
_ROUND_TRIP_TOLERANCE = 1e-6

# Broadcast threshold for a profile, in rows (one per group); about 30 MB.
_PROFILE_ROWS = 200_000


def prepare(
    facts: DataFrame,
    calendar: DataFrame,
    recipe: Recipe,
    keys: Sequence[str] = BY_SERIES,
    fit_on: Column | None = None,
) -> DataFrame:
    """Fit outlier cleaning and the Box-Cox transform on `facts`, and return the model matrix.

    If `fit_on` is given, both are fitted only on matching rows and then applied to all rows.
    """
    if recipe.clean:
        facts = clean_outliers(facts, calendar, recipe.outliers, keys, fit_on)
    return fit_transform(
        pack_cleaned(facts, recipe.shape, keys).materialized(), calendar, fit_on
    )


def prepare_with_profile(
    series: DataFrame, period: Period, calendar: DataFrame, recipe: Recipe
) -> tuple[DataFrame, DataFrame]:
    """Return the model matrix for `period`, as in `prepare`, and the profile used for cleaning."""
    rule = recipe.outliers
    if recipe.clean and is_fine_grained(rule.group_by):
        # A fine-grained profile has one row per few facts, so joining it would add another shuffle.
        cleaned = clean_and_profile(
            get_training_history(series, period, recipe), calendar, rule
        )
        blocks = pack_cleaned(cleaned, recipe.shape, notes=["profile"]).materialized()
        profile = blocks.packed.select("series_id", F.inline("profile"))
        return fit_transform(blocks, calendar), profile
    facts = get_recorded_facts(series, period)
    profile = materialize_with_join_hint(
        fit_seasonal_profile(facts, calendar, rule.group_by), _PROFILE_ROWS
    )
    if recipe.clean:
        facts = clean_with_profile(facts, calendar, profile, rule)
    return (
        fit_transform(pack_cleaned(facts, recipe.shape).materialized(), calendar),
        profile,
    )


def get_training_history(
    series: DataFrame, period: Period, recipe: Recipe, by_month: bool = False
) -> DataFrame:
    """Return the facts in `period`, partitioned so cleaning in `prepare` needs no extra shuffle.

    Series of up to a few years each stay in one partition, so packing them into blocks needs no
    shuffle either. Month is added to the partition key if any series is longer or `by_month` is
    set. For large inputs, the partition count is derived from the row count to avoid sort spills.
    """
    facts = get_recorded_facts(series, period)
    if recipe.clean and "month" in recipe.outliers.group_by:
        max_series_rows, n_rows = count_longest_and_total(facts)
        keys = (
            (*BY_SERIES, F.month("ts"))
            if by_month or max_series_rows > CHUNK_ROWS
            else BY_SERIES
        )
        return (
            dealt(facts, n_rows, *keys)
            if n_rows > ROWS_PER_TASK
            else facts.repartition(*keys)
        )
    return facts


def pack_cleaned(
    facts: DataFrame,
    shape: ForecastSpec,
    keys: Sequence[str] = BY_SERIES,
    notes: Sequence[str] = (),
) -> HourBlocks:
    """Pack `fact_clean` and `fact` into blocks, defaulting `fact_clean` to `fact` if absent."""
    if "fact_clean" not in facts.columns:
        facts = facts.withColumn("fact_clean", F.col("fact"))
    return HourBlocks.pack(facts, shape, ["fact_clean", "fact"], keys, notes)


def fit_transform(
    blocks: HourBlocks, calendar: DataFrame, fit_on: Column | None = None
) -> DataFrame:
    """Fit Box-Cox parameters on the cleaned blocks and return their model matrix."""
    train_df = blocks.hours() if fit_on is None else blocks.hours().filter(fit_on)
    boxcox_params = fit_boxcox(
        train_df.selectExpr(*blocks.keys, "fact_clean AS fact"), blocks.keys
    )
    return build_model_matrix(
        blocks, calendar, materialize_with_join_hint(boxcox_params)
    )


def build_model_matrix(
    blocks: HourBlocks, calendar: DataFrame, boxcox_params: DataFrame
) -> DataFrame:
    """Build features and targets on the Box-Cox scale for the series in `boxcox_params`.

    Each forecast origin also retains its Box-Cox parameters, its cleaned `actuals` in original
    units, and its full uncleaned window as `recorded`.
    """
    shape, keys = blocks.shape, blocks.keys
    const, lmbda, unit = map(F.col, BOXCOX_PARAMETERS)
    transformed = F.transform(
        "fact_clean", lambda fact: boxcox(fact, const, lmbda, unit)
    )
    windows = (
        blocks.windows()
        .join(boxcox_params.select(*keys, *BOXCOX_PARAMETERS), list(keys))
        .withColumnRenamed("fact", "recorded")
        .withColumns(
            {"actuals": horizon_values("fact_clean", shape), "fact_clean": transformed}
        )
    )
    return with_features(windows, calendar, shape, window="fact_clean")


def with_volumes(forecasts: DataFrame, rounding: str = "floor") -> DataFrame:
    """Inverse-transform `predictions` from the Box-Cox scale to non-negative integer volumes."""
    const, lmbda, unit = map(F.col, BOXCOX_PARAMETERS)
    tolerance = _ROUND_TRIP_TOLERANCE if rounding == "floor" else 0.0
    original_scale = F.transform(
        "predictions", lambda y: inverse_boxcox(y, const, lmbda, unit)
    )
    volumes = F.transform(
        original_scale, lambda value: to_count(value + tolerance, rounding)
    )
    return forecasts.withColumn("predictions", volumes)
