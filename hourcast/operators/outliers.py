"""Seasonal profiles, and outlier detection and replacement within seasonal groups.

Quantiles are exact and linearly interpolated. A group holds one process's comparable hours, so
its size is bounded by the calendar regardless of raw data volume: at most 31 facts a year by
default. Coarser groups, such as all working days, cover much of a series and are never collected
into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.numeric import round_score, round_to_integer
from hourcast.operators.calendar import with_calendar
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.quantiles import exact_quantiles
from hourcast.operators.series import value_frequencies
from hourcast.session import materialize
from hourcast.settings import (
    BY_SERIES,
    PROFILE_QUANTILES,
    PROFILE_STATISTICS,
    OutlierRule,
)

PROFILE_COLUMNS = tuple(f"fact_{name}" for name in PROFILE_STATISTICS)

_REPORTED_WIDTHS = (1.5, 1.2)
_REPORTED_QUANTILE_BANDS = (("q1", "q99"), ("q2", "q98"))

# Grouping by any of these limits a group to one year of facts, or to a few hundred per year.
_FINE_GRAINED_FIELDS = frozenset({"year", "week", "hour"})


def fit_seasonal_profile(
    facts: DataFrame,
    calendar: DataFrame | None,
    group_by: Sequence[str] = OutlierRule.group_by,
    keys: Sequence[str] = BY_SERIES,
) -> DataFrame:
    """Compute the count, mean and quantiles of each seasonal group."""
    group_cols = [*keys, *group_by]
    enriched = with_calendar(facts, calendar, group_by)
    if not is_fine_grained(group_cols):
        return _fit_coarse_profile(enriched, group_cols)
    # Exact quantiles need every value, so aggregating before the shuffle would save nothing.
    return (
        enriched.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("fact").alias("fact_count"),
            F.avg("fact").alias("fact_mean"),
            F.percentile("fact", list(PROFILE_QUANTILES.values())).alias("quantiles"),
        )
        .withColumns(_quantile_columns(PROFILE_QUANTILES))
        .drop("quantiles")
    )


def clean_outliers(
    facts: DataFrame,
    calendar: DataFrame | None,
    rule: OutlierRule = OutlierRule(),
    keys: Sequence[str] = BY_SERIES,
    fit_on: Column | None = None,
    spare_year: int | None = None,
) -> DataFrame:
    """Detect and replace outliers within each seasonal group, in one shuffle.

    Adds `verdict` (`low`, `normal`, `high` or `unseen`), `is_outlier` and `fact_clean`. If
    `fit_on` is given, group statistics are computed only from rows matching that predicate.
    Outliers in `spare_year` are flagged but not replaced.
    """
    enriched = with_calendar(facts, calendar, rule.group_by)
    statistics = {"q25", "q75", rule.statistic}
    df = _with_group_statistics(enriched, [*keys, *rule.group_by], statistics, fit_on)
    return _apply_outlier_rule(df, rule, spare_year, enriched.columns)


def clean_and_profile(
    facts: DataFrame, calendar: DataFrame | None, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Combine `clean_outliers` and `fit_seasonal_profile` in one shuffle for fine-grained groups.

    The earliest row of each group holds the grouping fields and statistics in a `profile` struct.
    """
    enriched = with_calendar(facts, calendar, rule.group_by)
    group_cols = ["series_id", *rule.group_by]
    is_earliest = F.col("ts") == F.min("ts").over(Window.partitionBy(*group_cols))
    profile = F.when(F.col("is_earliest"), F.struct(*rule.group_by, *PROFILE_COLUMNS))
    df = _with_group_statistics(
        enriched, group_cols, set(PROFILE_QUANTILES), is_earliest=is_earliest
    )
    return _apply_outlier_rule(
        df.withColumn("profile", profile), rule, None, [*enriched.columns, "profile"]
    )


def is_fine_grained(group_by: Sequence[str]) -> bool:
    """Return whether grouping by these fields keeps every group small enough for one task."""
    return not _FINE_GRAINED_FIELDS.isdisjoint(group_by)


def clean_with_profile(
    facts: DataFrame,
    calendar: DataFrame | None,
    profile: DataFrame,
    rule: OutlierRule = OutlierRule(),
) -> DataFrame:
    """Clean batch or streaming facts like `clean_outliers`, using a previously fitted profile."""
    enriched = with_calendar(facts, calendar, rule.group_by)
    join_keys = ["series_id", *rule.group_by]
    joined = enriched.join(
        profile.select(*join_keys, *PROFILE_COLUMNS), join_keys, "left"
    )
    return _apply_outlier_rule(joined, rule, None, enriched.columns)


def profile_support(
    facts: DataFrame,
    calendar: DataFrame | None,
    group_by: Sequence[str] = OutlierRule.group_by,
) -> DataFrame:
    """Count each process's facts by the size of their seasonal group."""
    return (
        with_calendar(facts, calendar, group_by)
        .groupBy("series_id", *group_by)
        .agg(F.count("*").alias("fact_count"))
        .groupBy("series_id", "fact_count")
        .agg(F.sum("fact_count").alias("n_rows"))
    )


def build_outlier_report(
    facts: DataFrame,
    calendar: DataFrame | None,
    group_by: Sequence[str] = OutlierRule.group_by,
) -> DataFrame:
    """Count the facts strictly outside each of four candidate bands, per process."""
    bands = {
        f"iqr_{multiplier}": _iqr_fences(multiplier) for multiplier in _REPORTED_WIDTHS
    }
    for low, high in _REPORTED_QUANTILE_BANDS:
        bands[f"{low}_{high}"] = F.col(f"fact_{low}"), F.col(f"fact_{high}")
    enriched = with_calendar(facts, calendar, group_by)
    fact = F.col("fact")
    outlier_counts = [
        F.count_if(~fact.between(*band)).alias(name) for name, band in bands.items()
    ]
    return (
        _with_group_statistics(
            enriched, ["series_id", *group_by], set(PROFILE_QUANTILES)
        )
        .groupBy("series_id")
        .agg(F.count("*").alias("n_rows"), *outlier_counts)
        .unpivot(["series_id", "n_rows"], None, "band", "n_outliers")
        .select("series_id", "band", "n_rows", "n_outliers")
        .withColumn("outlier_pct", round_score(F.expr("n_outliers / n_rows * 100")))
    )


def _fit_coarse_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = materialize(value_frequencies(df, group_cols))
    means = counts.groupBy(*group_cols).agg(
        F.expr("sum(weight * double(fact)) / sum(weight) AS mean")
    )
    return (
        exact_quantiles(counts, PROFILE_QUANTILES, group_cols)
        .withColumnRenamed("n", "count")
        .join(means, list(group_cols))
        .selectExpr(
            *group_cols, *(f"{name} AS fact_{name}" for name in PROFILE_STATISTICS)
        )
    )


def _with_group_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    statistics: set[str],
    fit_on: Column | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Add group statistics and `extra_cols`. Columns over the same window need no extra pass."""
    if not is_fine_grained(group_cols):
        profile = _fit_coarse_profile(
            df if fit_on is None else df.filter(fit_on), group_cols
        )
        return df.join(
            materialize_with_join_hint(profile), list(group_cols), "left"
        ).withColumns(extra_cols)
    window = Window.partitionBy(*group_cols)
    value = F.col("fact") if fit_on is None else F.when(fit_on, F.col("fact"))
    quantiles = {name: p for name, p in PROFILE_QUANTILES.items() if name in statistics}
    return df.withColumns(
        {
            **extra_cols,
            "fact_count": F.count(value).over(window),
            "fact_mean": F.avg(value).over(window),
            "quantiles": F.percentile(value, list(quantiles.values())).over(window),
        }
    ).withColumns(_quantile_columns(quantiles))


def _quantile_columns(names: Sequence[str]) -> dict[str, Column]:
    return {
        f"fact_{name}": F.expr(f"quantiles[{index}]")
        for index, name in enumerate(names)
    }


def _iqr_fences(multiplier: float) -> tuple[Column, Column]:
    margin = F.expr("fact_q75 - fact_q25") * multiplier
    return F.col("fact_q25") - margin, F.col("fact_q75") + margin


def _apply_outlier_rule(
    df: DataFrame, rule: OutlierRule, spare_year: int | None, keep_cols: Sequence[str]
) -> DataFrame:
    fact = F.col("fact")
    low, high = _iqr_fences(rule.width)
    label = (
        F.when(low.isNull(), "unseen")
        .when(fact < low, "low")
        .when(fact > high, "high")
        .otherwise("normal")
    )
    is_outlier = F.coalesce((fact < low) | (fact > high), F.lit(False))
    should_replace = (
        is_outlier if spare_year is None else is_outlier & (F.year("ts") != spare_year)
    )
    replacement = round_to_integer(F.col(f"fact_{rule.statistic}"))
    return df.select(
        *keep_cols,
        label.alias("verdict"),
        is_outlier.alias("is_outlier"),
        F.when(should_replace, replacement).otherwise(fact).alias("fact_clean"),
    )
