"""Seasonal profiles, outlier replacement and the Box-Cox transform."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.boxcox import boxcox, inverse_boxcox
from hourcast.functions.clock import Period, month_start
from hourcast.functions.numeric import to_count
from hourcast.operators import outliers
from hourcast.operators.boxcox import fit_boxcox, fit_shift
from hourcast.operators.calendar import build_weekend_calendar
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.volumes import count_per_hour, fill_empty_hours
from hourcast.plans.artifacts import publish_profile, read_versions
from hourcast.queries.snapshot import AS_OF, Snapshot
from hourcast.session import run_concurrently
from hourcast.settings import OutlierRule

_CLEANED_COLUMNS = ("series_id", "ts", "fact", "is_outlier", "fact_clean")

# One lambda for each branch of the Box-Cox transform.
BOXCOX_LAMBDAS = {"negative": -0.5, "log": 0.0, "positive": 0.5}


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume statistics per process, day type, month and hour, with exact quantiles."""
    snapshot = Snapshot(spark, data_dir)
    return outliers.fit_seasonal_profile(snapshot.facts(), snapshot.calendar())


def versioned_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the last three monthly profiles, then read the older two and next month's.

    Next month's version does not exist; it is reported as missing, with no fallback to another.
    """
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    publish = partial(publish_profile, snapshot.series(), snapshot.calendar(), store)
    run_concurrently(
        spark, *(partial(publish, month_start(as_of, n)) for n in (-2, -1, 0))
    )
    profiles = read_versions(
        store.profiles, [month_start(as_of, n) for n in (-2, -1, 1)]
    )
    stat_columns = ("fact_count", "fact_q25", "fact_median", "fact_q75")
    return profiles.select("version", "series_id", *OutlierRule.group_by, *stat_columns)


def profile_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample sizes of the groups used to compute each process's outlier bounds."""
    snapshot = Snapshot(spark, data_dir)
    return outliers.profile_support(snapshot.facts(), snapshot.calendar())


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per process flagged by each of four candidate outlier rules."""
    snapshot = Snapshot(spark, data_dir)
    return outliers.build_outlier_report(snapshot.facts(), snapshot.calendar())


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outliers in the full history with the median of their seasonal group."""
    snapshot = Snapshot(spark, data_dir)
    return outliers.clean_outliers(snapshot.facts(), snapshot.calendar()).select(
        *_CLEANED_COLUMNS
    )


def clean_outliers_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full history using custom group keys, tighter IQR bounds and mean imputation."""
    rule = OutlierRule(
        group_by=("quarter", "weekday", "hour"), width=1.2, statistic="mean"
    )
    return outliers.clean_outliers(
        Snapshot(spark, data_dir).facts(), None, rule
    ).select(*_CLEANED_COLUMNS)


def clean_outliers_past_years(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replace outliers in previous years; flag the current year's without replacing them."""
    snapshot = Snapshot(spark, data_dir, as_of)
    cleaned = outliers.clean_outliers(
        snapshot.facts(), snapshot.calendar(), spare_year=as_of.year
    )
    return cleaned.select(*_CLEANED_COLUMNS)


def clean_outliers_frozen(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean facts since the start of last month using the profile version from that date."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    version = snapshot.last_month
    publish_profile(snapshot.series(), snapshot.calendar(), store, version)
    cleaned = outliers.clean_with_profile(
        snapshot.facts(Period.since(version)),
        snapshot.calendar(),
        read_versions(store.profiles, [version]),
    )
    return cleaned.selectExpr(
        "series_id", "ts", "fact", "verdict != 'unseen' AS has_profile", "fact_clean"
    )


def events_to_clean_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate a raw event log into gap-filled, cleaned hourly counts per event type.

    The log has no calendar, so non-working days are weekends and January 1-2 of the current year.
    """
    events = Snapshot(spark, data_dir).table("events").filter("event_type IS NOT NULL")
    hourly_counts = fill_empty_hours(
        count_per_hour(events.withColumnRenamed("event_type", "series_id"))
    )
    calendar = build_weekend_calendar(
        hourly_counts, holidays=[date(as_of.year, 1, 1), date(as_of.year, 1, 2)]
    )
    return outliers.clean_outliers(hourly_counts, calendar).selectExpr(
        "series_id", "ts", "weekend", "fact", "CAST(fact_clean AS BIGINT) AS fact_clean"
    )


def boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shift and maximum-likelihood Box-Cox lambda for each process."""
    boxcox_params = fit_boxcox(Snapshot(spark, data_dir).facts())
    return boxcox_params.select("series_id", "n", "const", "is_constant", "best_lambda")


def boxcox_apply(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply Box-Cox to all facts with three lambdas, using a shift fitted on previous months."""
    snapshot = Snapshot(spark, data_dir, as_of)
    shifts = materialize_with_join_hint(
        fit_shift(snapshot.facts(Period.before(snapshot.this_month)))
    )
    transforms = [
        boxcox(F.col("fact"), F.col("const"), lmbda).alias(f"y_{name}")
        for name, lmbda in BOXCOX_LAMBDAS.items()
    ]
    return (
        snapshot.facts()
        .join(shifts, "series_id")
        .select("series_id", "ts", "const", *transforms)
    )


def inverse_transform_outputs(outputs: DataFrame, const: float) -> DataFrame:
    """Replace model output `y` with its inverse-transformed volume for each of `BOXCOX_LAMBDAS`.

    `rounded_positive` uses half-even rounding instead of flooring, for comparison.
    """
    inverses = {
        name: inverse_boxcox(F.col("y"), const, lmbda)
        for name, lmbda in BOXCOX_LAMBDAS.items()
    }
    counts = {f"count_{name}": to_count(inverse) for name, inverse in inverses.items()}
    counts["rounded_positive"] = to_count(inverses["positive"], "half_even")
    return outputs.withColumns(counts).drop("y")
