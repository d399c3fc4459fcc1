"""Outlier detection, scoring and forecasting on a stream of hourly facts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions.clock import Period, midnight, month_start
from hourcast.operators.calendar import with_calendar
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.metrics import with_origin_scores
from hourcast.operators.outliers import clean_with_profile
from hourcast.operators.series import flatten_horizons, get_recorded_facts
from hourcast.plans.artifacts import Artifacts, find_missing_versions, read_versions
from hourcast.settings import OutlierRule
from hourcast.sources.store import Store
from hourcast.streaming.days import aggregate_complete_days
from hourcast.streaming.sinks import start_foreach_batch


def stream_verdicts(
    series: DataFrame,
    calendar: DataFrame,
    store: Store,
    version: date,
    rule: OutlierRule = OutlierRule(),
    every: str | None = None,
) -> StreamingQuery:
    """Detect outliers in the facts from `version` onward using that version's stored profile.

    Uses the profile saved with the version's models, or the one from `publish_profile` if it has
    no models. A redelivered hour overwrites its verdict; duplicates within a micro-batch resolve
    to the maximum fact.
    """
    if find_missing_versions(store.models, [version]):
        profile = read_versions(store.profiles, [version])
    else:
        profile = Artifacts.load(store, version).profile

    def upsert_verdicts(batch_df: DataFrame, _: int) -> None:
        join_keys = ["series_id", *rule.group_by]
        batch_keys_df = materialize_with_join_hint(
            with_calendar(batch_df, calendar, rule.group_by)
            .select(*join_keys)
            .distinct()
        )
        verdicts_df = clean_with_profile(
            batch_df,
            calendar,
            profile.join(batch_keys_df, join_keys, "left_semi"),
            rule,
        )
        store.verdicts.merge(
            verdicts_df, partitions=store.verdicts.partitions_of(batch_df)
        )

    def deduplicate_hours(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("series_id", "ts").agg(F.max("fact").alias("fact"))

    facts_df = get_recorded_facts(series, Period.since(version))
    return start_foreach_batch(
        facts_df, store, "verdicts", upsert_verdicts, every, reduce=deduplicate_hours
    )


def stream_daily_scores(
    series: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Compute each process's daily score once every hour of the day has a fact and a forecast.

    A redelivered day overwrites its score.
    """

    def upsert_scores(scores_df: DataFrame, _: int) -> None:
        store.daily_scores.merge(
            scores_df, partitions=store.daily_scores.partitions_of(scores_df)
        )

    complete_days_df = aggregate_complete_days(
        series, ["fact", "predict"]
    ).withColumnsRenamed({"fact": "actuals", "predict": "predictions"})
    return start_foreach_batch(
        complete_days_df,
        store,
        "scores",
        upsert_scores,
        every,
        reduce=with_origin_scores,
    )


def stream_forecasts(
    series: DataFrame,
    calendar: DataFrame,
    store: Store,
    version: date,
    every: str | None = None,
) -> StreamingQuery:
    """Forecast each day of a version's month once the previous day is complete.

    Results are upserted into `streamed_forecasts`.
    """
    input_period = Period(midnight(version), midnight(month_start(version, 1))).moved(
        -24, -24
    )
    artifacts = Artifacts.load(store, version).for_period(input_period)
    shape = artifacts.recipe.shape
    if (shape.history_hours, shape.horizons, shape.origin_hour) != (24, 24, 0):
        raise ValueError(
            "streaming needs a version that forecasts a day from the day before"
        )

    def upsert_forecasts(batch_df: DataFrame, _: int) -> None:
        facts_df = flatten_horizons(batch_df, ["series_id"], fact="fact")
        batch_artifacts = artifacts.for_processes(batch_df)
        matrix = batch_artifacts.matrix(facts_df, calendar, with_targets=False)
        forecasts_df = batch_artifacts.forecast(matrix)
        hourly_df = flatten_horizons(
            forecasts_df,
            ["series_id", "origin"],
            predict="predictions",
            fact_day_before="recorded",
        )
        store.streamed_forecasts.merge(hourly_df)

    complete_days_df = aggregate_complete_days(
        get_recorded_facts(series, input_period), ["fact"]
    )
    return start_foreach_batch(
        complete_days_df, store, f"forecasts-{version}", upsert_forecasts, every
    )
