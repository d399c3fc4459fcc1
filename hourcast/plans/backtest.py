"""Walk-forward backtesting of monthly retraining over the full history."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import ALL_TIME, from_epoch_hours
from hourcast.operators.blocks import HourBlocks
from hourcast.operators.calendar import with_calendar
from hourcast.operators.features import horizon_values, with_split
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import dealt
from hourcast.operators.outliers import is_fine_grained, clean_outliers
from hourcast.operators.series import flatten_horizons, get_recorded_facts
from hourcast.plans.preparation import fit_transform, get_training_history
from hourcast.plans.training import holdout_forecasts
from hourcast.settings import Recipe

_VERSION_KEY = ("series_id", "version")
_MONTH = "trunc(to_date(ts), 'month')"

# Number of consecutive blocks of a process (about four years) colocated in one task.
_STRETCH_BLOCKS = 48

# A block's hours up to the end of the version's month, cleaned using only earlier months' data.
_AS_OF_VERSION_SQL = """transform(
    IF(element_at(points, -1).hour < month_end, points, filter(points, p -> p.hour < month_end)),
    point -> (
        point.hour,
        coalesce(try_element_at(filter(point.cleanings, c -> c.cutoff < version), -1).fact_clean,
                 point.fact) AS fact_clean,
        point.fact))"""


def run_monthly_backtest(
    series: DataFrame, calendar: DataFrame, recipe: Recipe = Recipe()
) -> DataFrame:
    """Simulate monthly retraining and evaluate each version on the month it would have served.

    Each (process, version) is a separate series containing the facts up to the end of that month,
    so all versions run as one job. Fitting uses only data from before the version's start.
    `mae_naive` is the error of a previous-day baseline. Both errors use recorded facts as actuals.
    """
    spec = recipe.shape
    if spec.history_hours < 24 or spec.horizons > 24:
        raise ValueError("a backtest needs a day of lags and at most a day of horizons")
    blocks = _replicate_per_version(get_recorded_facts(series), calendar, recipe)
    keys = blocks.keys
    version_start = F.col("version").cast("timestamp_ntz")
    matrix = fit_transform(blocks, calendar, fit_on=F.col("ts") < version_start)
    matrix = with_split(matrix, version_start, spec.horizons)
    # Training origins are not evaluated, so null out their recorded facts.
    matrix = matrix.withColumn("recorded", F.expr("IF(split = 'test', recorded, NULL)"))

    forecasts = holdout_forecasts(
        matrix, recipe, keys, ("recorded",), test_only=True
    ).withColumns(
        {
            "actuals": horizon_values("recorded", spec),
            "day_before": F.slice("recorded", spec.history_hours - 23, spec.horizons),
        }
    )
    hourly_forecasts = flatten_horizons(
        forecasts,
        [*keys, "n_fitted"],
        predict="predictions",
        fact="actuals",
        naive="day_before",
    )
    return hourly_forecasts.groupBy(*keys).agg(
        F.max("n_fitted").alias("n_train"),
        F.expr("count_if(horizon = 0) AS n_test"),
        F.expr("avg(abs(fact - naive)) AS mae_naive"),
        F.expr("avg(abs(fact - predict)) AS mae"),
    )


def _replicate_per_version(
    facts: DataFrame, calendar: DataFrame, recipe: Recipe
) -> HourBlocks:
    """Replicate each hour block for every version from its month to the process's last month.

    Replicas are generated as the packed blocks are read and are never shuffled or persisted.
    A process's blocks are colocated, so replicas are aggregated in the task that generates them.
    """
    history = _with_cleaned_values(facts, calendar, recipe)
    blocks = HourBlocks.pack(history, recipe.shape, ["fact", "cleanings"])
    block_group = F.floor(F.col("block") / _STRETCH_BLOCKS)
    repartitioned = dealt(blocks.packed, facts.count(), "series_id", block_group)
    blocks = replace(
        blocks, packed=repartitioned.sortWithinPartitions("series_id")
    ).materialized()
    bounds = F.expr(f"add_months(min({_MONTH}), 1) AS first"), F.expr(
        f"max({_MONTH}) AS last"
    )
    version_ranges = materialize_with_join_hint(
        facts.groupBy("series_id").agg(*bounds).filter("first <= last")
    )
    versions_sql = (
        f"explode(sequence(greatest({_MONTH}, first), last, INTERVAL 1 MONTH))"
    )
    replicas = (
        blocks.packed.join(version_ranges, "series_id")
        .withColumn("ts", from_epoch_hours(F.expr("points[0].hour")))
        .withColumn("version", F.expr(versions_sql))
        .withColumn("month_end", F.expr("24 * unix_date(add_months(version, 1))"))
        .selectExpr(
            "series_id",
            "version",
            "block",
            f"explode(array({_AS_OF_VERSION_SQL})) AS points",
        )
    )
    return replace(
        blocks, packed=replicas, values=["fact_clean", "fact"], keys=_VERSION_KEY
    )


def _with_cleaned_values(
    facts: DataFrame, calendar: DataFrame, recipe: Recipe
) -> DataFrame:
    """Add `cleanings`: each fact's cleaned value using group statistics as of each `cutoff` month.

    A group's statistics change only in months that add data to it, once a year by default. Most
    facts are never replaced and have null `cleanings`.
    """
    if not recipe.clean:
        passthrough_sql = f"array(({_MONTH} AS cutoff, fact AS fact_clean))"
        return facts.withColumn("cleanings", F.expr(passthrough_sql))
    rule = recipe.outliers
    history = get_training_history(facts, ALL_TIME, recipe, by_month=True)
    enriched = with_calendar(history, calendar, rule.group_by)
    keys = ["series_id", *rule.group_by]
    if is_fine_grained(keys):
        months = F.collect_set(F.expr(_MONTH)).over(Window.partitionBy(*keys))
        replicas = enriched.withColumn("months", months).withColumn(
            "cutoff", F.explode("months")
        )
    else:
        cutoffs = enriched.selectExpr(*keys, f"{_MONTH} AS cutoff").distinct()
        replicas = enriched.join(cutoffs.hint("merge"), keys)
    replicas = replicas.select(*facts.columns, "cutoff")
    fit_filter = F.expr(f"{_MONTH} <= cutoff")
    cleanings = "IF(any(fact_clean != fact), sort_array(collect_list((cutoff, fact_clean))), NULL)"
    # Including the month in the grouping keys lets Spark reuse the history's partitioning.
    return (
        clean_outliers(
            replicas, calendar, rule, ["series_id", "cutoff"], fit_on=fit_filter
        )
        .groupBy(*facts.columns, *{"month"}.intersection(rule.group_by))
        .agg(F.expr(cleanings).alias("cleanings"))
    )
