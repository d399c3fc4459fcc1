"""Window statistics over facts. Frames are row-based rather than time-based, so they span gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import to_epoch_hours, from_epoch_hours
from hourcast.functions.numeric import array_mean, array_squared_deviations
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import (
    CHUNK_ROWS,
    dealt,
    order_by_time,
    with_trailing_sum,
)
from hourcast.operators.series import get_recorded_facts

HOURS_PER_WEEK = 7 * 24


def with_row_number(facts: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add `row_no`, which numbers each process's facts from 1 in time order."""
    rows, _ = order_by_time(facts, chunk_rows=chunk_rows)
    return rows.filter("owned").selectExpr(*facts.columns, "position + 1 AS row_no")


def get_latest_facts(facts: DataFrame, count: int = HOURS_PER_WEEK) -> DataFrame:
    """Return the latest `count` facts per process, with `recency` 1 for the most recent.

    Row counts per `count`-hour bucket determine which buckets contain the latest facts. Only those
    buckets are sorted, so no task has to receive or buffer a long history in full.
    """
    window = Window.partitionBy("series_id")
    bucket = F.floor(to_epoch_hours() / max(count, 1))
    cutoffs = materialize_with_join_hint(
        facts.groupBy("series_id", bucket.alias("span"))
        .agg(F.count("*").alias("n"))
        .withColumn("since", F.sum("n").over(window.orderBy(F.desc("span"))))
        .filter(F.col("since") - F.col("n") < count)
        .groupBy("series_id")
        .agg(
            F.expr(f"min(IF(since >= {count}, span, NULL)) AS first_span"),
            F.sum("n").alias("n"),
        )
    )
    (n_rows,) = cutoffs.agg(F.sum("n")).fillna(0).first()
    recent_facts = (
        facts.join(cutoffs.drop("n"), "series_id", "left")
        .filter(F.col("first_span").isNull() | (bucket >= F.col("first_span")))
        .select(*facts.columns)
    )
    recency = F.row_number().over(window.orderBy(F.desc("ts")))
    ranked = dealt(recent_facts, n_rows, "series_id").withColumn("recency", recency)
    return ranked.filter(F.col("recency") <= count)


def rolling_statistics(
    facts: DataFrame, length: int = 24, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add the rolling mean and sample standard deviation of the preceding `length` facts.

    Both are null until the window frame is full.
    """
    rows, window = order_by_time(facts, before=length, chunk_rows=chunk_rows)
    frame = window.rowsBetween(-length, -1)
    is_full = F.col("position") >= length
    # Spark's running variance would lose precision on large, nearly equal values.
    variance = F.try_divide(array_squared_deviations("frame"), F.lit(length - 1))
    statistics = {
        "rolling_mean": F.when(is_full, array_mean("frame")),
        "rolling_std": F.when(is_full, F.sqrt(variance)),
    }
    windowed = rows.withColumn("frame", F.collect_list("fact").over(frame)).filter(
        "owned"
    )
    return windowed.withColumns(statistics).select(*facts.columns, *statistics)


def moving_average(
    facts: DataFrame, length: int = HOURS_PER_WEEK, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add the mean of each fact and the preceding `length - 1`, or null for a partial frame."""
    ordered = order_by_time(facts, before=length - 1, chunk_rows=chunk_rows)
    totals = with_trailing_sum(ordered, length).filter("owned")
    return totals.select(*facts.columns, (F.col("total") / length).alias("moving_avg"))


def seasonal_difference(
    facts: DataFrame, lag: int = 24, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Subtract the value `lag` rows earlier from each fact, dropping the first `lag` facts."""
    rows, window = order_by_time(facts, before=lag, chunk_rows=chunk_rows)
    return (
        rows.withColumn("fact_lag", F.lag("fact", lag).over(window))
        .filter("owned AND fact_lag IS NOT NULL")
        .selectExpr(*facts.columns, "fact_lag", "fact - fact_lag AS diff1")
    )


def find_gaps(series: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Find ranges of consecutive missing hours between each process's first and last facts.

    `n_null_rows` counts the hours in a gap that have a row with a null `fact`.
    """
    rows, window = order_by_time(
        get_recorded_facts(series), before=1, chunk_rows=chunk_rows
    )
    gaps = rows.withColumns(
        {
            "first": to_epoch_hours(F.lag("ts").over(window)) + 1,
            "last": to_epoch_hours() - 1,
        }
    ).filter("owned AND first <= last")
    # Bucketing by day limits this range join to at most 24 candidates per row.
    days_sql = "explode(sequence(floor(first / 24), floor(last / 24))) AS day"
    gap_days = gaps.selectExpr("series_id", "first", "last", days_sql)
    null_hours_by_day = (
        series.filter("fact IS NULL")
        .groupBy("series_id", F.floor(to_epoch_hours() / 24).alias("day"))
        .agg(F.collect_set(to_epoch_hours()).alias("blank"))
    )
    null_count_sql = "array_size(filter(blank, hour -> hour BETWEEN first AND last))"
    return (
        gap_days.join(null_hours_by_day, ["series_id", "day"], "left")
        .groupBy("series_id", "first", "last")
        .agg(F.expr(f"coalesce(sum({null_count_sql}), 0) AS n_null_rows"))
        .select(
            "series_id",
            from_epoch_hours("first").alias("gap_start"),
            from_epoch_hours("last").alias("gap_end"),
            F.expr("last - first + 1L AS n_hours"),
            "n_null_rows",
        )
    )
