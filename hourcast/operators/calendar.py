"""Calendar fields. A *calendar* is a table whose `off_day` column lists non-working dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.settings import CALENDAR_FIELDS

# `week` is the ISO week, and `weekday` starts at 0 for Monday.
_TIME_FIELDS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": F.weekofyear,
    "weekday": F.weekday,
    "hour": F.hour,
}


def with_calendar(
    df: DataFrame,
    calendar: DataFrame | None,
    fields: Sequence[str] = CALENDAR_FIELDS,
    ts: str = "ts",
) -> DataFrame:
    """Add calendar fields derived from `ts` to a batch or streaming DataFrame.

    `weekend` is 1 for dates listed in the calendar, regardless of the day of the week. No
    other field requires a calendar.
    """
    columns = {name: _TIME_FIELDS[name](ts) for name in fields if name != "weekend"}
    enriched = df
    if "weekend" in fields:
        if calendar is None:
            raise ValueError("the weekend flag needs a calendar")
        # Safe to broadcast: there are at most 366 distinct dates per year.
        off_days = F.broadcast(calendar.select("off_day").distinct())
        enriched = df.join(off_days, F.to_date(ts) == F.col("off_day"), "left")
        columns["weekend"] = F.expr("CAST(off_day IS NOT NULL AS INT)")
    return enriched.select(*df.columns, *(columns[name].alias(name) for name in fields))


def aggregate_daily_volumes(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the `weekend` flag, fact count and fact sum for each process and day that has rows."""
    grouped_by_day = series.groupBy("series_id", F.to_date("ts").alias("day"))
    totals = grouped_by_day.agg(
        F.count("fact").alias("n_facts"), F.sum("fact").alias("fact_sum")
    )
    enriched = with_calendar(totals, calendar, ["weekend"], ts="day")
    return enriched.select("series_id", "day", "weekend", "n_facts", "fact_sum")


def build_weekend_calendar(df: DataFrame, holidays: Sequence[date] = ()) -> DataFrame:
    """Build a fallback calendar from the Saturdays, Sundays and `holidays` present in `df`."""
    is_holiday = (
        F.col("off_day").cast("string").isin([day.isoformat() for day in holidays])
    )
    days = df.select(F.to_date("ts").alias("off_day"))
    return days.filter((F.weekday("off_day") >= 5) | is_holiday)
