"""Classical additive decomposition into trend, seasonality and residual."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import CHUNK_ROWS, order_by_time
from hourcast.session import materialize


def decompose(
    facts: DataFrame, period: int = 24, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add `trend`, `seasonal` and `residual` columns, dropping series shorter than two periods.

    The trend is a centred moving average over one period, null within half a period of either end.
    A fact's phase is its row position (not its clock hour) modulo the period. `seasonal` is the
    mean detrended value per phase, centred so that a full period sums to zero.
    """
    half_period = period // 2
    ordered, window = order_by_time(
        facts, before=half_period, after=half_period, chunk_rows=chunk_rows
    )
    endpoint_sum = F.lag("fact", half_period).over(window) + F.lead(
        "fact", half_period
    ).over(window)
    # Centring an even period takes one extra row, so the two endpoints get half weight.
    endpoint_correction = endpoint_sum * (0.5 if period % 2 == 0 else 0.0)
    trend = (
        F.sum("fact").over(window.rowsBetween(-half_period, half_period))
        - endpoint_correction
    ) / period
    trend_df = materialize(
        ordered.withColumns({"trend": trend, "phase": F.col("position") % period})
        .filter(f"owned AND length >= {2 * period}")
        .select(*facts.columns, "trend", "phase")
    )
    level = F.col("level")
    seasonal_df = (
        trend_df.groupBy("series_id", "phase")
        .agg(F.expr("avg(fact - trend) AS level"))
        .withColumn(
            "seasonal", level - F.avg(level).over(Window.partitionBy("series_id"))
        )
    )
    return trend_df.join(
        materialize_with_join_hint(seasonal_df), ["series_id", "phase"]
    ).selectExpr(
        *facts.columns, "trend", "seasonal", "fact - trend - seasonal AS residual"
    )
