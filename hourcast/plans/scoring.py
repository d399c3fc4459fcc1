"""Incremental updates of accuracy metrics for production models."""

from pyspark.sql import DataFrame

from hourcast.functions.clock import Period, midnight, month_start
from hourcast.operators.metrics import live_horizon_scores
from hourcast.sources.store import Store


def update_live_scores(series: DataFrame, store: Store, period: Period) -> None:
    """Recompute scores for the months overlapping `period` and upsert them into `live_scores`.

    Scores are month-to-date, so a period starting mid-month is extended to the start of that month.
    """
    scoring_period = Period(
        period.start and midnight(month_start(period.start)), period.end
    )
    store.live_scores.merge(live_horizon_scores(series.filter(scoring_period.covers())))
