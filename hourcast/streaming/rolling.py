"""Run long-lived counting streams while retaining only a few days of state."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql.streaming import StreamingQuery


def run_with_daily_state_eviction(
    start_query: Callable[[date], StreamingQuery],
    retention_days: int,
    get_today: Callable[[], date] = date.today,
    poll_seconds: float = 60,
) -> None:
    """Run a counting stream until it terminates or fails, retaining state for today and the
    previous `retention_days` days.

    Eviction scans the entire state, which is too expensive for every micro-batch. Instead, the
    query is stopped once a day and `start_query` is called with the next eviction cutoff. An
    interrupted batch is replayed without affecting the counts. If `start_query` reloads its lookup
    tables, they are also refreshed daily.
    """
    if retention_days < 0:
        raise ValueError("today cannot be retired")
    while True:
        run_date = get_today()
        query = start_query(run_date - timedelta(days=retention_days))
        try:
            while not query.awaitTermination(poll_seconds):
                if get_today() > run_date:
                    break
            else:
                return
        finally:
            query.stop()
