"""Archive of deduplication keys for days evicted from streaming state.

The keys are read only when a stalled source delivers late rows for an archived day. Each day starts
as one sorted *run* of keys, and each late batch adds a run. A day that has `MAX_RUNS` runs is
compacted back into one, which limits the number of files that a recount must read.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.operations import OPERATION_KEY
from hourcast.operators.volumes import count_per_hour
from hourcast.sources.table import Table

MAX_RUNS = 8

_DEDUP_KEY_COLUMNS = (*OPERATION_KEY, "hour")


class KeyArchive:
    """Archived deduplication keys: the `OPERATION_KEY` columns plus the local epoch `hour`."""

    def __init__(self, table: Table) -> None:
        self._table = table

    def end(self) -> date | None:
        """Return the day after the last archived day, or None if the archive is empty."""
        days = [
            date.fromisoformat(_parse_run_day(run)) for run in self._table.partitions()
        ]
        return max(days) + timedelta(days=1) if days else None

    def add(self, keys: DataFrame, run_id: int = 0) -> list[str]:
        """Archive `keys` and return all runs for their days. Replays do not affect counts."""
        new_runs = self._table.partitions_of(_with_run_id(keys, run_id))
        existing_runs = self._table.partitions()
        runs_to_compact, retained_runs = [], []
        for new_run in new_runs:
            day_runs = [
                run
                for run in existing_runs
                if _parse_run_day(run) == _parse_run_day(new_run)
            ]
            (
                runs_to_compact
                if new_run in day_runs or len(day_runs) >= MAX_RUNS
                else retained_runs
            ).extend(day_runs)
        compacted_keys = (
            self._table.read(runs_to_compact)
            .select(*_DEDUP_KEY_COLUMNS)
            .unionByName(keys)
            .distinct()
        )
        self._table.overwrite(
            _with_run_id(compacted_keys, run_id), {*new_runs, *runs_to_compact}
        )
        return new_runs + retained_runs

    def recount(self, keys: DataFrame, run_id: int) -> DataFrame:
        """Archive `keys` and recompute the distinct count for each affected process and hour."""
        archived_keys = self._table.read(self.add(keys, run_id)).select(
            *_DEDUP_KEY_COLUMNS
        )
        affected_df = materialize_with_join_hint(
            keys.select("series_id", "hour").distinct()
        )
        hours = [hour for (hour,) in affected_df.select("hour").distinct().collect()]
        archived_keys = archived_keys.filter(F.col("hour").isin(hours)).join(
            affected_df, affected_df.columns, "left_semi"
        )
        return count_per_hour(archived_keys.distinct(), F.col("hour"))


def _with_run_id(keys: DataFrame, run_id: int) -> DataFrame:
    return keys.withColumn("run", F.lit(run_id))


def _parse_run_day(run_name: str) -> str:
    return run_name.partition("_")[0]
