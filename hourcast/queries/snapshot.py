"""A point-in-time snapshot of the input tables, with setup helpers for the built-in queries."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from hourcast.functions.clock import ALL_TIME, Period, midnight, month_start
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.series import filter_by_processes, get_recorded_facts
from hourcast.plans.artifacts import publish_models
from hourcast.session import new_scratch_path
from hourcast.sources.inputs import InputTables
from hourcast.sources.store import Store

# Default snapshot timestamp.
AS_OF = datetime(2024, 3, 8, 0, 20)


@dataclass(frozen=True)
class Snapshot(InputTables):
    as_of: datetime = AS_OF

    @property
    def today(self) -> datetime:
        return midnight(self.as_of)

    @property
    def year_start(self) -> datetime:
        return datetime(self.as_of.year, 1, 1)

    @property
    def this_month(self) -> date:
        """First day of the current month, which identifies the active model version."""
        return month_start(self.as_of)

    @property
    def last_month(self) -> date:
        """First day of the previous month, which starts the active version's test period."""
        return month_start(self.as_of, -1)

    def facts(self, period: Period = ALL_TIME) -> DataFrame:
        return get_recorded_facts(self.series(), period)

    def new_store(self) -> Store:
        return Store(self.spark, new_scratch_path(self.spark, "store"))

    def store_with_history(self) -> Store:
        store = self.new_store()
        store.hourly_series.overwrite(self.series())
        return store

    def publish(self, store: Store, version: date | None = None) -> None:
        """Publish models with the default recipe for every configured process."""
        series = filter_by_processes(
            self.series(), materialize_with_join_hint(self.config().select("series_id"))
        )
        publish_models(series, self.calendar(), store, version or self.this_month)
