"""Wall-clock time arithmetic.

All timestamps are TIMESTAMP_NTZ. Several Spark functions, such as `date_trunc`, convert through
the session time zone and can shift a timestamp by an hour around a DST transition, so they are
avoided here. Hourly grouping and offsets use epoch hours (hours since 1970-01-01 00:00).
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)


def timestamp_literal(moment: date) -> Column:
    """Convert a date or datetime to a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def to_epoch_hours(ts: Column | str = "ts") -> Column:
    """Convert `ts` to hours since the epoch, rounded down."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def from_epoch_hours(hours: Column | str) -> Column:
    """Convert epoch hours to the timestamp at the start of that hour."""
    return add_hours(
        timestamp_literal(EPOCH), F.col(hours) if isinstance(hours, str) else hours
    )


def add_hours(ts: Column, hours: Column | int) -> Column:
    return ts + F.expr("INTERVAL 1 HOUR") * hours


def add_seconds(ts: Column, seconds: Column) -> Column:
    return ts + seconds * F.expr("INTERVAL 1 SECOND")


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(timestamp_literal(EPOCH), seconds)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    truncated = interval.cast("long")
    return truncated - (interval < truncated * F.expr("INTERVAL 1 SECOND")).cast("long")


def midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def floor_hour(moment: datetime) -> datetime:
    return moment.replace(minute=0, second=0, microsecond=0)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A half-open time interval `[start, end)`. A bound of None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def trailing(cls, as_of: datetime, hours: int) -> "Period":
        """Return the period covering the last `hours` complete hours before `as_of`."""
        return cls(floor_hour(as_of) - hours * HOUR, floor_hour(as_of))

    @classmethod
    def before(cls, day: date) -> "Period":
        return cls(end=midnight(day))

    @classmethod
    def since(cls, day: date) -> "Period":
        return cls(start=midnight(day))

    @classmethod
    def month(cls, day: date) -> "Period":
        return cls(midnight(month_start(day)), midnight(month_start(day, 1)))

    def moved(self, start_hours: int, end_hours: int) -> "Period":
        """Return a copy with the start shifted by `start_hours` and the end by `end_hours`."""
        return Period(
            self.start and self.start + start_hours * HOUR,
            self.end and self.end + end_hours * HOUR,
        )

    def days(self) -> list[date]:
        """Return the dates that overlap this period. Both bounds must be set."""
        first = self.start.date()
        last = (self.end - timedelta.resolution).date()
        return [
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        ]

    def covers(self, column: str = "ts") -> Column:
        """Build a filter for non-null timestamps in the period. Supports predicate pushdown."""
        return self._bounds(F.col(column), timestamp_literal)

    def covers_epoch_seconds(self, column: str) -> Column:
        """Like `covers`, for a column of integer epoch seconds."""
        return self._bounds(F.col(column), _ceil_epoch_seconds)

    def _bounds(self, column: Column, to_literal) -> Column:
        predicate = column.isNotNull()
        if self.start:
            predicate &= column >= to_literal(self.start)
        if self.end:
            predicate &= column < to_literal(self.end)
        return predicate


ALL_TIME = Period()


def _ceil_epoch_seconds(moment: datetime) -> int:
    return -((EPOCH - moment) // timedelta(seconds=1))
