"""Date ranges used by jobs and reports."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence


def today() -> date:
    """Return the current date in UTC, the time zone of all stored timestamps."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before its first day {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> DayRange:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, day: Column | str = "capture_day") -> Column:
        """Return a range predicate on a date column that Spark can push down to the scan."""
        return (col(day) if isinstance(day, str) else day).between(
            self.first, self.last
        )

    def as_array(self) -> Column:
        return sequence(lit(self.first), lit(self.last))
