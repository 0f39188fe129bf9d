"""Date and month ranges used as job parameters."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """An inclusive date range, optionally restricted to the dates in `only` and excluding those in `without`.

    A bound of None is open-ended. A null date can match only if both bounds are None.
    """

    first: date | None = None
    last: date | None = None
    only: frozenset[date] | None = None
    without: frozenset[date] = frozenset()

    def __contains__(self, day: date | None) -> bool:
        if day in self.without or self.only is not None and day not in self.only:
            return False
        if day is None:
            return self.first is None and self.last is None
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, day: str) -> Column:
        """Return whether the date expression `day` is in this period, in a form that supports predicate pushdown."""
        bounds = [(">=", self.first), ("<=", self.last)]
        conditions = [
            f"{day} {op} DATE '{bound.isoformat()}'" for op, bound in bounds if bound
        ]
        predicate = expr(" AND ".join(conditions) or "true") & ~is_in_dates(
            day, self.without
        )
        return (
            predicate if self.only is None else predicate & is_in_dates(day, self.only)
        )


ALL_DAYS = Period()


def is_in_dates(column: str, days: Iterable[date | None]) -> Column:
    """Return whether a date column is in `days`, which may include None. The result is never null."""
    days = set(days)
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(days - {None})
    )
    predicate = (
        f"{column} IS NOT NULL AND {column} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return expr(f"{predicate} OR {column} IS NULL" if None in days else predicate)


def month_of(day: date) -> str:
    """Return the date's month as ``YYYY-MM``."""
    return day.isoformat()[:7]


def days_in_month(month: str) -> list[date]:
    """Return every date in a ``YYYY-MM`` month."""
    start = datetime.strptime(month, "%Y-%m").date()
    num_days = calendar.monthrange(start.year, start.month)[1]
    return [start.replace(day=day_of_month) for day_of_month in range(1, num_days + 1)]


def months_between(first: str, last: str) -> list[str]:
    """Return the ``YYYY-MM`` months from `first` to `last` inclusive, or an empty list if the range is reversed."""
    start, end = (
        12 * day.year + day.month - 1
        for day in (days_in_month(first)[0], days_in_month(last)[0])
    )
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(start, end + 1)
    ]
