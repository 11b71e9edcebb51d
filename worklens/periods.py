"""Calendar arithmetic on Python dates.

Date windows are computed once from the run timestamp and passed to Spark as literals, which enables
file and row group pruning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1) if year <= date.max.year else date.max


def quarter_start(day: date, quarter_offset: int = 0) -> date:
    return month_start(day, 3 * quarter_offset - (day.month - 1) % 3)


def week_start(day: date) -> date:
    """Return the Sunday on or before `day`."""
    return day - timedelta(days=day.isoweekday() % 7)


def parse_months(text: str) -> list[date]:
    """Parse a list such as '2026-05, 2026-03' into distinct months, oldest first; blanks are ignored."""
    labels = {label.strip() for label in text.split(",")} - {""}
    if not labels:
        raise ValueError("the month list is empty")
    malformed = [
        label
        for label in labels
        if not re.fullmatch(r"[1-9][0-9]{3}-(0[1-9]|1[0-2])", label)
    ]
    if malformed:
        raise ValueError(f"not a YYYY-MM month: {', '.join(sorted(malformed))}")
    return sorted(date.fromisoformat(f"{label}-01") for label in labels)


@dataclass(frozen=True)
class DateWindow:
    """A half-open date range [`start`, `end`). Either side may be unbounded."""

    start: date = date.min
    end: date = date.max

    @classmethod
    def month(cls, day: date) -> DateWindow:
        return cls(month_start(day), month_start(day, 1))

    @classmethod
    def inclusive(cls, first: date, last: date) -> DateWindow:
        return cls(first, last + timedelta(days=1))

    @classmethod
    def from_json(cls, iso_dates: Iterable[str]) -> DateWindow:
        return cls(*map(date.fromisoformat, iso_dates))

    def to_json(self) -> list[str]:
        return [self.start.isoformat(), self.end.isoformat()]

    def __bool__(self) -> bool:
        return self.start < self.end

    def __and__(self, other: DateWindow) -> DateWindow:
        return DateWindow(max(self.start, other.start), min(self.end, other.end))

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def minus(self, other: DateWindow) -> list[DateWindow]:
        """Subtract `other` from this window, returning zero, one or two windows."""
        if not self & other:
            return [self]
        remainders = DateWindow(self.start, other.start), DateWindow(
            other.end, self.end
        )
        return [window for window in remainders if window]

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the window."""
        span = (
            (self.last_day.year - self.start.year) * 12
            + self.last_day.month
            - self.start.month
        )
        return [month_start(self.start, offset) for offset in range(span + 1)]

    def holds(self, column: str) -> Column:
        """Build a predicate that checks whether the date column falls within the window."""
        day, predicate = col(column), lit(True)
        if self.start > date.min:
            predicate &= day >= lit(self.start)
        if self.end < date.max:
            predicate &= day < lit(self.end)
        return predicate


def merge_windows(windows: Iterable[DateWindow]) -> list[DateWindow]:
    """Merge overlapping and adjacent windows, and return them sorted by start date."""
    merged: list[DateWindow] = []
    for window in sorted(filter(None, windows), key=lambda w: w.start):
        if merged and window.start <= merged[-1].end:
            merged[-1] = DateWindow(merged[-1].start, max(merged[-1].end, window.end))
        else:
            merged.append(window)
    return merged
