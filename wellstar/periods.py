"""Ranges of calendar months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from wellstar.constants import PUBLICATION_LAG_MONTHS, WINDOW_MONTHS

# Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own run date.
DEFAULT_RUN_DATE = date(2026, 8, 15)


def to_month_index(date_key: int) -> int:
    """Convert a YYYYMM key to a month index, where consecutive months differ by one."""
    return date_key // 100 * 12 + date_key % 100 - 1


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of month indexes from `first` to `last`."""

    first: int
    last: int

    @classmethod
    def between(cls, first_key: int, last_key: int) -> MonthSpan:
        return cls(to_month_index(first_key), to_month_index(last_key))

    @classmethod
    def window(
        cls,
        run_date: date,
        months: int = WINDOW_MONTHS,
        lag: int = PUBLICATION_LAG_MONTHS,
    ) -> MonthSpan:
        """Return the reporting window of `months` months, ending `lag` months before the run date."""
        last = to_month_index(run_date.year * 100 + run_date.month) - lag
        return cls(last - months + 1, last)

    def labels(self) -> list[str]:
        """Return every month in the range, formatted as YYYY-MM."""
        return [
            f"{i // 12:04}-{i % 12 + 1:02}" for i in range(self.first, self.last + 1)
        ]
