"""Fiscal date arithmetic for job parameters. The fiscal year runs from 1 February to 31 January."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

# Month names in fiscal order.
FISCAL_MONTHS = (
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
    "JAN",
)


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def fiscal_year_start_date(day: date) -> date:
    """Return the first day of the fiscal year containing ``day`` (the previous February for January dates)."""
    return date(day.year - (day.month == 1), 2, 1)


def fiscal_year_end_date(day: date) -> date:
    """Return the last day of the fiscal year containing ``day``."""
    return shift_months(fiscal_year_start_date(day), 12) - timedelta(days=1)


@dataclass(frozen=True)
class FiscalPeriod:
    """One fiscal month."""

    first_day: date

    @classmethod
    def of(cls, day: date) -> FiscalPeriod:
        """Return the period containing ``day``."""
        return cls(day.replace(day=1))

    @classmethod
    def named(cls, finyear: str, finmonth: str) -> FiscalPeriod:
        """Parse a period from fiscal year and month labels such as ``'2026-27'`` and ``'Oct'``."""
        if finyear[:4].isdecimal() and finmonth.upper() in FISCAL_MONTHS:
            period = cls(
                shift_months(
                    date(int(finyear[:4]), 2, 1), FISCAL_MONTHS.index(finmonth.upper())
                )
            )
            if period.finyear == finyear:
                return period
        raise ValueError(
            f"{finyear!r} {finmonth!r} is no fiscal period; expected labels like '2026-27' 'Oct'"
        )

    @property
    def last_day(self) -> date:
        return month_end(self.first_day)

    @property
    def finyear(self) -> str:
        year = fiscal_year_start_date(self.first_day).year
        return f"{year:04d}-{(year + 1) % 100:02d}"

    @property
    def number(self) -> int:
        """Fiscal month number, from 1 (February) to 12 (January)."""
        return (self.first_day.month - 2) % 12 + 1

    @property
    def finmonth(self) -> str:
        return FISCAL_MONTHS[self.number - 1]

    @property
    def key(self) -> int:
        """Sortable month key: October 2026 is 20262709."""
        return int(self.finyear.replace("-", "")) * 100 + self.number


def month_keys(start_date: date, end_date: date) -> set[int]:
    """Return the keys of all fiscal periods that overlap the inclusive date range."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return {
        FiscalPeriod.of(shift_months(start_date, offset)).key
        for offset in range(num_months)
    }
