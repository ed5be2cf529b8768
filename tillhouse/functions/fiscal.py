"""Fiscal calendar column expressions that avoid joining fact tables to a date dimension."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    ceil,
    col,
    concat,
    date_sub,
    dayofweek,
    dayofyear,
    lit,
    lpad,
    make_date,
    month,
    nullif,
    substring,
    upper,
    when,
)

from tillhouse.functions.periods import FISCAL_MONTHS, FiscalPeriod, shift_months
from tillhouse.functions.text import equals_ignore_case

# Partition column of the stored fact tables; holds ``month_key``.
MONTH_KEY = "fiscalyearmonthkey"

# Shifting a date back by the length of January aligns the fiscal year with the calendar year.
_JANUARY_DAYS = 31

# Friday, Saturday and Sunday, as numbered by ``dayofweek``.
_WEEKEND = (6, 7, 1)


def _start_year(date_col: Column | str) -> Column:
    return F.year(date_sub(date_col, _JANUARY_DAYS))


def _year_label(start_year: Column) -> Column:
    end_year = (start_year + 1) % 100
    return concat(
        lpad(start_year.cast("string"), 4, "0"),
        lit("-"),
        lpad(end_year.cast("string"), 2, "0"),
    )


def fiscal_year(date_col: Column | str) -> Column:
    """Return the date's fiscal year label, such as ``'2026-27'``."""
    return _year_label(_start_year(date_col))


def fiscal_year_start(date_col: Column | str) -> Column:
    """Return the first day (1 February) of the date's fiscal year."""
    return make_date(_start_year(date_col), lit(2), lit(1))


def fiscal_month(date_col: Column | str) -> Column:
    """Return the fiscal month number, from 1 (February) to 12 (January)."""
    return (month(date_col) + 10) % 12 + 1


def fiscal_week(date_col: Column | str) -> Column:
    """Return the fiscal week number (1 to 53), counting seven-day blocks from 1 February."""
    return ceil(dayofyear(date_sub(date_col, _JANUARY_DAYS)) / 7).cast("int")


def month_key(date_col: Column | str) -> Column:
    """Return a sortable key for the date's fiscal month, such as 20262709 for October 2026."""
    year = _start_year(date_col)
    return year * 10000 + (year + 1) % 100 * 100 + fiscal_month(date_col)


def months_before(date_col: Column | str, as_of: date) -> Column:
    """Return the number of calendar months before ``as_of``: 0 for the same month, 1 for the previous month."""
    return as_of.year * 12 + as_of.month - (F.year(date_col) * 12 + month(date_col))


def weekend_flag(date_col: Column | str) -> Column:
    """Return 1 for Friday through Sunday, otherwise 0."""
    return dayofweek(date_col).isin(*_WEEKEND).cast("int")


def last_twelve_months_flag(date_col: Column, as_of: date) -> Column:
    """Return ``'Y'`` for dates on or after ``as_of`` minus 12 months, otherwise an empty string."""
    return when(date_col >= shift_months(as_of, -12), "Y").otherwise("")


def month_number(finmonth: Column | str) -> Column:
    """Return the fiscal month number for a three-letter month name (case-insensitive), or null if invalid."""
    return nullif(
        array_position(lit(list(FISCAL_MONTHS)), upper(finmonth)), lit(0)
    ).cast("int")


def period_start(finyear: Column, finmonth: Column) -> Column:
    """Return the first day of the fiscal period, or null if either label is malformed."""
    year = substring(finyear, 1, 4).try_cast("int")
    is_valid_year = (year >= 0) & (finyear == _year_label(year))
    return when(
        is_valid_year,
        add_months(make_date(year, lit(1), lit(1)), month_number(finmonth)),
    )


def in_period(period: FiscalPeriod) -> Column:
    """Return whether a row's ``finyear`` and ``finmonth`` match the period."""
    return (col("finyear") == period.finyear) & equals_ignore_case(
        "finmonth", period.finmonth
    )


def in_date_range(
    first: date | None = None, last: date | None = None, column: str = "trans_day"
) -> Column:
    """Return whether the column's date is between ``first`` and ``last``, inclusive. Omitted bounds are ignored."""
    date_col = col(column).cast("date")
    condition = lit(True)
    if first is not None:
        condition &= date_col >= first
    if last is not None:
        condition &= date_col <= last
    return condition
