from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, monthname

from tests.support.results import frame, collect_rows
from tillhouse.functions import fiscal
from tillhouse.functions.periods import (
    FiscalPeriod,
    month_keys,
    shift_months,
    fiscal_year_end_date,
    fiscal_year_start_date,
)


def test_fiscal_year_runs_from_february_to_january():
    period = FiscalPeriod.of(date(2027, 1, 15))
    assert (period.finyear, period.finmonth, period.number, period.key) == (
        "2026-27",
        "JAN",
        12,
        20262712,
    )
    assert (
        fiscal_year_start_date(period.first_day),
        fiscal_year_end_date(period.first_day),
    ) == (date(2026, 2, 1), date(2027, 1, 31))
    assert FiscalPeriod.named("2026-27", "jan") == period


def test_shift_months_clamps_to_month_end():
    assert shift_months(date(2024, 2, 29), 12) == date(2025, 2, 28)
    assert shift_months(date(2026, 1, 31), -2) == date(2025, 11, 30)


def test_month_keys_span_fiscal_year_boundary():
    assert month_keys(date(2025, 12, 31), date(2026, 2, 1)) == {
        20252611,
        20252612,
        20262701,
    }


@pytest.mark.parametrize(
    "labels", [("2026-28", "Oct"), ("2026", "Oct"), ("", "Oct"), ("2026-27", "October")]
)
def test_rejects_invalid_period_labels(labels):
    with pytest.raises(ValueError, match="no fiscal period"):
        FiscalPeriod.named(*labels)


def test_fiscal_columns_match_python_calendar(spark):
    days = [
        first_day + timedelta(offset)
        for first_day in (date(1999, 1, 1), date(2023, 12, 1))
        for offset in range(800)
    ]
    result = frame(spark, "day date", [(day,) for day in days]).select(
        "day",
        fiscal.fiscal_year("day"),
        fiscal.fiscal_year_start("day"),
        fiscal.fiscal_month("day"),
        fiscal.month_key("day"),
        fiscal.fiscal_week("day"),
        fiscal.weekend_flag("day"),
        fiscal.period_start(fiscal.fiscal_year("day"), monthname("day")),
    )
    for day, *values in collect_rows(result):
        period = FiscalPeriod.of(day)
        year_start = fiscal_year_start_date(day)
        week = (day - year_start).days // 7 + 1
        weekend_flag = int(day.isoweekday() >= 5)
        assert values == [
            period.finyear,
            year_start,
            period.number,
            period.key,
            week,
            weekend_flag,
            period.first_day,
        ]


def test_period_start_is_null_for_malformed_labels(spark):
    labels = [
        (year, "Oct")
        for year in ("2026-28", "2026-27\n", " 202-03", "-001-00", "26-27", "", None)
    ]
    labels += [("2026-27", month) for month in ("Sept", " Oct", "", None)]
    periods = frame(spark, "finyear string, finmonth string", labels)
    assert set(
        collect_rows(
            periods.select(fiscal.period_start(col("finyear"), col("finmonth")))
        )
    ) == {(None,)}
