from datetime import date, timedelta

import pytest

from tests.support.results import collect_rows
from tillhouse.codes import REPORTING_DAY
from tillhouse.operators.like_for_like import get_disrupted_days
from tillhouse.sources.warehouse import Warehouse

BOTH_YEARS = ["2025-02-01..2027-01-31"]


def expand_date_ranges(ranges):
    bounds = [map(date.fromisoformat, date_range.split("..")) for date_range in ranges]
    return sorted(
        {
            ("401", start + timedelta(n))
            for start, end in bounds
            for n in range((end - start).days + 1)
        }
    )


def collect_disrupted_days(spark, folder_of, *events, as_of=REPORTING_DAY):
    columns = ("storecode", "eventtype", "typeperiod", "startdate", "enddate")
    folder = folder_of(
        dimlfl=[dict(zip(columns, (" 401 ", *event))) for event in events]
    )
    return collect_rows(
        get_disrupted_days(Warehouse(spark, folder).table("dimlfl"), as_of)
    )


@pytest.mark.parametrize(
    ("event", "ranges"),
    [
        (("new", "TY"), BOTH_YEARS),
        (("Closure", "ly"), BOTH_YEARS),
        (("tempstore", None), BOTH_YEARS),
        (
            ("New", "LY", "2025-06-12"),
            ["2025-02-01..2025-06-12", "2026-02-01..2026-06-12"],
        ),
        (
            ("RENO", "TY", "2026-03-01", "2026-03-31"),
            ["2025-03-01..2025-03-31", "2026-03-01..2026-03-31"],
        ),
        (("Reno", "LY", "2024-02-29", "2024-03-02"), ["2025-02-28..2025-03-02"]),
        (
            ("Closure", "TY", "2026-09-14"),
            ["2025-09-14..2026-01-31", "2026-09-14..2027-01-31"],
        ),
        (("Reno", "TY", "2026-03-01", None), []),
        (("Reno", "TY", "2026-03-31", "2026-03-01"), []),
        (("Closure", "TY", None), []),
        (("Relocation", "TY", "2026-03-01", "2026-03-31"), []),
    ],
)
def test_disrupted_days_by_event_type(spark, folder_of, event, ranges):
    assert collect_disrupted_days(spark, folder_of, event) == expand_date_ranges(ranges)


def test_deduplicates_days_across_overlapping_events(spark, folder_of):
    events = [("new", "TY"), ("new", "TY"), ("Closure", "TY", "2026-09-14")]
    assert collect_disrupted_days(spark, folder_of, *events) == expand_date_ranges(
        BOTH_YEARS
    )


def test_comparison_years_are_derived_from_reporting_date(spark, folder_of):
    assert collect_disrupted_days(
        spark, folder_of, ("new", "TY"), as_of=date(2028, 1, 5)
    ) == expand_date_ranges(["2026-02-01..2028-01-31"])
