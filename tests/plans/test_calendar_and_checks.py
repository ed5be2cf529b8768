from datetime import date

from tests.support.results import collect_as_dict, collect_rows
from tillhouse.plans.calendar_table import build_fiscal_calendar
from tillhouse.plans.morning_checks import CHECKS, daily_validation_run
from tillhouse.sources.stored import StoredTable


def test_calendar_covers_full_fiscal_years_and_registers_months_view(
    spark, folder_of, target
):
    folder = folder_of(
        factsales=[{"transdate": "2025-01-31"}, {"transdate": "2026-02-01"}]
    )
    build_fiscal_calendar(spark, folder, target=target)
    days = collect_rows(StoredTable(spark, target).read(), "cal_day")
    assert (days[0], days[-1], len(days)) == (
        (date(2024, 2, 1),),
        (date(2027, 1, 31),),
        366 + 365 + 365,
    )
    positions = collect_as_dict(
        spark.table("fiscal_months"), "fiscalyearmonthkey", "fiscalmonthposition"
    )
    assert (
        len(positions),
        positions[20262709],
        positions[20252612],
        positions[20262712],
    ) == (36, 0, -9, 3)


def test_daily_validation_in_january_persists_all_check_results(
    spark, folder_of, target
):
    statement_line = {"itemgroupid": "N", "deptname": "TOYS", "finmonth": "Jan"}
    folder = folder_of(
        factscr=[
            {**statement_line, "refrecid": 7},
            {**statement_line, "refrecid": 8, "finyear": "2027-28"},
        ],
        factsales=[{"transdate": "2027-01-05 21:00:00"}],
        factinventory=[{"transdate": "2027-01-03"}],
    )
    coverage = daily_validation_run(
        spark, folder, target=target, as_of=date(2027, 1, 5)
    )
    assert collect_rows(coverage, "table_name", "days_behind", "is_current") == [
        ("factforecast", None, False),
        ("factinventory", 2, False),
        ("factpurchaseorder", None, False),
        ("factsales", 0, True),
    ]
    assert collect_rows(spark.table("statement_batches")) == [
        ("2026-27", "JAN", 12, "UAE", 7)
    ]
    for name, check in CHECKS.items():
        expected = collect_rows(check(spark, folder, as_of=date(2027, 1, 5)))
        assert collect_rows(StoredTable(spark, f"{target}/{name}").read()) == expected
