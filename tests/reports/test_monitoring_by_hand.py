"""Test load and integrity checks against hand-calculated cases. The UAE exchange rate is 0.5; QAT has no rate."""

from datetime import date

from tests.support.results import collect_rows
from tillhouse.reports.monitoring.integrity import (
    attribute_mismatch,
    duplicate_keys,
    orphan_key_audit,
)
from tillhouse.reports.monitoring.loads import (
    daily_load_monitor,
    freshness_by_movement,
    late_arrival_profile,
)
from tillhouse.reports.monitoring.months import inventory_mom, statement_by_company


def test_freshness_reports_lag_for_stale_movement_type(spark, folder_of):
    movements = [
        ("Sales", "2026-11-02"),
        ("Sales", "2026-01-01"),
        ("sales", "2026-10-21 23:00"),
        (None, "2026-10-31"),
    ]
    folder = folder_of(
        factinventory=[
            {"sourcemovement": kind, "transdate": day} for kind, day in movements
        ]
    )
    assert collect_rows(freshness_by_movement(spark, folder)) == [
        ("Sales", date(2026, 11, 2), -2),
        ("sales", date(2026, 10, 21), 10),
        (None, date(2026, 10, 31), 0),
    ]


def test_mean_daily_load_is_rounded_down_and_excludes_empty_days(spark, folder_of):
    sales = [
        *[{"transdate": "2026-10-04"}] * 4,
        {"transdate": "2026-11-07", "companyid": "QAT"},
    ]
    folder = folder_of(
        factsales=[*sales, {"transdate": "2026-09-30"}], factinventory=[{}]
    )
    assert collect_rows(daily_load_monitor(spark, folder)) == [
        ("factinventory", date(2026, 10, 15), 5, 1, 1, None),
        ("factsales", date(2026, 10, 4), 1, 4, 2, 200),
        ("factsales", date(2026, 11, 7), 7, 1, 2, 0),
    ]


def test_duplicates_are_reported_but_counted_once_in_late_arrival_profile(
    spark, folder_of
):
    late_row = {"recid": 1, "sinkcreatedon": "2026-10-18 01:00"}
    folder = folder_of(
        factsales=[late_row, late_row, {}, {}, {}],
        factinventory=[{}],
        reportheader=[{"recid": 7}] * 3,
    )
    assert collect_rows(duplicate_keys(spark, folder)) == [
        ("factsales", 1, 2),
        ("reportheader", 7, 3),
    ]
    assert collect_rows(late_arrival_profile(spark, folder)) == [
        ("factinventory", 0, 1, 1.0),
        ("factsales", 0, 3, 0.75),
        ("factsales", 3, 1, 1.0),
    ]


def test_month_over_month_change_uses_previous_available_month(spark, folder_of):
    owned = {
        "feed": "monthly",
        "itemgroupname": "NORMAL PURCHASE",
        "department": "Toys",
    }
    months = [
        ("feb", 10, 1),
        ("FEB", 10, 1),
        ("Jun", 50, None),
        ("Jan", 45, 4),
        ("June", 9, 9),
    ]
    lines = [
        {**owned, "finmonth": name, "total_stk_usd": usd, "total_prov_usd": prov}
        for name, usd, prov in months
    ]
    excluded_lines = [
        {**lines[0], "department": "services"},
        {**lines[0], "itemgroupname": "N"},
    ]
    assert collect_rows(
        inventory_mom(spark, folder_of(factstock=lines + excluded_lines))
    ) == [
        ("FEB", 1, 20, 2, None, None),
        ("JAN", 12, 45, 4, -5, None),
        ("JUN", 5, 50, None, 30, None),
    ]


def test_regional_total_includes_companies_without_pivot_column(spark, folder_of):
    owned = {"itemgroupid": "I", "deptname": "Toys"}
    amounts = [("uae", 1), ("Kat", 2), ("EGP", 4), (None, 8)]
    lines = [
        {**owned, "dataareaid": company, "ancpstkend_usd": usd}
        for company, usd in amounts
    ]
    folder = folder_of(
        factscr=[*lines, {**lines[0], "deptname": None}, {**owned, "finmonth": "x"}]
    )
    assert collect_rows(statement_by_company(spark, folder)) == [
        ("OCT", 9, 1, 0, 0, 0, 2, 15, 4),
        ("X", None, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_attribute_mismatch_flags_item_group_missing_or_different_from_origin(
    spark, folder_of, either_size
):
    cases = [(1, 1, "I"), (1, 1, "I"), (2, 1, "N"), (3, 9, "I"), (4, 9, None)]
    movements = [
        {
            "sourcemovement": "Purchase",
            "recid": recid,
            "inventtransorigin": origin,
            "ltitemgroupid_it": item_group,
        }
        for recid, origin, item_group in cases
    ]
    folder = folder_of(
        factinventory=[*movements, {"sourcemovement": "Purchase", "companyid": "EGP"}],
        factpurchaseorder=[{"ltitemgroupid": "N"}],
    )
    columns = (
        "recid",
        "itemgroup_ledger",
        "itemgroup_origin",
        "purchid",
        "transqty",
        "vendorgroup_product",
    )
    assert collect_rows(attribute_mismatch(spark, folder), *columns) == [
        (1, "I", "N", "PO1", 2, "N"),
        (4, None, None, None, 1, "N"),
    ]


def test_null_keys_are_counted_separately_from_orphan_keys(spark, folder_of):
    sales = [
        {},
        {"productkey": None},
        {"productkey": 9},
        {"productkey": 9, "locationkey": 9},
        {"companyid": "QAT"},
    ]
    audit_rows = collect_rows(
        orphan_key_audit(
            spark, folder_of(factsales=sales, factscr=[{"dataareaid": None}])
        )
    )
    assert len(audit_rows) == 15
    assert [row for row in audit_rows if row[2]] == [
        ("factsales", "product", 5, 1, 3, 2),
        ("factsales", "rate", 5, 0, 1, 1),
        ("factsales", "store", 5, 0, 1, 1),
        ("factscr", "product", 1, 1, 0, 0),
        ("factscr", "rate", 1, 1, 0, 0),
        ("factscr", "store", 1, 0, 0, 0),
    ]
