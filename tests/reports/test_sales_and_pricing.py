from datetime import date

import pytest

from tests.support.results import collect_as_dict, collect_rows
from tillhouse.reports.pricing.base_prices import base_price_repair
from tillhouse.reports.pricing.price_lists import agreement_price
from tillhouse.reports.pricing.promotions import promo_summary
from tillhouse.reports.sales.like_for_like import lfl_sales_growth
from tillhouse.reports.sales.lines import select_sales
from tillhouse.reports.sales.margin import (
    cost_reconstruction,
    lines_without_cost,
    store_margin_by_day,
)
from tillhouse.reports.sales.periods import company_year_grid
from tillhouse.reports.sales.sales_and_stock import sales_stock_union

AGREEMENT = {
    "accountcode": "1",
    "accountrelation": "400",
    "todate": "1900-01-01",
    "inventdimid": "D1",
}


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"company": "uae", "year": 2026}, [1]),
        ({"year": 2026}, [1, 3]),
        ({"company": "UAE"}, [1, 2]),
        ({}, [1, 2, 3]),
    ],
)
def test_company_and_year_filters_are_optional(spark, folder_of, filters, expected):
    folder = folder_of(
        factsales=[
            {"transdate": "2027-01-31 23:00"},
            {"transdate": "2026-01-31"},
            {"companyid": "QAT"},
        ]
    )
    assert [
        recid
        for (recid,) in collect_rows(select_sales(spark, folder, **filters), "recid")
    ] == expected


def test_grid_includes_years_and_companies_without_sales(spark, folder_of):
    assert collect_rows(company_year_grid(spark, folder_of())) == [("UAE", None, 0, 0)]
    folder = folder_of(factsales=[{}, {"companyid": "XXX", "transdate": "2024-01-01"}])
    assert collect_rows(company_year_grid(spark, folder)) == [
        ("UAE", "2023-24", 0, 0),
        ("UAE", "2026-27", 1, 100),
    ]


def test_unbooked_cost_uses_vendor_group_fallback(spark, folder_of):
    groups = ["N", "C", "H", "D", "I"]
    lines = [
        {"productkey": key, "cost": 10, "cost_it": booked_cost}
        for key, booked_cost in enumerate([0, 0, None, 0, 8], start=1)
    ]
    folder = folder_of(
        factsales=[*lines, {"productkey": 3}],
        dimproduct=[{"vendorgroup": group} for group in groups],
    )
    costs_df = cost_reconstruction(spark, folder, last_day=date(2026, 10, 31)).filter(
        "NOT cost_missing"
    )
    assert collect_as_dict(costs_df, "vendorgroup", "cost_rebuilt_usd") == {
        "N": 5,
        "C": -5,
        "H": -5,
        "D": 0,
        "I": 4,
    }
    assert collect_rows(
        lines_without_cost(spark, folder, vendorgroup="H", last_day=date(2026, 10, 31)),
        "recid",
    ) == [(6,)]


def test_daily_margin_filters_by_store_and_date_range(spark, folder_of):
    line = {"cost": 90, "ltclaimamount": 15}
    folder = folder_of(
        factsales=[
            line,
            {**line, "locationkey": 2},
            {**line, "transdate": "2026-10-01"},
        ]
    )
    daily_margin_df = store_margin_by_day(
        spark, folder, warehouseid="401", first_day=date(2026, 10, 2)
    )
    assert collect_rows(daily_margin_df, "trans_day", "margin_rate") == [
        (date(2026, 10, 15), 0.25)
    ]


def test_new_store_counts_toward_total_growth_but_not_lfl_growth(spark, folder_of):
    folder = folder_of(
        factsales=[{"transdate": "2025-10-15"}, {"netsales": 125}, {"locationkey": 2}],
        dimstore=[{}, {"warehouseid": "402"}],
        dimlfl=[{"storecode": "402", "eventtype": "new", "typeperiod": "TY"}],
    )
    assert collect_rows(
        lfl_sales_growth(spark, folder), "fiscalmonthno", "growth", "lfl_growth"
    ) == [(9, 1.25, 0.25)]


def test_sales_stock_union_includes_local_currency_measures_and_attributes(
    spark, folder_of
):
    folder = folder_of(
        factsales=[{"tax": 5}],
        factstock=[{"total_stk": 70}],
        dimstore=[{"warehousename": "Mall"}],
    )
    sales_stock_union(spark, folder)
    columns = [
        "kind",
        "finmonth",
        "fiscalweek",
        "warehousename",
        "productid",
        "tax",
        "oh_value",
    ]
    assert collect_rows(spark.table("sales_and_stock"), *columns) == [
        ("sales", "Oct", 37, "Mall", "P1", 5, 0),
        ("stock", "Oct", 39, "Mall", "P1", 0, 70),
    ]


def test_price_repair_prefers_agreement_price_over_list_price(spark, folder_of):
    folder = folder_of(
        factsales=[
            {"ltbasesalesprice": 1},
            {"ltbasesalesprice": 0},
            {"productkey": 2},
            {"productkey": 9},
        ],
        dimproduct=[{"inventdimid": "D1"}, {"inventdimid": None}],
        itemprice=[
            {**AGREEMENT, "price": 20},
            {**AGREEMENT, "price": 21, "inventdimid": None},
            {**AGREEMENT, "price": 22, "accountcode": "Group"},
            {"moduletype": 2, "price": 30},
            {"moduletype": 2, "price": 31},
            {"moduletype": 2, "price": 0, "modifieddatetime": "2026-06-01"},
        ],
    )
    assert collect_rows(base_price_repair(spark, folder)) == [
        (1, 1, "line"),
        (2, 20, "agreement"),
        (3, 31, "list"),
        (4, None, "none"),
    ]
    assert collect_rows(
        agreement_price(spark, folder, account_code="Group"), "amount"
    ) == [(22,)]


def test_offer_counts_as_promotion_only_above_discount_threshold(spark, folder_of):
    line = {"transdate": "2026-09-30 22:00", "netsales": 18, "tax": "0.9"}
    lines = [
        {**line, "ltofferid": "", "ltbasesalesprice": "21.0001", "cost": 2},
        {**line, "ltofferid": "OF1", "ltbasesalesprice": 21, "cost": 4},
        {**line, "ltpromotionid": "PR1", "ltbasesalesprice": None, "cost": 8},
        {**line, "ltbasesalesprice": 99, "cost": 16},
    ]
    assert collect_as_dict(
        promo_summary(spark, folder_of(factsales=lines)), "ispromotion", "cost_usd"
    ) == {"Y": 1, "N": 14}
