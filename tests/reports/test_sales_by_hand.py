"""Test sales, pricing and forecast reports against hand-calculated results. The UAE FX rate is 0.5; QAT has none."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.results import collect_rows
from tillhouse.reports.forecasting.backtest import (
    forecast_accuracy,
    forecast_backtest,
    forecast_by_company,
)
from tillhouse.reports.pricing import base_prices
from tillhouse.reports.pricing.price_lists import duplicate_price_keys
from tillhouse.reports.sales.like_for_like import lfl_division_report
from tillhouse.reports.sales.margin import margin_check, margin_line_drilldown
from tillhouse.reports.sales.periods import period_first_last
from tillhouse.reports.sales.receipts import store_transaction_counts
from tillhouse.reports.sales.sales_and_stock import sales_stock_totals

COST_FIELDS = {"cost": 60, "ltclaimamount": 10}
OCTOBER_15 = date(2026, 10, 15)


def test_margin_check_totals_match_across_grains(spark, folder_of):
    sales = [
        COST_FIELDS,
        {"cost": 60},
        {**COST_FIELDS, "productkey": 2, "transdate": "2027-01-31"},
        {"transdate": "2026-01-31"},
    ]
    folder = folder_of(
        factsales=sales, dimproduct=[{"hir4": "KITES"}, {"vendorgroup": "D"}]
    )
    assert collect_rows(margin_check(spark, folder).drop("supplier")) == [
        ("level", "L-1", None, None, None, None, 100, 60, 5, 25, 1),
        ("level", "L-2", None, None, None, None, 50, 30, 5, 25, 0),
        ("supplier", "L-1", "Oct", "UAE", "KITES", "N", 100, 60, 5, 25, 1),
        ("supplier", "L-2", "Jan", "UAE", None, "D", 50, 30, 5, 25, 0),
        ("total", None, None, None, None, None, 150, 90, 10, 50, 1),
    ]


def test_margin_drilldown_exposes_line_level_outliers(spark, folder_of):
    line = {**COST_FIELDS, "transdate": "2026-09-10 23:00"}
    sales = [
        line,
        {**line, "cost": 6010},
        {**line, "locationkey": 2, "cost": None},
        {**line, "netsales": 0},
        COST_FIELDS,
    ]
    folder = folder_of(factsales=sales, dimstore=[{}, {"warehouseid": "405"}])
    assert collect_rows(
        margin_line_drilldown(spark, folder),
        "recid",
        "warehouseid",
        "margin_usd",
        "margin_ratio",
    ) == [
        (1, "401", 25, 0.5),
        (2, "401", -2950, -59.0),
        (3, "405", None, None),
        (4, "401", -25, None),
    ]
    assert collect_rows(spark.table("margin_line_totals")) == [(150, 3065, 20, -2950)]
    assert collect_rows(
        margin_line_drilldown(spark, folder, warehouseid="405"), "recid"
    ) == [(3,)]


def test_division_report_covers_february_to_august_of_both_years(spark, folder_of):
    days = ["2025-01-31", "2025-02-01", "2026-08-31 23:00", "2026-08-31", "2026-09-01"]
    folder = folder_of(
        factsales=[{**COST_FIELDS, "transdate": day} for day in days],
        dimstore=[{"branddesc": "Main"}],
    )
    assert collect_rows(lfl_division_report(spark, folder)) == [
        (
            "Main",
            date(2025, 2, 1),
            "UAE",
            "401",
            "L-1",
            "LFL",
            "2025-26",
            "Feb",
            1,
            50,
            30,
            5,
            25,
        ),
        (
            "Main",
            date(2026, 8, 31),
            "UAE",
            "401",
            "L-1",
            "LFL",
            "2026-27",
            "Aug",
            31,
            100,
            60,
            10,
            50,
        ),
    ]


def test_period_first_last_keeps_months_without_exchange_rate(spark, folder_of):
    sales = [
        {"transdate": "2026-02-01"},
        {},
        {},
        {"transdate": "2027-01-31", "companyid": "QAT"},
    ]
    assert collect_rows(
        period_first_last(
            spark, folder_of(factsales=[*sales, {"transdate": "2026-01-31"}])
        )
    ) == [
        ("2025-26", 12, 50, 50, 50),
        ("2026-27", 1, 50, 50, None),
        ("2026-27", 9, 100, 50, None),
        ("2026-27", 12, None, 50, None),
    ]


def test_transaction_counts_deduplicate_lines_and_include_returns(spark, folder_of):
    line = {"recid": 1, "custaccount": "C", "qty": 4}
    sales = [
        line,
        line,
        {"custaccount": "c"},
        {"transactionid": "T2", "qty": -1, "netsales": -40},
    ]
    result_df = store_transaction_counts(spark, folder_of(factsales=sales))
    assert collect_rows(result_df) == [(OCTOBER_15, "UAE", 1, 2, 2, 4, 80, 2.0, 40.0)]


def test_sales_stock_totals_zero_fill_missing_side(spark, folder_of):
    sales = [COST_FIELDS, {"transdate": "2024-02-01"}, {"transdate": "2024-01-31"}]
    stock = [{"itemgroupname": "N", "total_stk_usd": 70, "total_prov_usd": 7}]
    assert collect_rows(
        sales_stock_totals(spark, folder_of(factsales=sales, factstock=stock))
    ) == [
        ("2024-25", "UAE", "L-1", "N", 50, None, None, None, 0, 0),
        ("2026-27", "UAE", "L-1", "N", 50, 30, 5, 25, 70, 7),
    ]


def test_missing_prices_are_profiled_and_listed(spark, folder_of):
    august_sale = {
        "companyid": "qat",
        "transdate": "2026-08-31 23:00",
        "salestype": "Retail",
    }
    sales = [{**august_sale, "ltbasesalesprice": price} for price in (None, 0, 5)]
    folder = folder_of(
        factsales=[*sales, {**august_sale, "companyid": "UAE"}, {"companyid": "QAT"}]
    )
    assert collect_rows(base_prices.missing_price_profile(spark, folder)) == [
        ("Retail", 2026, 8, 3, 2, 1),
        (None, 2026, 10, 1, 1, 0),
    ]
    assert collect_rows(
        base_prices.missing_price_rows(spark, folder), "recid", "ltbasesalesprice"
    ) == [(1, None), (2, 0)]


def test_price_differences_require_quantity_above_one_and_both_prices(spark, folder_of):
    cases = [(2, 8, 10), (1, 8, 10), (2, 8, 8), (2, 8, None), ("1.5", 8, 0)]
    folder = folder_of(
        factsales=[
            dict(zip(("qty", "ltsellingprice", "ltbasesalesprice"), case))
            for case in cases
        ]
    )
    assert collect_rows(
        base_prices.price_difference_rows(spark, folder), "recid", "price_gap"
    ) == [(1, 2), (5, -8)]


def test_duplicate_price_keys_are_reported_without_join_fanout(spark, folder_of):
    line = {"recid": 1, "companyid": "QAT", "ltbasesalesprice": 12, "tax": 5}
    list_price_row = {"dataareaid": "qat", "moduletype": 2}
    folder = folder_of(
        factsales=[
            line,
            line,
            {**line, "recid": 3, "qty": 0},
            {**line, "recid": 4, "productkey": 2, "netsales": 0},
        ],
        dimproduct=[
            {"companyid": "QAT", "hir1": "Music", "productid": item}
            for item in ("P1", "P2")
        ],
        itemprice=[
            {**list_price_row, "price": 9, "modifieddatetime": "2026-02-01"},
            *({**list_price_row, "price": price} for price in (7, 7, None)),
            {**list_price_row, "moduletype": 1, "itemid": "P2"},
            {"moduletype": 2},
        ],
    )
    assert collect_rows(base_prices.base_price_match(spark, folder)) == [
        (1, "P1", 12, 9, 4, 0.05),
        (4, "P2", 12, None, 0, None),
    ]
    assert collect_rows(duplicate_price_keys(spark, folder)) == [
        ("QAT", "P1", 4, 2, 7, 9)
    ]


def test_backtest_truncates_summed_forecast_toward_zero(spark, folder_of):
    amounts = [
        ("2026-10-15", "26.9"),
        ("2026-10-15", "26.9"),
        ("2026-10-16", "-4.9"),
        ("2026-11-01", 9),
    ]
    folder = folder_of(
        factforecast=[
            {"forecastdate": day, "forecastsales_usd": usd} for day, usd in amounts
        ],
        factsales=[
            {},
            {"productkey": 2},
            {"transdate": "2026-09-01", "locationkey": None, "netsales": 1},
        ],
        dimproduct=[{}, {"vendorgroup": "D"}],
    )
    assert collect_rows(forecast_backtest(spark, folder)) == [
        (date(2026, 9, 1), None, None, 0, Decimal("0.5"), Decimal("-0.5")),
        (OCTOBER_15, "401", "4", 53, 50, 3),
        (date(2026, 10, 16), "401", "4", -4, 0, -4),
    ]
    assert collect_rows(forecast_accuracy(spark, folder)) == [
        ("401", date(2026, 10, 1), 2, 49, 50, 7, 0.14, -0.02, pytest.approx(12.5**0.5)),
        (None, date(2026, 9, 1), 1, 0, Decimal("0.5"), Decimal("0.5"), 1.0, -1.0, 0.5),
    ]


def test_forecast_for_shared_warehouse_id_maps_to_highest_store_key(spark, folder_of):
    live_row = {
        "modelrun": "live",
        "forecastdate": "2026-11-01",
        "forecastsales_usd": 5,
    }
    forecasts = [
        live_row,
        {**live_row, "forecastmargin_usd": -1},
        {**live_row, "warehouseid": "?"},
        {**live_row, "modelrun": "x"},
    ]
    folder = folder_of(factforecast=forecasts, dimstore=[{}, {"companyid": "qat"}])
    assert collect_rows(forecast_by_company(spark, folder).drop("forecastdate")) == [
        ("QAT", 10, -1),
        (None, 5, None),
    ]
