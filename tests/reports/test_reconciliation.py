from datetime import date
from decimal import Decimal

import pytest

from tests.support import replay
from tests.support.results import assert_same_rows, connect_duckdb, collect_rows
from tillhouse.codes import REPORTING_DAY
from tillhouse.reports.reconciliation.inventory import (
    recon_inventory,
    recon_inventory_detail,
    top_stock_variances,
)
from tillhouse.reports.reconciliation.sales import (
    recon_sales,
    recon_sales_branch,
    recon_sales_detail,
)
from tillhouse.reports.reconciliation.statement import statement_roll_forward
from tillhouse.reports.reconciliation.stock_feeds import booked_cost_check


def test_inventory_reconciliation_filters_by_period_and_cutoff(spark, folder_of):
    folder = folder_of(
        factinventory=[
            {"transdate": day, "netcost": 10}
            for day in ("2027-01-30", "2027-01-31 13:00", "2027-02-01")
        ],
        factscr=[
            {"finmonth": "JAN", "qtystkend": 2, "ancpstkend_usd": 10},
            {"qtystkend": 99},
        ],
    )
    period = {"finyear": "2026-27", "finmonth": "Jan"}
    assert collect_rows(recon_inventory(spark, folder, **period)) == [
        ("UAE", "401", None, None, 2, 10, 2, 10, 0, 0)
    ]
    early_cutoff_df = recon_inventory(spark, folder, **period, cutoff=date(2027, 1, 30))
    assert collect_rows(early_cutoff_df, "qty_var", "usd_var") == [(-1, -5)]


def test_quantity_and_value_variances_do_not_offset(spark, folder_of):
    lines = [
        {"itemid": "opposite", "qtystkend": 5, "ancpstkend_usd": -5},
        {"itemid": "rounding", "qtystkend": "0.99", "ancpstkend_usd": "0.99"},
        {"itemid": "elsewhere", "qtystkend": 5, "dataareaid": "qat"},
    ]
    folder = folder_of(factscr=lines)
    assert collect_rows(recon_inventory_detail(spark, folder), "productid") == [
        ("opposite",)
    ]
    assert collect_rows(
        recon_inventory_detail(spark, folder, company="Qat"), "productid"
    ) == [("elsewhere",)]


def test_equal_variances_rank_by_key_with_nulls_last(spark, folder_of):
    lines = [
        {"vendid": vendor, "ancpstkend_usd": usd}
        for vendor, usd in [(None, 5), ("a", -5), ("B", 5), ("z", -6)]
    ]
    top_variances_df = top_stock_variances(spark, folder_of(factscr=lines), places=3)
    assert collect_rows(top_variances_df, "place", "vendorid", "usd_var") == [
        (1, "z", 6),
        (2, "B", -5),
        (3, "a", 5),
    ]


def test_sales_reconciliation_inverts_statement_sign(spark, folder_of):
    statement = {
        "qtysales": -1,
        "vspsales_usd": -50,
        "ancpsales_usd": 30,
        "ancpsalestr_usd": 31,
    }
    folder = folder_of(
        factsales=[{"cost": 60}],
        factscr=[{"productkey": 1, "itemgroupid": "N", **statement}],
    )
    assert collect_rows(
        recon_sales(spark, folder), "qty_var", "sales_var", "cost_var", "costtr_var"
    ) == [(0, 0, 0, -1)]
    assert recon_sales(spark, folder, finmonth="Sep").isEmpty()
    assert collect_rows(
        recon_sales_branch(spark, folder, source="fact"),
        "tablesource",
        "sales",
        "costtr",
    ) == [("fact", 50, 30)]
    with pytest.raises(ValueError, match="source must be"):
        recon_sales_branch(spark, folder, source="ledger")


def test_sales_detail_is_sorted_by_ascending_variance(spark, sample_folder):
    variances = [
        row.qty_var for row in recon_sales_detail(spark, sample_folder).collect()
    ]
    assert variances == sorted(variances) and variances[0] < 0


def test_roll_forward_compares_february_opening_to_prior_fiscal_year_closing(
    spark, folder_of
):
    lines = [
        {"finyear": "2025-26", "finmonth": "Jan", "ancpstkstart": 77, "ancpstkend": 10},
        {"finmonth": "FEB", "ancpstkstart": "11.5", "ancpstkend": 88},
        {"finmonth": "Apr", "ancpstkstart": 99},
    ]
    mismatches_df = statement_roll_forward(spark, folder_of(factscr=lines))
    assert collect_rows(mismatches_df, "month_start", "difference") == [
        (date(2026, 2, 1), Decimal("1.5"))
    ]


def test_stock_is_revalued_at_moving_average_cost(spark, rough_folder, either_size):
    avg_costs = {
        row[:2]: row[-1] for row in replay.average_costs(rough_folder, REPORTING_DAY)
    }
    booked_stock_sql = """SELECT upper(company), productkey, sum(total_stk_qty), round(sum(total_stk_qty * wac), 4)
        FROM factstock WHERE feed = 'current' AND total_stk_qty * wac IS NOT NULL GROUP BY ALL"""
    expected = []
    for company, productkey, qty, value in (
        connect_duckdb(rough_folder).sql(booked_stock_sql).fetchall()
    ):
        avg_cost = avg_costs.get((company, productkey))
        gain = None if avg_cost is None else float(qty) * avg_cost - float(value)
        expected.append(
            (
                company,
                productkey,
                qty,
                float(value / qty) if qty else None,
                avg_cost,
                gain,
            )
        )
    assert_same_rows(booked_cost_check(spark, rough_folder).collect(), expected)
