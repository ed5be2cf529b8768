"""Test stock, statement and purchasing reports against hand-calculated results. The UAE FX rate is 0.5."""

from datetime import date

import pytest

from tests.support.results import collect_rows
from tillhouse.reports.fifo import ageing_report
from tillhouse.reports.purchasing.activity import store_product_activity
from tillhouse.reports.purchasing.fulfilment import purchase_order_fulfilment
from tillhouse.reports.purchasing.returns import rtv_summary, rtv_summary_v1
from tillhouse.reports.reconciliation.inventory import (
    ledger_by_brand,
    recon_inventory_curated,
)
from tillhouse.reports.reconciliation.sales_ledger import recon_sales_ledger
from tillhouse.reports.reconciliation.statement import (
    statement_lines_mtd,
    statement_totals,
)
from tillhouse.reports.reconciliation.stock_feeds import (
    fifo_ageing_check,
    stock_history_check,
)
from tillhouse.reports.stock.bridge import stock_movement_bridge
from tillhouse.reports.stock.items import latest_product_record
from tillhouse.reports.stock.transfers import intercompany_movements


@pytest.fixture
def three_sources(folder_of):
    """Build input for one product with 5 units in the ageing report, 7 in the ledger and 6 in the statement."""
    ageing_row = {
        "feed": "ageing",
        "isdeleted": 0,
        "itemgroupname": "N",
        "headerrefrecid": 1,
        "reportname": "FIFO",
    }
    ledger_row = {"ltitemgroupid_it": "N", "apntprimaryvendorid_it": "V"}
    header = {
        "recid": 1,
        "reportname": "FIFO",
        "reportexecution": "Run",
        "lastexecutiondate": "2026-11-01",
    }
    return folder_of(
        factstock=[
            {
                **ageing_row,
                "stockbracket": 1,
                "total_stk_qty": 3,
                "total_stk": 30,
                "total_prov": 2,
                "isincremental": 1,
            },
            {**ageing_row, "stockbracket": 4, "total_stk_qty": 2, "total_stk": 20},
            {**ageing_row, "isdeleted": 1, "total_stk_qty": 99},
            {"feed": "monthly", "total_stk_qty": 8, "total_stk": 75},
            {"feed": "monthly", "finmonth": "Feb", "total_stk_qty": 2, "total_stk": 20},
        ],
        factinventory=[
            {**ledger_row, "transdate": "2025-01-01", "netqty": 2, "netcost": 20},
            {**ledger_row, "transdate": "2026-10-31 23:00", "netqty": 5, "netcost": 50},
            {**ledger_row, "transdate": "2026-11-01", "netqty": 99},
        ],
        factscr=[
            {"itemgroupid": "N", "vendid": "V", "qtystkend": 6, "ancpstkend": 60},
            {"finmonth": "Sep"},
        ],
        dimproduct=[{"ltbrand": "B"}],
        reportheader=[header, header],
    )


def test_ageing_report_excludes_deleted_lines(spark, three_sources):
    summary_df = ageing_report.fifo_ageing_summary(spark, three_sources)
    assert collect_rows(
        summary_df,
        "vendorgroup",
        "stockbracket",
        "qtyoh",
        "costoh",
        "costoh_usd",
        "costprovision_usd",
    ) == [
        ("N", 1, 3, 30, 15, 1),
        ("N", 4, 2, 20, 10, None),
    ]
    assert collect_rows(ageing_report.fifo_receipt_lines(spark, three_sources)) == [
        (1, "UAE", "N", 3, 30, "Run", date(2026, 11, 1)),
        (2, "UAE", "N", 2, 20, None, None),
    ]
    assert collect_rows(ageing_report.fifo_receipt_totals(spark, three_sources)) == [
        ("UAE", "N", 5, 50)
    ]


def test_stock_feeds_are_reconciled_against_ledger(spark, three_sources):
    three_way_df = ageing_report.fifo_three_way_check(spark, three_sources)
    assert collect_rows(three_way_df) == [("UAE", "N", 5, 50, 7, 70, 6, 60, -20, -10)]
    assert collect_rows(fifo_ageing_check(spark, three_sources)) == [
        ("UAE", 1, 1, 3, 5, -2)
    ]
    assert collect_rows(stock_history_check(spark, three_sources)) == [
        ("UAE", date(2026, 2, 28), 1, 2, 20, 2, 20, 0, 0),
        ("UAE", date(2026, 10, 31), 1, 8, 75, 7, 70, 1, 5),
    ]


def test_ledger_and_statement_stock_use_same_exchange_rate(spark, three_sources):
    assert collect_rows(ledger_by_brand(spark, three_sources)) == [
        ("UAE", "AVG", "V", "N", "TOYS", "B", 7, 70, 35)
    ]
    assert collect_rows(recon_inventory_curated(spark, three_sources)) == [
        (
            "factinventory",
            "UAE",
            "401",
            "V",
            "N",
            "P1",
            "TOYS",
            None,
            None,
            None,
            "B",
            7,
            70,
            35,
        ),
        (
            "factscr_curated",
            "UAE",
            "401",
            "V",
            "N",
            "P1",
            "TOYS",
            None,
            None,
            None,
            "B",
            6,
            60,
            30,
        ),
    ]


def test_statement_totals_by_grain_and_by_dated_batch(spark, folder_of):
    line = {"itemgroupid": "N", "deptname": "Toys", "refrecid": 1, "ancpstkend": 10}
    dated_header = {"recid": 1, "fromdate": "2026-10-01"}
    folder = folder_of(
        factscr=[
            line,
            {**line, "refrecid": 2, "deptname": "Services"},
            {**line, "finmonth": "Sep", "ancpstkstart": 3},
        ],
        reportheader=[dated_header, dated_header, {"recid": 2}],
    )
    assert collect_rows(statement_lines_mtd(spark, folder)) == [
        ("N", "UAE", 1, "401", 3, 20)
    ]
    assert collect_rows(
        statement_totals(spark, folder),
        "grain",
        "producttype",
        "refrecid",
        "department",
        "ancpstkend",
    ) == [
        ("batch", None, 1, None, 10),
        ("batch", None, 2, None, 10),
        ("brand", None, None, "TOYS", 10),
        ("producttype", 1, None, None, 20),
    ]


def test_rtv_summary_assigns_each_owned_stock_line_one_category(spark, folder_of):
    line = {"total_stk_qty": 100, "total_stk_usd": 10, "total_prov_usd": 1}
    receipt = {
        "sourcemovement": "Purchase",
        "purchasetype": "Purchase Order",
        "transdate": "2026-01-01",
    }
    folder = folder_of(
        factstock=[
            line,
            line,
            {**line, "storetype": "Defective"},
            *({**line, "productkey": key} for key in (2, 3, 4)),
        ],
        factinventory=[
            receipt,
            {**receipt, "productkey": 2, "transdate": "2026-08-02"},
        ],
        factsales=[{}],
        dimproduct=[
            *[{"returnstatus": 1, "productlifecyclestateid": "1"}] * 3,
            {"vendorgroup": "C"},
        ],
    )
    for job, recommended_label in (
        (rtv_summary, "5.3-Recommended, RTV"),
        (rtv_summary_v1, "5-Recommended"),
    ):
        assert collect_rows(job(spark, folder)) == [
            ("UAE", "2-NR Defective", 1, 10, 1),
            ("UAE", "4-NR Newness", 1, 10, 1),
            ("UAE", recommended_label, 2, 20, 2),
            ("UAE", "6-NR Others", 1, 10, 1),
        ]


def test_store_activity_joins_on_warehouse_id(spark, folder_of):
    order = {
        "purchstatus": 1,
        "purchasetype": 3,
        "ltreceivedstatus": 1,
        "remainpurchphysical": 6,
    }
    folder = folder_of(
        factinventory=[
            {"purchasetype": "Purchase Order", "transdate": day}
            for day in ("2026-08-01", "2026-08-02")
        ],
        factsales=[{"qty": 2}, {"transdate": "2026-02-01"}, {"locationkey": 9}],
        factpurchaseorder=[
            {**order, "inventlocationid": "401", "intercompanyorder": flag}
            for flag in (0, 1)
        ],
    )
    assert collect_rows(store_product_activity(spark, folder)) == [
        ("UAE", "401", 1, date(2026, 8, 1), 1, 2, 3, 6),
        ("UAE", None, 1, None, None, 1, 1, None),
    ]


def test_latest_product_record_breaks_ties_by_key(spark, folder_of):
    products = [
        {"creationdate": "2026-01-01", "productname": "first"},
        {"creationdate": "2026-01-01"},
        {},
    ]
    result_df = latest_product_record(
        spark, folder_of(dimproduct=[*products, {"productid": "p1"}])
    )
    assert collect_rows(result_df) == [
        ("UAE", "P1", 2, date(2026, 1, 1), None, "N", 3),
        ("UAE", "p1", 4, None, None, "N", 1),
    ]


def test_intercompany_movements_filter_by_warehouse_id(spark, folder_of):
    movements = [
        ("490", 3, 10),
        ("490", -1, None),
        ("49104", -2, None),
        ("490 ", 9, 9),
        ("401", 9, 9),
        (None, 9, 9),
    ]
    folder = folder_of(
        factinventory=[
            dict(zip(("warehouseid", "netqty", "netcost"), row)) for row in movements
        ]
    )
    assert collect_rows(intercompany_movements(spark, folder)) == [
        ("UAE", "490", "2026-27", None, 3, -1, 5),
        ("UAE", "49104", "2026-27", None, 0, -2, None),
    ]


def test_stock_bridge_carries_balance_forward_through_months_without_movements(
    spark, folder_of
):
    movement_types = [
        "Purchase",
        "Sales",
        "TransferIn",
        "TransferOut",
        "StockAdjustment",
        "sales",
        None,
    ]
    july_rows = [
        {"transdate": "2026-07-31", "sourcemovement": kind, "netcost": 2**i}
        for i, kind in enumerate(movement_types)
    ]
    vendor_return = {
        "transdate": "2026-09-01",
        "sourcemovement": "Purchase",
        "purchasetype": "Return Order",
        "netcost": -7,
    }
    after_cutoff_row = {"transdate": "2026-11-01", "netcost": 9}
    folder = folder_of(
        factinventory=[
            *july_rows,
            vendor_return,
            {"locationkey": None},
            after_cutoff_row,
        ]
    )
    assert collect_rows(stock_movement_bridge(spark, folder).drop("company")) == [
        (1, date(2026, 7, 31), 0, 1, 0, 2, 4, 8, 16, 96, 127),
        (1, date(2026, 8, 31), 127, 0, 0, 0, 0, 0, 0, 0, 127),
        (1, date(2026, 9, 30), 127, 0, -7, 0, 0, 0, 0, 0, 120),
        (1, date(2026, 10, 31), 120, 0, 0, 0, 0, 0, 0, 0, 120),
        (None, date(2026, 10, 31), 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_sales_ledger_reconciliation_reports_missing_and_mismatched_entries(
    spark, folder_of
):
    stock_issue = {"sourcemovement": "Sales", "netqty": -1}
    sales = [
        {"recid": 1, "cost": 10},
        {"recid": 1, "cost": 10},
        {"locationkey": 2},
        {"locationkey": None, "cost": 10},
    ]
    folder = folder_of(
        factsales=[
            *sales,
            {"productkey": 2},
            {"productkey": 9},
            {"transdate": "2026-11-01"},
        ],
        factinventory=[
            {**stock_issue, "netcost": "-10.99"},
            {**stock_issue, "locationkey": None, "netcost": -9},
            {**stock_issue, "locationkey": 3},
            {"locationkey": 4},
        ],
        dimproduct=[{}, {"producttype": "1"}],
    )
    assert collect_rows(
        recon_sales_ledger(spark, folder).drop("trans_day", "company", "productkey")
    ) == [
        (2, 1, 0, 1, 0, 0, 0, "sales"),
        (3, 0, 1, -1, 0, 0, 0, "ledger"),
        (None, 1, 1, 0, 10, 9, 1, "both"),
    ]


def test_fulfilment_matches_order_lines_to_goods_receipts(
    spark, folder_of, either_size
):
    order = {
        "purchasetype": 3,
        "purchstatus": 1,
        "orderedqty": 5,
        "remainpurchphysical": 1,
        "podate": "2026-10-10",
    }
    receipt = {
        "recid": 1,
        "purchasetype": "Purchase Order",
        "inventtransorigin": 1,
        "netqty": 2,
    }
    unmatched_receipts = [
        {**receipt, "recid": 3, "productkey": 2},
        {**receipt, "recid": 4, "inventtransorigin": None},
    ]
    folder = folder_of(
        factpurchaseorder=[
            order,
            order,
            {"purchasetype": 3},
            {**order, "purchasetype": 4},
        ],
        factinventory=[
            receipt,
            receipt,
            {**receipt, "recid": 2, "netqty": 3, "transdate": "2026-11-02"},
            *unmatched_receipts,
        ],
    )
    columns = (
        "recid",
        "qty_received",
        "qty_var",
        "received_day",
        "lead_days",
        "left_open",
    )
    assert collect_rows(purchase_order_fulfilment(spark, folder), *columns) == [
        (1, 5, -1, date(2026, 11, 2), 23, True),
        (2, 0, 4, None, None, False),
        (3, 0, None, None, None, False),
    ]
    assert collect_rows(spark.table("unmatched_receptions"), "recid") == [(3,), (4,)]
