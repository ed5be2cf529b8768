from datetime import date

from tests.support.results import collect_as_dict, collect_rows
from tillhouse.reports.purchasing.activity import (
    first_receipt_date,
    last_receipt_date,
    open_purchase_orders,
    product_demand,
    purchases_by_subclass,
)
from tillhouse.reports.purchasing.repurchases import repurchase_after_return
from tillhouse.reports.purchasing.returns import (
    rtv_recommend_v1,
    rtv_recommend_v2,
    stock_health,
)

GOODS_RECEIPT = {"sourcemovement": "Purchase", "purchasetype": "Purchase Order"}
OPEN_ORDER = {
    "purchstatus": 1,
    "purchasetype": 3,
    "ltreceivedstatus": 0,
    "approvalstatus": 40,
    "remainpurchphysical": 1,
}


def test_demand_windows_around_fiscal_year_end(spark, folder_of):
    qty_by_date = {
        "2026-01-31": 1,
        "2026-02-01": 2,
        "2026-10-16": 4,
        "2026-10-17": 8,
        "2027-01-15 13:00": 16,
        "2027-01-16": 32,
    }
    folder = folder_of(
        factsales=[{"transdate": day, "qty": qty} for day, qty in qty_by_date.items()]
    )
    assert collect_rows(product_demand(spark, folder, as_of=date(2027, 1, 15))) == [
        ("UAE", 1, 24, 30, None)
    ]
    assert collect_rows(product_demand(spark, folder, as_of=date(2027, 2, 1))) == [
        ("UAE", 1, 48, None, None)
    ]


def test_first_and_last_receipt_dates_are_published(spark, folder_of):
    adjustment = {"sourcemovement": "StockAdjustment", "transdate": "2026-09-01"}
    movements = [
        {**GOODS_RECEIPT, "transdate": "2026-01-01"},
        {**GOODS_RECEIPT, "transdate": "2026-03-01"},
        {**GOODS_RECEIPT, "transdate": "2026-06-01", "warehouseid": "49101"},
        adjustment,
        {**adjustment, "productkey": 2},
    ]
    folder = folder_of(factinventory=movements, dimproduct=[{}, {}, {}])
    first_receipt_date(spark, folder)
    last_receipt_date(spark, folder)
    assert collect_rows(spark.table("first_receipts")) == [
        ("UAE", 1, "P1", date(2026, 1, 1))
    ]
    assert collect_rows(
        spark.table("last_receipts"), "productkey", "lrd", "lrd_basis"
    ) == [
        (1, date(2026, 3, 1), "purchase"),
        (2, date(2026, 9, 1), "adjustment"),
        (3, None, None),
    ]


def test_rtv_recommendations_at_threshold_boundaries(spark, folder_of):
    # Received 100 days before the reporting day, and sold at 3.5 units a week.
    defaults = {
        "received": "2026-07-23",
        "on_hand": 100,
        "sold": 50,
        "returnstatus": 1,
        "ordered": "2026-09-15",
    }
    cases = [
        ({"on_hand": 42}, "YES", "Yes - no action"),
        ({"on_hand": "42.0001"}, "YES", "Yes - for Promo"),
        ({"on_hand": "87.5"}, "YES", "Yes - for Promo"),
        ({"on_hand": "87.5001"}, "YES", "Yes - for Rtv"),
        ({"sold": -1}, "YES", "Yes - no action"),
        ({"sold": 0}, "YES", "NO"),
        ({"returnstatus": 0}, "YES", "NO"),
        ({"received": "2026-08-02"}, "YES", "Yes - for Rtv"),
        ({"received": "2026-08-03"}, "NO", "NO"),
        ({"ordered": "2026-09-16"}, "NO", "NO"),
        ({"on_hand": 4}, "NO", "NO"),
    ]
    products = {
        key: defaults | overrides for key, (overrides, _, _) in enumerate(cases)
    }

    def build_rows(fixed_values, **column_mapping):
        return [
            {
                "productkey": key,
                **fixed_values,
                **{column: case[field] for column, field in column_mapping.items()},
            }
            for key, case in products.items()
        ]

    folder = folder_of(
        dimproduct=build_rows(
            {"productlifecyclestateid": "1"}, returnstatus="returnstatus"
        ),
        factstock=build_rows(
            {"total_prov_usd": 1, "total_stk_usd": 199}, total_stk_qty="on_hand"
        ),
        factsales=build_rows({}, qty="sold"),
        factinventory=build_rows(GOODS_RECEIPT, transdate="received"),
        factpurchaseorder=build_rows(OPEN_ORDER, podate="ordered"),
    )
    v1_results, v2_results = (
        collect_as_dict(job(spark, folder), "productkey", "recommendation")
        for job in (rtv_recommend_v1, rtv_recommend_v2)
    )
    assert [
        (overrides, v1_results[key], v2_results[key])
        for key, (overrides, _, _) in enumerate(cases)
    ] == cases
    unsold_df = rtv_recommend_v2(spark, folder, without_cover="Review").filter(
        "recommendation = 'Review'"
    )
    assert [
        products[key]["sold"] for (key,) in collect_rows(unsold_df, "productkey")
    ] == [0]


def test_excluded_approval_statuses_are_configurable(spark, folder_of):
    orders = [
        {**OPEN_ORDER, "podate": "2026-10-01", "approvalstatus": code, "purchqty": code}
        for code in (30, 40, 50)
    ]
    folder = folder_of(factpurchaseorder=orders)
    assert collect_rows(open_purchase_orders(spark, folder), "purchqty") == [(90,)]
    assert collect_rows(
        open_purchase_orders(spark, folder, excluded_approvals=[30, 40]), "purchqty"
    ) == [(50,)]


def test_stock_health_metrics_are_null_on_division_by_zero(spark, folder_of):
    folder = folder_of(
        factstock=[{"total_stk_qty": -1}],
        factsales=[{}],
        factinventory=[{**GOODS_RECEIPT, "transdate": "2026-10-31"}],
    )
    assert collect_rows(
        stock_health(spark, folder),
        "sell_through",
        "avg_weekly_sales",
        "weeks_of_cover",
    ) == [(None,) * 3]


def test_repurchases_include_receipts_0_to_15_days_after_each_return(spark, folder_of):
    vendor_return = {
        "purchasetype": "Return Order",
        "ltitemgroupid_it": "N",
        "transdate": "2026-06-10 18:00",
    }
    qty_by_date = {
        "2026-06-09": 8,
        "2026-06-10": 1,
        "2026-06-25 23:00": 2,
        "2026-06-26": 4,
    }
    folder = folder_of(
        factinventory=[
            {**vendor_return, "netqty": -3, "apntprimaryvendorid_it": "V1"},
            {**vendor_return, "netqty": -2, "apntprimaryvendorid_it": "V2"},
            *(
                {**GOODS_RECEIPT, "transdate": day, "netqty": qty}
                for day, qty in qty_by_date.items()
            ),
        ],
        dimproduct=[
            {"vendorid": "V1", "vendorname": "One"},
            {"vendorid": "V2", "vendorname": "Two"},
        ],
    )
    repurchase_after_return(spark, folder)
    columns = [
        "vendorname",
        "productid",
        "department",
        "qty_purchased",
        "isrepurchase",
        "issameqty",
    ]
    assert collect_rows(spark.table("repurchases"), *columns) == [
        ("One", "P1", "TOYS", 3, "Y", "Y"),
        ("Two", "P1", "TOYS", 3, "N", "N"),
    ]


def test_subclass_and_month_filters_are_configurable(spark, folder_of):
    folder = folder_of(
        factinventory=[
            {**GOODS_RECEIPT, "transdate": day, "netcost": 8}
            for day in ("2025-01-05", "2025-10-05")
        ],
        dimproduct=[{"hir4": "TABLETS"}],
    )
    assert purchases_by_subclass(spark, folder).isEmpty()
    tablets_df = purchases_by_subclass(spark, folder, subclass="TABLETS", months=[1])
    assert collect_rows(tablets_df, "finyear", "cost_usd") == [("2024-25", 4)]
