"""Check the physical plan properties that determine whether a report scales to large tables."""

import re
from pathlib import Path
from unittest import mock

import pytest

from tests.support.results import get_physical_plan, collect_rows, rows_read
from tillhouse.jobs import get_all_jobs
from tillhouse.plans.transaction_fact import build_transaction_fact
from tillhouse.plans.upkeep import partition_raw_tables
from tillhouse.sources.stored import StoredTable

REPORTS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__.startswith("tillhouse.reports")
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_avoid_cross_joins_python_udfs_and_widest_column(
    spark, empty_folder, as_if_large, name
):
    plan = get_physical_plan(REPORTS[name](spark, empty_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    # Only the catalog, which profiles every column, needs to read the wide claim reference column.
    assert ("ltclaimsref" in plan) == (name == "column_catalog")


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("home_sales_this_year", ["In(companyid, [UAE,UAe,UaE,Uae,uAE,uAe,uaE,uae])"]),
        ("recon_inventory", ["EqualTo(finyear,2026-27)", "EqualTo(producttype,0)"]),
        ("missing_price_rows", ["In(companyid, [QAT,QAt,QaT,Qat,qAT,qAt,qaT,qat])"]),
        ("statement_totals", ["In(finmonth, [OCT,OCt,OcT,Oct,oCT,oCt,ocT,oct])"]),
        (
            "stock_health",
            ["EqualTo(feed,current)", "GreaterThanOrEqual(podate,2026-09-16)"],
        ),
    ],
)
def test_filters_are_pushed_down(spark, sample_folder, name, filters):
    pushed = " ".join(
        re.findall(
            r"PushedFilters: (.*?), ReadSchema",
            get_physical_plan(REPORTS[name](spark, sample_folder)),
        )
    )
    assert [predicate for predicate in filters if predicate not in pushed] == []


def test_stock_health_reads_and_shuffles_each_table_once(
    spark, sample_folder, as_if_large
):
    plan = get_physical_plan(REPORTS["stock_health"](spark, sample_folder))
    tables = [
        "factstock",
        "factsales",
        "factinventory",
        "factpurchaseorder",
        "dimproduct",
    ]
    assert [plan.count(f"{table}.parquet") for table in tables] == [1] * len(tables)
    assert plan.count("Exchange hashpartitioning") == len(tables)


@pytest.mark.parametrize(
    "name",
    [
        "fifo_issue_cost",
        "fifo_stock_ageing",
        "fifo_three_way_check",
        "moving_average_cost",
        "negative_stock_spells",
        "repurchase_chains",
    ],
)
def test_shuffles_once_without_hot_keys(spark, sample_folder, name):
    assert get_physical_plan(REPORTS[name](spark, sample_folder)).count("Exchange") == 1


def test_reports_prune_partitions_outside_date_range(spark, folder_of, target):
    rows = [{"transdate": "2026-09-05"}, {"transdate": "2027-02-01"}]
    source = folder_of(factsales=rows, factinventory=rows)
    partitioned = partition_raw_tables(spark, source, target=target)
    # Corrupt the later partition so that any attempt to read it fails.
    for file in Path(partitioned).glob("*/trans_day=2027-02-01/*.parquet"):
        file.write_bytes(b"not Parquet")
    for name in (
        "home_sales_this_year",
        "recon_inventory",
        "margin_line_drilldown",
        "recon_sales_ledger",
    ):
        assert (
            collect_rows(REPORTS[name](spark, partitioned))
            == collect_rows(REPORTS[name](spark, source))
            != []
        )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("base_price_repair", "factsales", 2),
        ("attribute_mismatch", "factinventory", 1),
        ("purchases_by_subclass", "factinventory", 1),
    ],
)
def test_hot_product_key_causes_no_extra_scans(
    spark, folder_of, as_if_large, name, table, scans
):
    purchases = [{"sourcemovement": "Purchase", "purchasetype": "Purchase Order"}] * 50
    folder = folder_of(
        factsales=[{}] * 50, factinventory=purchases, dimproduct=[{"hir4": "IPHONE"}]
    )
    with rows_read(spark, table) as row_count:
        assert REPORTS[name](spark, folder).collect()
    assert row_count.value == 50 * scans


def test_receipts_are_filtered_by_subclass_before_shuffle(
    spark, sample_folder, as_if_large
):
    plan_above_scan = get_physical_plan(
        REPORTS["purchases_by_subclass"](spark, sample_folder)
    ).partition("factinventory")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_transaction_fact_shuffles_sales_lines_once(spark, folder_of, either_size):
    with (
        rows_read(spark, "factsales") as row_count,
        mock.patch.object(
            StoredTable, "replace", autospec=True, side_effect=StoredTable.replace
        ) as replace_spy,
    ):
        build_transaction_fact(spark, folder_of(factsales=[{}] * 50))
    plan_above_scan, _ = get_physical_plan(replace_spy.call_args.args[1]).split(
        "factsales.parquet"
    )
    assert len(re.findall(r"\bExchange ", plan_above_scan)) == 1
    # When products are not broadcast, the product keys require a second scan.
    assert row_count.value in (50, 100)
