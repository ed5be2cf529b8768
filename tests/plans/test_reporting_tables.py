from datetime import date

import pytest

from tests.support.results import collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tests.support.tables import write_table
from tillhouse.jobs import get_all_jobs
from tillhouse.plans.reporting_tables import publish_reporting_tables
from tillhouse.sources.stored import StoredTable

PURCHASE = {"sourcemovement": "Purchase", "ltitemgroupid_it": "N"}
LEDGER = [
    {**PURCHASE, "purchasetype": "Purchase Order", "transdate": "2026-03-01"},
    {**PURCHASE, "purchasetype": "Purchase Order", "transdate": "2026-04-01"},
    {
        **PURCHASE,
        "purchasetype": "Return Order",
        "transdate": "2026-05-01",
        "netqty": -1,
        "netcost": -8,
    },
]


def test_publish_from_two_layers_overwrites_tables_and_persists_across_sessions(
    spark, folder_of, tmp_path, target
):
    base_folder = folder_of(
        factsales=[{"netsales": 2}], dimproduct=[{"hir4": "KITES", "productprice": 6}]
    )
    with stop_at_commit(3), pytest.raises(SimulatedJobFailure):
        publish_reporting_tables(spark, base_folder, target=target)

    write_table(
        tmp_path / "curated" / "factsales.parquet", "factsales", [{}, {"productkey": 7}]
    )
    write_table(tmp_path / "curated" / "factinventory.parquet", "factinventory", LEDGER)
    layers = f"{tmp_path}/curated,{base_folder}"
    totals = collect_rows(
        publish_reporting_tables(spark, layers, target=target).drop(
            "company", "last_day"
        )
    )
    assert totals == [
        ("first_receipt_date", 1, 1, date(2026, 3, 1), None, None),
        ("last_receipt_date", 1, 1, date(2026, 4, 1), None, None),
        ("repurchase_after_return", 1, 1, date(2026, 5, 1), -4, 1),
        ("sales_stock_union", 2, 2, date(2026, 10, 15), 100, 1),
        ("sop_base", 1, 1, date(2026, 4, 1), 3, 1),
    ]
    for name, *_ in totals:
        expected_df = get_all_jobs()[name](spark, layers)
        assert collect_rows(
            StoredTable(spark.newSession(), f"{target}/{name}").read(),
            *expected_df.columns,
        ) == collect_rows(expected_df)
