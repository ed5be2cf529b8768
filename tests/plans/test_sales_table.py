from decimal import Decimal

import pytest

from tests.support.results import collect_as_dict, collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tillhouse.plans.sales_table import (
    flag_like_for_like,
    load_sales_table,
    net_base_sales_backfill,
    refresh_sales_store_attributes,
)
from tillhouse.plans.transaction_fact import build_transaction_fact
from tillhouse.sources.stored import StoredTable

SALES = [
    {"recid": 1, "transdate": "2025-01-31", "tax": 5, "ltbasesalesprice": 210},
    {"recid": 2, "transdate": "2026-03-01"},
    {"recid": 2, "transdate": "2026-03-01"},
    {"recid": 3, "transdate": "2026-03-01", "locationkey": None},
]
OPENING = [{"storecode": "401", "eventtype": "new", "typeperiod": "TY"}]


@pytest.mark.parametrize(
    "job", [flag_like_for_like, refresh_sales_store_attributes, net_base_sales_backfill]
)
def test_update_is_atomic_and_idempotent_and_preserves_other_columns(
    spark, folder_of, target, job
):
    folder = folder_of(factsales=SALES, dimlfl=OPENING)
    loaded_df = load_sales_table(spark, folder, target=target)
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        job(spark, folder, target=target)
    assert collect_rows(StoredTable(spark, target).read()) == collect_rows(loaded_df)

    job(spark, folder, target=target)
    updated_df = StoredTable(spark, target).read()
    unchanged_columns = loaded_df.drop("islfl").columns
    assert collect_rows(updated_df, *unchanged_columns) == collect_rows(
        loaded_df, *unchanged_columns
    )

    job(spark, folder, target=target)
    assert collect_rows(StoredTable(spark, target).read()) == collect_rows(updated_df)


def test_lfl_flagging_rewrites_only_comparison_years(spark, folder_of, target):
    folder = folder_of(factsales=SALES, dimlfl=OPENING)
    load_sales_table(spark, folder, target=target)
    old_files = StoredTable(spark, target).read([20242512]).inputFiles()
    assert collect_as_dict(
        flag_like_for_like(spark, folder, target=target), "recid", "islfl"
    ) == {1: "", 2: "Non LFL", 3: "LFL"}
    assert StoredTable(spark, target).read([20242512]).inputFiles() == old_files


def test_lfl_flags_can_be_recomputed_on_transaction_fact(spark, folder_of, target):
    build_transaction_fact(spark, folder_of(factsales=SALES), target=target)
    assert (
        collect_as_dict(
            flag_like_for_like(spark, folder_of(dimlfl=OPENING), target=target),
            "recid",
            "islfl",
        )[2]
        == "Non LFL"
    )
    assert (2, "401") in collect_rows(
        StoredTable(spark, target).read(), "recid", "warehouseid"
    )


def test_refresh_applies_store_dimension_changes(spark, folder_of, target):
    refresh_sales_store_attributes(
        spark,
        folder_of(factsales=SALES, dimstore=[{"shortname": "OLD"}]),
        target=target,
    )
    refreshed_df = refresh_sales_store_attributes(
        spark, folder_of(dimstore=[{"shortname": " new"}]), target=target
    )
    assert collect_rows(refreshed_df, "recid", "storeshortname") == [
        (1, " new"),
        (2, " new"),
        (2, " new"),
        (3, None),
    ]


def test_usd_base_sales_use_rounded_value_and_are_null_on_overflow(spark, folder_of):
    lines = [
        {"tax": 200, "ltbasesalesprice": 1},
        {"tax": 0, "ltbasesalesprice": 9 * 10**13, "qty": 10},
    ]
    backfilled_df = net_base_sales_backfill(
        spark, folder_of(factsales=lines, dimexchangerate=[{"exchangeratenew": 3}])
    )
    assert collect_rows(backfilled_df) == [
        (1, Decimal("0.3333"), Decimal("0.9999")),
        (2, 9 * 10**14, None),
    ]
