"""Test ledger history reports against hand-calculated cases and row-by-row reference implementations."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import replay
from tests.support.results import assert_same_rows, collect_rows
from tillhouse.codes import REPORTING_DAY
from tillhouse.reports.fifo.ledger_costing import fifo_issue_cost, fifo_stock_ageing
from tillhouse.reports.purchasing.repurchases import repurchase_chains
from tillhouse.reports.stock.balances import (
    ledger_month_end_balances,
    moving_average_cost,
    negative_stock_spells,
)
from tillhouse.reports.stock.transfers import transfers_in_transit


def ledger(*movements, **overrides):
    """Build ledger rows from (date, quantity, cost) tuples and append a duplicate of the first row."""
    columns = ("transdate", "netqty", "netcost")
    rows = [
        {"recid": recid, **dict(zip(columns, movement)), **overrides}
        for recid, movement in enumerate(movements)
    ]
    return [*rows, rows[0]]


@pytest.fixture(params=["sample_folder", "rough_folder", "empty_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def test_moving_average_cost_matches_reference(spark, any_folder, either_size):
    assert_same_rows(
        moving_average_cost(spark, any_folder).collect(),
        replay.average_costs(any_folder, REPORTING_DAY),
    )


def test_fifo_issue_cost_matches_reference(spark, any_folder, either_size):
    assert_same_rows(
        fifo_issue_cost(spark, any_folder).collect(), replay.issue_costs(any_folder)
    )


def test_repurchase_chains_match_reference_graph_search(spark, any_folder, either_size):
    assert_same_rows(
        repurchase_chains(spark, any_folder).collect(),
        replay.repurchase_chains(any_folder),
    )


def test_receipt_resets_average_cost_when_out_of_stock(spark, folder_of):
    day = "2026-01-01"
    rows = ledger(
        (day, 10, 900),
        (day, -12),
        (day, 4, 40),
        (day, 6, None),
        (day, 2, 60),
        purchasetype="Purchase Order",
    )
    assert_same_rows(
        moving_average_cost(spark, folder_of(factinventory=rows)).collect(),
        [("UAE", 1, 10, 3, 14.0)],
    )


def test_average_cost_does_not_underflow_or_drift_over_long_history(
    spark, folder_of, either_size
):
    movements = [
        ("2026-01-01", *step)
        for n in range(1500)
        for step in ((1000, 7000 + n % 13), (-999,))
    ]
    folder = folder_of(factinventory=ledger(*movements, purchasetype="Purchase Order"))
    assert_same_rows(
        moving_average_cost(spark, folder).collect(),
        replay.average_costs(folder, REPORTING_DAY),
    )


def test_fifo_issues_consume_later_receipts_until_exhausted(spark, folder_of):
    rows = ledger(
        ("2026-01-01", 2, 20),
        ("2026-01-02", -3),
        ("2026-01-03", 3, 90),
        ("2026-01-04", -5),
        ("2026-01-05", -1),
    )
    costs_df = fifo_issue_cost(spark, folder_of(factinventory=rows))
    assert collect_rows(
        costs_df, "recid", "qty_issued", "qty_covered", "fifo_cost"
    ) == [
        (1, 3, 3, 50),
        (3, 5, 2, 60),
        (4, 1, 0, 0),
    ]


def test_fifo_ageing_allocates_stock_on_hand_to_latest_receipts(spark, folder_of):
    rows = ledger(
        ("2025-01-01", 9, 9),
        ("2026-08-01", 4, 40),
        ("2026-08-02", 2, 60),
        ("2026-10-31 23:00", -10),
        ("2026-11-01", 7),
    )
    ageing_df = fifo_stock_ageing(spark, folder_of(factinventory=rows))
    assert collect_rows(ageing_df, "stockbracket", "qtyoh", "costoh") == [
        (1, 2, 60),
        (2, 3, 30),
    ]


def test_negative_stock_periods_use_only_daily_closing_balances(spark, folder_of):
    rows = ledger(
        ("2026-10-01 09:00", -1),
        ("2026-10-01 17:00", 1),
        ("2026-10-05", -2),
        ("2026-10-07", -1),
        ("2026-10-10", 3),
        ("2026-10-31", -1),
        ("2026-11-01", 1),
    )
    periods_df = negative_stock_spells(spark, folder_of(factinventory=rows))
    assert collect_rows(
        periods_df, "first_day", "last_day", "day_count", "lowest_qty", "is_open"
    ) == [
        (date(2026, 10, 5), date(2026, 10, 9), 5, -3, False),
        (date(2026, 10, 31), date(2026, 10, 31), 1, -1, True),
    ]


def test_balances_forward_fill_inactive_months_and_include_duplicates(spark, folder_of):
    rows = ledger(
        ("2020-01-01", 1, 5), ("2026-09-30", -2, -10), ("2026-10-01", 0, "0.5")
    )
    balances_df = ledger_month_end_balances(
        spark, folder_of(factinventory=rows), months=4
    )
    assert collect_rows(balances_df, "month_end", "qty", "stock_value") == [
        (date(2026, 7, 31), 2, 10),
        (date(2026, 8, 31), 2, 10),
        (date(2026, 10, 31), 0, Decimal("0.5")),
    ]


def test_transfer_is_open_until_fully_received(spark, folder_of):
    rows = ledger(
        ("2026-10-21", -5), ("2026-10-25", 3), ("2026-11-01", 2), referenceid="TR1"
    )
    folder = folder_of(
        factinventory=[
            {
                **row,
                "sourcemovement": "TransferIn" if row["netqty"] > 0 else "TransferOut",
            }
            for row in rows
        ]
    )
    assert collect_rows(
        transfers_in_transit(spark, folder), "qty_sent", "qty_open", "days_open"
    ) == [(5, 2, 10)]
    assert transfers_in_transit(spark, folder, as_of=date(2026, 11, 1)).isEmpty()
