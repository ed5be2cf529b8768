"""Test each stream with one file per micro-batch, in order and reversed, with duplicates, late data and failures."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.results import collect_rows
from tests.support.stops import stop_at_commit
from tests.support.tables import write_table
from tillhouse.plans.upkeep import compact_table
from tillhouse.sources import stored
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming import prices, sales, stock
from tillhouse.streaming.files import Landing


@dataclass
class StreamCase:
    table: str
    follow: Callable
    read: Callable
    files: list[list[dict]]
    expected: list[tuple]


SALE = {"recid": 1, "transdate": "2026-10-14", "sinkcreatedon": "2026-10-15"}
SALES_FILES = [
    [SALE, SALE],
    [{"recid": 2, "transdate": "2024-01-01", "locationkey": None}],
    [
        SALE,
        {"recid": 3, "transdate": "2026-10-14", "sinkcreatedon": "2026-10-15 00:00:01"},
    ],
]
ISSUE = {
    "recid": 2,
    "transdate": "2026-10-02",
    "netqty": -7,
    "netcost": None,
    "sourcemovement": None,
}
RETURN = {
    "recid": 1,
    "transdate": "2026-09-20",
    "purchasetype": "Return Order",
    "netqty": -3,
    "ltitemgroupid_it": "N",
}


def make_goods_receipt(recid, day, **overrides):
    return {
        "recid": recid,
        "transdate": day,
        "purchasetype": "Purchase Order",
        "netqty": recid,
        **overrides,
    }


CASES = {
    "transaction fact": StreamCase(
        "factsales",
        sales.follow_transaction_fact,
        lambda spark, target: StoredTable(spark, target)
        .read()
        .select("recid", "warehouseid", "sales_usd", "islfl"),
        SALES_FILES,
        [(1, "401", 50, "LFL"), (2, None, 50, ""), (3, "401", 50, "LFL")],
    ),
    "store sales": StreamCase(
        "factsales",
        sales.follow_store_sales,
        sales.read_store_sales,
        SALES_FILES,
        [
            (date(2024, 1, 1), "UAE", None, 1, 1, 1, 50),
            (date(2026, 10, 14), "UAE", 1, 2, 1, 2, 100),
        ],
    ),
    "stock balance": StreamCase(
        "factinventory",
        stock.follow_stock_balance,
        stock.read_stock_balance,
        [
            [ISSUE],
            [
                {
                    "recid": 1,
                    "transdate": "2026-10-02",
                    "netqty": 2,
                    "netcost": 20,
                    "sourcemovement": "Sales",
                }
            ],
            [
                ISSUE,
                {
                    "recid": 3,
                    "transdate": "2023-01-01",
                    "netqty": 5,
                    "netcost": 50,
                    "sourcemovement": "Purchase",
                },
            ],
        ],
        [("UAE", 1, 1, 0, 70, 3, date(2026, 10, 2), None)],
    ),
    "repurchases": StreamCase(
        "factinventory",
        stock.follow_repurchases,
        stock.read_repurchase_alerts,
        [
            [
                make_goods_receipt(2, "2026-10-05 23:00:00"),
                make_goods_receipt(4, "2026-10-06"),
                make_goods_receipt(8, "2026-09-19"),
            ],
            [
                RETURN,
                {**RETURN, "recid": 3, "netqty": -2},
                make_goods_receipt(32, "2026-09-21", companyid="QAT"),
            ],
            [RETURN, make_goods_receipt(16, "2026-09-20", locationkey=2)],
        ],
        [(1, "UAE", 1, date(2026, 9, 20), 3, 2, 18, date(2026, 9, 20))],
    ),
    "list prices": StreamCase(
        "itemprice",
        prices.follow_list_prices,
        prices.read_list_prices,
        [
            [
                {
                    "recid": 2,
                    "moduletype": 2,
                    "modifieddatetime": "2026-05-01",
                    "price": None,
                }
            ],
            [
                {
                    "recid": 1,
                    "moduletype": 2,
                    "modifieddatetime": "2026-05-01",
                    "price": 5,
                    "dataareaid": "UAE",
                }
            ],
            [
                {"recid": 3, "moduletype": 2, "price": 9},
                {"recid": 4, "modifieddatetime": "2026-06-01", "price": 7},
            ],
        ],
        [("UAE", "P1", 2, 2, None, None, date(2026, 5, 1))],
    ),
}


class StreamHarness:
    """Run a streaming test case against its own landing folder and target table."""

    def __init__(self, spark, case, tmp_path, folder):
        self.spark, self.case = spark, case
        self.landing = tmp_path / "landing"
        self.target = str(tmp_path / "target")
        self.options = {"folder": folder} if case.table == "factsales" else {}
        self.landed = 0

    def deliver(self, files):
        """Write the files to the landing folder in order, process all pending files and return the output rows."""
        for rows in files:
            self.landed += 1
            path = self.landing / f"{self.landed}.parquet"
            write_table(path, self.case.table, rows)
            os.utime(path, (path.stat().st_mtime + self.landed,) * 2)
        landing_zone = Landing(str(self.landing), files_per_batch=1)
        self.case.follow(
            self.spark, landing_zone, target=self.target, **self.options
        ).awaitTermination()
        return collect_rows(self.case.read(self.spark, self.target))


@pytest.fixture(params=CASES)
def stream(request, spark, tmp_path, folder_of):
    return StreamHarness(spark, CASES[request.param], tmp_path, folder_of())


def test_in_order_output_is_unchanged_by_empty_and_duplicate_files(stream):
    assert stream.deliver(stream.case.files) == stream.case.expected
    assert stream.deliver([[], stream.case.files[0]]) == stream.case.expected


def test_recovers_from_failures_with_files_in_reverse_order(stream):
    # For jobs with a journal, inject one failure between their two writes and one before either write.
    for commit, files in ((2, reversed(stream.case.files)), (1, [])):
        with stop_at_commit(commit), pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            stream.deliver(files)
    assert stream.deliver([]) == stream.case.expected


@pytest.mark.parametrize("stream", ["stock balance"], indirect=True)
def test_journal_compaction_does_not_double_count(spark, stream):
    stream.deliver(stream.case.files[:2])
    assert compact_table(spark, f"{stream.target}/journal", min_writes=2)
    assert stream.deliver(stream.case.files[2:]) == stream.case.expected


def test_stream_auto_compacts_without_double_counting(spark, stream, monkeypatch):
    monkeypatch.setattr(stored, "FOLD_AT", 2)
    assert (
        stream.deliver([*stream.case.files, *stream.case.files[:2]])
        == stream.case.expected
    )
    for path in (stream.target, f"{stream.target}/journal"):
        assert StoredTable(spark, path).partitions(min_writes=2) == set()


@pytest.mark.parametrize("commit", [3, 4])
@pytest.mark.parametrize("stream", ["stock balance"], indirect=True)
def test_failure_during_compaction_causes_no_data_loss(stream, monkeypatch, commit):
    monkeypatch.setattr(stored, "FOLD_AT", 2)
    stream.deliver(stream.case.files[:1])
    with stop_at_commit(commit), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        stream.deliver(stream.case.files[1:])
    assert stream.deliver([]) == stream.case.expected


@pytest.mark.parametrize("stream", ["transaction fact"], indirect=True)
def test_full_sales_rows_are_shuffled_once(stream, either_size, capsys):
    with mock.patch.object(
        StoredTable, "append", autospec=True, side_effect=StoredTable.append
    ) as append_spy:
        assert stream.deliver(stream.case.files) == stream.case.expected
    append_spy.call_args.args[1].explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\s+Input.*ltclaimsref", capsys.readouterr().out))
        == 1
    )


def make_distinct_key_rows(table_name, recids):
    """Build input that yields one output row per ID. Ledger input needs both a return and a goods receipt per ID."""
    if table_name == "factsales":
        return [{"recid": recid, "locationkey": recid} for recid in recids]
    if table_name == "itemprice":
        return [
            {"recid": recid, "itemid": f"P{recid}", "moduletype": 2} for recid in recids
        ]
    templates = [RETURN, make_goods_receipt(1, "2026-09-21")]
    return [
        {**row, "recid": 2 * recid + i, "productkey": recid}
        for recid in recids
        for i, row in enumerate(templates)
    ]


def test_small_batch_into_large_table_writes_only_new_rows(spark, stream):
    stream.deliver([make_distinct_key_rows(stream.case.table, range(5000))])
    existing_files = set(Path(stream.target, "data").rglob("*.parquet"))
    assert (
        len(
            stream.deliver(
                [make_distinct_key_rows(stream.case.table, range(5000, 5200))]
            )
        )
        == 5200
    )
    new_files = set(Path(stream.target, "data").rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 200


@pytest.mark.parametrize("stream", ["repurchases"], indirect=True)
def test_goods_receipt_updates_only_alerts_within_repurchase_window(spark, stream):
    earlier_movements = [
        {**RETURN, "recid": 5, "transdate": "2026-09-01"},
        make_goods_receipt(6, "2026-09-02"),
    ]
    alerts = stream.deliver(
        [[RETURN, *earlier_movements], [make_goods_receipt(7, "2026-09-30")]]
    )
    assert [recid for recid, *_ in alerts] == [1, 5]
    assert collect_rows(
        StoredTable(spark, stream.target).read(after_version=1), "recid"
    ) == [(1,)]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, tmp_path, target
):
    landing_path = tmp_path / "landing"
    landing_path.mkdir()
    query = prices.follow_list_prices(
        spark, Landing(str(landing_path), interval="100 milliseconds"), target=target
    )
    try:
        for recid in (1, 2):
            # Spark ignores dotfiles, so write to one and rename it to avoid reading a partially written file.
            write_table(
                landing_path / ".draft",
                "itemprice",
                [{"recid": recid, "moduletype": 2}],
            )
            (landing_path / ".draft").rename(landing_path / f"{recid}.parquet")
            while StoredTable(spark, target).version < recid:
                assert not query.awaitTermination(0.1)
            assert collect_rows(prices.read_list_prices(spark, target), "recid") == [
                (recid,)
            ]
    finally:
        query.stop()
