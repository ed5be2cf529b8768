from datetime import date
from pathlib import Path

import pytest

from tests.support.results import collect_rows, rows_read
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tillhouse.operators import merge
from tillhouse.plans.deliveries import (
    list_completed_deliveries,
    merge_delivery,
    transaction_fact_daily_merge,
)
from tillhouse.plans.upkeep import partition_raw_tables
from tillhouse.sources.stored import StoredTable

LATE_SALE = {
    "recid": 2,
    "transdate": "2026-09-20",
    "sinkcreatedon": "2026-10-31 23:59:59",
}
SALES = [
    {"recid": 1, "transdate": "2026-09-20", "sinkcreatedon": "2026-09-20"},
    LATE_SALE,
    LATE_SALE,
    {"recid": 3, "transdate": "2026-10-30", "sinkcreatedon": "2026-10-30"},
    {"recid": 4, "transdate": "2026-10-30", "sinkcreatedon": "2026-11-02"},
]
TOTALS = [
    (date(2026, 9, 20), "UAE", 2, 2, 100, 3),
    (date(2026, 10, 30), "UAE", 2, 2, 100, 4),
]


@pytest.mark.parametrize(
    "broadcast_ids", [0, merge.MAX_BROADCAST_IDS], ids=["large", "small"]
)
def test_overlapping_deliveries_insert_only_new_rows(
    spark, folder_of, target, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", broadcast_ids)
    folder = folder_of(factsales=SALES)
    first_df = merge_delivery(
        spark, folder, target=target, number=1, last_arrival=date(2026, 10, 30)
    )
    second_df = merge_delivery(
        spark, folder, target=target, number=2, first_arrival=date(2026, 10, 30)
    )
    rerun_df = merge_delivery(
        spark, folder, target=target, number=2, first_arrival=date(2026, 10, 30)
    )
    assert [collect_rows(df, "recid") for df in (first_df, second_df, rerun_df)] == [
        [(1,), (3,)],
        [(2,), (4,)],
        [],
    ]
    assert list_completed_deliveries(StoredTable(spark, target)) == [
        "1: ..2026-10-30",
        "2: 2026-10-30..",
    ]


def test_restart_resumes_from_failed_delivery(spark, folder_of, target):
    folder = folder_of(factsales=SALES)
    with stop_at_commit(3), pytest.raises(SimulatedJobFailure):
        transaction_fact_daily_merge(spark, folder, target=target)
    assert len(list_completed_deliveries(StoredTable(spark, target))) == 2
    assert (
        collect_rows(transaction_fact_daily_merge(spark, folder, target=target))
        == TOTALS
    )
    assert StoredTable(spark, target).version == 5


def test_rerun_merges_newly_arrived_rows(spark, folder_of, target):
    transaction_fact_daily_merge(spark, folder_of(factsales=SALES[:-1]), target=target)
    assert (
        collect_rows(
            transaction_fact_daily_merge(
                spark, folder_of(factsales=SALES), target=target
            )
        )
        == TOTALS
    )


@pytest.mark.parametrize("path", ["first load", "small", "large"])
def test_conflicting_duplicates_resolve_deterministically(
    spark, folder_of, target, monkeypatch, path
):
    if path == "large":
        monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", 0)
    if path != "first load":
        merge_delivery(spark, folder_of(factsales=SALES), target=target, number=1)
    folder = folder_of(
        factsales=[{**LATE_SALE, "recid": 9, "qty": qty} for qty in (2, 5, 3)]
    )
    assert collect_rows(
        merge_delivery(spark, folder, target=target, number=2), "recid", "qty"
    ) == [(9, 5)]


def test_each_delivery_scans_source_once(spark, folder_of):
    with rows_read(spark, "factsales") as row_count:
        transaction_fact_daily_merge(spark, folder_of(factsales=SALES))
    assert row_count.value == 5 * len(SALES)


def test_delivery_prunes_source_partitions_by_arrival_day(
    spark, folder_of, tmp_path, target
):
    folder = partition_raw_tables(
        spark,
        folder_of(factsales=SALES),
        target=f"{tmp_path}/raw",
        sales_by_arrival=True,
    )
    assert collect_rows(transaction_fact_daily_merge(spark, folder)) == TOTALS
    # Corrupt the other partitions so the read fails unless they are pruned.
    for file in Path(folder, "factsales.parquet").glob("*/*.parquet"):
        if file.parent.name != "arrival_day=2026-10-31":
            file.write_bytes(b"not Parquet")
    day = date(2026, 10, 31)
    merged_df = merge_delivery(
        spark, folder, target=target, number=3, first_arrival=day, last_arrival=day
    )
    assert collect_rows(merged_df, "recid") == [(2,)]
