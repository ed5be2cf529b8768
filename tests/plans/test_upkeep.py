from pathlib import Path

from tests.support.results import frame, collect_rows
from tillhouse.plans.transaction_fact import build_transaction_fact
from tillhouse.plans.upkeep import compact_table, partition_raw_tables
from tillhouse.reports.purchasing.returns import stock_health
from tillhouse.reports.sales.lines import select_sales
from tillhouse.sources.stored import StoredTable


def test_partitioning_raw_tables_preserves_results_and_enables_pruning(
    spark, folder_of, target
):
    rows = [
        {"transdate": day}
        for day in ("2026-01-31 23:59:59", "2026-02-01", "2026-10-31 13:00:00")
    ]
    receipts = [{**row, "purchasetype": "Purchase Order"} for row in rows]
    raw_folder = folder_of(
        factsales=rows,
        factinventory=receipts,
        factstock=[{"total_stk_qty": 3}, {"feed": "monthly"}],
    )
    partitioned_folder = partition_raw_tables(spark, raw_folder, target=target)
    for job in (select_sales, stock_health, build_transaction_fact):
        assert collect_rows(job(spark, partitioned_folder)) == collect_rows(
            job(spark, raw_folder)
        )
    # Corrupt a partition outside the fiscal year so the read fails unless it is pruned.
    (pruned_file,) = Path(
        partitioned_folder, "factsales.parquet", "trans_day=2026-01-31"
    ).glob("*.parquet")
    pruned_file.write_bytes(b"not Parquet")
    assert collect_rows(
        select_sales(spark, partitioned_folder, year=2026), "recid"
    ) == [(2,), (3,)]


def test_compaction_merges_only_fragmented_partitions(spark, target):
    table = StoredTable(spark, target, "month")
    rows = [(1, 1), (1, 2), (1, 3), (2, 4)]
    for row in rows:
        table.append(frame(spark, "month int, id int", [row]))
    assert len(compact_table(spark, target, min_writes=3)) == 3
    compacted_table = StoredTable(spark, target)
    assert collect_rows(compacted_table.read()) == rows
    assert len(compacted_table.read([1]).inputFiles()) == 1
    assert compacted_table.read([2]).inputFiles() == table.read([2]).inputFiles()
