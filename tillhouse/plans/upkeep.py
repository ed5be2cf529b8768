"""Table maintenance jobs that improve read performance without changing the data."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.sources.schemas import POLICY_SCHEMAS, SCHEMAS
from tillhouse.sources.stored import StoredTable, gathered, path_exists
from tillhouse.sources.warehouse import ARRIVAL_DAY, Warehouse

# Partition each large raw table by the column that nearly every report filters on.
PARTITION_COLUMNS = {
    "factsales": "trans_day",
    "factinventory": "trans_day",
    "factstock": "feed",
}

_DAY_SOURCE_COLUMNS = {"trans_day": "transdate", ARRIVAL_DAY: "sinkcreatedon"}


def partition_raw_tables(
    spark: SparkSession, folder: str, *, target: str, sales_by_arrival: bool = False
) -> str:
    """Copy the raw tables to a new input directory, partitioning the large ones by day or feed to enable pruning.

    Spark cannot skip Parquet row groups on a ``timestamp_ntz`` filter, so without partitioning a one-month report
    scans all years. With ``sales_by_arrival``, sales are instead partitioned by arrival day for the daily merge.
    All jobs detect the layout automatically. Returns the new directory.
    """
    source_wh = Warehouse(spark, folder)
    target_wh = Warehouse(spark, target)
    partition_cols = PARTITION_COLUMNS | (
        {"factsales": ARRIVAL_DAY} if sales_by_arrival else {}
    )
    for name in (
        *SCHEMAS,
        *(name for name in POLICY_SCHEMAS if path_exists(spark, source_wh.path(name))),
    ):
        df = source_wh.table(name).drop(*_DAY_SOURCE_COLUMNS)
        partition_col = partition_cols.get(name)
        if partition_col in _DAY_SOURCE_COLUMNS:
            df = df.withColumn(
                partition_col, col(_DAY_SOURCE_COLUMNS[partition_col]).cast("date")
            )
        (gathered(df, partition_col) if partition_col else df).write.parquet(
            target_wh.path(name), partitionBy=partition_col
        )
    return target


def compact_table(
    spark: SparkSession, target: str, *, min_writes: int = 10
) -> list[str]:
    """Compact the partitions of a stored table that are fragmented by many writes. Not safe with concurrent writers.

    Returns the directories that the table no longer references. They are not deleted, as readers may still use them.
    """
    table = StoredTable(spark, target)
    fragmented = table.partitions(min_writes)
    if table.partition_by and fragmented:
        table.replace_partitions(
            gathered(table.read(fragmented), table.partition_by), fragmented
        )
    return table.unused_folders()
