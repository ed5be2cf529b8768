"""Freshness and volume checks for fact table loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    floor,
    lit,
    when,
)

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.classes import CORE_RETAIL
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import zero_if_null, usd, usd_totals
from tillhouse.operators.grouping import once_per_record, union_by_name
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Date column for each fact table that is loaded daily.
DATE_COLUMNS = {
    "factsales": "transdate",
    "factinventory": "transdate",
    "factpurchaseorder": "podate",
    "factforecast": "forecastdate",
}

# Fact tables with an ingestion timestamp.
TABLES_WITH_ARRIVAL_TIME = ("factsales", "factinventory")


def date_coverage(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each daily fact table's row count, date range and whether it is loaded up to ``as_of``."""
    wh = Warehouse(spark, folder)
    table_stats = [
        wh.table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_col).cast("date").alias("min_day"),
            F.max(date_col).cast("date").alias("max_day"),
        )
        for name, date_col in DATE_COLUMNS.items()
    ]
    lag_days = datediff(lit(as_of), "max_day")
    return union_by_name(*table_stats).withColumns(
        {"days_behind": lag_days, "is_current": coalesce(lag_days <= 0, lit(False))}
    )


def freshness_by_movement(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the latest ledger date per movement type, since one feed can be stale while the table looks fresh."""
    latest_days = (
        Warehouse(spark, folder)
        .ledger.groupBy("sourcemovement")
        .agg(F.max("trans_day").alias("latest_day"))
    )
    return latest_days.withColumn("days_behind", datediff(lit(as_of), "latest_day"))


def daily_load_monitor(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare daily row counts since the start of the month with each table's daily mean, to spot incomplete loads.

    Rows for the sales table also include core sales in USD.
    """
    wh = Warehouse(spark, folder)
    since_month_start = in_date_range(as_of.replace(day=1))
    core_usd = zero_if_null(when(col("sales_level") == CORE_RETAIL, usd("netsales")))
    sales = (
        wh.sales.filter(since_month_start)
        .select(
            *PRODUCT_KEYS,
            "locationkey",
            "trans_day",
            "netsales",
            lit(1).alias("row_count")
        )
        .transform(wh.with_sales_level, sums=["netsales", "row_count"])
        .transform(wh.with_rate)
        .groupBy(lit("factsales").alias("table_name"), "trans_day")
        .agg(F.sum("row_count").alias("row_count"), *usd_totals(sales_usd_l1=core_usd))
    )
    ledger = (
        wh.ledger.filter(since_month_start)
        .groupBy(lit("factinventory").alias("table_name"), "trans_day")
        .agg(count("*").alias("row_count"))
    )
    return union_by_name(sales, ledger).select(
        "table_name",
        "trans_day",
        dayofweek("trans_day").alias("weekday_no"),
        "row_count",
        floor(avg("row_count").over(Window.partitionBy("table_name"))).alias(
            "mean_row_count"
        ),
        "sales_usd_l1",
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales and ledger records by ingestion delay in days, to show when a day's data is reliably complete.

    ``share_arrived`` is the cumulative share of the table's records that arrived within ``days_late`` days.
    """
    wh = Warehouse(spark, folder)
    days_late = datediff(
        col("sinkcreatedon").cast("date"), col("transdate").cast("date")
    ).alias("days_late")
    record_delays = [
        once_per_record(wh.table(name), lit(name).alias("table_name"), days_late)
        for name in TABLES_WITH_ARRIVAL_TIME
    ]
    window = Window.partitionBy("table_name")
    cumulative_share = F.sum("records").over(window.orderBy("days_late")) / F.sum(
        "records"
    ).over(window)
    delay_counts = (
        union_by_name(*record_delays)
        .groupBy("table_name", "days_late")
        .agg(count("*").alias("records"))
    )
    return delay_counts.withColumn("share_arrived", cumulative_share)
