"""Maintain the transaction fact and daily store totals from the stream of sales lines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.fiscal import MONTH_KEY, month_key
from tillhouse.functions.money import totals, usd, usd_totals
from tillhouse.operators.lookup import (
    can_broadcast,
    lookup_and_repartition,
    narrowed_to,
)
from tillhouse.operators.merge import get_new_records
from tillhouse.plans.transaction_fact import enrich_sales, get_product_attributes
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse, with_company_and_day
from tillhouse.streaming.files import Landing
from tillhouse.streaming.journal import JournalledTable

# A line is late if it arrives more than this long after the sale.
LATENESS_THRESHOLD = timedelta(hours=24)

_STORE_DAY_KEYS = ["trans_day", "company", "locationkey"]


def follow_transaction_fact(
    spark: SparkSession,
    landing: Landing,
    *,
    folder: str,
    target: str,
    as_of: date = REPORTING_DAY
) -> StreamingQuery:
    """Enrich incoming sales lines from the dimensions in ``folder``, and append each to the fact table exactly once.

    Duplicates are detected by id alone, so full rows are shuffled only once, to the tasks that enrich and write them.
    """
    fact_table = StoredTable(spark, target, MONTH_KEY)

    def process_batch(batch: DataFrame) -> None:
        wh = Warehouse(spark, folder)
        # Checkpoint the keys, because column pruning does not apply to micro-batch scans.
        keys = checkpoint(batch.select("recid", MONTH_KEY, *PRODUCT_KEYS))
        products = get_product_attributes(wh)
        if not can_broadcast(products):
            products = narrowed_to(products, keys, PRODUCT_KEYS)
        deduplicated = get_new_records(batch, fact_table, keys)
        new_sales = lookup_and_repartition(
            deduplicated,
            products,
            PRODUCT_KEYS,
            partition_by=MONTH_KEY,
            spread_by="recid",
            sized_by=keys,
        )
        fact_table.append(enrich_sales(new_sales, wh, as_of))
        fact_table.fold()

    sales = with_company_and_day(landing.read(spark, "factsales")).withColumn(
        MONTH_KEY, month_key("trans_day")
    )
    return landing.start(sales, target, process_batch)


def _aggregate_store_totals(rows: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("line_count", "late_lines")]
    return rows.groupBy(*_STORE_DAY_KEYS).agg(
        *counts, *totals("qty"), *usd_totals("sales_usd")
    )


def follow_store_sales(
    spark: SparkSession, landing: Landing, *, folder: str, target: str
) -> StreamingQuery:
    """Maintain line counts, late line counts, units and USD sales per store and day.

    Late-arriving lines are attributed to their transaction date.
    """
    daily_totals = JournalledTable(spark, target)

    def process_batch(batch: DataFrame) -> None:
        new_sales = Warehouse(spark, folder).with_rate(daily_totals.admit(batch))
        deltas = new_sales.select(
            *_STORE_DAY_KEYS,
            lit(1).alias("line_count"),
            col("is_late").cast("int").alias("late_lines"),
            "qty",
            usd("netsales").alias("sales_usd"),
        )
        daily_totals.apply(deltas, _aggregate_store_totals)

    is_late = (col("sinkcreatedon") > col("transdate") + lit(LATENESS_THRESHOLD)).alias(
        "is_late"
    )
    sales = with_company_and_day(landing.read(spark, "factsales"))
    return landing.start(
        sales.select("recid", *_STORE_DAY_KEYS, is_late, "qty", "netsales"),
        target,
        process_batch,
    )


def read_store_sales(spark: SparkSession, target: str) -> DataFrame:
    """Read the current totals written by :func:`follow_store_sales`."""
    return _aggregate_store_totals(StoredTable(spark, target).read())
