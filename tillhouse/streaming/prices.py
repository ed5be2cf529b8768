"""Maintain the table of current list prices from the stream of price records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.grouping import latest
from tillhouse.reports.pricing.price_lists import RECENCY_COLUMNS
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.files import Landing


def _get_latest_prices(records: DataFrame) -> DataFrame:
    return latest(
        records,
        ["company", "itemid", "moduletype"],
        RECENCY_COLUMNS,
        ["price", "taxitemgroupid"],
    )


def follow_list_prices(
    spark: SparkSession, landing: Landing, *, target: str
) -> StreamingQuery:
    """Maintain the latest list price per company, item and module, regardless of arrival order.

    Selecting the latest of the stored and incoming records is idempotent, so batches can be replayed safely and
    this job needs no journal.
    """
    prices = StoredTable(spark, target)

    def process_batch(batch: DataFrame) -> None:
        prices.append(_get_latest_prices(batch))
        prices.fold(_get_latest_prices)

    records = landing.read(spark, "itemprice").filter(col("moduletype").isNotNull())
    return landing.start(
        records.withColumn("company", upper("dataareaid")), target, process_batch
    )


def read_list_prices(spark: SparkSession, target: str) -> DataFrame:
    """Read the current prices written by :func:`follow_list_prices`, with their last modified date."""
    prices = _get_latest_prices(StoredTable(spark, target).read())
    return prices.withColumn("modified_day", col("modifieddatetime").cast("date")).drop(
        "modifieddatetime"
    )
