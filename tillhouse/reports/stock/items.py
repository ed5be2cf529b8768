"""Classification and master data for stocked items."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.classes import item_group_name, stock_level
from tillhouse.sources.warehouse import ITEM_KEYS, Warehouse


def classify_stock_level(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the item group and assign a reporting level for each current stock line."""
    return Warehouse(spark, folder).current_stock.select(
        "lineid",
        item_group_name("itemgroupname").alias("itemgroupname"),
        stock_level().alias("sales_level"),
    )


def latest_product_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest product record for each item, so that joins on item number cannot fan out.

    Null creation dates sort last, and ties are broken by the highest product key.
    """
    columns = ["productkey", "creationdate", "productname", "vendorgroup"]
    return (
        Warehouse(spark, folder)
        .items(*columns)
        .select(*ITEM_KEYS, *columns, "record_count")
    )
