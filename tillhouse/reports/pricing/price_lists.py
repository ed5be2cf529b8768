"""Selling list prices and price agreements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillhouse.operators.grouping import find_duplicate_keys
from tillhouse.sources.warehouse import ITEM_KEYS, Warehouse

# The ``moduletype`` of selling prices.
SELLING_PRICE = 2

# The ``accountcode`` of price group agreements, and the price groups used by stores.
GROUP_ACCOUNT = "1"
PRICE_GROUPS = ("400", "300", "600", "700", "7000")

# Sentinel end dates that mark an agreement as open-ended.
OPEN_END_DATES = (date(2154, 12, 31), date(1900, 1, 1))

# Ordering columns for selecting the current price record; the highest values take precedence.
RECENCY_COLUMNS = ["modifieddatetime", "recid"]


def is_selling_price() -> Column:
    """Return whether a price record is a selling list price."""
    return col("moduletype") == SELLING_PRICE


def is_standing_agreement(account_code: str = GROUP_ACCOUNT) -> Column:
    """Return whether a price record is an open-ended agreement for a store price group."""
    is_store_agreement = (col("accountcode") == account_code) & col(
        "accountrelation"
    ).isin(*PRICE_GROUPS)
    return is_store_agreement & col("todate").isin(*OPEN_END_DATES)


def agreement_price(
    spark: SparkSession, folder: str, *, account_code: str = GROUP_ACCOUNT
) -> DataFrame:
    """List the distinct amounts of the open-ended group price agreements per company, item and variant."""
    agreements = Warehouse(spark, folder).prices.filter(
        is_standing_agreement(account_code)
    )
    return agreements.select(
        *ITEM_KEYS, "inventdimid", col("price").alias("amount")
    ).distinct()


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find items with more than one selling list price, which would cause fan-out in a naive join."""
    return find_duplicate_keys(
        Warehouse(spark, folder).prices.filter(is_selling_price()),
        ["company", "itemid"],
        count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
