"""Reports that identify missing or suspect base (regular) prices on sales lines and backfill missing ones."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.codes import TRADED_GROUPS
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import zero_if_null, safe_divide
from tillhouse.functions.periods import month_end
from tillhouse.operators.grouping import latest, once_per_record, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.reports.pricing.price_lists import (
    RECENCY_COLUMNS,
    is_selling_price,
    is_standing_agreement,
)
from tillhouse.sources.warehouse import ITEM_KEYS, PRODUCT_KEYS, Warehouse

_PRICE_COLUMNS = ["ltsellingprice", "ltbasesalesprice"]


def lacks_base_price() -> Column:
    return col("ltbasesalesprice").isNull() | (col("ltbasesalesprice") == 0)


def _get_latest_price(
    prices: DataFrame, keys: list[str], output_column: str, count_as: str | None = None
) -> DataFrame:
    latest_prices = latest(prices, keys, RECENCY_COLUMNS, ["price"], count_as)
    return latest_prices.drop(*RECENCY_COLUMNS).withColumnRenamed(
        "price", output_column
    )


def missing_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count POS and invoice lines with a null or zero base price, per calendar month."""
    lines = Warehouse(spark, folder).sales.filter(lacks_base_price())
    month_columns = [
        F.year("trans_day").alias("cal_year"),
        F.month("trans_day").alias("cal_month"),
    ]
    return lines.groupBy("salestype", *month_columns).agg(
        count("*").alias("missing_rows"),
        count_if(col("ltbasesalesprice").isNull()).alias("null_rows"),
        count("ltbasesalesprice").alias("zero_rows"),
    )


def missing_price_rows(
    spark: SparkSession,
    folder: str,
    *,
    company: str = "QAT",
    year: int = 2026,
    month: int = 8
) -> DataFrame:
    """Return a company's sales lines with a null or zero base price for one calendar month."""
    first_day = date(year, month, 1)
    lines = Warehouse(spark, folder, company=company).sales
    return lines.filter(
        in_date_range(first_day, month_end(first_day)) & lacks_base_price()
    ).select(
        "recid",
        "transactionid",
        "trans_day",
        "salestype",
        "locationkey",
        "productkey",
        "qty",
        "netsales",
        *_PRICE_COLUMNS
    )


def price_difference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines with a quantity above 1 whose selling price differs from the base price."""
    lines = Warehouse(spark, folder).sales
    price_gap = col("ltbasesalesprice") - col("ltsellingprice")
    return lines.filter((col("qty") > 1) & (price_gap != 0)).select(
        "recid",
        "trans_day",
        *PRODUCT_KEYS,
        "qty",
        *_PRICE_COLUMNS,
        price_gap.alias("price_gap")
    )


def base_price_match(
    spark: SparkSession, folder: str, *, company: str = "QAT", department: str = "MUSIC"
) -> DataFrame:
    """Return the base price, item list price and implied tax rate for a department's sales lines.

    If an item has multiple list prices, the latest is used; ``list_rows`` holds the number of list price records.
    """
    wh = Warehouse(spark, folder, company=company)
    list_prices = _get_latest_price(
        wh.prices.filter(is_selling_price()),
        ITEM_KEYS,
        "list_price",
        count_as="list_rows",
    )
    is_in_scope = (col("department") == department.upper()) & col("vendorgroup").isin(
        *TRADED_GROUPS
    )
    products = lookup(
        wh.products.filter(is_in_scope).select(*PRODUCT_KEYS, "productid"),
        list_prices,
        ITEM_KEYS,
    )
    return (
        wh.sales.filter(col("ltbasesalesprice").isNotNull() & (col("qty") != 0))
        .withColumnRenamed("ltbasesalesprice", "base_price")
        .select(
            "recid",
            *PRODUCT_KEYS,
            "base_price",
            safe_divide("tax", "netsales").alias("taxrate")
        )
        .transform(lookup, products, PRODUCT_KEYS)
        .filter(col("productid").isNotNull())
        .withColumn("list_rows", zero_if_null("list_rows"))
        .transform(
            once_per_record,
            "productid",
            "base_price",
            "list_price",
            "list_rows",
            "taxrate",
        )
    )


def get_replacement_prices(wh: Warehouse) -> DataFrame:
    """Return each product's fallback ``base_price`` and its ``price_basis``, or nulls if there is no fallback.

    Prices are resolved at product grain so that sales lines need only one join.
    """
    variant_keys = [*ITEM_KEYS, "inventdimid"]
    positive_prices = wh.prices.filter(col("price") > 0)
    price_basis = when(col("agreement").isNotNull(), "agreement").when(
        col("list").isNotNull(), "list"
    )
    return (
        wh.products.select("productkey", *variant_keys)
        .transform(
            lookup,
            _get_latest_price(
                positive_prices.filter(is_standing_agreement()),
                variant_keys,
                "agreement",
            ),
            variant_keys,
        )
        .transform(
            lookup,
            _get_latest_price(
                positive_prices.filter(is_selling_price()), ITEM_KEYS, "list"
            ),
            ITEM_KEYS,
        )
        .select(
            *PRODUCT_KEYS,
            coalesce("agreement", "list").alias("base_price"),
            price_basis.alias("price_basis")
        )
    )


def base_price_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing base prices on sales records and record each price's source in ``price_basis``.

    Existing prices are kept (``'line'``). Missing prices fall back to the variant's latest open-ended ``'agreement'``,
    then to the item's latest ``'list'`` price, ignoring zero prices. Unresolved records are marked ``'none'``.
    """
    wh = Warehouse(spark, folder)
    line_price_columns = col("ltbasesalesprice").alias("base_price"), lit("line").alias(
        "price_basis"
    )
    unpriced_lines = wh.sales.filter(lacks_base_price()).select("recid", *PRODUCT_KEYS)
    backfilled_lines = lookup(
        unpriced_lines, get_replacement_prices(wh), PRODUCT_KEYS, is_selection=True
    ).fillna("none", ["price_basis"])
    lines = union_by_name(
        wh.sales.filter(~lacks_base_price()).select("recid", *line_price_columns),
        backfilled_lines,
    )
    return once_per_record(lines, "base_price", "price_basis")
