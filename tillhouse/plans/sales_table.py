"""Jobs that load the stored sales table and add or refresh its derived columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.fiscal import MONTH_KEY, month_key
from tillhouse.functions.money import BOOKED_AMOUNT_TYPE, net_base_sales
from tillhouse.functions.periods import month_keys
from tillhouse.operators.grouping import (
    once_per_record,
    sum_sources_by_key,
    union_by_name,
)
from tillhouse.operators.like_for_like import (
    NOT_COMPARED,
    get_comparison_range,
    with_like_for_like,
)
from tillhouse.operators.lookup import lookup
from tillhouse.reports.pricing.base_prices import (
    lacks_base_price,
    get_replacement_prices,
)
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.stored import StoredTable, gathered
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

_BASE_SALES_COLUMNS = ["origvspsales", "origvspsales_usd"]


def _prepare_raw_lines(wh: Warehouse) -> DataFrame:
    return gathered(
        wh.sales.withColumns(
            {MONTH_KEY: month_key("trans_day"), "islfl": lit(NOT_COMPARED)}
        ),
        MONTH_KEY,
    )


def _get_or_load_table(wh: Warehouse, target: str | None) -> StoredTable:
    """Return the stored sales table, loading it first if it does not exist."""
    table = StoredTable(
        wh.spark, target or make_scratch_path(wh.spark, "sales"), MONTH_KEY
    )
    if not table.exists:
        table.replace(_prepare_raw_lines(wh))
    return table


def load_sales_table(spark: SparkSession, folder: str, *, target: str) -> DataFrame:
    """Overwrite the table with all raw sales lines, partitioned by fiscal month, with an empty like-for-like flag."""
    return (
        StoredTable(spark, target, MONTH_KEY)
        .replace(_prepare_raw_lines(Warehouse(spark, folder)))
        .read()
    )


def flag_like_for_like(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Update the stored sales table's like-for-like flag from the store events, and return it per record.

    Days affected by openings, renovations, closures or temporary stores are flagged ``'Non LFL'``. Only the monthly
    partitions of the current and previous fiscal years are rewritten.
    """
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    months = month_keys(*get_comparison_range(as_of))
    # The table may already have a warehouseid column, so rename it during the lookup to preserve its values.
    flagged = (
        table.read(months)
        .withColumnRenamed("warehouseid", "stored_warehouseid")
        .transform(wh.with_store, "warehouseid")
        .transform(with_like_for_like, wh.table("dimlfl"), as_of)
        .drop("warehouseid")
        .withColumnRenamed("stored_warehouseid", "warehouseid")
    )
    table.replace_partitions(flagged, months)
    return once_per_record(table.read(), "islfl")


def refresh_sales_store_attributes(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Add or refresh the store name, short name and type in the stored sales table, and return them per row."""
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    refreshed = wh.with_store(
        table.read(), "storename", col("shortname").alias("storeshortname"), "storetype"
    )
    return (
        table.replace(refreshed)
        .read()
        .select("recid", "locationkey", "storename", "storeshortname", "storetype")
    )


def _with_base_sales(lines: DataFrame, wh: Warehouse) -> DataFrame:
    return (
        wh.with_rate(lines)
        .withColumn("origvspsales", net_base_sales())
        .withColumn(
            "origvspsales_usd",
            (col("origvspsales") * col("rate")).try_cast(BOOKED_AMOUNT_TYPE),
        )
        .drop("rate")
    )


def net_base_sales_backfill(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Backfill the stored sales table with base-price sales net of tax, in local currency and USD.

    The difference from net sales is the cost of discounts. Returns both columns for each row.
    """
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    return (
        table.replace(_with_base_sales(table.read(), wh))
        .read()
        .select("recid", *_BASE_SALES_COLUMNS)
    )


def base_price_restatement(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Write repaired base prices to the stored sales table, and recompute its base-price sales.

    Missing prices are filled as in ``base_price_repair``. Every row keeps its ``original_price`` and gets a
    ``price_basis``; reruns leave repaired prices unchanged. Missing-price counts per company, before and after,
    are published as ``missing_base_prices`` and written under that name in the table directory.
    """
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    before = table.read()
    empty_audit_df = spark.createDataFrame(
        [], "original_price decimal(18,4), price_basis string"
    ).limit(0)
    is_unprocessed = col("price_basis").isNull()
    price = col("ltbasesalesprice")
    original_price = when(is_unprocessed, price).otherwise(col("original_price"))
    lines = union_by_name(before, empty_audit_df).withColumn(
        "original_price", original_price
    )
    repaired = (
        lookup(
            lines.filter(lacks_base_price()),
            get_replacement_prices(wh),
            PRODUCT_KEYS,
            spread_by="recid",
        )
        .withColumn("ltbasesalesprice", coalesce("base_price", price))
        .drop("base_price")
        .fillna("none", ["price_basis"])
    )
    restated = union_by_name(
        lines.filter(~lacks_base_price()).fillna("line", ["price_basis"]),
        gathered(repaired, MONTH_KEY),
    )
    after = table.replace(_with_base_sales(restated, wh)).read()

    missing_flag = lacks_base_price().cast("bigint")
    counts = before.select("company", missing_flag.alias("lines_before")), after.select(
        "company", missing_flag.alias("lines_after")
    )
    publish_view(
        sum_sources_by_key(["company"], *counts), "missing_base_prices", table.path
    )
    return after.select(
        "recid",
        "original_price",
        "ltbasesalesprice",
        "price_basis",
        *_BASE_SALES_COLUMNS
    )
