"""Weekly stock provision: item categories and provision rates by age bracket."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tillhouse.codes import NON_REGION_COMPANIES, OWNED_GROUPS, SERVICES
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.operators.grouping import latest
from tillhouse.operators.lookup import CODE_TABLE_BYTES, lookup
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import (
    HIERARCHY_COLUMNS,
    ITEM_KEYS,
    PRODUCT_KEYS,
    Warehouse,
)

# Provisioning category labels, exactly as they appear in the weekly report.
LIFESTYLE = "1 - LIFESTYLE Categories"
MAIN_MUSIC = "2 A- MUSIC (Main Categories)"
OTHER_MEDIA = "2 B- MUSIC (Other Music+Books)"
HARDWARE = "3 - TECH (HARDWARE Categories)"
OTHER_TECH = "4 - TECH (Other Categories)"

# Subdepartments of the main music formats.
MAIN_FORMATS = ("VINYL", "CDS", "CASSETTES", "DVD/BLU-RAY")

# Provision as a percentage of cost for age brackets 1 to 4. Hardware loses value fastest and back-catalogue
# music slowest. These are only defaults; pass the finance team's policy as ``percentages``.
DEFAULT_PERCENTAGES = {
    LIFESTYLE: (0, 10, 30, 60),
    MAIN_MUSIC: (0, 5, 25, 50),
    OTHER_MEDIA: (0, 10, 35, 70),
    HARDWARE: (0, 25, 50, 100),
    OTHER_TECH: (0, 15, 45, 90),
}


def _get_flagged_hardware(wh: Warehouse) -> DataFrame:
    return wh.products.filter(col("ishardware") == 1)


def categorise_products(wh: Warehouse, hardware: DataFrame) -> DataFrame:
    """Return the region's owned goods with their provisioning ``category``.

    A subclass counts as hardware if it has an exact match in ``hardware``. Music and books that match neither
    media category fall back to the department name, so they are easy to spot and correct.
    """
    department = col("department")
    is_main_format = col("subdepartment").isin(*MAIN_FORMATS)
    hardware = hardware.select("subclass", lit(True).alias("is_listed")).distinct()
    tech_category = when(col("is_listed"), HARDWARE).otherwise(OTHER_TECH)
    media_category = when(~is_main_format, OTHER_MEDIA).when(
        is_main_format & (department == "MUSIC"), MAIN_MUSIC
    )
    category = (
        when(department.isin("ELECTRONICS", "GAMING"), tech_category)
        .when(department.isin("MUSIC", "BOOKS"), media_category.otherwise(department))
        .otherwise(LIFESTYLE)
    )
    owned_products = wh.products.filter(
        col("vendorgroup").isin(*OWNED_GROUPS)
        & (department != SERVICES)
        & ~col("company").isin(*NON_REGION_COMPANIES)
    )
    return (
        lookup(owned_products, hardware, ["subclass"])
        .withColumn("category", category)
        .drop("is_listed")
    )


def fifo_categories(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the weekly table of owned items and their provisioning categories, and return it.

    A subclass counts as hardware if any of its products is flagged as hardware.
    """
    wh = Warehouse(spark, folder)
    items = categorise_products(wh, _get_flagged_hardware(wh)).select(
        *ITEM_KEYS,
        *HIERARCHY_COLUMNS,
        "brand",
        col("productlifecyclestateid").alias("popgradeid"),
        "category"
    )
    return (
        StoredTable(spark, target or make_scratch_path(spark, "fifo_categories"))
        .replace(items.distinct())
        .read()
    )


def _provision_rate(percentages: Mapping[str, Sequence[int | Decimal]]) -> Column:
    rate_exprs = [
        when(
            (col("category") == category) & (col("stockbracket") == bracket),
            Decimal(percent) / 100,
        )
        for category, bracket_percentages in percentages.items()
        for bracket, percent in enumerate(bracket_percentages, start=1)
    ]
    return coalesce(*rate_exprs).cast("decimal(5,4)")


def fifo_provision(
    spark: SparkSession,
    folder: str,
    *,
    percentages: Mapping[str, Sequence[int | Decimal]] | None = None
) -> DataFrame:
    """Compute the stock provision and its variance from the booked amount per company, category and age bracket.

    The provision is the policy rate times the value of the ageing report's lines, excluding negative values.
    Stock with no category, bracket or matching policy entry has a null ``provision_rate`` and keeps its booked
    provision, so totals always reconcile to the full report. ``adjustment`` is the amount to book.
    """
    wh = Warehouse(spark, folder)
    rate = _provision_rate(percentages or DEFAULT_PERCENTAGES)
    return _with_provision(
        _aggregate_stock_by_category(wh, _get_flagged_hardware(wh)).withColumn(
            "provision_rate", rate
        ),
        wh,
    )


def policy_provision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stock provision from the rate and hardware tables maintained by finance.

    Uses the latest entry for each category and bracket; a null ``provisionshare`` in that entry clears the rate.
    All other rules match :func:`fifo_provision`.
    """
    wh = Warehouse(spark, folder)
    policy_keys = ["category", "stockbracket"]
    latest_entries = latest(
        wh.table("dimprovision"), policy_keys, ["recid"], ["provisionshare"]
    )
    policy = latest_entries.select(
        *policy_keys, col("provisionshare").alias("provision_rate")
    )
    stock = _aggregate_stock_by_category(wh, wh.table("dimhardware"))
    return _with_provision(
        lookup(stock, policy, policy_keys, max_bytes=CODE_TABLE_BYTES), wh
    )


def _aggregate_stock_by_category(wh: Warehouse, hardware: DataFrame) -> DataFrame:
    measures = {
        "qtyoh": col("total_stk_qty"),
        "stock_value": col("total_stk"),
        "exposed_value": greatest("total_stk", lit(0)),
        "booked_provision": zero_if_null("total_prov"),
    }
    categories = categorise_products(wh, hardware).select(*PRODUCT_KEYS, "category")
    return (
        wh.ageing_stock.withColumns(measures)
        .select(*PRODUCT_KEYS, "stockbracket", *measures)
        .transform(lookup, categories, PRODUCT_KEYS, sums=list(measures))
        .groupBy("company", "category", "stockbracket")
        .agg(*totals(*measures))
    )


def _with_provision(stock: DataFrame, wh: Warehouse) -> DataFrame:
    policy_amount = (col("exposed_value") * col("provision_rate")).cast(AMOUNT_TYPE)
    return (
        stock.withColumn("provision", coalesce(policy_amount, "booked_provision"))
        .withColumn(
            "adjustment", (col("provision") - col("booked_provision")).cast(AMOUNT_TYPE)
        )
        .transform(
            wh.with_usd,
            stock_usd="stock_value",
            provision_usd="provision",
            adjustment_usd="adjustment",
        )
        .drop("exposed_value")
    )
