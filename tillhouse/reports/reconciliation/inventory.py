"""Inventory reconciliation between the movement ledger and the monthly statement."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from tillhouse.codes import (
    NON_REGION_COMPANIES,
    REPORTING_DAY,
    REPORTING_MONTH,
    REPORTING_YEAR,
    STOCKED,
    TOLERANCE,
)
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, USD_TYPE, totals, usd
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.operators.grouping import sum_sources_by_key, union_by_name
from tillhouse.sources.warehouse import HIERARCHY_COLUMNS, PRODUCT_KEYS, Warehouse

POSITION_KEYS = ["company", "warehouseid", "vendorid", "itemgroupid"]
ITEM_DETAIL_COLUMNS = [*HIERARCHY_COLUMNS, "brand", "productid"]

# The statement's product type for valued stock.
VALUED_STOCK = 1

# Maps statement column names to their ledger and product dimension equivalents.
_STATEMENT_RENAMES = {
    "warehouse": "warehouseid",
    "vendid": "vendorid",
    "itemid": "productid",
    "subdeptname": "subdepartment",
    "classname": "class_name",
    "subclassname": "subclass",
}


def _get_stocked_movements(
    wh: Warehouse,
    cutoff: date,
    ledger_columns: Sequence[str],
    product_columns: Sequence[str],
) -> DataFrame:
    """Return the region's movements up to ``cutoff`` for stocked products valued at average cost."""
    return (
        wh.ledger.filter(
            in_date_range(last=cutoff) & ~col("company").isin(*NON_REGION_COMPANIES)
        )
        .select(*PRODUCT_KEYS, *ledger_columns, "netqty", "netcost")
        .transform(
            wh.with_product,
            "producttype",
            "itemmodelgroup",
            *product_columns,
            sums=["netqty", "netcost"],
        )
        .filter((col("producttype") == STOCKED) & (col("itemmodelgroup") != "FIFO"))
    )


def _build_ledger_side(
    wh: Warehouse, cutoff: date, detail_columns: Sequence[str]
) -> DataFrame:
    movements = _get_stocked_movements(
        wh, cutoff, ["locationkey", "vendorid", "itemgroupid"], detail_columns
    )
    return wh.with_store(movements, "warehouseid")


def _build_statement_side(wh: Warehouse, period: FiscalPeriod) -> DataFrame:
    return wh.statement(period).withColumnsRenamed(_STATEMENT_RENAMES)


def _reconcile(
    wh: Warehouse,
    period: FiscalPeriod,
    cutoff: date | None,
    detail_columns: Sequence[str],
) -> DataFrame:
    keys = [*POSITION_KEYS, *detail_columns]
    ledger = wh.with_rate(
        _build_ledger_side(wh, cutoff or period.last_day, detail_columns)
    ).select(
        *keys,
        col("netqty").cast(AMOUNT_TYPE).alias("qty_ledger"),
        usd("netcost").alias("usd_ledger"),
    )
    valued_stock = _build_statement_side(wh, period).filter(
        col("producttype") == VALUED_STOCK
    )
    statement = valued_stock.select(
        *keys,
        col("qtystkend").cast(AMOUNT_TYPE).alias("qty_statement"),
        col("ancpstkend_usd").cast(USD_TYPE).alias("usd_statement"),
    )
    return sum_sources_by_key(keys, ledger, statement).withColumns(
        {
            "qty_var": (col("qty_ledger") - col("qty_statement")).cast(AMOUNT_TYPE),
            "usd_var": (col("usd_ledger") - col("usd_statement")).cast(USD_TYPE),
        }
    )


def recon_inventory(
    spark: SparkSession,
    folder: str,
    *,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
    cutoff: date | None = None,
) -> DataFrame:
    """Reconcile ledger stock with the monthly statement by company, warehouse, vendor and item group.

    Ledger movements are included up to ``cutoff``, which defaults to month end. Positions missing from one source
    show 0 for that source. Variances are ledger minus statement.
    """
    return _reconcile(
        Warehouse(spark, folder), FiscalPeriod.named(finyear, finmonth), cutoff, []
    )


def recon_inventory_detail(
    spark: SparkSession,
    folder: str,
    *,
    company: str = "UAE",
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
    cutoff: date | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """List one company's items whose ledger stock differs from the statement by more than the tolerance.

    Quantity and value are checked separately, so their variances cannot offset each other. Each source uses its own
    copy of the hierarchy, so an item they classify differently appears as two unmatched rows.
    """
    wh = Warehouse(spark, folder, company=company)
    items = _reconcile(
        wh, FiscalPeriod.named(finyear, finmonth), cutoff, ITEM_DETAIL_COLUMNS
    )
    return items.filter((F.abs("qty_var") > tolerance) | (F.abs("usd_var") > tolerance))


def top_stock_variances(
    spark: SparkSession,
    folder: str,
    *,
    places: int = 10,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
    cutoff: date | None = None,
) -> DataFrame:
    """Return the top ``places`` stock positions, ranked by absolute USD variance between ledger and statement."""
    sort_order = [
        F.abs("usd_var").desc(),
        *(asc_nulls_last(key) for key in POSITION_KEYS),
    ]
    positions = recon_inventory(
        spark, folder, finyear=finyear, finmonth=finmonth, cutoff=cutoff
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return (
        positions.orderBy(*sort_order)
        .limit(places)
        .select(rank.alias("place"), *POSITION_KEYS, "qty_var", "usd_var")
    )


def recon_inventory_curated(
    spark: SparkSession,
    folder: str,
    *,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
    cutoff: date | None = None,
) -> DataFrame:
    """Union ledger stock and raw statement stock at item grain, tagged by ``tablesource``.

    Both sources use the product dimension's hierarchy and the same exchange rate, so any remaining variance
    comes from stock rather than classification or currency conversion.
    """
    wh = Warehouse(spark, folder)
    period = FiscalPeriod.named(finyear, finmonth)
    ledger = _build_ledger_side(
        wh, cutoff or period.last_day, ITEM_DETAIL_COLUMNS
    ).withColumn("tablesource", lit("factinventory"))
    statement = (
        _build_statement_side(wh, period)
        .filter(col("company").isNotNull())
        .select(
            *POSITION_KEYS,
            "productid",
            col("qtystkend").alias("netqty"),
            col("ancpstkend").alias("netcost"),
        )
        .transform(
            wh.with_item, *HIERARCHY_COLUMNS, "brand", sums=["netqty", "netcost"]
        )
        .withColumn("tablesource", lit("factscr_curated"))
    )
    return (
        union_by_name(ledger, statement)
        .groupBy(
            "tablesource", *POSITION_KEYS, "productid", *HIERARCHY_COLUMNS, "brand"
        )
        .agg(*totals("netqty", "netcost"))
        .transform(wh.with_usd, netcost_usd="netcost")
    )


def ledger_by_brand(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate ledger stock by company, costing model, vendor, item group, department and brand."""
    wh = Warehouse(spark, folder)
    return (
        _get_stocked_movements(
            wh, as_of, ["vendorid", "itemgroupid"], ["department", "brand"]
        )
        .groupBy(
            "company",
            "itemmodelgroup",
            "vendorid",
            "itemgroupid",
            "department",
            "brand",
        )
        .agg(*totals("netqty", "netcost"))
        .transform(wh.with_usd, netcost_usd="netcost")
    )
