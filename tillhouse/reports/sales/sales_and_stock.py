"""Union of daily sales and the latest stock snapshot for combined reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, monthname

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.classes import sales_level, stock_level
from tillhouse.functions.fiscal import (
    fiscal_week,
    fiscal_year,
    fiscal_year_start,
    in_date_range,
)
from tillhouse.functions.money import totals, usd_totals
from tillhouse.functions.periods import shift_months, fiscal_year_start_date
from tillhouse.operators.grouping import union_by_name
from tillhouse.reports.sales.measures import (
    PROFIT_COLUMNS,
    PROFIT_USD_COLUMNS,
    profit_measures,
)
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import HIERARCHY_COLUMNS, PRODUCT_KEYS, Warehouse

_GRAIN = ["trans_day", "company", "warehouseid", "productkey", "supplier"]
_SALES_MEASURES = ["qty_sold", "tax", *PROFIT_COLUMNS, *PROFIT_USD_COLUMNS]
_STOCK_MEASURES = {
    "oh_qty": "total_stk_qty",
    "oh_value": "total_stk",
    "oh_usd": "total_stk_usd",
    "prov_value": "total_prov",
    "prov_usd": "total_prov_usd",
}


def _get_recent_sales(wh: Warehouse, as_of: date, past_years: int) -> DataFrame:
    return wh.sales.filter(
        in_date_range(shift_months(fiscal_year_start_date(as_of), -12 * past_years))
    )


def _union_with_stock(sales_df: DataFrame, wh: Warehouse, as_of: date) -> DataFrame:
    daily_sales_df = (
        sales_df.withColumnRenamed("primaryvendorid", "supplier")
        .transform(wh.with_store, "warehouseid")
        .select(*_GRAIN, "qty", "tax", *profit_measures())
        .groupBy(*_GRAIN)
        .agg(*totals("tax", *PROFIT_COLUMNS, qty_sold="qty"))
        .transform(wh.with_usd, **PROFIT_USD_COLUMNS)
        .withColumns({"kind": lit("sales"), **dict.fromkeys(_STOCK_MEASURES, lit(0))})
    )
    stock_df = (
        wh.current_stock.withColumns(
            {"trans_day": lit(as_of), "sales_level": stock_level()}
        )
        .groupBy(*_GRAIN, "sales_level")
        .agg(*totals(**_STOCK_MEASURES))
        .withColumns({"kind": lit("stock"), **dict.fromkeys(_SALES_MEASURES, lit(0))})
    )
    product_cols = [
        "productid",
        "productname",
        *HIERARCHY_COLUMNS,
        "brand",
        "vendorgroup",
        "vendorname",
    ]
    derived_cols = {
        "sales_level": coalesce("sales_level", sales_level()),
        "finyear": fiscal_year("trans_day"),
        "finmonth": monthname("trans_day"),
        "fiscalweek": fiscal_week("trans_day"),
    }
    # Both inputs are already aggregated by day and store, so no product has enough rows to skew the join.
    return (
        union_by_name(daily_sales_df, stock_df)
        .join(wh.products.select(*PRODUCT_KEYS, *product_cols), PRODUCT_KEYS, "left")
        .transform(wh.with_store, "warehousename", "storetype", on=["warehouseid"])
        .withColumns(derived_cols)
    )


def sales_stock_union(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    past_years: int = 2,
    view: str = "sales_and_stock"
) -> DataFrame:
    """Union daily sales and current stock by store, product and supplier; each ``kind`` has 0 for the other's measures.

    Sales cover the current fiscal year and ``past_years`` prior years; stock is dated ``as_of``. The published view
    also includes fiscal month and week, store and product attributes, and all measures in local currency.
    """
    wh = Warehouse(spark, folder)
    combined_df = publish_view(
        _union_with_stock(_get_recent_sales(wh, as_of, past_years), wh, as_of), view
    )
    dimension_cols = [
        "kind",
        *_GRAIN,
        "sales_level",
        "finyear",
        "department",
        "vendorgroup",
    ]
    return combined_df.select(
        *dimension_cols,
        "qty_sold",
        "netsales",
        *PROFIT_USD_COLUMNS,
        "oh_qty",
        "oh_usd",
        "prov_usd"
    )


def sales_stock_totals(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    past_years: int = 2
) -> DataFrame:
    """Compute control totals for the sales and stock union by fiscal year, company, sales level and vendor group."""
    wh = Warehouse(spark, folder)
    # Daily grain is not needed here, so truncate dates to the fiscal year start to shuffle far fewer rows.
    sales_df = _get_recent_sales(wh, as_of, past_years).withColumn(
        "trans_day", fiscal_year_start("trans_day")
    )
    grouped = _union_with_stock(sales_df, wh, as_of).groupBy(
        "finyear", "company", "sales_level", "vendorgroup"
    )
    return grouped.agg(*usd_totals(*PROFIT_USD_COLUMNS), *totals("oh_usd", "prov_usd"))
