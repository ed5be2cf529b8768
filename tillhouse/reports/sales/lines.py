"""Line-level sales extracts and classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.codes import HOME_COMPANY, REPORTING_DAY
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.periods import fiscal_year_end_date, fiscal_year_start_date
from tillhouse.operators.grouping import once_per_record
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def select_sales(
    spark: SparkSession,
    folder: str,
    *,
    company: str | None = None,
    year: int | None = None
) -> DataFrame:
    """Extract sales lines filtered by company and by the fiscal year that starts in ``year``.

    Each filter is skipped when its argument is ``None``.
    """
    sales_df = Warehouse(spark, folder, company=company).sales
    if year is not None:
        year_start = date(year, 2, 1)
        sales_df = sales_df.filter(
            in_date_range(year_start, fiscal_year_end_date(year_start))
        )
    return sales_df.select(
        "recid",
        "transactionid",
        "trans_day",
        "company",
        "locationkey",
        "productkey",
        "qty",
        "netsales",
    )


def home_sales_this_year(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Extract the home company's sales lines for the current fiscal year (the most frequently requested extract)."""
    return select_sales(
        spark, folder, company=HOME_COMPANY, year=fiscal_year_start_date(as_of).year
    )


def classify_sales_level(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each sales record as core retail (L-1), concessions and services (L-2) or intercompany (L-3)."""
    wh = Warehouse(spark, folder)
    return once_per_record(
        wh.with_sales_level(wh.sales.select("recid", *PRODUCT_KEYS, "locationkey")),
        "sales_level",
    )
