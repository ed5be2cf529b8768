"""Year-over-year sales comparisons for all stores and for like-for-like stores only."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, monthname, when

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.classes import CORE_RETAIL
from tillhouse.functions.fiscal import fiscal_month, fiscal_year, in_date_range
from tillhouse.functions.money import zero_if_null, safe_divide, totals, usd
from tillhouse.functions.periods import shift_months, fiscal_year_start_date
from tillhouse.operators.like_for_like import COMPARABLE, with_like_for_like
from tillhouse.reports.sales.measures import (
    PROFIT_COLUMNS,
    PROFIT_USD_COLUMNS,
    profit_measures,
)
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def _in_current_or_prior_ytd(last_day: date) -> Column:
    prior_ytd_end = shift_months(last_day, -12)
    return in_date_range(fiscal_year_start_date(last_day), last_day) | in_date_range(
        fiscal_year_start_date(prior_ytd_end), prior_ytd_end
    )


def lfl_division_report(
    spark: SparkSession, folder: str, *, last_day: date = date(2026, 8, 31)
) -> DataFrame:
    """Report daily USD sales, cost, claims and margin by banner, store, sales level and like-for-like flag.

    Covers the fiscal year up to ``last_day`` and the same period of the prior year.
    """
    wh = Warehouse(spark, folder)
    keys = ["branddesc", "trans_day", "company", "warehouseid", "sales_level"]
    return (
        wh.sales.filter(_in_current_or_prior_ytd(last_day))
        .select(*PRODUCT_KEYS, "locationkey", "trans_day", *profit_measures())
        .transform(wh.with_sales_level, sums=PROFIT_COLUMNS)
        .transform(wh.with_store, "branddesc")
        .groupBy(*keys)
        .agg(*totals(*PROFIT_COLUMNS))
        .transform(with_like_for_like, wh.table("dimlfl"), last_day)
        .transform(wh.with_usd, **PROFIT_USD_COLUMNS)
        .select(
            *keys,
            "islfl",
            fiscal_year("trans_day").alias("finyear"),
            monthname("trans_day").alias("finmonth"),
            dayofmonth("trans_day").alias("dayno"),
            *PROFIT_USD_COLUMNS,
        )
    )


def lfl_sales_growth(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute total and like-for-like year-over-year growth in YTD core retail USD sales, by company and month."""
    wh = Warehouse(spark, folder)
    is_current_year = col("this_year")
    is_comparable = col("islfl") == COMPARABLE
    measure_filters = {
        "ty_usd": is_current_year,
        "ly_usd": ~is_current_year,
        "lfl_ty_usd": is_current_year & is_comparable,
        "lfl_ly_usd": ~is_current_year & is_comparable,
    }
    monthly_df = (
        wh.sales.filter(_in_current_or_prior_ytd(as_of))
        .transform(wh.with_store, "warehouseid")
        .transform(with_like_for_like, wh.table("dimlfl"), as_of)
        .withColumns(
            {
                "fiscalmonthno": fiscal_month("trans_day"),
                "this_year": in_date_range(fiscal_year_start_date(as_of)),
            }
        )
        .select(
            *PRODUCT_KEYS,
            "locationkey",
            "fiscalmonthno",
            "this_year",
            "islfl",
            "netsales",
        )
        .transform(wh.with_sales_level, sums=["netsales"])
        .filter(col("sales_level") == CORE_RETAIL)
        .groupBy("company", "fiscalmonthno")
        .agg(
            *totals(
                **{
                    name: when(condition, col("netsales"))
                    for name, condition in measure_filters.items()
                }
            )
        )
    )
    return (
        wh.with_rate(monthly_df)
        .select(
            "company",
            "fiscalmonthno",
            *(zero_if_null(usd(name)).alias(name) for name in measure_filters),
        )
        .withColumn("growth", safe_divide(col("ty_usd") - col("ly_usd"), "ly_usd"))
        .withColumn(
            "lfl_growth",
            safe_divide(col("lfl_ty_usd") - col("lfl_ly_usd"), "lfl_ly_usd"),
        )
    )
