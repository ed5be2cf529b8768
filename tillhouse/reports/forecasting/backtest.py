"""Reports on the upstream sales forecast and its accuracy against actual sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, substring, trunc

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.classes import CORE_RETAIL
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    USD_TYPE,
    safe_divide,
    totals,
    usd_totals,
)
from tillhouse.functions.periods import shift_months
from tillhouse.operators.grouping import sum_sources_by_key
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def forecast_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the live sales and margin forecast by day and company; unmatched warehouses get a null company."""
    wh = Warehouse(spark, folder)
    return (
        wh.table("factforecast")
        .filter(col("modelrun") == "live")
        .transform(wh.with_store, "company", on=["warehouseid"])
        .groupBy("forecastdate", "company")
        .agg(*totals("forecastsales_usd", "forecastmargin_usd"))
    )


def forecast_backtest(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY, months: int = 2
) -> DataFrame:
    """Compare the backtest forecast, truncated to whole USD, with actual core sales per day and store.

    Covers ``months`` calendar months up to ``as_of``. ``company_digit`` is the first digit of the warehouse
    ID, which identifies the company even when the store is unknown.
    """
    wh = Warehouse(spark, folder)
    in_range = in_date_range(shift_months(as_of.replace(day=1), 1 - months), as_of)
    keys = ["trans_day", "warehouseid"]
    forecast = (
        wh.table("factforecast")
        .withColumnRenamed("forecastdate", "trans_day")
        .filter(in_range & (col("modelrun") == "backtest"))
        .select(*keys, col("forecastsales_usd").cast(AMOUNT_TYPE))
    )
    actuals = (
        wh.sales.filter(in_range)
        .select(*PRODUCT_KEYS, "locationkey", "trans_day", "netsales")
        .transform(wh.with_sales_level, sums=["netsales"])
        .filter(col("sales_level") == CORE_RETAIL)
        .transform(wh.with_usd, actual_usd="netsales")
        .select(*keys, "actual_usd")
    )
    forecast_usd = col("forecastsales_usd").cast("bigint")
    return sum_sources_by_key(keys, forecast, actuals).select(
        *keys,
        substring("warehouseid", 1, 1).alias("company_digit"),
        forecast_usd.alias("forecast_usd"),
        "actual_usd",
        (forecast_usd - col("actual_usd")).cast(USD_TYPE).alias("variance_usd"),
    )


def forecast_accuracy(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY, months: int = 2
) -> DataFrame:
    """Compute backtest accuracy metrics per store and month.

    ``wape`` is the total absolute daily error and ``bias`` is the net error, both divided by total absolute daily
    sales. ``rmse`` is the root mean squared daily error.
    """
    backtest = forecast_backtest(spark, folder, as_of=as_of, months=months)
    error = col("variance_usd")
    total_abs_sales = F.sum(F.abs("actual_usd"))
    return backtest.groupBy(
        "warehouseid", trunc("trans_day", "month").alias("month_start")
    ).agg(
        count("*").alias("day_count"),
        F.sum("forecast_usd").alias("forecast_usd"),
        *usd_totals("actual_usd", abs_error_usd=F.abs(error)),
        safe_divide(F.sum(F.abs(error)), total_abs_sales).alias("wape"),
        safe_divide(F.sum(error), total_abs_sales).alias("bias"),
        sqrt(avg(F.pow(error, 2))).alias("rmse"),
    )
