"""Comparison of promotional and regular sales."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.codes import REPORTING_YEAR
from tillhouse.functions.classes import CORE_RETAIL
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import (
    totals,
    unit_discount,
    unit_discount_exceeds,
    usd_totals,
)
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.functions.text import yes_no_flag
from tillhouse.reports.sales.measures import (
    PROFIT_COLUMNS,
    PROFIT_USD_COLUMNS,
    profit_measures,
)
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def promo_summary(
    spark: SparkSession,
    folder: str,
    *,
    company: str = "UAE",
    finyear: str = REPORTING_YEAR,
    finmonth: str = "SEP",
    min_discount: Decimal = Decimal(2),
) -> DataFrame:
    """Aggregate a company's core sales, cost and margin for one month by promotion flag.

    A line is promotional if it has a promotion or offer ID and its unit discount, net of tax, exceeds
    ``min_discount``. ``discvalue`` is the sum of the lines' unit discounts, in local currency.
    """
    wh = Warehouse(spark, folder, company=company)
    period = FiscalPeriod.named(finyear, finmonth)
    is_promotional = coalesce(
        "ltpromotionid", "ltofferid"
    ).isNotNull() & unit_discount_exceeds(min_discount)
    return (
        wh.sales.filter(in_date_range(period.first_day, period.last_day))
        .withColumns(
            {"ispromotion": yes_no_flag(is_promotional), "discvalue": unit_discount()}
        )
        .select(
            *PRODUCT_KEYS,
            "locationkey",
            "ispromotion",
            "discvalue",
            "qty",
            *profit_measures(),
        )
        .transform(wh.with_sales_level, sums=["discvalue", "qty", *PROFIT_COLUMNS])
        .filter(col("sales_level") == CORE_RETAIL)
        .transform(wh.with_usd, **PROFIT_USD_COLUMNS)
        .groupBy("ispromotion")
        .agg(
            *usd_totals(*PROFIT_USD_COLUMNS),
            F.sum("discvalue").alias("discvalue"),
            *totals("qty"),
        )
    )
