"""Fiscal calendar table for reporting tools that need a date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    count,
    date_format,
    date_sub,
    dayofweek,
    explode,
    monthname,
    sequence,
)

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions import fiscal
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import Warehouse


def _build_calendar_days(wh: Warehouse, as_of: date) -> DataFrame:
    first_day = fiscal.fiscal_year_start(F.min("trans_day"))
    last_day = date_sub(add_months(fiscal.fiscal_year_start(F.max("trans_day")), 12), 1)
    days = wh.sales.agg(sequence(first_day, last_day).alias("days")).select(
        explode("days").alias("cal_day")
    )
    return days.withColumns(
        {
            "day_name": date_format("cal_day", "EEEE"),
            "weekday_no": dayofweek("cal_day"),
            "isweekend2": fiscal.weekend_flag("cal_day"),
            "finyear": fiscal.fiscal_year("cal_day"),
            "finmonth": monthname("cal_day"),
            "fiscalmonthno": fiscal.fiscal_month("cal_day"),
            fiscal.MONTH_KEY: fiscal.month_key("cal_day"),
            "fiscalmonthposition": -fiscal.months_before("cal_day", as_of),
            "month_end": F.last_day("cal_day"),
            "fiscalweek": fiscal.fiscal_week("cal_day"),
        }
    )


def _aggregate_months(days: DataFrame) -> DataFrame:
    month_cols = [
        fiscal.MONTH_KEY,
        "finyear",
        "finmonth",
        "fiscalmonthno",
        "fiscalmonthposition",
        "month_end",
    ]
    return days.groupBy(*month_cols).agg(
        count("*").alias("day_count"), F.sum("isweekend2").alias("weekend_days")
    )


def build_fiscal_calendar(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY,
    view: str = "fiscal_months",
) -> DataFrame:
    """Write and return one row per day of the fiscal years with sales, and publish a monthly summary view.

    ``fiscalmonthposition`` is the month offset from ``as_of``; ``isweekend2`` flags Friday to Sunday.
    """
    table = StoredTable(spark, target or make_scratch_path(spark, "fiscal_calendar"))
    days = table.replace(_build_calendar_days(Warehouse(spark, folder), as_of)).read()
    publish_view(_aggregate_months(days), view)
    return days


def fiscal_month_calendar(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return one row per month of the fiscal years with sales, with its key, month offset and day counts."""
    return _aggregate_months(_build_calendar_days(Warehouse(spark, folder), as_of))
