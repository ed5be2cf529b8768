"""Completeness and month-over-month sanity checks for monthly stock figures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from tillhouse.codes import REGION_COMPANIES, REPORTING_DAY
from tillhouse.functions.classes import is_owned_stock
from tillhouse.functions.fiscal import month_number
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.reports.reconciliation.statement import is_owned_goods
from tillhouse.sources.warehouse import Warehouse


def _in_fiscal_year(as_of: date) -> Column:
    return col("finyear") == FiscalPeriod.of(as_of).finyear


def inventory_mom(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the fiscal year's month-end USD stock and provision for owned goods, with month-over-month changes."""
    stock = Warehouse(spark, folder).monthly_stock()
    monthly_totals = (
        stock.filter(_in_fiscal_year(as_of) & is_owned_stock())
        .groupBy("finyear", "finmonth")
        .agg(
            month_number("finmonth").alias("fiscalmonthno"),
            *totals("total_stk_usd", "total_prov_usd"),
        )
        .filter(col("fiscalmonthno").isNotNull())
    )
    window = Window.partitionBy("finyear").orderBy("fiscalmonthno")
    changes = {
        change_col: (col(total_col) - lag(total_col).over(window)).cast(AMOUNT_TYPE)
        for change_col, total_col in {
            "stk_change": "total_stk_usd",
            "prov_change": "total_prov_usd",
        }.items()
    }
    return monthly_totals.withColumns(changes).drop("finyear")


def statement_by_company(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the statement's monthly closing USD stock of owned goods, with one column per company in the region.

    ``total_region`` also includes lines with a null or out-of-region company, so it can exceed the columns' sum.
    """
    lines = (
        Warehouse(spark, folder)
        .statement()
        .filter(_in_fiscal_year(as_of) & is_owned_goods())
    )
    company_totals = lines.groupBy("finmonth", "company").agg(
        count("*").alias("lines"), *totals(closing="ancpstkend_usd")
    )
    company_cols = {
        code.lower(): zero_if_null(when(col("company") == code, col("closing")))
        for code in REGION_COMPANIES
    }
    return company_totals.groupBy("finmonth").agg(
        month_number("finmonth").alias("fiscalmonthno"),
        *totals(**company_cols, total_region=zero_if_null("closing")),
        F.sum("lines").alias("row_count"),
    )


def statement_batches(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """List each company's statement batches with owned goods for the fiscal month of ``as_of``."""
    period = FiscalPeriod.of(as_of)
    lines = Warehouse(spark, folder).statement(period).filter(is_owned_goods())
    month_no = lit(period.number).alias("fiscalmonthno")
    return lines.select(
        "finyear", "finmonth", month_no, "company", "refrecid"
    ).distinct()
