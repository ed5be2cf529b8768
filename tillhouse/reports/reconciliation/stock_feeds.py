"""Reconciliation of the three upstream stock feeds against the inventory ledger."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day

from tillhouse.codes import REPORTING_DAY, TOLERANCE
from tillhouse.functions.fiscal import period_start
from tillhouse.functions.money import AMOUNT_TYPE, safe_divide, totals
from tillhouse.operators.grouping import sum_sources_by_key
from tillhouse.reports.fifo.ledger_costing import fifo_stock_ageing
from tillhouse.reports.stock.balances import moving_average_cost
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def _variance(measure: str) -> Column:
    return (col(f"{measure}_feed") - col(f"{measure}_ledger")).cast(AMOUNT_TYPE)


def fifo_ageing_check(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return quantity variances between the ageing feed and ledger-based FIFO ageing, by product and age bracket.

    Product totals can match even when units are in the wrong bracket, and the bracket determines the provision.
    """
    keys = [*PRODUCT_KEYS, "stockbracket"]
    feed_df = Warehouse(spark, folder).ageing_stock.select(
        *keys, col("total_stk_qty").cast(AMOUNT_TYPE).alias("qty_feed")
    )
    ledger_df = fifo_stock_ageing(spark, folder, as_of=as_of).select(
        *keys, col("qtyoh").alias("qty_ledger")
    )
    bracket_totals_df = sum_sources_by_key(keys, feed_df, ledger_df).withColumn(
        "qty_var", _variance("qty")
    )
    return bracket_totals_df.filter(F.abs("qty_var") > tolerance)


def stock_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each company's month-end stock feed with its ledger balance to identify when a variance began.

    Values are in local currency, and variances are feed minus ledger. Ledger duplicates count, as in reconciliations.
    """
    wh = Warehouse(spark, folder)
    period_totals_df = (
        wh.monthly_stock()
        .groupBy("company", "finyear", "finmonth")
        .agg(
            count("*").alias("feed_lines"),
            *totals(qty_feed="total_stk_qty", value_feed="total_stk"),
        )
    )
    feed_df = period_totals_df.withColumn(
        "month_end", last_day(period_start(col("finyear"), col("finmonth")))
    )
    ledger_by_month = wh.ledger.groupBy(
        "company", last_day("trans_day").alias("month_end")
    )
    changes_df = ledger_by_month.agg(
        *totals(qty_ledger="netqty", value_ledger="netcost")
    )
    running_window = Window.partitionBy("company").orderBy("month_end")
    return (
        sum_sources_by_key(
            ["company", "month_end"], feed_df.drop("finyear", "finmonth"), changes_df
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window).cast(AMOUNT_TYPE)
                for name in ("qty_ledger", "value_ledger")
            }
        )
        .filter((col("feed_lines") > 0) & col("month_end").isNotNull())
        .withColumns({"qty_var": _variance("qty"), "value_var": _variance("value")})
    )


def booked_cost_check(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare each stocked product's booked unit cost with the moving average cost recomputed from the ledger.

    ``revaluation`` is the gain in stock value at the recomputed cost, in local currency. It is null for products
    that were never received with a cost. Lines with a null quantity or booked cost are excluded.
    """
    stock_df = Warehouse(spark, folder).current_stock.dropna(
        subset=["total_stk_qty", "wac"]
    )
    booked_df = stock_df.groupBy(*PRODUCT_KEYS).agg(
        *totals(ohqty="total_stk_qty", value=col("total_stk_qty") * col("wac"))
    )
    return booked_df.join(
        moving_average_cost(spark, folder, as_of=as_of), PRODUCT_KEYS, "left"
    ).select(
        *PRODUCT_KEYS,
        "ohqty",
        safe_divide("value", "ohqty").alias("booked_cost"),
        col("wac").alias("ledger_cost"),
        (col("ohqty") * col("wac") - col("value")).alias("revaluation"),
    )
