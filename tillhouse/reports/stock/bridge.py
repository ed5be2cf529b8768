"""Monthly bridge from opening to closing stock value for each store."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from tillhouse.codes import (
    PURCHASE,
    REPORTING_DAY,
    SALE,
    STOCK_ADJUSTMENT,
    TRANSFER_IN,
    TRANSFER_OUT,
    VENDOR_RETURN,
)
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.operators.timelines import day_window
from tillhouse.sources.warehouse import Warehouse

_STORE_KEYS = ["company", "locationkey"]


def _bridge_step_conditions() -> dict[str, Column]:
    """Map each bridge step to its filter condition. Every movement matches exactly one step."""
    movement_type = col("sourcemovement")
    is_return = col("purchasetype").eqNullSafe(VENDOR_RETURN)
    conditions = {
        "received_value": (movement_type == PURCHASE) & ~is_return,
        "returned_value": (movement_type == PURCHASE) & is_return,
        "sold_value": movement_type == SALE,
        "transfer_in_value": movement_type == TRANSFER_IN,
        "transfer_out_value": movement_type == TRANSFER_OUT,
        "adjusted_value": movement_type == STOCK_ADJUSTMENT,
    }
    return {
        **conditions,
        "other_value": movement_type.isNull() | ~greatest(*conditions.values()),
    }


def stock_movement_bridge(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Split each store's monthly stock value change into goods receipts, returns, sales, transfers and adjustments.

    Each store has one row per month from its first movement through ``as_of``, including months with no movements.
    The ledger is scanned and shuffled once, aggregated by store and month.
    """
    steps = _bridge_step_conditions()
    ledger_df = Warehouse(spark, folder).ledger.filter(in_date_range(last=as_of))
    monthly_df = ledger_df.groupBy(
        *_STORE_KEYS, trunc("trans_day", "month").alias("month")
    ).agg(
        *totals(
            change="netcost",
            **{
                name: when(condition, col("netcost"))
                for name, condition in steps.items()
            },
        )
    )
    window = day_window(_STORE_KEYS, "month")
    fill_until = coalesce(
        add_months(lead("month").over(window), -1), lit(as_of.replace(day=1))
    )
    closing_value = zero_if_null(F.sum("change").over(window)).cast(AMOUNT_TYPE)
    return (
        monthly_df.withColumns(
            {
                "closing_value": closing_value,
                "quiet": months_between(fill_until, "month").cast("int"),
            }
        )
        .withColumn("later", explode(sequence(lit(0), "quiet")))
        .withColumns(
            {
                name: zero_if_null(when(col("later") == 0, col(name)))
                for name in ("change", *steps)
            }
        )
        .select(
            *_STORE_KEYS,
            last_day(add_months("month", "later")).alias("month_end"),
            (col("closing_value") - col("change"))
            .cast(AMOUNT_TYPE)
            .alias("opening_value"),
            *steps,
            "closing_value",
        )
    )
