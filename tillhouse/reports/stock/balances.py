"""Historical stock balances reconstructed from the movement ledger."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
)

from tillhouse.codes import GOODS_RECEIPT, REPORTING_DAY
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.functions.periods import shift_months
from tillhouse.operators.costing import compute_moving_average_costs
from tillhouse.operators.running import apply_with_shared_shuffle
from tillhouse.operators.timelines import day_window
from tillhouse.sources.warehouse import PRODUCT_KEYS, STORE_PRODUCT_KEYS, Warehouse


def ledger_month_end_balances(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    as_of: date = REPORTING_DAY,
    months: int = 24
) -> DataFrame:
    """Compute month-end stock balances per store and product for the last ``months`` months.

    Movements are first aggregated by month, with earlier history rolled into the first month, so no window
    partition exceeds ``months`` rows. Each balance is then forward-filled until the next month with a movement.
    The last month includes movements up to ``as_of``. Balances with zero quantity and zero value are excluded.
    """
    last_month = as_of.replace(day=1)
    month = greatest(
        trunc("trans_day", "month"), lit(shift_months(last_month, 1 - months))
    )
    ledger = Warehouse(spark, warehouse_dir).ledger.filter(in_date_range(last=as_of))
    monthly_changes = ledger.groupBy(*STORE_PRODUCT_KEYS, month.alias("month")).agg(
        *totals("netqty", "netcost")
    )
    window = day_window(STORE_PRODUCT_KEYS, "month")
    balances = monthly_changes.withColumns(
        {
            "qty": F.sum("netqty").over(window).cast(AMOUNT_TYPE),
            "stock_value": zero_if_null(F.sum("netcost").over(window)).cast(
                AMOUNT_TYPE
            ),
            "held_until": coalesce(
                add_months(lead("month").over(window), -1), lit(last_month)
            ),
        }
    )
    return (
        balances.filter((col("qty") != 0) | (col("stock_value") != 0))
        .withColumn(
            "later",
            explode(
                sequence(lit(0), months_between("held_until", "month").cast("int"))
            ),
        )
        .select(
            last_day(add_months("month", "later")).alias("month_end"),
            *STORE_PRODUCT_KEYS,
            "qty",
            "stock_value"
        )
    )


def _find_stockout_periods(movements: DataFrame, as_of: date) -> DataFrame:
    daily_changes = (
        movements.distinct()
        .groupBy(*STORE_PRODUCT_KEYS, "trans_day")
        .agg(*totals("netqty"))
    )
    window = day_window(STORE_PRODUCT_KEYS)
    return (
        daily_changes.withColumns(
            {
                "closing": F.sum("netqty").over(window),
                "next_day": lead("trans_day").over(window),
            }
        )
        # Gaps and islands: the running count of non-negative days is constant within a negative period, so it is the group ID.
        .withColumn("spell", count_if(col("closing") >= 0).over(window))
        .filter(col("closing") < 0)
        .groupBy(*STORE_PRODUCT_KEYS, "spell")
        .agg(
            F.min("trans_day").alias("first_day"),
            F.max(coalesce(date_sub("next_day", 1), lit(as_of))).alias("last_day"),
            F.min("closing").cast(AMOUNT_TYPE).alias("lowest_qty"),
            bool_or(col("next_day").isNull()).alias("is_open"),
        )
        .withColumn("day_count", datediff("last_day", "first_day") + 1)
        .select(
            *STORE_PRODUCT_KEYS,
            "first_day",
            "last_day",
            "day_count",
            "lowest_qty",
            "is_open"
        )
    )


def negative_stock_spells(
    spark: SparkSession, warehouse_dir: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Find periods of consecutive days with negative closing stock per store and product.

    These indicate goods receipts or transfers that were posted late or are missing. Negative intraday balances
    are ignored. A period still ongoing on ``as_of`` ends on that date with ``is_open`` set.
    """
    ledger = Warehouse(spark, warehouse_dir).ledger.filter(in_date_range(last=as_of))
    valid_movements = ledger.filter(
        col("locationkey").isNotNull() & col("productkey").isNotNull()
    )
    return apply_with_shared_shuffle(
        valid_movements.select("recid", *STORE_PRODUCT_KEYS, "trans_day", "netqty"),
        STORE_PRODUCT_KEYS,
        partial(_find_stockout_periods, as_of=as_of),
    )


def moving_average_cost(
    spark: SparkSession, warehouse_dir: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Recompute each product's weighted average cost from its full ledger history to validate the posted cost.

    Only vendor goods receipts with a cost update the average; all movements update the on-hand quantity.
    """
    ledger = Warehouse(spark, warehouse_dir).ledger.filter(
        in_date_range(last=as_of) & col("productkey").isNotNull()
    )
    is_costed_receipt = (
        (col("purchasetype") == GOODS_RECEIPT)
        & (col("netqty") > 0)
        & col("netcost").isNotNull()
    )
    return compute_moving_average_costs(ledger, PRODUCT_KEYS, is_costed_receipt)
