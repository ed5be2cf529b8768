"""Reports on goods returned to a vendor and repurchased soon after, which understates stock age."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from tillhouse.codes import GOODS_RECEIPT, REPORTING_DAY, TRADED_GROUPS, VENDOR_RETURN
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import zero_if_null, totals
from tillhouse.functions.periods import fiscal_year_start_date
from tillhouse.functions.text import yes_no_flag
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import apply_with_shared_shuffle
from tillhouse.operators.timelines import day_window, sum_receptions_after_returns
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import (
    HIERARCHY_COLUMNS,
    PRODUCT_KEYS,
    VENDOR_KEYS,
    Warehouse,
)

# A goods receipt up to this many days after a return counts as a repurchase.
REPURCHASE_DAYS = 15

# Returns of up to this many units are too small to report as a repurchase.
SMALL_RETURN_UNITS = 2


def repurchase_after_return(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    within_days: int = REPURCHASE_DAYS,
    view: str = "repurchases",
) -> DataFrame:
    """Compare this fiscal year's daily vendor returns with the product's receipts up to ``within_days`` later.

    Receipts from any vendor and into any store are included, and one receipt can match multiple returns. The
    published view also includes the item number, product hierarchy and vendor name.
    """
    wh = Warehouse(spark, folder)
    is_return = (col("purchasetype") == VENDOR_RETURN) & col("itemgroupid").isin(
        *TRADED_GROUPS
    )
    is_receipt = col("purchasetype") == GOODS_RECEIPT
    purchases = wh.ledger.filter(
        in_date_range(fiscal_year_start_date(as_of), as_of) & (is_return | is_receipt)
    )
    subsequent_receipts = sum_receptions_after_returns(
        purchases, PRODUCT_KEYS, is_return, is_receipt, within_days
    )
    group_keys = [*PRODUCT_KEYS, "itemgroupid", "vendorid"]
    returned_qty = -col("qty_returned")
    purchased_qty = zero_if_null("qty_purchased")
    report = (
        purchases.filter(is_return)
        .groupBy("trans_day", *group_keys)
        .agg(*totals("netcost", qty_returned="netqty"))
        .join(subsequent_receipts, [*PRODUCT_KEYS, "trans_day"], "left")
        .transform(wh.with_usd, returned_usd="netcost", purchased_usd="cost_purchased")
        .select(
            col("trans_day").alias("return_day"),
            *group_keys,
            "qty_returned",
            "returned_usd",
            purchased_qty.alias("qty_purchased"),
            zero_if_null("purchased_usd").alias("purchased_usd"),
            yes_no_flag(
                (purchased_qty > 0) & (returned_qty > SMALL_RETURN_UNITS)
            ).alias("isrepurchase"),
            yes_no_flag(purchased_qty == returned_qty).alias("issameqty"),
        )
    )
    enriched_report = report.join(
        wh.products.select(*PRODUCT_KEYS, "productid", *HIERARCHY_COLUMNS),
        PRODUCT_KEYS,
        "left",
    )
    publish_view(
        lookup(
            enriched_report,
            wh.vendors,
            VENDOR_KEYS,
            sized_by=purchases.filter(is_return),
        ),
        view,
    )
    return report


def _build_repurchase_chains(purchases: DataFrame, within_days: int) -> DataFrame:
    """Group linked return and receipt days into chains by merging overlapping intervals (gaps and islands).

    Links that overlap in time are always connected, so a new chain starts on each day not covered by an earlier link.
    """
    is_return = col("purchasetype") == VENDOR_RETURN
    qty = col("netqty")
    day = col("trans_day")
    daily_totals = (
        purchases.distinct()
        .groupBy(*PRODUCT_KEYS, "trans_day")
        .agg(
            *totals(
                qty_returned=when(is_return, qty), qty_received=when(~is_return, qty)
            )
        )
    )
    product_window = day_window(PRODUCT_KEYS)
    lookahead_window = product_window.rangeBetween(Window.currentRow, within_days)
    has_return = col("qty_returned").isNotNull()
    has_receipt = col("qty_received").isNotNull()
    last_linked_day = greatest(
        when(has_return, F.max(when(has_receipt, day)).over(lookahead_window)),
        when(has_receipt, F.max(when(has_return, day)).over(lookahead_window)),
    )
    continues_chain = (
        F.max("reach").over(product_window.rowsBetween(Window.unboundedPreceding, -1))
        >= day
    )
    return (
        daily_totals.withColumn("reach", last_linked_day)
        .withColumn("begins_chain", when(continues_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("begins_chain").over(product_window))
        .groupBy(*PRODUCT_KEYS, "chain")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("qty_returned").alias("return_days"),
            count("qty_received").alias("reception_days"),
            *totals("qty_returned", "qty_received"),
        )
        .filter((col("return_days") > 0) & (col("reception_days") > 0))
        .drop("chain")
    )


def repurchase_chains(
    spark: SparkSession, folder: str, *, within_days: int = REPURCHASE_DAYS
) -> DataFrame:
    """Group each product's closely spaced returns and receipts into chains to detect stock churning.

    A return day and a receipt day are linked if they are at most ``within_days`` apart, and a chain is a
    connected component of linked days. Duplicate records are counted once.
    """
    purchases = Warehouse(spark, folder).ledger.filter(
        col("productkey").isNotNull()
        & col("purchasetype").isin(VENDOR_RETURN, GOODS_RECEIPT)
    )
    records = purchases.select(
        "recid", *PRODUCT_KEYS, "trans_day", "purchasetype", "netqty"
    )
    return apply_with_shared_shuffle(
        records,
        PRODUCT_KEYS,
        partial(_build_repurchase_chains, within_days=within_days),
    )
