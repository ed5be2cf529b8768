"""Reconciliation of purchase order lines with goods receipts in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.operators.grouping import once_per_record
from tillhouse.operators.lookup import lookup
from tillhouse.reports.purchasing.activity import (
    STATUS_OPEN,
    TYPE_PURCHASE,
    is_reception,
)
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Join keys from a goods receipt to its order line: company, product and the order line's record ID.
_ORIGIN_KEYS = [*PRODUCT_KEYS, "inventtransorigin"]


def purchase_order_fulfilment(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Match every purchase order line with its receptions, to validate the open quantities that block returns.

    ``qty_var`` is what the order counts as received and the ledger lacks, and ``left_open`` marks lines that are
    still open although all has come. The receptions of no purchase order line are published as
    ``unmatched_receptions``, and stored under that name if there is a ``target``.
    """
    wh = Warehouse(spark, folder)
    orders = wh.orders.filter(col("purchasetype") == TYPE_PURCHASE).withColumn(
        "inventtransorigin", col("recid")
    )
    raw_receipts = wh.ledger.filter(is_reception())
    receipts = once_per_record(raw_receipts, *_ORIGIN_KEYS, "trans_day", "netqty")
    flagged_receipts = lookup(
        receipts,
        orders.select(*_ORIGIN_KEYS, lit(True).alias("ordered")),
        _ORIGIN_KEYS,
        sized_by=raw_receipts,
    )
    publish_view(
        flagged_receipts.filter(col("ordered").isNull()).drop("ordered"),
        "unmatched_receptions",
        target,
    )

    receipts_by_line = receipts.groupBy(*_ORIGIN_KEYS).agg(
        *totals("netqty"), F.max("trans_day").alias("received_day")
    )
    ordered_qty = col("orderedqty")
    received_qty = zero_if_null("netqty")
    is_left_open = (
        (col("purchstatus") == STATUS_OPEN)
        & (ordered_qty > 0)
        & (received_qty >= ordered_qty)
    )
    return orders.join(receipts_by_line, _ORIGIN_KEYS, "left").select(
        "recid",
        "purchid",
        *PRODUCT_KEYS,
        "purchstatus",
        "orderedqty",
        "remainpurchphysical",
        received_qty.alias("qty_received"),
        (ordered_qty - col("remainpurchphysical") - received_qty)
        .cast(AMOUNT_TYPE)
        .alias("qty_var"),
        "received_day",
        datediff("received_day", "podate").alias("lead_days"),
        coalesce(is_left_open, lit(False)).alias("left_open"),
    )
