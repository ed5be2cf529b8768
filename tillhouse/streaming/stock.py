"""Maintain stock balances and repurchase alerts from the stream of ledger movements."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.codes import GOODS_RECEIPT, TRADED_GROUPS, VENDOR_RETURN
from tillhouse.functions.fiscal import MONTH_KEY
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, totals
from tillhouse.functions.periods import month_end, month_keys
from tillhouse.operators.grouping import latest
from tillhouse.operators.lookup import lookup, narrowed_to
from tillhouse.operators.timelines import sum_receptions_after_returns
from tillhouse.reports.purchasing.repurchases import REPURCHASE_DAYS, SMALL_RETURN_UNITS
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import (
    PRODUCT_KEYS,
    STORE_PRODUCT_KEYS,
    with_company_and_day,
)
from tillhouse.streaming.files import Landing
from tillhouse.streaming.journal import JournalledTable


def _aggregate_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*STORE_PRODUCT_KEYS).agg(
        *totals("onhand_qty", "onhand_value"),
        F.sum("movements").alias("movements"),
        F.max("latest").alias("latest"),
    )


def follow_stock_balance(
    spark: SparkSession, landing: Landing, *, target: str
) -> StreamingQuery:
    """Maintain the on-hand quantity, value and latest movement per store and product.

    The latest movement is determined by event time, not arrival time.
    """
    balances = JournalledTable(spark, target)

    def process_batch(batch: DataFrame) -> None:
        deltas = balances.admit(batch).select(
            *STORE_PRODUCT_KEYS,
            col("netqty").alias("onhand_qty"),
            zero_if_null("netcost").alias("onhand_value"),
            lit(1).alias("movements"),
            struct("transdate", "recid", "sourcemovement").alias("latest"),
        )
        balances.apply(deltas, _aggregate_balances)

    movements = with_company_and_day(landing.read(spark, "factinventory"))
    required_columns = [
        "recid",
        "transdate",
        "trans_day",
        *STORE_PRODUCT_KEYS,
        "sourcemovement",
        "netqty",
        "netcost",
    ]
    return landing.start(movements.select(*required_columns), target, process_batch)


def read_stock_balance(spark: SparkSession, target: str) -> DataFrame:
    """Read the current balances written by :func:`follow_stock_balance`."""
    last_day = col("latest.transdate").cast("date")
    last_movement = col("latest.sourcemovement")
    balances = _aggregate_balances(StoredTable(spark, target).read())
    return balances.withColumns(
        {"last_day": last_day, "last_movement": last_movement}
    ).drop("latest")


def _recompute_alerts(
    purchases: DataFrame, new_records: DataFrame, months: set[int], within_days: int
) -> DataFrame:
    """Recompute the alerts in ``months`` that new records may affect, from journalled returns and goods receipts."""
    is_return = col("netqty") < 0
    purchases = narrowed_to(purchases, new_records, PRODUCT_KEYS)
    date_bounds = date_sub(F.min("trans_day"), within_days).alias("first_day"), F.max(
        "trans_day"
    ).alias("last_day")
    receipt_totals = (
        sum_receptions_after_returns(
            purchases, PRODUCT_KEYS, is_return, ~is_return, within_days
        )
        .join(new_records.groupBy(*PRODUCT_KEYS).agg(*date_bounds), PRODUCT_KEYS)
        .filter(col("trans_day").between(col("first_day"), col("last_day")))
    )
    returns = purchases.filter(is_return & col(MONTH_KEY).isin(*months))
    return (
        lookup(returns, receipt_totals, [*PRODUCT_KEYS, "trans_day"])
        .filter(col("receptions") > 0)
        .select(
            "recid",
            *PRODUCT_KEYS,
            col("trans_day").alias("return_day"),
            (-col("netqty")).cast(AMOUNT_TYPE).alias("qty_returned"),
            "receptions",
            "qty_purchased",
            "first_reception_day",
            MONTH_KEY,
        )
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alert: the one with the most ``receptions``, as that count never decreases."""
    return latest(alerts, ["recid"], ["receptions"], alerts.columns).select(
        *alerts.columns
    )


def follow_repurchases(
    spark: SparkSession,
    landing: Landing,
    *,
    target: str,
    within_days: int = REPURCHASE_DAYS
) -> StreamingQuery:
    """Maintain an alert for each large vendor return that is followed by a goods receipt of the same product.

    Returns and receipts may arrive out of order and arbitrarily late. Each batch recomputes the alerts for its
    products and the dates it can affect, using the journal.
    """
    alerts = JournalledTable(spark, target, MONTH_KEY)
    window = timedelta(days=within_days)

    def process_batch(batch: DataFrame) -> None:
        new_records = alerts.admit(batch)
        affected_months, scan_months = set(), set()
        for _, start, end in (
            new_records.groupBy(MONTH_KEY)
            .agg(F.min("trans_day"), F.max("trans_day"))
            .collect()
        ):
            affected_months |= month_keys(start - window, end)
            scan_months |= month_keys(start - window, month_end(end) + window)
        alerts.apply(
            _recompute_alerts(
                alerts.journal.read(scan_months),
                new_records,
                affected_months,
                within_days,
            ),
            _get_latest_alerts,
        )

    purchase_type = col("purchasetype")
    qty = col("netqty")
    is_return = (
        (purchase_type == VENDOR_RETURN)
        & (qty < -SMALL_RETURN_UNITS)
        & col("ltitemgroupid_it").isin(*TRADED_GROUPS)
    )
    is_receipt = (purchase_type == GOODS_RECEIPT) & (qty > 0)
    movements = with_company_and_day(landing.read(spark, "factinventory"))
    purchases = movements.filter(
        col("productkey").isNotNull() & (is_return | is_receipt)
    )
    return landing.start(
        purchases.select("recid", *PRODUCT_KEYS, "trans_day", "netqty", "netcost"),
        target,
        process_batch,
    )


def read_repurchase_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the current alerts written by :func:`follow_repurchases`."""
    return _get_latest_alerts(StoredTable(spark, target).read()).drop(MONTH_KEY)
