"""Sales, goods receipt and purchase order activity per product.

The measures are aggregate expressions, so a report that needs several of them scans each table only once.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, month, when

from tillhouse.codes import ADJUSTMENTS, PURCHASE, GOODS_RECEIPT, REPORTING_DAY
from tillhouse.functions.fiscal import fiscal_year, in_date_range
from tillhouse.functions.money import zero_if_null, totals
from tillhouse.functions.periods import fiscal_year_start_date
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookup import narrowed_to
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Store types whose stock is not for sale, and the superset excluded from demand measures.
UNSALEABLE_STORES = ("InterCompany", "Demo", "Defective")
NON_TRADING_STORES = (*UNSALEABLE_STORES, "Ticketing", "RTV")

# Intercompany transit warehouses; movements into them do not count toward the last receipt date.
TRANSIT_WAREHOUSES = ("49101", "49102", "49103", "49106", "49107")

# Length of the "last three months" (L3M) window, including the reporting date.
TRAILING_DAYS = 91

# Orders older than this are no longer expected to arrive.
MAX_ORDER_AGE_DAYS = 45

# Order line codes for purchstatus, purchasetype, ltreceivedstatus and approvalstatus, respectively.
STATUS_OPEN = 1
TYPE_PURCHASE = 3
FULLY_RECEIVED = 2
UNCONFIRMED = 30


def is_reception() -> Column:
    """Return whether a ledger row is a goods receipt from a vendor."""
    return col("purchasetype") == GOODS_RECEIPT


def is_trading_store() -> Column:
    """Return whether a row's ``storetype`` is non-null and is a type that sells to customers."""
    return ~col("storetype").isin(*NON_TRADING_STORES)


def _is_recent(as_of: date) -> Column:
    return in_date_range(as_of - timedelta(days=TRAILING_DAYS - 1), as_of)


def _is_year_to_date(as_of: date) -> Column:
    return in_date_range(fiscal_year_start_date(as_of), as_of)


def _is_outstanding() -> Column:
    is_open_purchase = (col("purchstatus") == STATUS_OPEN) & (
        col("purchasetype") == TYPE_PURCHASE
    )
    return is_open_purchase & (col("ltreceivedstatus") != FULLY_RECEIVED)


def first_receipt() -> Column:
    """Return the ledger aggregate ``frd``: the first goods receipt date."""
    return F.min(when(is_reception(), col("trans_day"))).alias("frd")


def _last_arrival_date(*movement_types: str) -> Column:
    is_inbound = (col("netqty") > 0) & ~col("warehouseid").isin(*TRANSIT_WAREHOUSES)
    return F.max(
        when(is_inbound & col("sourcemovement").isin(*movement_types), col("trans_day"))
    )


def last_receipt() -> Column:
    """Return the ledger aggregate ``lrd``: the last date a purchase added stock, falling back to adjustments."""
    return coalesce(
        _last_arrival_date(PURCHASE), _last_arrival_date(*ADJUSTMENTS)
    ).alias("lrd")


def recent_receipt_qty(as_of: date) -> Column:
    """Return a ledger row's quantity if it is a goods receipt in the last three months, otherwise null."""
    return when(is_reception() & _is_recent(as_of), col("netqty"))


def get_inbound_movements(wh: Warehouse) -> DataFrame:
    """Filter the ledger to the goods receipts, purchases and adjustments used by the receipt measures."""
    return wh.ledger.filter(
        is_reception() | col("sourcemovement").isin(PURCHASE, *ADJUSTMENTS)
    )


def get_demand_lines(wh: Warehouse, as_of: date) -> DataFrame:
    """Return sales lines from the last three months or fiscal year to date, with a quantity column per period."""
    return wh.sales.filter(_is_recent(as_of) | _is_year_to_date(as_of)).select(
        *PRODUCT_KEYS,
        "locationkey",
        when(_is_recent(as_of), col("qty")).alias("l3m_sales_qty"),
        when(_is_year_to_date(as_of), col("qty")).alias("ytd_sales_qty"),
    )


def aggregate_open_orders(
    wh: Warehouse,
    as_of: date,
    excluded_store_types: Sequence[str],
    excluded_approvals: Sequence[int] = (UNCONFIRMED,),
) -> DataFrame:
    """Aggregate recent, confirmed, outstanding order lines by product."""
    is_recent_order = in_date_range(
        as_of - timedelta(days=MAX_ORDER_AGE_DAYS), column="podate"
    )
    return (
        wh.orders.filter(
            _is_outstanding()
            & ~col("approvalstatus").isin(*excluded_approvals)
            & is_recent_order
        )
        .transform(wh.with_store, "storetype")
        .filter(~col("storetype").isin(*excluded_store_types))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            *totals(
                "purchqty",
                "orderedqty",
                "lineamount",
                open_po_qty=zero_if_null("remainpurchphysical"),
            )
        )
    )


def open_purchase_orders(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    excluded_approvals: Sequence[int] = (UNCONFIRMED,),
) -> DataFrame:
    """Aggregate trading stores' confirmed, outstanding orders from the last 45 days by product.

    ``excluded_approvals`` lists the approval codes that do not count as confirmed.
    """
    return aggregate_open_orders(
        Warehouse(spark, folder), as_of, NON_TRADING_STORES, excluded_approvals
    )


def product_demand(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate trading stores' trailing three-month sales and receipts and fiscal year-to-date sales by product.

    A measure with no rows is null, which distinguishes it from sales and returns that net to zero.
    """
    wh = Warehouse(spark, folder)
    receipts = wh.ledger.filter(is_reception() & _is_recent(as_of)).withColumnRenamed(
        "netqty", "l3m_receipt_qty"
    )
    return (
        union_by_name(
            get_demand_lines(wh, as_of),
            receipts.select(*PRODUCT_KEYS, "locationkey", "l3m_receipt_qty"),
        )
        .transform(wh.with_store, "storetype")
        .filter(is_trading_store())
        .groupBy(*PRODUCT_KEYS)
        .agg(*totals("l3m_sales_qty", "ytd_sales_qty", "l3m_receipt_qty"))
    )


def store_product_activity(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Report first receipt date, recent receipts, sales and open orders by store and product, for all store types.

    Open orders are included regardless of age; intercompany orders are excluded.
    """
    wh = Warehouse(spark, folder)
    receipts = wh.ledger.filter(is_reception()).select(
        *PRODUCT_KEYS,
        "locationkey",
        col("trans_day").alias("frd"),
        recent_receipt_qty(as_of).alias("l3m_receipt_qty"),
    )
    orders = wh.orders.filter(
        _is_outstanding() & (col("intercompanyorder") == 0)
    ).select(
        *PRODUCT_KEYS,
        col("inventlocationid").alias("warehouseid"),
        col("remainpurchphysical").alias("open_po_qty"),
    )
    return (
        union_by_name(
            wh.with_store(
                union_by_name(receipts, get_demand_lines(wh, as_of)), "warehouseid"
            ),
            orders,
        )
        .groupBy("company", "warehouseid", "productkey")
        .agg(
            F.min("frd").alias("frd"),
            *totals("l3m_receipt_qty", "l3m_sales_qty", "ytd_sales_qty", "open_po_qty"),
        )
    )


def first_receipt_date(
    spark: SparkSession, folder: str, *, view: str = "first_receipts"
) -> DataFrame:
    """Compute the first vendor receipt date per company and product, and publish it as a view."""
    wh = Warehouse(spark, folder)
    first_receipts = (
        wh.ledger.filter(is_reception()).groupBy(*PRODUCT_KEYS).agg(first_receipt())
    )
    enriched_receipts = first_receipts.join(
        wh.products.select(*PRODUCT_KEYS, "productid"), PRODUCT_KEYS, "left"
    )
    return publish_view(
        enriched_receipts.select(*PRODUCT_KEYS, "productid", "frd"), view
    )


def last_receipt_date(
    spark: SparkSession, folder: str, *, view: str = "last_receipts"
) -> DataFrame:
    """Compute the last receipt date for every product record and publish it as a view.

    Products that were never purchased fall back to their last positive adjustment; ``lrd_basis`` records the source.
    """
    wh = Warehouse(spark, folder)
    lrd_basis = when(_last_arrival_date(PURCHASE).isNotNull(), "purchase")
    lrd_basis = lrd_basis.when(
        _last_arrival_date(*ADJUSTMENTS).isNotNull(), "adjustment"
    )
    last_receipts = (
        get_inbound_movements(wh)
        .groupBy(*PRODUCT_KEYS)
        .agg(last_receipt(), lrd_basis.alias("lrd_basis"))
    )
    products = wh.products.select(*PRODUCT_KEYS).join(
        last_receipts, PRODUCT_KEYS, "left"
    )
    return publish_view(
        products.select("productkey", "company", "lrd", "lrd_basis"), view
    )


def purchases_by_subclass(
    spark: SparkSession,
    folder: str,
    *,
    subclass: str = "IPHONE",
    months: Sequence[int] = (9, 10, 11, 12),
    first_year: int = 2021,
) -> DataFrame:
    """Report a subclass's goods receipts by day, store, product and vendor for the given calendar months each year."""
    wh = Warehouse(spark, folder)
    group_keys = [
        "trans_day",
        "company",
        "locationkey",
        "productkey",
        "vendorid",
        "itemgroupid",
    ]
    attributes = ["productid", "vendorname", "vendorgroup"]
    products = wh.products.filter(col("subclass") == subclass).select(
        *PRODUCT_KEYS, *attributes
    )
    return (
        wh.ledger.filter(
            is_reception()
            & in_date_range(date(first_year, 1, 1))
            & month("trans_day").isin(*months)
        )
        .transform(narrowed_to, products, PRODUCT_KEYS)
        .groupBy(*group_keys)
        .agg(*totals("netcost", qty_purchased="netqty"))
        .join(products, PRODUCT_KEYS)
        .transform(wh.with_store, "warehouseid")
        .transform(wh.with_usd, cost_usd="netcost")
        .withColumn("finyear", fiscal_year("trans_day"))
        .select(
            *group_keys,
            "finyear",
            "warehouseid",
            *attributes,
            "qty_purchased",
            "cost_usd",
        )
    )
