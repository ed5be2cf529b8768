"""Sales and operations planning (S&OP) base table and ABC classification."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, when

from tillhouse.codes import NON_REGION_COMPANIES, REPORTING_DAY
from tillhouse.functions.fiscal import in_period, months_before, in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, safe_divide, totals
from tillhouse.functions.periods import FiscalPeriod, shift_months
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.running import RunningAggregator, apply_per_key
from tillhouse.reports.purchasing.activity import (
    first_receipt,
    get_inbound_movements,
    last_receipt,
)
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Class A and B thresholds, compared with the cumulative share of company sales from higher-ranked products.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def get_planned_products(wh: Warehouse) -> DataFrame:
    """Return the region's products that have a grade and are not delisted."""
    return wh.products.filter(
        (col("pgdescription") != "DELISTED")
        & ~col("company").isin(*NON_REGION_COMPANIES)
    )


def _pivot_by_month(
    df: DataFrame, months_ago: Column, qty_col: str, num_months: int, prefix: str
) -> DataFrame:
    """Pivot to one row per product with a ``PREFIX_Nm_ago`` column per month, oldest first; missing months are 0."""
    lags = list(reversed(range(num_months)))
    pivoted = (
        df.withColumn("months_ago", months_ago)
        .groupBy(*PRODUCT_KEYS)
        .pivot("months_ago", lags)
        .sum(qty_col)
    )
    month_cols = [
        zero_if_null(str(lag)).cast(AMOUNT_TYPE).alias(f"{prefix}_{lag}m_ago")
        for lag in lags
    ]
    return pivoted.select(*PRODUCT_KEYS, *month_cols)


def pivot_monthly_sales(wh: Warehouse, as_of: date, num_months: int) -> DataFrame:
    """Return units sold per product for the ``num_months`` months up to ``as_of``, as ``qtysold_Nm_ago`` columns."""
    sales = wh.sales.filter(
        in_date_range(shift_months(as_of.replace(day=1), 1 - num_months), as_of)
    )
    return _pivot_by_month(
        sales, months_before("trans_day", as_of), "qty", num_months, "qtysold"
    )


def _pivot_monthly_stock(wh: Warehouse, as_of: date, num_months: int) -> DataFrame:
    periods = [FiscalPeriod.of(shift_months(as_of, -lag)) for lag in range(num_months)]
    months_ago = coalesce(
        *(when(in_period(period), lag) for lag, period in enumerate(periods))
    )
    return _pivot_by_month(
        wh.monthly_stock(*periods), months_ago, "total_stk_qty", num_months, "qtyoh"
    )


def sop_base(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    stock_months: int = 3,
    sales_months: int = 24,
    view: str = "planning_base",
) -> DataFrame:
    """Build and publish the planning table of listed products with their recent monthly stock and sales.

    A product with no stock records in those months has nulls rather than zeros, and likewise for sales. The
    published view also includes the product's name, barcode, full hierarchy and grade.
    """
    wh = Warehouse(spark, folder)
    detail_cols = [
        "productname",
        "itembarcode",
        "subdepartment",
        "class_name",
        "subclass",
        "pgdescription",
    ]
    product_cols = [
        "productkey",
        "company",
        "productid",
        "vendorgroup",
        "department",
        "brand",
        "abcflag",
        *detail_cols,
    ]
    receipt_dates = (
        get_inbound_movements(wh)
        .groupBy(*PRODUCT_KEYS)
        .agg(first_receipt(), last_receipt())
    )
    stock = _pivot_monthly_stock(wh, as_of, stock_months)
    sales = pivot_monthly_sales(wh, as_of, sales_months)
    month_cols = [
        name for name in (*stock.columns, *sales.columns) if name not in PRODUCT_KEYS
    ]
    planning_table = (
        wh.with_usd(get_planned_products(wh), price_usd="productprice")
        .join(receipt_dates, PRODUCT_KEYS, "left")
        .join(stock, PRODUCT_KEYS, "left")
        .join(sales, PRODUCT_KEYS, "left")
        .select(*product_cols, "frd", "lrd", "price_usd", *month_cols)
    )
    return publish_view(planning_table, view).drop(*detail_cols)


def abc_reclassification(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Classify products as A, B or C by trailing twelve-month net sales, alongside the manually assigned class.

    Products are ranked by descending sales within each company. ``share_before`` is the cumulative sales share of
    higher-ranked products. Products without positive sales are class C and have a null share.
    """
    wh = Warehouse(spark, folder)
    sales = (
        wh.sales.filter(in_date_range(shift_months(as_of, -12), as_of))
        .groupBy(*PRODUCT_KEYS)
        .agg(*totals(ltm_sales="netsales"))
    )
    # Checkpoint so that the ranking and the company totals share a single scan of the sales fact table.
    products = checkpoint(
        wh.products.select(*PRODUCT_KEYS, col("abcflag").alias("stored_flag"))
        .join(sales, PRODUCT_KEYS, "left")
        .withColumn("ltm_sales", zero_if_null("ltm_sales"))
    )
    positive_sales = when(col("ltm_sales") > 0, col("ltm_sales"))
    company_totals = products.groupBy("company").agg(
        *totals(company_sales=positive_sales)
    )

    def add_running_totals(df: DataFrame, running: RunningAggregator) -> DataFrame:
        # The company total row sorts first, so the running sum propagates it to every product row.
        order_by = [desc_nulls_first("ltm_sales"), "productkey"]
        return running(
            df,
            order_by,
            F.sum,
            so_far=positive_sales,
            company_sales=col("company_sales"),
        )

    ranked = apply_per_key(
        union_by_name(company_totals, products),
        ["company"],
        add_running_totals,
        sized_by=products,
    )
    sales_before = col("so_far").cast(AMOUNT_TYPE) - positive_sales
    total = col("company_sales").cast(AMOUNT_TYPE)
    new_flag = (
        when(sales_before < total * CLASS_A_SHARE, "A")
        .when(sales_before < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.filter(col("productkey").isNotNull()).select(
        "productkey",
        "company",
        "stored_flag",
        "ltm_sales",
        safe_divide(sales_before, total).alias("share_before"),
        new_flag.alias("new_flag"),
    )
