"""Return-to-vendor (RTV) reports: stock health, binary and graded recommendations, and stock line labels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when

from tillhouse.codes import OWNED_GROUPS, REPORTING_DAY, SERVICES
from tillhouse.functions.money import zero_if_null, safe_divide, totals
from tillhouse.functions.periods import fiscal_year_start_date
from tillhouse.operators.lookup import lookup
from tillhouse.reports.purchasing import activity
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# The product grade of demo units.
DEMO_GRADE = "3"

# Stock counts as new for this many days after its last receipt.
NEW_PRODUCT_DAYS = 90

# Minimum quantity or USD value that justifies a return; meeting either threshold is enough.
MIN_UNITS = 5
MIN_USD = 200

# Maximum weeks of cover for recommending no action or a promotion; slow-moving stock above both should be returned.
NO_ACTION_WEEKS = 12
PROMOTION_WEEKS = 25

# Recommendation values produced by the binary and graded rules.
RETURN_YES = "YES"
NO_ACTION = "Yes - no action"
PROMOTE = "Yes - for Promo"
RETURN_TO_VENDOR = "Yes - for Rtv"
NOT_RECOMMENDED = "NO"

_ON_HAND_MEASURES = {
    "ohqty": "total_stk_qty",
    "stock_usd": "total_stk_usd",
    "prov_usd": "total_prov_usd",
}
_SALES_QTY_COLUMNS = ["l3m_sales_qty", "ytd_sales_qty"]


def _build_stock_positions(
    wh: Warehouse, stock: DataFrame, as_of: date, excluded_store_types: Sequence[str]
) -> DataFrame:
    """Combine on-hand stock, receipts, open orders, grade and return status for each stocked product.

    Each source is aggregated by product first, so the joins can reuse the partitioning of those aggregates.
    """
    on_hand = (
        stock.filter(~col("storetype").isin(*excluded_store_types))
        .groupBy(*PRODUCT_KEYS)
        .agg(*totals(**_ON_HAND_MEASURES))
    )
    recent_qty = when(activity.is_trading_store(), activity.recent_receipt_qty(as_of))
    receipts = (
        wh.with_store(activity.get_inbound_movements(wh), "storetype")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            activity.first_receipt(),
            activity.last_receipt(),
            *totals(l3m_receipt_qty=recent_qty)
        )
    )
    return (
        on_hand.join(receipts, PRODUCT_KEYS, "left")
        .join(
            activity.aggregate_open_orders(wh, as_of, excluded_store_types),
            PRODUCT_KEYS,
            "left",
        )
        .join(
            wh.products.select(
                *PRODUCT_KEYS, "productid", "productlifecyclestateid", "returnstatus"
            ),
            PRODUCT_KEYS,
            "left",
        )
        .withColumn("open_po_qty", zero_if_null("open_po_qty"))
        # The last receipt date is a product attribute, so it is null for keys missing from the product dimension.
        .withColumn("lrd", when(col("productid").isNotNull(), col("lrd")))
    )


def _compute_stock_health(wh: Warehouse, stock: DataFrame, as_of: date) -> DataFrame:
    trading_sales = wh.with_store(
        activity.get_demand_lines(wh, as_of), "storetype"
    ).filter(activity.is_trading_store())
    on_sale_since = when(
        col("frd").isNotNull(), greatest("frd", lit(fiscal_year_start_date(as_of)))
    )
    return (
        _build_stock_positions(wh, stock, as_of, activity.NON_TRADING_STORES)
        .join(
            trading_sales.groupBy(*PRODUCT_KEYS).agg(*totals(*_SALES_QTY_COLUMNS)),
            PRODUCT_KEYS,
            "left",
        )
        .withColumn(
            "sell_through",
            safe_divide("l3m_sales_qty", col("ohqty") + col("l3m_sales_qty")),
        )
        .withColumn("days_on_sale", datediff(lit(as_of), on_sale_since))
        .withColumn(
            "avg_weekly_sales", safe_divide(col("ytd_sales_qty") * 7, "days_on_sale")
        )
        .withColumn("weeks_of_cover", safe_divide("ohqty", "avg_weekly_sales"))
    )


def _is_slow_stock(as_of: date) -> Column:
    """Return whether stock is slow-moving.

    It must be neither demo nor new, have a provision and no open orders, and meet the minimum quantity or value.
    """
    return (
        (col("productlifecyclestateid") != DEMO_GRADE)
        & (col("lrd") <= as_of - timedelta(days=NEW_PRODUCT_DAYS))
        & (col("prov_usd") != 0)
        & (col("open_po_qty") == 0)
        & ((col("ohqty") >= MIN_UNITS) | (col("stock_usd") >= MIN_USD))
    )


def _is_cover_within(max_weeks: int) -> Column:
    """Return whether weeks of cover are at most ``max_weeks``.

    Uses decimal arithmetic to avoid floating-point error at the exact boundary.
    """
    surplus = col("ohqty") * col("days_on_sale") - col("ytd_sales_qty") * (
        7 * max_weeks
    )
    return when(col("ytd_sales_qty") > 0, surplus).otherwise(-surplus) <= 0


def build_binary_recommendations(
    wh: Warehouse, stock: DataFrame, as_of: date
) -> DataFrame:
    """Build a ``recommendation`` per product with saleable stock: ``'YES'`` if slow-moving, otherwise ``'NO'``."""
    recommendation = when(_is_slow_stock(as_of), RETURN_YES).otherwise(NOT_RECOMMENDED)
    return _build_stock_positions(
        wh, stock, as_of, activity.UNSALEABLE_STORES
    ).withColumn("recommendation", recommendation)


def build_graded_recommendations(
    wh: Warehouse, stock: DataFrame, as_of: date, without_cover: str = NOT_RECOMMENDED
) -> DataFrame:
    """Build a ``recommendation`` per product in trading stores, by weeks of cover if slow-moving and returnable."""
    is_eligible = _is_slow_stock(as_of) & (col("returnstatus") == 1)
    action = (
        when(col("weeks_of_cover").isNull(), without_cover)
        .when(_is_cover_within(NO_ACTION_WEEKS), NO_ACTION)
        .when(_is_cover_within(PROMOTION_WEEKS), PROMOTE)
        .otherwise(RETURN_TO_VENDOR)
    )
    return _compute_stock_health(wh, stock, as_of).withColumn(
        "recommendation", when(is_eligible, action).otherwise(NOT_RECOMMENDED)
    )


def _rtv_label(as_of: date) -> Column:
    """Return the RTV label for a stock line.

    Store type and stock age take precedence over the product's recommendation. "NR" means not recommended.
    """
    storetype = col("storetype")
    recommendation = col("recommendation")
    return (
        when((storetype == "Demo") & (col("popgradeno") == DEMO_GRADE), "1-NR Demo")
        .when(storetype == "Defective", "2-NR Defective")
        .when(storetype == "InterCompany", "3-NR Intercompany")
        .when(col("lrd") >= as_of - timedelta(days=NEW_PRODUCT_DAYS), "4-NR Newness")
        .when(recommendation == RETURN_YES, "5-Recommended")
        .when(recommendation == NO_ACTION, "5.1-Recommended, No action")
        .when(recommendation == PROMOTE, "5.2-Recommended, Promotion")
        .when(recommendation == RETURN_TO_VENDOR, "5.3-Recommended, RTV")
        .otherwise("6-NR Others")
    )


def with_rtv_label(
    lines: DataFrame,
    wh: Warehouse,
    recommendations: DataFrame,
    as_of: date,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add ``lrd``, ``recommendation`` and ``rtv_label`` to stock lines; all three are null for non-owned goods."""
    owned_products = wh.products.filter(
        col("vendorgroup").isin(*OWNED_GROUPS) & (col("department") != SERVICES)
    )
    owned_recommendations = owned_products.select(
        *PRODUCT_KEYS, lit(True).alias("is_owned")
    ).join(
        recommendations.select(*PRODUCT_KEYS, "lrd", "recommendation"),
        PRODUCT_KEYS,
        "left",
    )
    label = when(col("is_owned"), _rtv_label(as_of))
    return (
        lookup(lines, owned_recommendations, PRODUCT_KEYS, sums=sums)
        .withColumn("rtv_label", label)
        .drop("is_owned")
    )


def _aggregate_by_label(
    wh: Warehouse, recommendations: DataFrame, as_of: date
) -> DataFrame:
    sum_columns = ["line_count", "total_stk_usd", "total_prov_usd"]
    return (
        wh.current_stock.withColumn("line_count", lit(1))
        .select(*PRODUCT_KEYS, "storetype", "popgradeno", *sum_columns)
        .transform(with_rtv_label, wh, recommendations, as_of, sum_columns)
        .filter(col("rtv_label").isNotNull())
        .groupBy("company", "rtv_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            *totals(stock_usd="total_stk_usd", prov_usd="total_prov_usd")
        )
    )


def stock_health(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute stock, demand, sell-through, weekly sales and weeks of cover for every product in trading stores.

    Sell-through is the fraction of the last three months' supply that was sold. Weekly sales are year-to-date sales
    divided by the weeks since the first receipt or the start of the fiscal year, whichever is later.
    """
    wh = Warehouse(spark, folder)
    supply_columns = ["l3m_receipt_qty", "open_po_qty", "frd", "lrd"]
    rate_columns = ["sell_through", "avg_weekly_sales", "weeks_of_cover"]
    return _compute_stock_health(wh, wh.current_stock, as_of).select(
        *PRODUCT_KEYS,
        *_ON_HAND_MEASURES,
        *_SALES_QTY_COLUMNS,
        *supply_columns,
        *rate_columns
    )


def rtv_recommend_v1(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Produce a binary return-to-vendor recommendation for each stocked product.

    A return is recommended for slow-moving stock: non-demo products last received at least 90 days ago, with a
    provision, no open orders, and at least 5 units or 200 USD on hand.
    """
    wh = Warehouse(spark, folder)
    recommendations = build_binary_recommendations(wh, wh.current_stock, as_of)
    return recommendations.select(
        *PRODUCT_KEYS, *_ON_HAND_MEASURES, "lrd", "open_po_qty", "recommendation"
    )


def rtv_recommend_v2(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    without_cover: str = NOT_RECOMMENDED
) -> DataFrame:
    """Recommend no action, a promotion or a return for slow-moving, returnable stock.

    The thresholds are 12 and 25 weeks of cover. If cover is undefined, usually because there are no year-to-date
    sales, the recommendation falls back to ``without_cover``.
    """
    wh = Warehouse(spark, folder)
    recommendations = build_graded_recommendations(
        wh, wh.current_stock, as_of, without_cover
    )
    return recommendations.select(
        *PRODUCT_KEYS, "ohqty", "stock_usd", "lrd", "weeks_of_cover", "recommendation"
    )


def rtv_summary(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate the value and provision of owned stock by company and return-to-vendor label."""
    wh = Warehouse(spark, folder)
    return _aggregate_by_label(
        wh, build_graded_recommendations(wh, wh.current_stock, as_of), as_of
    )


def rtv_summary_v1(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate owned stock by company and label using the binary rule, for comparison with the graded rule."""
    wh = Warehouse(spark, folder)
    return _aggregate_by_label(
        wh, build_binary_recommendations(wh, wh.current_stock, as_of), as_of
    )
