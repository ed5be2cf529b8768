"""Reports for investigating margin anomalies and their underlying costs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monthname, trunc, when

from tillhouse.codes import OWNED_GROUPS, REPORTING_DAY
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import (
    margin,
    zero_if_null,
    safe_divide,
    totals,
    usd_totals,
)
from tillhouse.functions.periods import fiscal_year_end_date, fiscal_year_start_date
from tillhouse.operators.grouping import aggregate_grouping_sets, union_by_name
from tillhouse.reports.sales.measures import (
    PROFIT_COLUMNS,
    PROFIT_USD_COLUMNS,
    profit_measures,
)
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Item groups whose ``cost`` is stored with the opposite sign: consignment and drop-shipping.
REVERSED_COST_GROUPS = ("C", "H")

# Default date range for the cost review.
COST_REVIEW_START = date(2026, 2, 1)
COST_REVIEW_END = date(2026, 8, 31)

# Default date range for the line-level drill-down.
DRILLDOWN_START = date(2026, 9, 1)
DRILLDOWN_END = date(2026, 9, 10)


def margin_check(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate the fiscal year's USD sales, cost, claims and margin at total, sales level and supplier grain.

    A null cost or claim gives a null margin, which is the usual reason the measures do not reconcile;
    ``lines_without_margin`` counts the affected lines in each group.
    """
    wh = Warehouse(spark, folder)
    supplier_keys = [
        "sales_level",
        "finmonth",
        "company",
        "subclass",
        "itemgroupname",
        "supplier",
    ]
    sales_df = wh.sales.filter(
        in_date_range(fiscal_year_start_date(as_of), fiscal_year_end_date(as_of))
    ).select(
        *PRODUCT_KEYS,
        "locationkey",
        monthname("trans_day").alias("finmonth"),
        col("primaryvendorid").alias("supplier"),
        *profit_measures(),
        margin().isNull().cast("bigint").alias("lines_without_margin"),
    )
    null_margin_count = zero_if_null(F.sum("lines_without_margin")).alias(
        "lines_without_margin"
    )
    supplier_totals_df = (
        wh.with_sales_level(sales_df, sums=[*PROFIT_COLUMNS, "lines_without_margin"])
        .withColumnRenamed("vendorgroup", "itemgroupname")
        .groupBy(*supplier_keys)
        .agg(*totals(*PROFIT_COLUMNS), null_margin_count)
        .transform(wh.with_usd, **PROFIT_USD_COLUMNS)
    )
    agg_exprs = [*usd_totals(*PROFIT_USD_COLUMNS), null_margin_count]
    # Compute the grand total separately because an empty grouping set returns no row for a year without sales.
    return union_by_name(
        aggregate_grouping_sets(
            supplier_totals_df,
            {"supplier": supplier_keys, "level": ["sales_level"]},
            *agg_exprs,
        ),
        supplier_totals_df.agg(lit("total").alias("grain"), *agg_exprs),
    )


def store_margin_by_day(
    spark: SparkSession,
    folder: str,
    *,
    warehouseid: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report USD sales, cost, claims, margin and margin rate by store and day, to identify when an anomaly began."""
    wh = Warehouse(spark, folder)
    sales_df = wh.with_store(
        wh.sales.filter(in_date_range(first_day, last_day)), "warehouseid"
    )
    if warehouseid is not None:
        sales_df = sales_df.filter(col("warehouseid") == warehouseid)
    keys = ["company", "warehouseid", "trans_day"]
    daily_df = (
        sales_df.select(*keys, *profit_measures())
        .groupBy(*keys)
        .agg(*totals(*PROFIT_COLUMNS))
    )
    return wh.with_usd(daily_df, **PROFIT_USD_COLUMNS).select(
        *keys,
        *PROFIT_USD_COLUMNS,
        safe_divide("margin", "netsales").alias("margin_rate"),
    )


def margin_line_drilldown(
    spark: SparkSession,
    folder: str,
    *,
    first_day: date = DRILLDOWN_START,
    last_day: date = DRILLDOWN_END,
    warehouseid: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return line-level cost, claim and margin for a date range and optional store, to help locate incorrect lines.

    Duplicates, returns and lines with a null margin are retained. Totals of the four USD measures are published
    as the ``margin_line_totals`` view, and also written under that name if ``target`` is set.
    """
    wh = Warehouse(spark, folder)
    sales_df = wh.with_store(
        wh.sales.filter(in_date_range(first_day, last_day)), "warehouseid"
    )
    if warehouseid is not None:
        sales_df = sales_df.filter(col("warehouseid") == warehouseid)
    id_cols = ["recid", "transactionid", "trans_day"]
    supplier = col("primaryvendorid").alias("supplier")
    dimension_cols = [
        "company",
        "warehouseid",
        "productid",
        "subclass",
        "itemgroupname",
        "supplier",
        "sales_level",
    ]
    sales_df = (
        sales_df.select(
            *id_cols, *PRODUCT_KEYS, "locationkey", supplier, "qty", *profit_measures()
        )
        .transform(wh.with_sales_level, "productid")
        .transform(wh.with_usd, **PROFIT_USD_COLUMNS)
        .withColumnRenamed("vendorgroup", "itemgroupname")
        .select(
            *id_cols,
            *dimension_cols,
            "qty",
            *PROFIT_USD_COLUMNS,
            safe_divide("margin", "netsales").alias("margin_ratio"),
        )
    )
    publish_view(
        sales_df.agg(*usd_totals(*PROFIT_USD_COLUMNS)), "margin_line_totals", target
    )
    return sales_df


def cost_reconstruction(
    spark: SparkSession,
    folder: str,
    *,
    first_day: date = COST_REVIEW_START,
    last_day: date = COST_REVIEW_END,
) -> DataFrame:
    """Recompute USD cost of sales by month, store and product attributes, grouping null-cost lines separately.

    The ledger cost (``cost_it``) takes precedence. Where it is 0 or null, owned goods fall back to the sales
    line's ``cost``, and consignment or drop-shipped goods fall back to the negated ``cost``.
    """
    wh = Warehouse(spark, folder)
    product_cols = ["department", "vendorgroup", "producttype", "itemmodelgroup"]
    keys = [
        "month_start",
        "company",
        "warehouseid",
        "storetype",
        *product_cols,
        "cost_missing",
    ]
    measure_cols = [
        "qty",
        "netsales",
        "cost",
        "cost_it",
        "ltamountclaimed",
        "ltclaimamount",
    ]
    usd_cols = {
        "sales_usd": "netsales",
        "cost_usd": "cost",
        "cost_it_usd": "cost_it",
        "cost_rebuilt_usd": "cost_rebuilt",
        "claimed_usd": "ltamountclaimed",
        "claim_usd": "ltclaimamount",
    }
    sales_df = wh.sales.filter(in_date_range(first_day, last_day)).select(
        *PRODUCT_KEYS,
        "locationkey",
        trunc("trans_day", "month").alias("month_start"),
        col("cost").isNull().alias("cost_missing"),
        (zero_if_null("cost_it") == 0).alias("unbooked"),
        *measure_cols,
    )
    rebuilt_cost = (
        when(col("unbooked") & col("vendorgroup").isin(*OWNED_GROUPS), col("cost"))
        .when(
            col("unbooked") & col("vendorgroup").isin(*REVERSED_COST_GROUPS),
            -col("cost"),
        )
        .otherwise(col("cost_it"))
    )
    return (
        wh.with_product(sales_df, *product_cols, sums=measure_cols)
        .transform(wh.with_store, "warehouseid", "storetype")
        .groupBy(*keys)
        .agg(*totals(*measure_cols, cost_rebuilt=rebuilt_cost))
        .transform(wh.with_usd, **usd_cols)
        .select(*keys, col("qty").alias("qty_sold"), *usd_cols)
    )


def lines_without_cost(
    spark: SparkSession,
    folder: str,
    *,
    company: str = "UAE",
    vendorgroup: str = "C",
    first_day: date = COST_REVIEW_START,
    last_day: date = COST_REVIEW_END,
) -> DataFrame:
    """Return sales lines with a null cost for a company and vendor group, including duplicates."""
    wh = Warehouse(spark, folder, company=company)
    return (
        wh.sales.filter(in_date_range(first_day, last_day) & col("cost").isNull())
        .select(
            "recid",
            "transactionid",
            "trans_day",
            *PRODUCT_KEYS,
            "locationkey",
            "qty",
            "netsales",
            "cost_it",
        )
        .transform(wh.with_product, "productid", "vendorgroup")
        .filter(col("vendorgroup") == vendorgroup)
    )
