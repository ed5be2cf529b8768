"""Reconciliation of sales lines against stock issues in the inventory ledger."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tillhouse.codes import REPORTING_DAY, SALE, STOCKED, TOLERANCE
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.grouping import once_per_record, sum_sources_by_key
from tillhouse.sources.warehouse import PRODUCT_KEYS, STORE_PRODUCT_KEYS, Warehouse


def recon_sales_ledger(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DAY,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return quantity and cost variances between sales and ledger issues by day, store and stocked product.

    Records are deduplicated and customer returns are netted off. ``found_in`` indicates which sources have rows:
    ``'sales'`` marks sales with no matching ledger posting.
    """
    wh = Warehouse(spark, folder)
    keys = ["trans_day", *STORE_PRODUCT_KEYS]

    def normalize_source(
        df: DataFrame, suffix: str, sign: int, qty_col: str, cost_col: str
    ) -> DataFrame:
        return once_per_record(
            df.filter(in_date_range(last=as_of)), *keys, qty_col, cost_col
        ).select(
            *keys,
            (sign * col(qty_col)).cast(AMOUNT_TYPE).alias(f"qty_{suffix}"),
            (sign * col(cost_col)).cast(AMOUNT_TYPE).alias(f"cost_{suffix}"),
            lit(1).cast("bigint").alias(f"lines_{suffix}"),
        )

    sales_df = normalize_source(wh.sales, "sold", 1, "qty", "cost")
    issues_df = normalize_source(
        wh.ledger.filter(col("sourcemovement") == SALE),
        "issued",
        -1,
        "netqty",
        "netcost",
    )
    qty_var, cost_var = (
        (col(f"{name}_sold") - col(f"{name}_issued")).cast(AMOUNT_TYPE)
        for name in ("qty", "cost")
    )
    found_in = (
        when(col("lines_issued") == 0, "sales")
        .when(col("lines_sold") == 0, "ledger")
        .otherwise("both")
    )
    # Join products last, when each product has at most one row per day and store and only variances remain.
    return (
        sum_sources_by_key(keys, sales_df, issues_df)
        .withColumns({"qty_var": qty_var, "cost_var": cost_var, "found_in": found_in})
        .filter(greatest(F.abs("qty_var"), F.abs("cost_var")) > tolerance)
        .join(
            wh.products.filter(col("producttype") == STOCKED), PRODUCT_KEYS, "left_semi"
        )
        .select(
            *keys,
            "qty_sold",
            "qty_issued",
            "qty_var",
            "cost_sold",
            "cost_issued",
            "cost_var",
            "found_in",
        )
    )
