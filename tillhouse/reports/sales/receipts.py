"""Non-additive sales measures: distinct receipt and customer counts, and margin quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tillhouse.functions.fiscal import fiscal_year
from tillhouse.functions.money import margin, safe_divide, totals
from tillhouse.operators.grouping import aggregate_grouping_sets
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# HyperLogLog (HLL) sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def store_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct receipt and known-customer counts by store and day, plus units and USD per receipt."""
    wh = Warehouse(spark, folder)
    keys = ["trans_day", "company", "locationkey"]
    # Grouping sets deduplicate receipts, customers and records in a single shuffle.
    grouping_sets = {
        "receipt": [*keys, "transactionid"],
        "customer": [*keys, "custaccount"],
        "record": [*keys, "recid", "qty", "netsales"],
    }
    return (
        aggregate_grouping_sets(wh.sales, grouping_sets)
        .groupBy(*keys)
        .agg(
            count("transactionid").alias("receipts"),
            count("custaccount").alias("customers"),
            *totals("netsales", units="qty"),
        )
        .transform(wh.with_usd, sales_usd="netsales")
        .withColumn("units_per_receipt", safe_divide("units", "receipts"))
        .withColumn("usd_per_receipt", safe_divide("sales_usd", "receipts"))
        .drop("netsales")
    )


def _sketch(col_name: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
    )


def _estimate(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself to make the result deterministic.
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))


def approx_transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct receipts and customers per fiscal year by department, by company and overall.

    Receipts can span departments and customers can span companies, so the counts are not additive. Sales lines
    are scanned once into HyperLogLog sketches, and only the sketches are shuffled and rolled up to coarser grains.
    """
    wh = Warehouse(spark, folder)
    base_grain = ["finyear", "company", "department"]
    id_cols = {"receipts": "transactionid", "customers": "custaccount"}
    sketches_df = (
        wh.sales.select(
            *PRODUCT_KEYS, fiscal_year("trans_day").alias("finyear"), *id_cols.values()
        )
        .transform(wh.with_product, "department")
        .groupBy(*base_grain)
        .agg(
            count("*").alias("line_count"),
            *(_sketch(id_col).alias(name) for name, id_col in id_cols.items()),
        )
    )
    return aggregate_grouping_sets(
        sketches_df,
        {
            "department": base_grain,
            "company": ["finyear", "company"],
            "year": ["finyear"],
        },
        F.sum("line_count").alias("line_count"),
        *(_estimate(name).alias(name) for name in id_cols),
    )


def approx_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line-level margin rate quantiles by company and department, for positive sales with non-null margins."""
    wh = Warehouse(spark, folder)
    quantiles = percentile_approx(
        "margin_rate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        wh.sales.filter((col("netsales") > 0) & margin().isNotNull())
        .select(*PRODUCT_KEYS, safe_divide(margin(), "netsales").alias("margin_rate"))
        .transform(wh.with_product, "department")
        .groupBy("company", "department")
        .agg(count("*").alias("line_count"), quantiles.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
