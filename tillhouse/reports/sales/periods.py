"""Sales per fiscal year and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    explode_outer,
    first,
    last,
)

from tillhouse.functions.fiscal import fiscal_month, fiscal_year
from tillhouse.functions.money import zero_if_null, totals, usd_totals
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse


def _aggregate_daily_sales(wh: Warehouse) -> DataFrame:
    """Aggregate line counts and net sales by company and day, so fiscal periods are derived per day, not per line."""
    daily_df = wh.sales.groupBy("company", "trans_day").agg(
        count("*").alias("line_count"), *totals("netsales")
    )
    return daily_df.withColumns(
        {
            "finyear": fiscal_year("trans_day"),
            "fiscalmonthno": fiscal_month("trans_day"),
        }
    )


def period_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fiscal month's USD sales alongside those of the first and last month of its fiscal year."""
    wh = Warehouse(spark, folder)
    daily_df = wh.with_usd(_aggregate_daily_sales(wh), sales_usd="netsales")
    year_window = (
        Window.partitionBy("finyear")
        .orderBy("fiscalmonthno")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        daily_df.groupBy("finyear", "fiscalmonthno")
        .agg(*usd_totals("sales_usd"))
        .withColumn("first_month_sales", first("sales_usd").over(year_window))
        .withColumn("last_month_sales", last("sales_usd").over(year_window))
    )


def company_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return line counts and net sales for every company with stores and every fiscal year, zero-filling gaps."""
    wh = Warehouse(spark, folder)
    sales_by_year = _aggregate_daily_sales(wh).groupBy("company", "finyear")
    yearly_df = checkpoint(
        sales_by_year.agg(F.sum("line_count").alias("lines"), *totals("netsales"))
    )
    # Both collected sets are small: companies are bounded by the store table, and years by the calendar.
    dimensions_df = union_by_name(
        wh.stores.select("company"), yearly_df.select("finyear")
    ).agg(
        collect_set("company").alias("companies"), collect_set("finyear").alias("years")
    )
    return (
        dimensions_df.select(explode("companies").alias("company"), "years")
        .select("company", explode_outer("years").alias("finyear"))
        .join(yearly_df, ["company", "finyear"], "left")
        .select(
            "company",
            "finyear",
            zero_if_null("lines").alias("line_count"),
            zero_if_null("netsales").alias("netsales"),
        )
    )
