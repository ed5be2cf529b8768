"""Daily jobs that load the current stock table, refresh its attributes and label its lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.codes import REPORTING_DAY
from tillhouse.reports.purchasing.returns import (
    build_graded_recommendations,
    with_rtv_label,
)
from tillhouse.sources.scratch import checkpoint, make_scratch_path
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def load_stock_table(spark: SparkSession, folder: str, *, target: str) -> DataFrame:
    """Overwrite the stored stock table with the current stock feed."""
    return (
        StoredTable(spark, target)
        .replace(Warehouse(spark, folder).current_stock)
        .read()
    )


def _get_or_load_table(wh: Warehouse, target: str | None) -> StoredTable:
    """Return the stored stock table, loading it first if it does not exist."""
    table = StoredTable(
        wh.spark, target or make_scratch_path(wh.spark, "current_stock")
    )
    if not table.exists:
        table.replace(wh.current_stock)
    return table


def refresh_stock_attributes(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Refresh the stock table's store short name, store type and product grade from the dimension tables.

    Old values are cleared on lines with no matching store or product. ``changed`` flags the lines whose store
    type or grade changed in this run.
    """
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    tracked_attributes = struct("storetype", "popgradeno")
    refreshed = (
        table.read()
        .withColumn("before", tracked_attributes)
        .transform(wh.with_product, col("productlifecyclestateid").alias("popgradeno"))
        .transform(
            wh.with_store,
            col("shortname").alias("storeshortname"),
            "storetype",
            on=["warehouseid"],
        )
        .withColumn("changed", tracked_attributes != col("before"))
    )
    output_cols = dict.fromkeys([*table.read().columns, "storeshortname", "changed"])
    stored = table.replace(refreshed.select(*output_cols)).read()
    return stored.select(
        "lineid", "storeshortname", "storetype", "popgradeno", "changed"
    )


def rtv_stock_labels(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Label the stored stock lines with their return-to-vendor recommendation or exclusion reason.

    Stock that the retailer does not own stays in the table unlabelled. Returns the labelled lines.
    """
    wh = Warehouse(spark, folder)
    table = _get_or_load_table(wh, target)
    stock = table.read()
    # Checkpoint because the lookup may read the recommendations twice, and they derive from all sales and movements.
    recommendations = checkpoint(
        build_graded_recommendations(wh, stock, as_of).select(
            *PRODUCT_KEYS, "lrd", "recommendation"
        )
    )
    stored = table.replace(with_rtv_label(stock, wh, recommendations, as_of)).read()
    return stored.filter(col("rtv_label").isNotNull()).select(
        "lineid", *PRODUCT_KEYS, "lrd", "recommendation", "rtv_label"
    )
