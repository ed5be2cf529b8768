"""Summaries and reconciliation of the source system's FIFO ageing report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, totals
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.operators.grouping import latest, sum_sources_by_key
from tillhouse.operators.lookup import CODE_TABLE_BYTES, lookup
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse


def fifo_ageing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the ageing report's stock and provision by product attributes and age bracket, in local currency and USD."""
    wh = Warehouse(spark, folder)
    bracket_cols = ["stockbracket", "stockbracketdescription"]
    product_cols = ["producttype", "itemmodelgroup", "vendorgroup"]
    measures = {
        "qtyoh": "total_stk_qty",
        "costoh": "total_stk",
        "costprovision": "total_prov",
    }
    return (
        wh.ageing_stock.select(
            *PRODUCT_KEYS, "department", "brand", *bracket_cols, *measures.values()
        )
        .transform(
            wh.with_product, *product_cols, "ishardware", sums=list(measures.values())
        )
        .groupBy(
            "company", *product_cols, "department", "ishardware", "brand", *bracket_cols
        )
        .agg(*totals(**measures))
        .transform(wh.with_usd, costoh_usd="costoh", costprovision_usd="costprovision")
    )


def fifo_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ageing report's lines, joining incremental lines to the report run that produced them."""
    wh = Warehouse(spark, folder)
    join_keys = ["run_id", "reportname"]
    run_cols = ["reportexecution", "lastexecutiondate"]
    runs = latest(
        wh.table("reportheader").withColumnRenamed("recid", "run_id"),
        join_keys,
        run_cols,
    )
    rename_map = {
        "itemgroupname": "itemgroupid",
        "total_stk_qty": "qtytotal",
        "total_stk": "valuetotal",
    }
    return (
        wh.ageing_stock.withColumnsRenamed(rename_map)
        .withColumn("run_id", when(col("isincremental") == 1, col("headerrefrecid")))
        .transform(lookup, runs, join_keys, max_bytes=CODE_TABLE_BYTES)
        .select("lineid", "company", *rename_map.values(), *run_cols)
    )


def fifo_receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the ageing report's quantity and value by company and item group."""
    return (
        fifo_receipt_lines(spark, folder)
        .groupBy("company", "itemgroupid")
        .agg(*totals("qtytotal", "valuetotal"))
    )


def fifo_three_way_check(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Reconcile the ageing report's stock against the ledger and the statement, by company and item group.

    Values are in local currency, and both variances are the ageing report's value minus the other source's.
    """
    wh = Warehouse(spark, folder)

    def select_measures(
        source: str, df: DataFrame, item_group_col: str, qty_col: str, value_col: str
    ) -> DataFrame:
        return df.select(
            "company",
            col(item_group_col).alias("itemgroupid"),
            col(qty_col).cast(AMOUNT_TYPE).alias(f"qty_{source}"),
            col(value_col).cast(AMOUNT_TYPE).alias(f"value_{source}"),
        )

    group_totals = sum_sources_by_key(
        ["company", "itemgroupid"],
        select_measures(
            "ageing", wh.ageing_stock, "itemgroupname", "total_stk_qty", "total_stk"
        ),
        select_measures(
            "ledger",
            wh.ledger.filter(in_date_range(last=as_of)),
            "itemgroupid",
            "netqty",
            "netcost",
        ),
        select_measures(
            "statement",
            wh.statement(FiscalPeriod.of(as_of)),
            "itemgroupid",
            "qtystkend",
            "ancpstkend",
        ),
    )
    variances = {
        f"var_{source}": (col("value_ageing") - col(f"value_{source}")).cast(
            AMOUNT_TYPE
        )
        for source in ("ledger", "statement")
    }
    return group_totals.withColumns(variances)
