"""The transaction fact: every sales line with its fiscal period, store, product, USD measures and flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monthname, trim

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.classes import country, division, sales_level
from tillhouse.functions.fiscal import (
    MONTH_KEY,
    fiscal_week,
    fiscal_year,
    last_twelve_months_flag,
    month_key,
    in_date_range,
)
from tillhouse.functions.money import margin
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.operators.like_for_like import with_like_for_like
from tillhouse.operators.lookup import lookup_and_repartition
from tillhouse.sources.schemas import conform_to_schema
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import HIERARCHY_COLUMNS, PRODUCT_KEYS, Warehouse

FACT_SCHEMA = """
    recid bigint, transactionid string, transdate timestamp_ntz, sinkcreatedon timestamp_ntz, trans_day date,
    finyear string, finmonth string, fiscalweek int, fiscalyearmonthkey int,
    company string, country string, locationkey bigint, warehouseid string, storename string,
    warehousename string, storeshortname string, storetype string,
    productkey bigint, productid string, description string, dept2 string, department string,
    subdepartment string, class_name string, subclass string, brand string, vendorgroup string,
    primaryvendorid string, suppliername string,
    qty decimal(38,6), netsales decimal(38,6), cost decimal(38,6), tax decimal(38,6), discount decimal(38,6),
    ltclaimamount decimal(38,6), margin decimal(38,6),
    sales_usd decimal(38,6), cost_usd decimal(38,6), vat_usd decimal(38,6), discount_usd decimal(38,6),
    claim_usd decimal(38,6), margin_usd decimal(38,6),
    cost_it decimal(38,6), ltamountclaimed decimal(38,6), ltsellingprice decimal(38,6),
    ltbasesalesprice decimal(38,6),
    salestype string, custaccount string, staffid string, ltpromotionid string, ltofferid string,
    ltclaimsref string, isltm string, sales_level string, islfl string"""

MEASURE_TYPE = "decimal(38,6)"

# Maps each USD measure to its local-currency source column.
_USD_SOURCE_COLUMNS = {
    "sales_usd": "netsales",
    "cost_usd": "cost",
    "vat_usd": "tax",
    "discount_usd": "discount",
    "claim_usd": "ltclaimamount",
    "margin_usd": "margin",
}


def get_product_attributes(wh: Warehouse) -> DataFrame:
    """Return the product dimension columns used in the fact table."""
    name_cols = trim("productname").alias("description"), trim("vendorname").alias(
        "suppliername"
    )
    return wh.products.select(
        *PRODUCT_KEYS,
        "productid",
        *HIERARCHY_COLUMNS,
        "brand",
        "vendorgroup",
        *name_cols,
    )


def enrich_sales(lines: DataFrame, wh: Warehouse, as_of: date) -> DataFrame:
    """Map each sales line to a ``FACT_SCHEMA`` row. Needs ``MONTH_KEY`` and :func:`get_product_attributes` columns."""
    store_cols = [
        "warehouseid",
        "storename",
        "warehousename",
        col("ltshortname").alias("storeshortname"),
        "storetype",
    ]
    derived_cols = {
        "finyear": fiscal_year("trans_day"),
        "finmonth": monthname("trans_day"),
        "fiscalweek": fiscal_week("trans_day"),
        "country": country(col("company")),
        "dept2": division(col("department")),
        "margin": margin(),
        "isltm": last_twelve_months_flag(col("trans_day"), as_of),
        "sales_level": sales_level(),
    }
    enriched = (
        lines.transform(wh.with_store, *store_cols)
        .transform(wh.with_rate)
        .transform(with_like_for_like, wh.table("dimlfl"), as_of)
        # A write partitioned by month requires this sort, which is cheaper before more columns are added.
        .sortWithinPartitions(MONTH_KEY)
        .withColumns(derived_cols)
        .withColumns(
            {
                name: col(local_col) * col("rate")
                for name, local_col in _USD_SOURCE_COLUMNS.items()
            }
        )
    )
    measures = {
        name: col(name).cast(MEASURE_TYPE)
        for name, dtype in enriched.dtypes
        if dtype.startswith("decimal")
    }
    return conform_to_schema(enriched.withColumns(measures), FACT_SCHEMA)


def build_transaction_fact(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build the transaction fact, partitioned by fiscal month, and return its main columns as stored.

    The new rows replace the table's earlier content: all of it, or only the days ``first_day..last_day`` if
    such a range is given. Copies of a sales line stay, so the fact has exactly the rows of its source.

    The lines are shuffled once, to tasks that each write one file of one month, however many products there are.
    """
    wh = Warehouse(spark, folder)
    table = StoredTable(
        spark, target or make_scratch_path(spark, "transaction_fact"), MONTH_KEY
    )
    in_rebuild_range = in_date_range(first_day, last_day)
    lines = wh.sales.filter(in_rebuild_range).withColumn(
        MONTH_KEY, month_key("trans_day")
    )
    lines = lookup_and_repartition(
        lines,
        get_product_attributes(wh),
        PRODUCT_KEYS,
        partition_by=MONTH_KEY,
        spread_by="recid",
    )
    enriched = enrich_sales(lines, wh, as_of)
    if table.exists and (first_day or last_day):
        first_month = FiscalPeriod.of(first_day).key if first_day else 0
        last_month = FiscalPeriod.of(last_day or date.max).key
        months = {key for key in table.partitions() if first_month <= key <= last_month}
        table.replace_partitions(
            table.read(months).filter(~in_rebuild_range).unionByName(enriched), months
        )
    else:
        table.replace(enriched)
    store_cols = ["company", "country", "warehouseid", "storetype"]
    product_cols = ["department", "dept2", "productid", "description"]
    measures = ["qty", "netsales", "margin", *_USD_SOURCE_COLUMNS]
    flags = ["isltm", "sales_level", "islfl"]
    return table.read().select(
        "recid",
        "trans_day",
        "finyear",
        "finmonth",
        *store_cols,
        *product_cols,
        *measures,
        *flags,
    )
