"""Data quality checks for null or blank values, orphan keys, duplicate keys and attribute mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from tillhouse.codes import NON_REGION_COMPANIES, PURCHASE
from tillhouse.functions.money import zero_if_null, totals
from tillhouse.operators.grouping import find_duplicate_keys, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse, with_stock_codes

# Expected primary key column for each table that has one.
RECORD_KEYS = {
    "factsales": "recid",
    "factinventory": "recid",
    "factpurchaseorder": "recid",
    "factscr": "recid",
    "factstock": "lineid",
    "itemprice": "recid",
    "dimproduct": "productkey",
    "dimstore": "locationkey",
    "reportheader": "recid",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and row, null and blank counts, using a single scan."""
    blank_counts = [
        count_if(trim(name) == "") if dtype == "string" else lit(0)
        for name, dtype in df.dtypes
    ]
    counts = df.agg(
        count("*").alias("row_count"),
        array(*(count(name) for name in df.columns)).alias("filled"),
        array(*blank_counts).cast("array<bigint>").alias("blank_count"),
    )
    data_types = lit([dtype.removesuffix("_ntz") for _, dtype in df.dtypes])
    position = col("position")
    return counts.select(
        "*", posexplode(lit(df.columns)).alias("position", "column_name")
    ).select(
        "column_name",
        (position + 1).alias("ordinal"),
        data_types[position].alias("data_type"),
        "row_count",
        (col("row_count") - col("filled")[position]).alias("null_count"),
        col("blank_count")[position].alias("blank_count"),
    )


def column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every column of every raw table with its data type and null and blank counts.

    Uses the schemas stored in the files rather than the declared ones, to expose upstream schema drift.
    """
    wh = Warehouse(spark, folder)
    profiles = {
        name: profile_columns(spark.read.parquet(wh.path(name))) for name in SCHEMAS
    }
    return union_by_name(
        *(
            profile.select(lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        )
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate record IDs per table; these records are double-counted in totals unless deduplicated."""
    wh = Warehouse(spark, folder)
    record_ids = [
        wh.table(name).select(
            lit(name).alias("table_name"), col(key).alias("record_id")
        )
        for name, key in RECORD_KEYS.items()
    ]
    return find_duplicate_keys(union_by_name(*record_ids), ["table_name", "record_id"])


def _lookup_status(lookup_name: str, key: Column, result: Column) -> Column:
    """Build a lookup status struct: ``is_null`` flags a null join key and ``unknown`` holds the key if unmatched."""
    unmatched_key = when(result.isNull(), key)
    return struct(
        lit(lookup_name).alias("lookup_name"),
        key.isNull().alias("is_null"),
        unmatched_key.alias("unknown"),
    )


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per fact table that have no matching product, store or exchange rate and so drop out of reports.

    Null keys and unmatched keys are counted separately.
    """
    wh = Warehouse(spark, folder)
    facts = {
        "factsales": wh.sales.select(*PRODUCT_KEYS, "locationkey"),
        "factinventory": wh.ledger.select(*PRODUCT_KEYS, "locationkey"),
        "factpurchaseorder": wh.orders.select(*PRODUCT_KEYS, "locationkey"),
        "factscr": wh.statement().select(
            *PRODUCT_KEYS, col("warehouse").alias("warehouseid")
        ),
        "factstock": with_stock_codes(wh.table("factstock")).select(
            *PRODUCT_KEYS, "warehouseid"
        ),
    }
    match_flag = lit(True)
    joined = (
        union_by_name(
            *(
                df.withColumns({"table_name": lit(name), "rows": lit(1)})
                for name, df in facts.items()
            )
        )
        .transform(wh.with_product, match_flag.alias("product"), sums=["rows"])
        .transform(wh.with_store, match_flag.alias("store"))
        .transform(wh.with_store, match_flag.alias("warehouse"), on=["warehouseid"])
        .transform(wh.with_rate)
    )
    # Only product key cardinality grows with the business. Map matched keys to one value to keep the aggregate small.
    product_group_key = (
        when(col("product"), 0).otherwise(col("productkey")).alias("productkey")
    )
    key_counts = joined.groupBy(
        *joined.drop("productkey", "rows").columns, product_group_key
    ).agg(F.sum("rows").alias("rows"))
    store_key = coalesce(col("locationkey").cast("string"), "warehouseid")
    lookup_statuses = [
        _lookup_status("product", col("productkey").cast("string"), col("product")),
        _lookup_status("store", store_key, coalesce("store", "warehouse")),
        _lookup_status("rate", col("company"), col("rate")),
    ]
    # Placeholder rows keep empty tables in the report without affecting the counts.
    placeholders = spark.range(1).select(explode(lit(list(facts))).alias("table_name"))
    count_conditions = {
        "row_count": lit(True),
        "null_key_rows": col("is_null"),
        "unmatched_rows": col("unknown").isNotNull(),
    }
    return (
        union_by_name(key_counts, placeholders)
        .select("table_name", "rows", inline(array(*lookup_statuses)))
        .groupBy("table_name", "lookup_name")
        .agg(
            *(
                zero_if_null(F.sum(when(condition, col("rows")))).alias(name)
                for name, condition in count_conditions.items()
            ),
            count_distinct("unknown").alias("unmatched_keys"),
        )
    )


def attribute_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the region's purchase movements whose item group is null or differs from their order line's.

    Includes the vendor and vendor group from the product dimension to help determine which value is correct.
    """
    wh = Warehouse(spark, folder)
    join_keys = ["inventtransorigin", *PRODUCT_KEYS]
    order_lines = wh.orders.withColumnsRenamed(
        {"recid": "inventtransorigin", "ltitemgroupid": "itemgroup_origin"}
    )
    group_cols = [
        "recid",
        "trans_day",
        *PRODUCT_KEYS,
        "itemgroup_ledger",
        "itemgroup_origin",
        "vendor_ledger",
        "purchid",
    ]
    product_aliases = {
        "vendorid": "vendor_product",
        "vendorgroup": "vendorgroup_product",
    }
    purchases = (
        wh.ledger.filter(
            (col("sourcemovement") == PURCHASE)
            & ~col("company").isin(*NON_REGION_COMPANIES)
        )
        .select("recid", "trans_day", *join_keys, "itemgroupid", "vendorid", "netqty")
        .withColumnsRenamed(
            {"itemgroupid": "itemgroup_ledger", "vendorid": "vendor_ledger"}
        )
    )
    mismatches = (
        lookup(
            purchases,
            order_lines.select(*join_keys, "itemgroup_origin", "purchid"),
            join_keys,
            is_selection=True,
        )
        .filter(
            col("itemgroup_ledger").isNull()
            | (col("itemgroup_ledger") != col("itemgroup_origin"))
        )
        .groupBy(*group_cols)
        .agg(*totals(transqty="netqty"))
    )
    products = wh.products.select(*PRODUCT_KEYS, *product_aliases).withColumnsRenamed(
        product_aliases
    )
    return lookup(mismatches, products, PRODUCT_KEYS, is_selection=True)
