"""Sales reconciliation between the sales fact table and the monthly statement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.codes import REPORTING_MONTH, REPORTING_YEAR
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import AMOUNT_TYPE, USD_TYPE, usd
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.operators.grouping import sum_sources_by_key
from tillhouse.sources.warehouse import HIERARCHY_COLUMNS, PRODUCT_KEYS, Warehouse

_STORE_KEYS = ["company", "warehouseid", "storetype"]
_MODEL_KEYS = ["itemmodelgroup", "producttype"]
HIERARCHY_GRAIN = [
    *_STORE_KEYS,
    "vendorid",
    "itemgroupid",
    *_MODEL_KEYS,
    *HIERARCHY_COLUMNS,
]
PRODUCT_GRAIN = [*_STORE_KEYS, "itemgroupid", *_MODEL_KEYS, "productkey", "productid"]

# The warehouse excluded from the fact side of the reconciliation.
UNRECONCILED_WAREHOUSE = "496"

# Data types of the quantity, net sales, cost and transfer cost measures.
_MEASURE_TYPES = {
    "qty": AMOUNT_TYPE,
    "sales": USD_TYPE,
    "cost": USD_TYPE,
    "costtr": USD_TYPE,
}


def _cast_measures(**measures: Column) -> list[Column]:
    return [
        measures[name].cast(data_type).alias(name)
        for name, data_type in _MEASURE_TYPES.items()
    ]


def _build_fact_side(
    wh: Warehouse, period: FiscalPeriod, keys: Sequence[str]
) -> DataFrame:
    sum_columns = ["qty", "netsales", "cost"]
    attributes = [
        col("vendorgroup").alias("itemgroupid"),
        "productid",
        *_MODEL_KEYS,
        *HIERARCHY_COLUMNS,
    ]
    return (
        wh.sales.filter(in_date_range(period.first_day, period.last_day))
        .transform(wh.with_store, "warehouseid", "storetype")
        .filter(col("warehouseid") != UNRECONCILED_WAREHOUSE)
        .select(
            *PRODUCT_KEYS,
            "warehouseid",
            "storetype",
            col("primaryvendorid").alias("vendorid"),
            *sum_columns,
        )
        .transform(wh.with_product, *attributes, sums=sum_columns)
        .transform(wh.with_rate)
        .select(
            *keys,
            *_cast_measures(
                qty=col("qty"),
                sales=usd("netsales"),
                cost=usd("cost"),
                costtr=usd("cost"),
            ),
        )
    )


def _build_statement_side(
    wh: Warehouse, period: FiscalPeriod, keys: Sequence[str]
) -> DataFrame:
    # The statement records sales as stock outflows, so negate the quantity and sales amount.
    measures = _cast_measures(
        qty=-col("qtysales"),
        sales=-col("vspsales_usd"),
        cost=col("ancpsales_usd"),
        costtr=col("ancpsalestr_usd"),
    )
    return (
        wh.statement(period)
        .withColumnsRenamed(
            {"warehouse": "warehouseid", "vendid": "vendorid", "itemid": "productid"}
        )
        .select(
            *PRODUCT_KEYS,
            "warehouseid",
            "vendorid",
            "itemgroupid",
            "productid",
            *measures,
        )
        .transform(
            wh.with_product, *_MODEL_KEYS, *HIERARCHY_COLUMNS, sums=list(_MEASURE_TYPES)
        )
        .transform(wh.with_store, "storetype", on=["company", "warehouseid"])
        .select(*keys, *_cast_measures(**{name: col(name) for name in _MEASURE_TYPES}))
    )


_SIDE_BUILDERS = {"fact": _build_fact_side, "statement": _build_statement_side}


def _reconcile(wh: Warehouse, period: FiscalPeriod, keys: Sequence[str]) -> DataFrame:
    source_dfs = [
        build_side(wh, period, keys).withColumnsRenamed(
            {name: f"{name}_{source}" for name in _MEASURE_TYPES}
        )
        for source, build_side in _SIDE_BUILDERS.items()
    ]
    variances = {
        f"{name}_var": (col(f"{name}_fact") - col(f"{name}_statement")).cast(data_type)
        for name, data_type in _MEASURE_TYPES.items()
    }
    return sum_sources_by_key(keys, *source_dfs).withColumns(variances)


def recon_sales(
    spark: SparkSession,
    folder: str,
    *,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
) -> DataFrame:
    """Reconcile a month's quantity, USD sales and USD costs with the statement by store, vendor and hierarchy.

    Groups missing from one source show 0 for that source. Variances are fact minus statement. The fact table has no
    transfer cost, so its cost is compared with both the statement's cost and its transfer cost.
    """
    return _reconcile(
        Warehouse(spark, folder), FiscalPeriod.named(finyear, finmonth), HIERARCHY_GRAIN
    )


def recon_sales_detail(
    spark: SparkSession,
    folder: str,
    *,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
) -> DataFrame:
    """Reconcile a month's sales by store and product, sorted by ascending quantity variance."""
    product_variances = _reconcile(
        Warehouse(spark, folder), FiscalPeriod.named(finyear, finmonth), PRODUCT_GRAIN
    )
    # Most variances are 0. The extra sort keys avoid skew by spreading those rows across partitions.
    return product_variances.orderBy(
        "qty_var", "productkey", "productid", "warehouseid"
    )


def recon_sales_branch(
    spark: SparkSession,
    folder: str,
    *,
    source: str = "statement",
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH,
) -> DataFrame:
    """Aggregate one source of the sales reconciliation, ``'fact'`` or ``'statement'``, tagged by ``tablesource``."""
    if source not in _SIDE_BUILDERS:
        raise ValueError(
            f"source must be one of {', '.join(_SIDE_BUILDERS)}, not {source!r}"
        )
    source_df = _SIDE_BUILDERS[source](
        Warehouse(spark, folder), FiscalPeriod.named(finyear, finmonth), HIERARCHY_GRAIN
    )
    return sum_sources_by_key(HIERARCHY_GRAIN, source_df).select(
        lit(source).alias("tablesource"), "*"
    )
