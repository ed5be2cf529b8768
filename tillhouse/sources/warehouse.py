"""Readers for the raw tables, with normalised codes and dimension lookups."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, upper

from tillhouse.functions.classes import LEVEL_ATTRIBUTES, sales_level
from tillhouse.functions.fiscal import in_period, in_date_range
from tillhouse.functions.money import usd
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.functions.text import equals_ignore_case
from tillhouse.operators.grouping import latest
from tillhouse.operators.lookup import CODE_TABLE_BYTES, lookup
from tillhouse.sources.schemas import ALL_SCHEMAS
from tillhouse.sources.stored import path_exists

# A product key is scoped to its company; an item number is shared by the item's variants.
PRODUCT_KEYS = ["company", "productkey"]
ITEM_KEYS = ["company", "productid"]
VENDOR_KEYS = ["company", "vendorid"]
STORE_PRODUCT_KEYS = ["company", "locationkey", "productkey"]
HIERARCHY_COLUMNS = ["department", "subdepartment", "class_name", "subclass"]

ARRIVAL_DAY = "arrival_day"


def _with_day(df: DataFrame) -> DataFrame:
    """Add ``trans_day`` if missing. An existing partition column is kept so that date filters can prune partitions."""
    if "trans_day" in df.columns:
        return df
    return df.withColumn("trans_day", col("transdate").cast("date"))


def _filter_by_periods(df: DataFrame, periods: Sequence[FiscalPeriod]) -> DataFrame:
    return df.filter(reduce(or_, map(in_period, periods))) if periods else df


def with_company_and_day(df: DataFrame) -> DataFrame:
    """Add the upper-cased ``company`` and ``trans_day`` to raw sales or ledger rows."""
    return _with_day(df.withColumn("company", upper("companyid")))


def with_stock_codes(df: DataFrame) -> DataFrame:
    """Upper-case ``company``, ``finmonth`` and ``department`` in raw stock lines."""
    return df.withColumns(
        {name: upper(name) for name in ("company", "finmonth", "department")}
    )


class Warehouse:
    """Reads the tables under ``folder``, each a Parquet file or folder named ``NAME.parquet``.

    ``folder`` may be a comma-separated list of layers. A table is then read from the first layer that contains it.

    Companies, departments and month names have inconsistent case in the sources. This class upper-cases them
    under standard column names (``company``, ``department``, ``finmonth``), so jobs can join on them directly.

    If ``company`` is given, facts, prices and products are filtered to that company.

    The ``with_*`` lookups work with ``DataFrame.transform``. None of them drops or duplicates rows: an unmatched or
    null join key yields nulls.
    """

    def __init__(self, spark: SparkSession, folder: str, company: str | None = None):
        self.spark = spark
        self.layers = [layer.rstrip("/") for layer in str(folder).split(",")]
        self.company = company

    def path(self, name: str) -> str:
        """Return a raw table's path in the first layer that contains it, defaulting to the last layer."""
        *candidates, fallback = (f"{layer}/{name}.parquet" for layer in self.layers)
        return next(
            (path for path in candidates if path_exists(self.spark, path)), fallback
        )

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema and no transformations."""
        return self.spark.read.schema(ALL_SCHEMAS[name]).parquet(self.path(name))

    def _of_company(self, name: str, company_column: str = "companyid") -> DataFrame:
        df = self.table(name)
        if self.company is not None:
            df = df.filter(equals_ignore_case(company_column, self.company))
        return df.withColumn("company", upper(company_column))

    @cached_property
    def sales(self) -> DataFrame:
        """Receipt and invoice lines, including duplicates."""
        return _with_day(self._of_company("factsales")).drop(ARRIVAL_DAY)

    def arrived_sales(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return the sales lines that arrived in a date range, pruning ``ARRIVAL_DAY`` partitions if present."""
        df = _with_day(self._of_company("factsales"))
        arrival_column = ARRIVAL_DAY if ARRIVAL_DAY in df.columns else "sinkcreatedon"
        return df.filter(in_date_range(start_date, end_date, arrival_column)).drop(
            ARRIVAL_DAY
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """Stock movements, including duplicates, with the ``vendorid`` and ``itemgroupid`` they were posted under."""
        renames = {
            "apntprimaryvendorid_it": "vendorid",
            "ltitemgroupid_it": "itemgroupid",
        }
        return _with_day(self._of_company("factinventory")).withColumnsRenamed(renames)

    @cached_property
    def orders(self) -> DataFrame:
        """Purchase order lines, with ``storekey`` renamed to ``locationkey``."""
        return self._of_company("factpurchaseorder").withColumnRenamed(
            "storekey", "locationkey"
        )

    def statement(self, *periods: FiscalPeriod) -> DataFrame:
        """Return the lines of the independent stock and sales statement for the given periods (default: all)."""
        df = _filter_by_periods(self._of_company("factscr", "dataareaid"), periods)
        return df.withColumns(
            {"finmonth": upper("finmonth"), "department": upper("deptname")}
        )

    def _stock(self, feed: str, periods: Sequence[FiscalPeriod] = ()) -> DataFrame:
        df = self._of_company("factstock", "company").filter(col("feed") == feed)
        return with_stock_codes(_filter_by_periods(df, periods))

    def monthly_stock(self, *periods: FiscalPeriod) -> DataFrame:
        """Return final month-end stock for the given periods (default: all)."""
        return self._stock("monthly", periods)

    @cached_property
    def current_stock(self) -> DataFrame:
        """Stock on the reporting day."""
        return self._stock("current")

    @cached_property
    def ageing_stock(self) -> DataFrame:
        """Lines of the latest FIFO ageing report, excluding soft-deleted rows."""
        return self._stock("ageing").filter(col("isdeleted") == 0)

    @cached_property
    def prices(self) -> DataFrame:
        """List prices and price agreements, with ``itemid`` also exposed as ``productid``."""
        return self._of_company("itemprice", "dataareaid").withColumn(
            "productid", col("itemid")
        )

    @cached_property
    def products(self) -> DataFrame:
        """Product records, with source columns mapped to ``HIERARCHY_COLUMNS`` and ``brand``."""
        renames = {
            "hir2": "subdepartment",
            "hir3": "class_name",
            "hir4": "subclass",
            "ltbrand": "brand",
        }
        return (
            self._of_company("dimproduct")
            .withColumnsRenamed(renames)
            .withColumn("department", upper("hir1"))
        )

    @cached_property
    def vendors(self) -> DataFrame:
        """One ``vendorname`` per ``VENDOR_KEYS``, derived from the product records."""
        return self.products.groupBy(*VENDOR_KEYS).agg(
            F.max(trim("vendorname")).alias("vendorname")
        )

    @cached_property
    def stores(self) -> DataFrame:
        """Stores and other stock locations."""
        return self.table("dimstore").withColumn("company", upper("companyid"))

    @cached_property
    def rates(self) -> DataFrame:
        """One USD ``rate`` per company. If company codes differ only by case, the highest rate is used."""
        by_company = self.table("dimexchangerate").groupBy(
            upper("companyid").alias("company")
        )
        return by_company.agg(F.max("exchangeratenew").alias("rate"))

    def items(self, *columns: str) -> DataFrame:
        """Return the latest product record per ``ITEM_KEYS``, with the item's number of records as ``record_count``."""
        return latest(
            self.products,
            ITEM_KEYS,
            ["creationdate", "productkey"],
            columns,
            count_as="record_count",
        )

    def with_product(
        self, rows: DataFrame, *columns: Column | str, sums: Sequence[str] = ()
    ) -> DataFrame:
        """Add columns from the product dimension; see :func:`~tillhouse.operators.lookup.lookup` for ``sums``."""
        return lookup(
            rows, self.products.select(*PRODUCT_KEYS, *columns), PRODUCT_KEYS, sums=sums
        )

    def with_item(
        self, rows: DataFrame, *columns: str, sums: Sequence[str] = ()
    ) -> DataFrame:
        """Add columns from the latest product record for each row's item number."""
        return lookup(
            rows,
            self.items(*columns).select(*ITEM_KEYS, *columns),
            ITEM_KEYS,
            sums=sums,
        )

    def with_store(
        self,
        rows: DataFrame,
        *columns: Column | str,
        on: Sequence[str] = ("locationkey",),
    ) -> DataFrame:
        """Add columns from the store dimension. If stores share a warehouse id, the highest ``locationkey`` is used."""
        stores = self.stores
        if "locationkey" not in on:
            stores = latest(stores, on, ["locationkey"], stores.columns)
        return lookup(
            rows, stores.select(*on, *columns), on, max_bytes=CODE_TABLE_BYTES
        )

    def with_rate(self, rows: DataFrame) -> DataFrame:
        """Add the USD exchange ``rate`` for each row's company."""
        return lookup(rows, self.rates, ["company"], max_bytes=CODE_TABLE_BYTES)

    def with_usd(self, rows: DataFrame, **amounts: Column | str) -> DataFrame:
        """Add amounts converted to USD. Each company has one rate, so totals convert as exactly as individual lines."""
        return (
            self.with_rate(rows)
            .withColumns({name: usd(amount) for name, amount in amounts.items()})
            .drop("rate")
        )

    def with_sales_level(
        self, sales: DataFrame, *columns: str, sums: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``sales_level``, the store and product attributes it depends on, and any extra product ``columns``."""
        sales = self.with_product(sales, *LEVEL_ATTRIBUTES, *columns, sums=sums)
        return self.with_store(sales, "warehouseid").withColumn(
            "sales_level", sales_level()
        )
