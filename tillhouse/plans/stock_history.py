"""Month-end stock history.

Final stock arrives a few days after month end. To avoid a gap in reports, current stock is loaded as a
provisional snapshot until the final lines replace it. The history is partitioned by fiscal month and whole
periods are overwritten atomically, so a period is never partially loaded and never mixes provisional and final rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct
from pyspark.sql.types import StructType

from tillhouse.codes import REPORTING_DAY, REPORTING_YEAR
from tillhouse.functions.classes import (
    country,
    division,
    is_owned_stock,
    item_group_name,
)
from tillhouse.functions.fiscal import MONTH_KEY, month_key, period_start
from tillhouse.functions.money import totals
from tillhouse.functions.text import default_if_blank
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import get_affected_partitions
from tillhouse.sources.schemas import conform_to_schema
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.stock_files import LOADED, read_stock_files
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import HIERARCHY_COLUMNS, Warehouse, with_stock_codes

HISTORY_SCHEMA = """
    lineid bigint, fiscalyearmonthkey int, finyear string, finmonth string, country string, company string,
    warehouseid string, storename string, storeshortname string, storetype string,
    productkey bigint, productid string, description string, dept2 string, department string,
    subdepartment string, class_name string, subclass string, brand string, ishardware int, popgradeno string,
    supplier string, suppliername string, itemgroupname string, stockbracket int, stockbracketdescription string,
    wac decimal(18,4), total_stk_qty decimal(18,4), total_stk decimal(18,4), total_stk_usd decimal(18,4),
    total_prov decimal(18,4), total_prov_usd decimal(18,4),
    source_day date, is_provisional boolean, period_key int"""

PERIOD_COLUMNS = ["finyear", "finmonth"]

# Partition column: the fiscal month key, or UNDATED for all lines with an invalid period.
PERIOD_KEY = "period_key"
UNDATED = 0


def _with_period_key(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumn("period_start", period_start(col("finyear"), col("finmonth")))
        .withColumn(MONTH_KEY, month_key("period_start"))
        .withColumn(PERIOD_KEY, coalesce(MONTH_KEY, lit(UNDATED)))
        .drop("period_start")
    )


def _to_history_schema(lines: DataFrame, is_provisional: bool) -> DataFrame:
    """Conform stock lines to ``HISTORY_SCHEMA``, filling missing columns with nulls."""
    derived_cols = {
        "country": country(col("company")),
        "dept2": division(col("department")),
    }
    df = _with_period_key(lines).withColumns(
        {**derived_cols, "is_provisional": lit(is_provisional)}
    )
    missing_fields = [
        field
        for field in StructType.fromDDL(HISTORY_SCHEMA)
        if field.name not in df.columns
    ]
    return conform_to_schema(
        df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        ),
        HISTORY_SCHEMA,
    )


def _get_unmatched_undated_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose period is invalid and absent from ``other``. Invalid periods share one partition."""
    is_undated = col(PERIOD_KEY) == UNDATED
    other_periods = (
        other.filter(is_undated)
        .select(struct(*PERIOD_COLUMNS).alias("period"), lit(True).alias("taken"))
        .distinct()
    )
    undated = df.filter(is_undated).withColumn("period", struct(*PERIOD_COLUMNS))
    return (
        lookup(undated, other_periods, ["period"])
        .filter(col("taken").isNull())
        .drop("period", "taken")
    )


def _replace_periods(
    table: StoredTable, df: DataFrame, incoming: DataFrame, partitions: set[int]
) -> None:
    """Overwrite the periods present in ``incoming`` with the rows of ``df``."""
    if UNDATED in partitions & table.partitions():
        df = df.unionByName(
            _get_unmatched_undated_rows(table.read([UNDATED]), incoming)
        )
    table.replace_partitions(df, partitions)


def store_final_lines(lines: DataFrame, history: str) -> None:
    """Write final month-end lines, given in the ``Warehouse.monthly_stock`` schema, overwriting their periods."""
    table = StoredTable(lines.sparkSession, history, PERIOD_KEY)
    df = _to_history_schema(lines, is_provisional=False)
    _replace_periods(table, df, df, get_affected_partitions(df, table))


def load_stock_history(spark: SparkSession, folder: str, *, history: str) -> DataFrame:
    """Load all periods of the monthly feed, overwriting any that already exist, and return the history table."""
    store_final_lines(Warehouse(spark, folder).monthly_stock(), history)
    return StoredTable(spark, history).read()


def _enrich_stock(stock: DataFrame, wh: Warehouse) -> DataFrame:
    """Enrich current stock with the store and product attributes and item group labels used in the history."""
    storename = default_if_blank(col("storename"), col("warehousename")).alias(
        "storename"
    )
    store_cols = [storename, col("ltshortname").alias("storeshortname"), "storetype"]
    return (
        wh.with_item(
            stock, "productname", *HIERARCHY_COLUMNS, "vendorname", "ishardware"
        )
        .withColumnsRenamed(
            {"productname": "description", "vendorname": "suppliername"}
        )
        .transform(wh.with_store, *store_cols, on=["company", "warehouseid"])
        .withColumn("itemgroupname", item_group_name("itemgroupname"))
    )


def _back_up_stock(wh: Warehouse, backup: str, as_of: date, reuse: bool) -> DataFrame:
    """Overwrite the stock backup and return it. With ``reuse``, keep a backup from earlier in the same month."""
    table = StoredTable(wh.spark, backup)
    backup_date = date.fromisoformat(
        table.progress.get("taken_on", date.min.isoformat())
    )
    if not (reuse and as_of.replace(day=1) <= backup_date < as_of):
        table.replace(wh.current_stock, taken_on=as_of.isoformat())
    return table.read()


def take_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    history: str,
    backup: str,
    as_of: date = REPORTING_DAY + timedelta(days=1),
    reuse_backup: bool = False,
) -> DataFrame:
    """Write current stock to the history as a provisional snapshot for the month end before ``as_of``.

    Current stock is first copied to ``backup``, overwriting the previous backup. The feed changes daily, so with
    ``reuse_backup`` a run later in the month reads that month's existing backup instead. An earlier snapshot of
    the same period is overwritten, and periods that are already final are left unchanged. Returns the
    provisional rows.
    """
    wh = Warehouse(spark, folder)
    stock = _back_up_stock(wh, backup, as_of, reuse_backup)
    table = StoredTable(spark, history, PERIOD_KEY)
    lines = _with_period_key(stock)
    partitions = get_affected_partitions(lines, table)
    if partitions & table.partitions():
        final_lines = table.read(partitions).filter(~col("is_provisional"))
        partitions -= get_affected_partitions(final_lines, table) - {UNDATED}
        dated_lines = lines.filter(col(PERIOD_KEY).isin(*partitions - {UNDATED}))
        lines = dated_lines.unionByName(_get_unmatched_undated_rows(lines, final_lines))
    source_day = as_of.replace(day=1) - timedelta(days=1)
    snapshot = _to_history_schema(
        _enrich_stock(lines, wh).withColumn("source_day", lit(source_day)),
        is_provisional=True,
    )
    _replace_periods(table, snapshot, lines, partitions)
    return table.read(partitions).filter("is_provisional")


def history_totals(
    spark: SparkSession, history: str, *, finyear: str = REPORTING_YEAR
) -> DataFrame:
    """Aggregate the history's owned stock by month for a fiscal year, including a count of provisional lines."""
    owned_stock = (
        StoredTable(spark, history)
        .read()
        .filter((col("finyear") == finyear) & is_owned_stock())
    )
    return owned_stock.groupBy("finmonth").agg(
        count("*").alias("line_count"),
        count_if("is_provisional").alias("provisional_lines"),
        *totals("total_stk_usd", "total_prov_usd"),
    )


def finalise_months(
    spark: SparkSession, folder: str, *, history: str, finyear: str = REPORTING_YEAR
) -> DataFrame:
    """Load the periods of the monthly feed that are missing or still provisional in the history.

    Final periods are not rewritten, and a snapshot is kept until its period appears in the feed. Returns the
    history's totals before (``stage`` ``'provisional'``) and after (``'final'``) the load, for validation.
    """
    totals_before = history_totals(spark, history, finyear=finyear)
    table = StoredTable(spark, history, PERIOD_KEY)
    final_partitions = get_affected_partitions(
        table.read().filter(~col("is_provisional")), table
    ) - {UNDATED}
    feed = _with_period_key(Warehouse(spark, folder).monthly_stock())
    store_final_lines(feed.filter(~col(PERIOD_KEY).isin(*final_partitions)), history)
    totals_by_stage = {
        "provisional": totals_before,
        "final": history_totals(spark, history, finyear=finyear),
    }
    return union_by_name(
        *(
            df.select(lit(stage).alias("stage"), "*")
            for stage, df in totals_by_stage.items()
        )
    )


def load_stock_files(
    spark: SparkSession, files: str, *, history: str, quarantine: str
) -> DataFrame:
    """Load monthly stock files into the history, writing invalid lines to ``quarantine`` with a rejection reason.

    The periods present in the files are overwritten in both tables. Returns line counts and USD stock value
    from both tables, per period and outcome.
    """
    # Checkpoint because parsing is expensive and three downstream steps read the result.
    lines = checkpoint(
        _with_period_key(with_stock_codes(read_stock_files(spark, files)))
    )
    history_table = StoredTable(spark, history, PERIOD_KEY)
    quarantine_table = StoredTable(spark, quarantine, PERIOD_KEY)
    partitions = get_affected_partitions(lines, history_table)
    is_valid = col("outcome") == LOADED
    _replace_periods(quarantine_table, lines.filter(~is_valid), lines, partitions)
    _replace_periods(
        history_table,
        _to_history_schema(lines.filter(is_valid), is_provisional=False),
        lines,
        partitions,
    )
    loaded = (
        history_table.read()
        .filter(~col("is_provisional"))
        .withColumn("outcome", lit(LOADED))
    )
    by_outcome = union_by_name(loaded, quarantine_table.read()).groupBy(
        *PERIOD_COLUMNS, "outcome"
    )
    return by_outcome.agg(count("*").alias("line_count"), *totals("total_stk_usd"))
