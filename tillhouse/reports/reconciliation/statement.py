"""Control totals and internal consistency checks for the monthly stock statement."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.codes import (
    OWNED_GROUPS,
    REPORTING_MONTH,
    REPORTING_YEAR,
    SERVICES,
    TOLERANCE,
)
from tillhouse.functions.fiscal import period_start
from tillhouse.functions.money import AMOUNT_TYPE, totals
from tillhouse.functions.periods import FiscalPeriod
from tillhouse.operators.grouping import (
    aggregate_grouping_sets,
    once_per_record,
    sum_sources_by_key,
)
from tillhouse.sources.warehouse import Warehouse


def is_owned_goods() -> Column:
    """Return a predicate matching statement lines for goods that the retailer owns."""
    return col("itemgroupid").isin(*OWNED_GROUPS) & (col("department") != SERVICES)


def statement_totals(
    spark: SparkSession,
    folder: str,
    *,
    finyear: str = REPORTING_YEAR,
    finmonth: str = REPORTING_MONTH
) -> DataFrame:
    """Aggregate a month's closing stock at the three grains used to validate other stock tables.

    ``'producttype'`` and ``'batch'`` cover all lines; ``'brand'`` covers owned goods only.
    """
    base_keys = ["company", "itemgroupid"]
    grouping_sets = {
        "producttype": [*base_keys, "producttype"],
        "batch": [*base_keys, "refrecid", "warehouse"],
        "brand": [*base_keys, "vendid", "department", "brand"],
    }
    statement_df = Warehouse(spark, folder).statement(
        FiscalPeriod.named(finyear, finmonth)
    )
    totals_df = aggregate_grouping_sets(
        statement_df,
        grouping_sets,
        *totals("qtystkend", "ancpstkend", "ancpstkend_usd"),
    )
    return totals_df.filter((col("grain") != "brand") | is_owned_goods())


def statement_lines_mtd(spark: SparkSession, folder: str) -> DataFrame:
    """Sum opening and closing values by batch and warehouse, for batches whose run has a start date.

    Runs with no start date were abandoned. Lines from abandoned or unknown runs are excluded.
    """
    wh = Warehouse(spark, folder)
    completed_runs_df = once_per_record(
        wh.table("reportheader").filter(col("fromdate").isNotNull())
    )
    batch_totals_df = (
        wh.statement()
        .groupBy("itemgroupid", "company", "refrecid", "warehouse")
        .agg(*totals("ancpstkstart", "ancpstkend"))
    )
    return batch_totals_df.join(
        completed_runs_df, col("refrecid") == col("recid"), "left_semi"
    )


def _get_month_transitions(statement_df: DataFrame) -> DataFrame:
    """Return an opening-period row and a prior-period row for each pair of consecutive months with data."""
    month_start = period_start(col("finyear"), col("finmonth"))
    boundaries = array(
        struct(month_start.alias("month_start"), lit(True).alias("opens")),
        struct(
            add_months(month_start, 1).alias("month_start"), lit(False).alias("opens")
        ),
    )
    periods_df = (
        statement_df.select("finyear", "finmonth")
        .distinct()
        .select("*", inline(boundaries))
        .dropna()
    )
    period_count = count("*").over(Window.partitionBy("month_start"))
    return (
        periods_df.withColumn("sides", period_count)
        .filter(col("sides") == 2)
        .drop("sides")
    )


def statement_roll_forward(
    spark: SparkSession, folder: str, *, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find stock positions whose opening value differs from the prior month's closing value.

    A month is checked only if the prior month has data. A position missing from either month is treated as 0.
    """
    statement_df = Warehouse(spark, folder).statement()
    keys = ["month_start", "company", "warehouse", "itemid"]
    # Safe to broadcast: there are at most two narrow rows per valid period, regardless of the statement's size.
    balances_df = statement_df.join(
        broadcast(_get_month_transitions(statement_df)), ["finyear", "finmonth"]
    ).select(
        *keys,
        when(col("opens"), col("ancpstkstart"))
        .cast(AMOUNT_TYPE)
        .alias("opening_value"),
        when(~col("opens"), col("ancpstkend"))
        .cast(AMOUNT_TYPE)
        .alias("prior_closing_value"),
    )
    variance = (col("opening_value") - col("prior_closing_value")).cast(AMOUNT_TYPE)
    return (
        sum_sources_by_key(keys, balances_df)
        .withColumn("difference", variance)
        .filter(F.abs("difference") > tolerance)
    )
