"""Incremental load of a sales table from daily deliveries, which contain late-arriving and duplicate lines."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.fiscal import MONTH_KEY, month_key
from tillhouse.functions.money import totals, usd_totals
from tillhouse.operators.merge import get_new_records
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.stored import StoredTable, gathered
from tillhouse.sources.warehouse import Warehouse


class Delivery(NamedTuple):
    """A batch of sales lines defined by an arrival date range. A bound of None leaves that end open."""

    number: int
    first_arrival: date | None
    last_arrival: date | None

    def __str__(self) -> str:
        return f"{self.number}: {self.first_arrival or ''}..{self.last_arrival or ''}"


def list_completed_deliveries(table: StoredTable) -> list[str]:
    """Return the deliveries that have been fully merged into the table, oldest first."""
    return table.progress.get("deliveries", [])


def _merge(wh: Warehouse, table: StoredTable, delivery: Delivery) -> None:
    """Run an insert-only merge, as records are immutable. The delivery is recorded in the same commit as its lines."""
    incoming = wh.arrived_sales(delivery.first_arrival, delivery.last_arrival)
    table.fold()
    new_lines = (
        get_new_records(incoming.withColumn(MONTH_KEY, month_key("trans_day")), table)
        .transform(gathered, MONTH_KEY)
        .transform(wh.with_usd, sales_usd="netsales")
        .withColumn("delivery", lit(delivery.number))
    )
    table.append(
        new_lines,
        deliveries=list(
            dict.fromkeys([*list_completed_deliveries(table), str(delivery)])
        ),
    )


def merge_delivery(
    spark: SparkSession,
    folder: str,
    *,
    target: str,
    number: int,
    first_arrival: date | None = None,
    last_arrival: date | None = None,
) -> DataFrame:
    """Merge the sales lines in an arrival date range into a stored table, and return the inserted lines.

    Lines are deduplicated by ``recid`` and partitioned by sales month, however late they arrive. The source is
    scanned once, with partition pruning if it is partitioned by arrival day (see ``partition_raw_tables``).
    """
    table = StoredTable(spark, target, MONTH_KEY)
    _merge(
        Warehouse(spark, folder), table, Delivery(number, first_arrival, last_arrival)
    )
    return table.read(after_version=table.version - 1)


def transaction_fact_daily_merge(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Merge each delivery into a stored sales table, and return the table's totals per day and company.

    The deliveries are (1) the backlog, (2) the day before ``as_of``, (3) ``as_of`` itself and (4) all later
    arrivals. A restart skips completed deliveries, except the last, which is open-ended. The reporting day is
    merged again at the end to pick up lines that were written late.
    """
    wh = Warehouse(spark, folder)
    table = StoredTable(
        spark, target or make_scratch_path(spark, "merged_sales"), MONTH_KEY
    )
    one_day = timedelta(days=1)
    current_delivery = Delivery(3, as_of, as_of)
    prior_deliveries = [
        Delivery(1, None, as_of - 2 * one_day),
        Delivery(2, as_of - one_day, as_of - one_day),
    ]
    for delivery in (
        *prior_deliveries,
        current_delivery,
        Delivery(4, as_of + one_day, None),
    ):
        if delivery.last_arrival is None or str(
            delivery
        ) not in list_completed_deliveries(table):
            _merge(wh, table, delivery)
    _merge(Warehouse(spark, folder), table, current_delivery)
    return (
        table.read()
        .groupBy("trans_day", "company")
        .agg(
            count("*").alias("line_count"),
            *totals("qty"),
            *usd_totals("sales_usd"),
            F.max("delivery").alias("last_delivery"),
        )
    )
