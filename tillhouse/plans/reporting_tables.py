"""Report outputs persisted as tables for downstream teams."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.money import usd_totals
from tillhouse.operators.grouping import union_by_name
from tillhouse.reports.forecasting.planning import sop_base
from tillhouse.reports.purchasing.activity import first_receipt_date, last_receipt_date
from tillhouse.reports.purchasing.repurchases import repurchase_after_return
from tillhouse.reports.sales.sales_and_stock import sales_stock_union
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.views import publish_view


class _Publication(NamedTuple):
    """A job that publishes a view, and the view's date and amount columns used for control totals."""

    job: Callable[..., DataFrame]
    day: str
    amount: str | None = None


def publish_reporting_tables(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Write the planning, sales-and-stock, repurchase and receipt-date tables, and return their control totals.

    Each table overwrites ``TARGET/NAME`` with all of its published columns, and then backs the view of that name.
    Each overwrite is atomic. Control totals are computed per table and company by reading back the written
    data.
    """
    target = target or make_scratch_path(spark, "reporting_tables")
    publications = {
        "first_receipt_date": _Publication(first_receipt_date, "frd"),
        "last_receipt_date": _Publication(last_receipt_date, "lrd"),
        "sop_base": _Publication(partial(sop_base, as_of=as_of), "lrd", "price_usd"),
        "sales_stock_union": _Publication(
            partial(sales_stock_union, as_of=as_of), "trans_day", "sales_usd"
        ),
        "repurchase_after_return": _Publication(
            partial(repurchase_after_return, as_of=as_of), "return_day", "returned_usd"
        ),
    }

    @inheritable_thread_target(spark)
    def publish_table(name: str) -> DataFrame:
        job, date_col, amount_col = publications[name]
        job(spark, folder, view=name)
        return _compute_control_totals(
            name, publish_view(spark.table(name), name, target), date_col, amount_col
        )

    with ThreadPoolExecutor(len(publications)) as pool:
        return union_by_name(*pool.map(publish_table, publications))


def _compute_control_totals(
    table_name: str, df: DataFrame, date_col: str, amount_col: str | None
) -> DataFrame:
    extra_aggs = (
        [
            *usd_totals(amount_usd=amount_col),
            count_distinct("subclass").alias("subclasses"),
        ]
        if amount_col
        else []
    )
    return df.groupBy(lit(table_name).alias("table_name"), "company").agg(
        count("*").alias("row_count"),
        count_distinct("productkey").alias("products"),
        F.min(date_col).alias("first_day"),
        F.max(date_col).alias("last_day"),
        *extra_aggs,
    )
