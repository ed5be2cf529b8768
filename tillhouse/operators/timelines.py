"""Date-ordered windows per key. Rows are pre-aggregated by day, so window size is bounded by the number of days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, unix_date, when

from tillhouse.functions.money import AMOUNT_TYPE, totals
from tillhouse.operators.hot_keys import reverse_sort_keys


def day_window(keys: Sequence[str], date_col: str = "trans_day") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date, with ``rangeBetween`` offsets in days."""
    return Window.partitionBy(*reverse_sort_keys(keys)).orderBy(unix_date(date_col))


def sum_receptions_after_returns(
    movements: DataFrame,
    keys: Sequence[str],
    is_return: Column,
    is_reception: Column,
    within_days: int,
) -> DataFrame:
    """For each key and ``trans_day`` with a return, sum the receptions from that day to ``within_days`` later.

    Returns the number of ``receptions``, their ``qty_purchased`` and ``cost_purchased``, and the
    ``first_reception_day``. Uses a sliding window to avoid the row explosion of a range join.
    """
    daily_totals = movements.groupBy(*keys, "trans_day").agg(
        bool_or(is_return).alias("has_return"),
        count_if(is_reception).alias("count"),
        *totals(
            qty=when(is_reception, col("netqty")),
            cost=when(is_reception, col("netcost")),
        ),
    )
    forward_window = day_window(keys).rangeBetween(Window.currentRow, within_days)
    rolling_totals = daily_totals.select(
        *keys,
        "trans_day",
        "has_return",
        F.sum("count").over(forward_window).alias("receptions"),
        F.sum("qty").over(forward_window).cast(AMOUNT_TYPE).alias("qty_purchased"),
        F.sum("cost").over(forward_window).cast(AMOUNT_TYPE).alias("cost_purchased"),
        F.min(when(col("count") > 0, col("trans_day")))
        .over(forward_window)
        .alias("first_reception_day"),
    )
    return rolling_totals.filter("has_return").drop("has_return")
