"""FIFO and moving average costing for an inventory ledger.

Both are usually implemented as a loop over each product's movements. Here they are expressed as running sums, so
:func:`~tillhouse.operators.running.apply_per_key` can distribute a single product across many tasks.

Movements must have ``recid``, ``transdate``, ``netqty``, ``netcost`` and the key columns. Duplicate rows for a
``recid`` are counted once, and movements are applied in order of ``transdate``, then ``recid``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from tillhouse.functions.money import AMOUNT_TYPE, zero_if_null, safe_divide, totals
from tillhouse.operators.running import RunningAggregator, apply_per_key

_ORDER_COLUMNS = ["transdate", "recid"]
_MOVEMENT_COLUMNS = [*_ORDER_COLUMNS, "netqty", "netcost"]


def _unit_cost() -> Column:
    return safe_divide(zero_if_null("netcost"), "netqty")


def _aggregate_other_movements(
    rows: DataFrame, keys: Sequence[str], keep_condition: Column, *columns: str
) -> DataFrame:
    """Keep matching movements and sum the ``netqty`` of the rest into one row per key, with other columns null."""
    group_columns = [
        when(keep_condition, col(name)).alias(name)
        for name in (*_ORDER_COLUMNS, *columns)
    ]
    return rows.groupBy(*keys, *group_columns).agg(*totals("netqty"))


def get_remaining_receipts(movements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the receipts that make up on-hand stock under FIFO, with ``qty_left`` and ``cost_left``."""

    def compute_remaining(rows: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        # The aggregated issues sort before the receipts, so the balance turns positive at the oldest unit in stock.
        receipts = _aggregate_other_movements(
            rows.distinct(), keys, col("netqty") > 0, "netcost"
        )
        remaining = running_agg(
            receipts, _ORDER_COLUMNS, F.sum, balance=col("netqty")
        ).filter(col("balance") > 0)
        qty_left = least("netqty", "balance").cast(AMOUNT_TYPE)
        return remaining.select(
            *keys,
            *_ORDER_COLUMNS,
            qty_left.alias("qty_left"),
            (qty_left * _unit_cost()).alias("cost_left"),
        )

    return apply_per_key(
        movements.select(*keys, *_MOVEMENT_COLUMNS), keys, compute_remaining
    )


def compute_fifo_issue_costs(movements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each issue's ``qty_issued``, the ``qty_covered`` by receipts, and the ``fifo_cost`` of that quantity.

    A key's receipts and issues are each mapped to consecutive intervals of cumulative quantity, and an issue
    consumes the receipts that it overlaps. Every overlap begins at the start of a receipt or an issue, so a single
    sweep-line pass finds them all, with one row per movement and no join between issues and receipts.
    """
    is_receipt = col("netqty") > 0
    abs_qty = F.abs("netqty")

    def compute_costs(rows: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        running_totals = running_agg(
            rows.distinct(),
            _ORDER_COLUMNS,
            F.sum,
            received=when(is_receipt, abs_qty),
            issued=when(~is_receipt, abs_qty),
        )
        end = (
            when(is_receipt, col("received")).otherwise(col("issued")).cast(AMOUNT_TYPE)
        )
        intervals = running_totals.select(
            *keys,
            "recid",
            "netqty",
            "netcost",
            (end - abs_qty).alias("start"),
            end.alias("end"),
        )
        latest_intervals = running_agg(
            intervals,
            ["start", "recid"],
            F.max,
            receipt=when(is_receipt, struct("end", _unit_cost().alias("unit_cost"))),
            issue=when(
                ~is_receipt,
                struct("end", "recid", abs_qty.cast(AMOUNT_TYPE).alias("qty_issued")),
            ),
        )
        overlap = least(zero_if_null("receipt.end"), "issue.end") - col("start")
        allocations = latest_intervals.filter(col("issue").isNotNull()).select(
            *keys,
            "issue.recid",
            "issue.qty_issued",
            "receipt.unit_cost",
            greatest(overlap, lit(0)).alias("drawn"),
        )
        return allocations.groupBy("recid", *keys, "qty_issued").agg(
            *totals(qty_covered="drawn"),
            zero_if_null(F.sum(col("drawn") * col("unit_cost"))).alias("fifo_cost"),
        )

    return apply_per_key(
        movements.filter(col("netqty") != 0).select(*keys, *_MOVEMENT_COLUMNS),
        keys,
        compute_costs,
    )


def compute_moving_average_costs(
    movements: DataFrame, keys: Sequence[str], is_priced: Column
) -> DataFrame:
    """Compute each key's final ``onhand_qty``, number of ``priced_receipts`` and moving average cost ``wac``.

    A priced receipt updates the average in proportion to its share of the resulting stock. The first one, and any
    that arrives with no stock on hand, resets the average. The final average is therefore a weighted mean of unit
    costs, where each weight is the receipt's share times the fraction retained after every later receipt. That
    product is computed as a running sum of logarithms in reverse order.
    """
    stock_before = col("stock").cast(AMOUNT_TYPE) - col("netqty")
    is_reset = (col("receipt_no") == 1) | (stock_before <= 0)
    log_retention = when(~is_reset, log(safe_divide(stock_before, "stock"))).otherwise(
        0.0
    )
    share = when(is_reset, 1.0).otherwise(safe_divide("netqty", "stock"))
    unit_cost = safe_divide("netcost", "netqty")

    def compute_costs(rows: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        priced = col("priced")
        balances = running_agg(
            rows.distinct(),
            _ORDER_COLUMNS,
            F.sum,
            stock=col("netqty"),
            receipt_no=priced.cast("int"),
        )
        receipts = _aggregate_other_movements(
            balances, keys, priced, "netcost", "stock", "receipt_no"
        )
        reverse_order = [desc(name) for name in _ORDER_COLUMNS]
        weighted = running_agg(
            receipts,
            reverse_order,
            F.sum,
            log_sum=log_retention,
            replacements=is_reset.cast("int"),
        )
        no_later_reset = col("replacements") == is_reset.cast("int")
        mean = F.sum(
            when(
                no_later_reset, unit_cost * share * exp(col("log_sum") - log_retention)
            )
        )
        return weighted.groupBy(*keys).agg(
            *totals(onhand_qty="netqty"),
            count("recid").alias("priced_receipts"),
            # Clamp the mean to the range of unit costs to guard against floating-point error.
            least(greatest(mean, F.min(unit_cost)), F.max(unit_cost)).alias("wac"),
        )

    return apply_per_key(
        movements.select(*keys, *_MOVEMENT_COLUMNS, is_priced.alias("priced")),
        keys,
        compute_costs,
    )
