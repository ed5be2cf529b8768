"""Running aggregates that handle skewed keys.

A window function sends all rows of a key to one task. That is the cheapest plan for most keys, but does not scale
to a product that accounts for a third of the ledger. :func:`apply_per_key` therefore runs the same transformation in
two ways: with plain windows for non-hot keys, and range-partitioned across many tasks for hot keys.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.hot_keys import (
    MAX_LISTED,
    reverse_sort_keys,
    is_listed,
    estimate_key_sizes,
    get_shuffle_partitions,
    choose_partition_count,
)
from tillhouse.sources.scratch import checkpoint

Aggregate = Callable[[Column | str], Column]
Order = Sequence[Column | str]

_SLICE = "_slice"
_IS_CARRY = "_is_carry"


class RunningAggregator(Protocol):
    """Add one column per keyword argument with its running ``aggregate`` per key, including the current row.

    ``order`` must have no ties within a key, and ``aggregate`` must be able to merge its own partial results,
    as ``F.sum`` and ``F.max`` can.
    """

    def __call__(
        self, rows: DataFrame, order: Order, aggregate: Aggregate, **values: Column
    ) -> DataFrame: ...


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a transformation that processes each key independently and uses running aggregates.

    Key sizes are estimated from ``rows``, or from ``sized_by``, an optional cheaper DataFrame with the same keys.
    A task buffers its rows for every sort and aggregation in ``transform``, so the task count scales with row count.
    """
    key_sizes = estimate_key_sizes(rows if sized_by is None else sized_by, keys)
    hot_hashes = key_sizes.hot(
        choose_partition_count(rows, key_sizes.total) or get_shuffle_partitions(rows)
    )

    def apply_windowed(df: DataFrame, row_count: float) -> DataFrame:
        num_partitions = choose_partition_count(df, row_count)
        repartitioned = (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )
        return transform(repartitioned, partial(running_whole, keys))

    def apply_sliced(df: DataFrame, row_count: float) -> DataFrame:
        return transform(
            df,
            partial(running_sliced, keys, tasks=choose_partition_count(df, row_count)),
        )

    if not hot_hashes:
        return apply_windowed(rows, key_sizes.total)
    if len(hot_hashes) == MAX_LISTED:
        # The hot key list may be truncated, so treat every key as hot.
        return apply_sliced(rows, key_sizes.total)
    is_hot = is_listed(keys, hot_hashes)
    hot_row_count = sum(key_sizes.largest[key_hash] for key_hash in hot_hashes)
    return union_by_name(
        apply_windowed(rows.filter(~is_hot), key_sizes.total - hot_row_count),
        apply_sliced(rows.filter(is_hot), hot_row_count),
    )


def apply_with_shared_shuffle(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key transformation so that its aggregations and windows share one shuffle.

    Hot keys bypass that shuffle and use the transformation's own shuffles, which reduce their rows at each stage.
    """
    return apply_per_key(rows, keys, lambda df, _: transform(df))


def running_whole(
    keys: Sequence[str],
    rows: DataFrame,
    order: Order,
    aggregate: Aggregate,
    **values: Column
) -> DataFrame:
    """Implement :class:`RunningAggregator` with a plain window, processing each key in a single task."""
    ordered_window = Window.partitionBy(*reverse_sort_keys(keys)).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )


def running_sliced(
    keys: Sequence[str],
    rows: DataFrame,
    order: Order,
    aggregate: Aggregate,
    tasks: int | None = None,
    **values: Column
) -> DataFrame:
    """Implement :class:`RunningAggregator` with keys split across ``tasks`` partitions (default: the session setting).

    Range partitioning splits the ordered rows into equal-sized slices, even if they are skewed in time. Each slice
    then starts with a carry row that holds the aggregate of all preceding slices. Spark may pick different range
    boundaries on each evaluation, so the slices are checkpointed before they are used twice.
    """
    with_values = rows.withColumns(values)
    partitioned = (
        with_values.repartitionByRange(tasks, *keys, *order)
        if tasks
        else with_values.repartitionByRange(*keys, *order)
    )
    slices = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        slices.groupBy(*keys, _SLICE)
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns(
            {
                _IS_CARRY: lit(True),
                **{name: aggregate(name).over(preceding_window) for name in values},
            }
        )
    )
    result = running_whole(
        [*keys, _SLICE],
        union_by_name(slices, carry_rows).repartitionById(
            tasks or get_shuffle_partitions(rows), _SLICE
        ),
        [asc_nulls_last(_IS_CARRY), *order],
        aggregate,
        **{name: col(name) for name in values},
    )
    return result.filter(col(_IS_CARRY).isNull()).drop(_SLICE, _IS_CARRY)
