"""Detect hot (skewed) keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

# Keys at or below this row count are never worth splitting.
MIN_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_MIN_ROWS = 100_000

# Approximate row limit per task. Steps that buffer rows in memory exceed the session's partition count to respect it.
TASK_ROWS_SETTING = "spark.tillhouse.taskRows"
DEFAULT_TASK_ROWS = 250_000

MAX_LISTED = 1000

# Sample about this many rows from a key at the hot key threshold, which gives a sampling error of about 3%.
_TARGET_SAMPLE_ROWS = 1000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(rows: DataFrame, count: float) -> int | None:
    """Return a partition count that bounds rows per task, or None to let Spark choose if ``count`` rows fit in one."""
    min_partitions = math.ceil(
        count
        / int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(min_partitions, get_shuffle_partitions(rows))
        if min_partitions > 1
        else None
    )


class KeySizes(NamedTuple):
    """Estimated total row count, and row counts of the largest keys by key hash in descending order of size."""

    total: float
    largest: dict[int, float]

    def hot(self, tasks: int) -> list[int]:
        """Return the hashes of up to ``MAX_LISTED`` keys that exceed the average row count per task."""
        return [
            key_hash
            for key_hash, size in self.largest.items()
            if size > self.total / tasks
        ][:MAX_LISTED]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys, including null keys, that exceed the average row count per shuffle partition.

    Scans the key columns once and returns at most the ``MAX_LISTED`` largest keys. The list only routes rows
    between two equivalent plans, so neither this limit nor estimation error can affect results.
    """
    return estimate_key_sizes(rows, keys).hot(get_shuffle_partitions(rows))


def estimate_key_sizes(rows: DataFrame, keys: Sequence[str]) -> KeySizes:
    """Estimate row counts per key in one scan of the key columns. Keys too small to split are not listed."""
    min_rows = int(rows.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    fraction = _TARGET_SAMPLE_ROWS / max(min_rows, _TARGET_SAMPLE_ROWS)
    key_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    # Two rollup rows have a null key: the subtotal of all small keys, and the grand total, which sorts first.
    large_key = when(col("count") > min_rows * fraction, col("key"))
    largest = (
        key_counts.rollup(large_key)
        .agg(F.sum("count").alias("size"))
        .orderBy(desc("size"))
        .take(MAX_LISTED + 2)
    )
    total = largest[0]["size"] if largest else 0
    return KeySizes(
        total / fraction,
        {
            key_hash: size / fraction
            for key_hash, size in largest
            if key_hash is not None
        },
    )


def is_listed(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Check whether a row's key hash is in ``hashes``, as returned by :func:`find_hot_keys`. Never null."""
    return xxhash64(*keys).isin(*hashes)


def reverse_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse a composite key such as (company, product), as sorts are faster with a high-cardinality first column."""
    return list(reversed(keys))
