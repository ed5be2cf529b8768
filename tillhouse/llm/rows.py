"""DataFrame transformations shared by several corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    pmod,
    struct,
)

from tillhouse.llm.arrays import find_runs
from tillhouse.llm.key_filter import split_by_keys
from tillhouse.operators.grouping import find_duplicate_keys, union_by_name
from tillhouse.operators.hot_keys import get_shuffle_partitions
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import running_sliced
from tillhouse.sources.scratch import checkpoint

# Maximum row count for broadcasting a narrow table (a few numbers and hashes per row). The default is about 16 MB.
BROADCAST_ROWS_SETTING = "spark.tillhouse.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000

# Sequentially numbered groups get one task each, capped at this multiple of the session's shuffle partitions.
_TASKS_PER_PARTITION = 4


def deduplicate_by_id(
    df: DataFrame, key: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return one row per id, so that results can reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``tiebreak_cols`` is kept. If all ids
    are unique, only the id column is read. Otherwise the duplicates and a few false positives are shuffled, and the
    selected rows are checkpointed so that every later scan sees the same result.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = find_duplicate_keys(df, [key]).select(key)
    if duplicate_keys.isEmpty():
        return df
    candidates_df, unique_df = split_by_keys(df, checkpoint(duplicate_keys), key)
    deduped_df = (
        candidates_df.groupBy(key)
        .agg(max_by(struct("*"), struct(*tiebreak_cols)).alias("row"))
        .select("row.*")
    )
    return unique_df.union(checkpoint(deduped_df))


def left_join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table that has one fixed-width row per key.

    The lookup table is counted and broadcast if it is small enough. Otherwise ``df`` is prefiltered on the table's
    join keys, and only the rows that pass are shuffled, excluding those with hot keys.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(broadcast(lookup_df), key, "left")
    candidates_df, unmatched_df = split_by_keys(df, lookup_df, key)
    return union_by_name(
        lookup(candidates_df, lookup_df, [key], max_bytes=-1), unmatched_df
    )


def repeat_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row by its count in ``copy_counts`` (``doc_id``, ``copies``). Unlisted rows appear once."""
    overrides_df = copy_counts.select("doc_id", "copies").filter(col("copies") != 1)
    joined_df = left_join_lookup(
        docs.select("doc_id", struct("*").alias("row")), overrides_df, "doc_id"
    )
    return joined_df.select(
        inline(array_repeat("row", coalesce("copies", lit(1)).cast("int")))
    )


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of each value within ``group_cols``. Each task processes only a slice of the rows."""
    inclusive_df = running_sliced(group_cols, df, order, F.sum, **values)
    return inclusive_df.withColumns(
        {name: col(name) - value for name, value in values.items()}
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[Column | str] = (),
    numbered: int | None = None,
) -> DataFrame:
    """Group by an integer key and stream each group through ``func``, so a group need not fit in memory.

    If the keys are numbered sequentially from 0, pass their count as ``numbered`` to assign them to partitions
    round-robin. Hash partitioning a few large groups causes skew: some tasks get several and others get none.
    """

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, length in zip(*find_runs(keys)):
                yield int(keys[start]), batch.slice(start, length)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_key, group in groupby(split_batches(batches), itemgetter(0)):
            yield from func(group_key, map(itemgetter(1), group))

    if numbered:
        num_partitions = min(
            numbered, _TASKS_PER_PARTITION * get_shuffle_partitions(df)
        )
        partitioned_df = df.repartitionById(
            num_partitions, pmod(key, lit(num_partitions)).cast("int")
        )
    else:
        partitioned_df = df.repartition(key)
    return partitioned_df.sortWithinPartitions(key, *order).mapInArrow(
        process_partition, schema
    )
