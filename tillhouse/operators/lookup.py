"""Many-to-one joins that keep tasks balanced regardless of dimension size or data skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.hot_keys import (
    MAX_LISTED,
    reverse_sort_keys,
    find_hot_keys,
    is_listed,
    get_shuffle_partitions,
    choose_partition_count,
)
from tillhouse.sources.scratch import checkpoint, estimate_size_bytes
from tillhouse.sources.stored import gathered

# Broadcast limit for reference tables that do not grow with sales volume: stores, rates, events and report runs.
CODE_TABLE_BYTES = 4 * 1024 * 1024

# Spark estimates sizes from compressed files. In-memory size is about this many times larger and has its own limit.
FILE_EXPANSION = 10
MAX_BROADCAST_MEMORY = 64 * 1024 * 1024

# Broadcast a list of keys only if its actual row count is within this limit.
MAX_BROADCAST_KEYS = 250_000

_SALT = "_salt"
_SALTS_PER_TASK = 8

# Within a table partition, a key is split across tasks if it exceeds this fraction of one task's rows.
_TASK = "_task"
_HOT_SHARE = 0.1


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    sums: Sequence[str] = (),
    max_bytes: int | None = None,
    sized_by: DataFrame | None = None,
    is_selection: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Left join to a dimension with one row per join key. Its columns are appended and replace any of the same name.

    The dimension is broadcast if :func:`can_broadcast` allows it. A larger one needs a shuffle, where a hot key such
    as a best-selling product would overload one task. Skew is handled in one of three ways:

    * if the caller only needs totals and lists the measures in ``sums``, rows are pre-aggregated by all other
      columns, which reduces both the skew and the shuffle size;
    * with ``spread_by``, hot keys are salted by that column across all tasks, so the input is read once;
    * otherwise hot keys are split off into a broadcast join, which reads the input twice.

    Keys are counted on ``rows``, or on ``sized_by``, an optional cheaper DataFrame with the same keys. Set
    ``is_selection`` when ``rows`` is a small subset of a large table to checkpoint it first.
    """
    rows = rows.drop(*(name for name in dimension.columns if name not in on))
    if can_broadcast(dimension, max_bytes):
        return _left_join(rows, broadcast(dimension), on)
    if estimate_size_bytes(dimension) <= _get_broadcast_threshold(dimension):
        # Force a sort-merge join, since Spark would auto-broadcast based on this size estimate.
        dimension = dimension.hint("merge")
    if sums:
        grain = [name for name in rows.columns if name not in sums]
        return _left_join(
            rows.groupBy(*grain).agg(*(F.sum(name).alias(name) for name in sums)),
            dimension,
            on,
        )
    rows = checkpoint(rows) if is_selection else rows
    hot_hashes = find_hot_keys(rows if sized_by is None else sized_by, on)
    if not hot_hashes:
        return _left_join(rows, dimension, on)
    return (
        _salted_join(rows, dimension, on, hot_hashes, spread_by)
        if spread_by
        else _split_join(rows, dimension, on, hot_hashes)
    )


def lookup_and_repartition(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    partition_by: str,
    spread_by: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Combine :func:`lookup` with repartitioning for a write, so rows are shuffled once and each task writes one file.

    Each value of ``partition_by``, which must not be null, is allocated tasks in proportion to its row count. Rows are
    assigned to those tasks by join key, or by ``spread_by`` for hot keys. If the dimension is too large to broadcast,
    its rows are sent only to the tasks that need them. This takes an extra scan of the key columns of ``rows``, or of
    ``sized_by``, an optional cheaper DataFrame that contains all of their keys. Task size is bounded, so each task
    can build a hash table from its part of the dimension.
    """
    if can_broadcast(dimension):
        return lookup(gathered(rows, partition_by), dimension, on)
    keys = [partition_by, *on]
    key_counts = checkpoint(
        (rows if sized_by is None else sized_by).groupBy(*keys).count()
    )
    rows_per_partition = dict(
        sorted(key_counts.groupBy(partition_by).sum("count").collect())
    )
    if not rows_per_partition:
        return lookup(rows, dimension, on)
    total_rows = sum(rows_per_partition.values())
    rows_per_task = -(
        -total_rows
        // (choose_partition_count(rows, total_rows) or get_shuffle_partitions(rows))
    )
    task_counts = [-(-count // rows_per_task) for count in rows_per_partition.values()]
    num_tasks, task_end = (
        map_from_arrays(lit(list(rows_per_partition)), lit(values))[col(partition_by)]
        for values in (task_counts, list(accumulate(task_counts)))
    )
    hot_keys = key_counts.filter(
        (num_tasks > 1) & (col("count") > _HOT_SHARE * rows_per_task)
    ).orderBy(desc("count"))
    is_hot = is_listed(
        keys,
        [key_hash for (key_hash,) in hot_keys.select(xxhash64(*keys)).take(MAX_LISTED)],
    )

    key_task_id, salted_task_id = (
        task_end - 1 - pmod(F.hash(*columns), num_tasks)
        for columns in (on, [spread_by])
    )
    rows = rows.drop(*(name for name in dimension.columns if name not in on))
    assigned_rows = rows.withColumn(
        _TASK, when(is_hot, salted_task_id).otherwise(key_task_id)
    )
    task_ids = when(is_hot, sequence(task_end - num_tasks, task_end - 1)).otherwise(
        array(key_task_id)
    )
    replicated_dim = key_counts.select(*on, explode(task_ids).alias(_TASK)).join(
        dimension.hint("merge"), reverse_sort_keys(on)
    )
    left, right = (
        df.repartitionById(sum(task_counts), _TASK)
        for df in (assigned_rows, replicated_dim)
    )
    return _left_join(left, right.hint("shuffle_hash"), [_TASK, *on]).drop(_TASK)


def can_broadcast(dimension: DataFrame, max_bytes: int | None = None) -> bool:
    """Check if a dimension is within ``max_bytes`` (default: broadcast threshold) and fits in memory uncompressed."""
    limit = _get_broadcast_threshold(dimension) if max_bytes is None else max_bytes
    return estimate_size_bytes(dimension) <= min(
        limit, MAX_BROADCAST_MEMORY / FILE_EXPANSION
    )


def narrowed_to(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pre-filter rows to the keys in ``wanted`` ahead of a join, if there are few enough keys to broadcast."""
    keys = wanted.select(*on)
    return (
        rows.join(broadcast(keys), list(on), "left_semi")
        if keys.count() <= MAX_BROADCAST_KEYS
        else rows
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _left_join(rows: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join while preserving the column order of ``rows``, which a join on column names would change."""
    key_aliases = {name: f"_dimension_{name}" for name in reverse_sort_keys(on)}
    join_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    return rows.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def _split_join(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for the rest.

    The broadcast has one row per hot key, so it is bounded by ``hot_keys.MAX_LISTED`` regardless of dimension size.
    """
    is_hot = is_listed(on, hot_hashes)
    non_hot_joined = _left_join(rows.filter(~is_hot), dimension, on)
    return non_hot_joined.unionByName(
        _left_join(rows.filter(is_hot), broadcast(dimension.filter(is_hot)), on)
    )


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    salt_by: str,
) -> DataFrame:
    """Left join with hot keys salted, replicating their dimension rows once per salt value."""
    num_salts = when(
        is_listed(on, hot_hashes), _SALTS_PER_TASK * get_shuffle_partitions(rows)
    ).otherwise(1)
    salted_dim = dimension.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return _left_join(
        rows.withColumn(_SALT, pmod(F.hash(salt_by), num_salts)),
        salted_dim,
        [_SALT, *on],
    ).drop(_SALT)
