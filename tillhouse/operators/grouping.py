"""Aggregation helpers. All use partial aggregation before the shuffle, so large groups do not cause skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, struct, when

from tillhouse.functions.money import zero_if_null


def once_per_record(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``recid`` and the given columns and drop exact duplicates, since some records arrive more than once."""
    return rows.select("recid", *columns).distinct()


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Iterable[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return ``order_by`` and ``columns`` from each key's highest row by ``order_by``. Nulls sort lowest.

    If ``count_as`` is set, add a column of that name with the key's input row count.
    """
    value_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in keys
    ]
    count_columns = [count_as] if count_as else []
    latest_rows = rows.groupBy(*keys).agg(
        F.max(struct(*value_columns)).alias("chosen"),
        *(count("*").alias(name) for name in count_columns)
    )
    return latest_rows.select(*keys, "chosen.*", *count_columns)


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Return keys that occur in more than one row, with their ``row_count`` and any additional aggregates."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"), *measures)
        .filter(col("row_count") > 1)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_sources_by_key(keys: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Sum the measures of independent sources by key, using 0 where a source has no data.

    Every source must have the key columns. Its other columns are treated as measures and keep their data types.
    A union followed by a group-by replaces a full outer join with a single shuffle, and also matches null keys.
    """
    rows = union_by_name(*sources)
    measures = [
        zero_if_null(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in rows.dtypes
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*measures)


def aggregate_grouping_sets(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several named grains in one pass. Columns outside a row's ``grain`` are null."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    label = coalesce(
        *(
            when(grouping_id() == get_grouping_id(grain), name)
            for name, grain in grains.items()
        )
    )
    result = rows.groupingSets([list(grain) for grain in grains.values()], *keys).agg(
        *measures, label.alias("grain")
    )
    return result.select("grain", *result.columns[:-1])
