import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from tests.support.results import collect_rows, settings
from tillhouse.operators import running
from tillhouse.operators.hot_keys import TASK_ROWS_SETTING
from tillhouse.operators.running import apply_per_key, running_sliced, running_whole

ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share the same key and `moment`, and some keys and values are null."""
    row_id = col("id")
    return spark.range(ROWS).select(
        "id",
        when(row_id % 2 == 0, 0).when(row_id % 11 != 0, row_id % 50).alias("key"),
        when(row_id % 2 == 0, 5).otherwise(row_id % 7).alias("moment"),
        when(row_id % 13 != 0, F.hash(row_id) % 100).alias("value"),
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
@pytest.mark.parametrize("direction", [asc, desc])
def test_sliced_aggregation_matches_single_window(
    rows, as_if_large, aggregate, direction
):
    args = (["key"], rows, [direction("moment"), "id"], aggregate)
    expected = collect_rows(running_whole(*args, so_far=col("value")))
    assert collect_rows(running_sliced(*args, so_far=col("value"))) == expected


def running_sum(rows, accumulate):
    return accumulate(rows, ["moment", "id"], F.sum, so_far=col("value")).withColumn(
        "task", spark_partition_id()
    )


def test_only_hot_key_is_split_across_partitions(rows, as_if_large):
    result = apply_per_key(rows, ["key"], running_sum)
    partitions_per_key = dict(
        result.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partitions_per_key.pop(0) == 8
    assert (
        max(
            size
            for _, size in result.filter("key = 0").groupBy("task").count().collect()
        )
        < 1.5 * (ROWS / 2) / 8
    )
    assert set(partitions_per_key.values()) == {1}
    assert collect_rows(result.drop("task")) == collect_rows(
        running_whole(["key"], rows, ["moment", "id"], F.sum, so_far=col("value"))
    )


def test_slices_all_keys_when_hot_key_limit_is_reached(rows, as_if_large, monkeypatch):
    expected = collect_rows(apply_per_key(rows, ["key"], running_sum).drop("task"))
    monkeypatch.setattr(running, "MAX_LISTED", 1)
    strategies_used = []

    def running_sum_spy(df, accumulate):
        strategies_used.append(accumulate.func)
        return running_sum(df, accumulate)

    assert (
        collect_rows(apply_per_key(rows, ["key"], running_sum_spy).drop("task"))
        == expected
    )
    assert strategies_used == [running_sliced]


def test_partition_size_stays_bounded_with_too_few_shuffle_partitions(
    spark, rows, as_if_large
):
    expected = collect_rows(
        running_whole(["key"], rows, ["moment", "id"], F.sum, so_far=col("value"))
    )
    with settings(
        spark, {TASK_ROWS_SETTING: "300", "spark.sql.shuffle.partitions": "2"}
    ):
        result = apply_per_key(rows, ["key"], running_sum)
        assert (
            max(
                size
                for _, size in result.groupBy(spark_partition_id()).count().collect()
            )
            < ROWS / 8
        )
        assert collect_rows(result.drop("task")) == expected
