import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from tests.support.results import get_physical_plan, collect_rows, settings
from tillhouse.operators import hot_keys as hot_keys_module
from tillhouse.operators import lookup as lookup_module
from tillhouse.operators.hot_keys import MIN_ROWS_SETTING, find_hot_keys, is_listed
from tillhouse.operators.lookup import lookup_and_repartition, lookup, narrowed_to

ROWS = 24_000


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third are duplicates with key 0, a sixth have a null key, and some keys are unmatched."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1100)
    return spark.range(ROWS, numPartitions=16).select(
        lit("old").alias("name"), key.alias("key"), lit(1).alias("n")
    )


@pytest.fixture
def names(spark):
    return spark.range(1000).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )


def test_all_join_strategies_match_left_join(facts, names, either_size):
    assert collect_rows(lookup(facts, names, ["key"])) == collect_rows(
        facts.drop("name").join(names, "key", "left")
    )


def test_pre_aggregation_preserves_totals(facts, names, as_if_large):
    aggregated = lookup(facts, names, ["key"], sums=["n"])
    assert aggregated.count() == facts.select("key").distinct().count()
    assert collect_rows(aggregated.groupBy("name").sum("n")) == collect_rows(
        lookup(facts, names, ["key"]).groupBy("name").sum("n")
    )


def test_broadcasts_dimension_only_within_max_bytes(facts, names, as_if_large):
    unskewed_df = facts.filter("key > 0")
    assert "Broadcast" in get_physical_plan(
        lookup(unskewed_df, names, ["key"], max_bytes=1_000_000)
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(unskewed_df, names, ["key"], max_bytes=1_000)
    )


def test_broadcasts_only_hot_keys_of_large_dimension(facts, names, as_if_large):
    _, broadcast_plan = get_physical_plan(
        lookup(facts, names, ["key"], max_bytes=1_000)
    ).split("BroadcastExchange")
    assert "Filter xxhash64" in broadcast_plan


def test_hot_and_null_keys_do_not_skew_partitions(facts, names, as_if_large):
    joined = lookup(facts, names, ["key"]).withColumn("task", spark_partition_id())
    assert (
        max(size for _, size in joined.groupBy("task").count().collect())
        < 1.2 * ROWS / 8
    )


def test_salting_distributes_hot_keys_across_partitions(facts, names, as_if_large):
    facts_with_id = facts.withColumn("line", monotonically_increasing_id()).checkpoint()
    joined = lookup(facts_with_id, names, ["key"], spread_by="line")
    assert collect_rows(joined) == collect_rows(lookup(facts_with_id, names, ["key"]))
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 1.5 * ROWS / 8
    )


@pytest.fixture
def monthly_facts(facts):
    """Return facts skewed by month, with over half of the rows in month 0."""
    facts_with_id = facts.withColumn("line", monotonically_increasing_id())
    return facts_with_id.withColumn(
        "month", greatest(pmod(F.hash("line"), lit(7)) - 3, lit(0))
    ).checkpoint()


@pytest.mark.parametrize("kept", ["true", "false", "line = 1"])
def test_lookup_and_repartition_matches_left_join(
    monthly_facts, names, either_size, kept
):
    df = monthly_facts.filter(kept)
    joined = lookup_and_repartition(
        df, names, ["key"], partition_by="month", spread_by="line"
    )
    assert collect_rows(joined) == collect_rows(
        df.drop("name").join(names, "key", "left")
    )


def test_lookup_and_repartition_balances_tasks_with_one_output_partition_each(
    monthly_facts, names, as_if_large
):
    joined = lookup_and_repartition(
        monthly_facts, names, ["key"], partition_by="month", spread_by="line"
    )
    tasks = collect_rows(joined.groupBy(spark_partition_id(), "month").count())
    assert 8 <= len({task for task, _, _ in tasks}) == len(tasks) <= 8 + 4
    assert max(size for _, _, size in tasks) < 1.2 * ROWS / 8


def test_dimension_exceeding_memory_limit_is_not_broadcast(facts, names, monkeypatch):
    monkeypatch.setattr(lookup_module, "MAX_BROADCAST_MEMORY", 50_000)
    assert "Broadcast" not in get_physical_plan(lookup(facts, names, ["key"]))


def test_prefilters_rows_only_within_broadcast_key_limit(facts, names, monkeypatch):
    assert (
        narrowed_to(facts, names.filter("key = 0"), ["key"])
        .select("key")
        .distinct()
        .count()
        == 1
    )
    monkeypatch.setattr(lookup_module, "MAX_BROADCAST_KEYS", 999)
    assert narrowed_to(facts, names, ["key"]) is facts


def test_hot_keys_exceed_skew_threshold_and_min_rows(spark, facts):
    assert find_hot_keys(facts, ["key"]) == []
    for min_rows, expected in {0: [(0,), (None,)], 5000: [(0,)]}.items():
        with settings(spark, {MIN_ROWS_SETTING: str(min_rows)}):
            assert (
                collect_rows(
                    facts.filter(is_listed(["key"], find_hot_keys(facts, ["key"])))
                    .select("key")
                    .distinct()
                )
                == expected
            )


def test_hot_key_count_is_capped(facts, as_if_large, monkeypatch):
    monkeypatch.setattr(hot_keys_module, "MAX_LISTED", 1)
    assert len(find_hot_keys(facts, ["key"])) == 1


def test_estimated_counts_detect_hot_key_with_default_settings(spark):
    df = spark.range(900_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert collect_rows(
        df.filter(is_listed(["key"], find_hot_keys(df, ["key"]))).distinct()
    ) == [(-1,)]
