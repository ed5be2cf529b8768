import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import table
from tests.support.results import collect_rows
from tillhouse.llm.best_fit import best_fit, fit_into
from tillhouse.llm.queries import best_fit_shards
from tillhouse.llm.sharding import pack_shards

SCHEMA = "doc_id long, group string, size long"
SIZES = st.lists(st.integers(0, 130), max_size=120).map(
    lambda sizes: sorted(sizes, reverse=True)
)


@settings(deadline=None, database=None)
@given(SIZES)
def test_best_fit_matches_brute_force(sizes):
    free_space, expected = [], []
    for size in sizes:
        _, bin_id = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [100] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        expected.append(bin_id)
    assert best_fit(sizes, 100) == expected


def test_best_fit_tree_stays_balanced_on_sorted_input():
    sizes = [*range(30_000, 25_000, -1), *range(14_999, 9_999, -1)]
    assert best_fit(sizes, 40_000) == [*range(5000), *reversed(range(5000))]


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 9))
def test_fit_into_respects_bin_limit(sizes, max_bins):
    bins = fit_into(sizes, max_bins)
    assert (
        len(bins) == len(sizes)
        and set(bins) == set(range(len(set(bins))))
        and len(set(bins)) <= max_bins
    )


def validated_shard_sizes(result, group_col="group"):
    """Return sorted shard sizes, asserting that no group is split and that shard and slot IDs are contiguous."""
    shard_sizes = Counter()
    slots = defaultdict(list)
    shards_by_group = defaultdict(set)
    for shard, slot, size, group in collect_rows(
        result, "shard", "slot", "size", group_col
    ):
        shard_sizes[shard] += size or 0
        slots[shard].append(slot)
        shards_by_group[group].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(ids == list(range(len(ids))) for ids in [list(slots), *slots.values()])
    return sorted(shard_sizes.values())


def generate_skewed_rows():
    rng = random.Random(0)
    return [
        (i, "hot" if i % 3 == 0 else f"g{i // 2}", rng.randint(1, 100))
        for i in range(3000)
    ]


def test_shards_are_filled_close_to_capacity(spark, never_broadcast):
    rows = generate_skewed_rows()
    *sizes, hot_size = validated_shard_sizes(
        pack_shards(table(spark, SCHEMA, rows), capacity=1000, lane_items=500)
    )
    assert hot_size == sum(size for _, group, size in rows if group == "hot")
    assert max(sizes) <= 1000 and len(sizes) <= sum(sizes) / 1000 + 3


def test_batched_small_groups_are_packed_evenly_and_deterministically(spark):
    df = spark.range(60_000).select(col("id").alias("doc_id"), col("id").alias("group"))
    df = df.withColumn(
        "size", when(col("doc_id") == 0, 10**6).otherwise(col("doc_id") % 7 + 1)
    )
    result = pack_shards(df, shards=4, lane_items=20_000)
    *sizes, hot_size = validated_shard_sizes(result)
    assert hot_size == 10**6 and len(sizes) == 3 and sizes[-1] < 1.01 * sizes[0]
    assert result.exceptAll(
        pack_shards(df.repartition(5), shards=4, lane_items=20_000)
    ).isEmpty()


def test_preserves_duplicate_and_null_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 4),
        (2, None, None),
        (3, "b", 10),
        (4, "c", 6),
    ]
    conflicting_cols = {name: lit("clash") for name in ("shard", "item", "bin", "row")}
    result = pack_shards(
        table(spark, SCHEMA, rows).withColumns(conflicting_cols), capacity=10
    )
    assert validated_shard_sizes(result) == [10, 10, 10]
    assert Counter(collect_rows(result, "doc_id", "group", "size", "item")) == Counter(
        (*row, "clash") for row in rows
    )


@pytest.mark.parametrize("goal", [{"shards": 16}, {"capacity": 10}])
def test_empty_input(spark, goal):
    assert pack_shards(table(spark, SCHEMA, []), **goal).isEmpty()


def test_sample_documents_fill_sixteen_shards_evenly(spark, sample_folder):
    sizes = validated_shard_sizes(best_fit_shards(spark, sample_folder), "text_crc32")
    assert len(sizes) == 16 and sizes[-1] < 1.02 * sizes[0]
