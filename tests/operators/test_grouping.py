from pyspark.sql.functions import count

from tests.support.results import frame, collect_rows
from tillhouse.operators.grouping import (
    aggregate_grouping_sets,
    latest,
    find_duplicate_keys,
    sum_sources_by_key,
)


def test_latest_takes_all_columns_from_one_row(spark):
    records = [
        ("a", None, 9, "undated"),
        ("a", 1, 2, "older id"),
        ("a", 1, 3, None),
        (None, None, 4, "no key"),
    ]
    df = frame(spark, "key string, day int, id int, note string", records)
    assert collect_rows(latest(df, ["key"], ["day", "id"], ["note"], "n")) == [
        ("a", 1, 3, None, 3),
        (None, None, 4, "no key", 1),
    ]


def test_duplicate_keys_include_null(spark):
    df = frame(spark, "key string", [("a",), ("b",), ("b",), (None,), (None,), (None,)])
    assert collect_rows(find_duplicate_keys(df, ["key"])) == [("b", 2), (None, 3)]


def test_sum_sources_matches_null_keys_and_fills_missing_values_with_zero(spark):
    left_df = frame(
        spark, "key string, ours int", [("a", 1), ("a", 2), (None, 4), ("c", None)]
    )
    right_df = frame(spark, "key string, theirs int", [("b", 8), (None, 16)])
    assert collect_rows(sum_sources_by_key(["key"], left_df, right_df)) == [
        ("a", 3, 0),
        ("b", 0, 8),
        ("c", 0, 0),
        (None, 4, 16),
    ]


def test_grouping_sets_distinguish_null_keys_from_subtotals(spark):
    df = frame(spark, "year int, store string", [(1, "a"), (1, None)])
    result = aggregate_grouping_sets(
        df, {"store": ["year", "store"], "year": ["year"]}, count("*")
    )
    assert collect_rows(result) == [
        ("store", 1, "a", 1),
        ("store", 1, None, 1),
        ("year", 1, None, 2),
    ]
