import random

import pytest
from pyspark.sql.functions import col, desc

from tests.llm.corpus import documents, table
from tests.support.results import collect_as_dict, get_physical_plan, collect_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.rows import deduplicate_by_id, repeat_documents, with_prefix_sums
from tillhouse.sources.scratch import MAX_ESTIMATED_BYTES, estimate_size_bytes


def test_deduplicate_keeps_max_row_per_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")], "row"
    )
    assert collect_rows(deduplicate_by_id(docs, "doc_id", ["text"])) == [
        (1, "b", "clash"),
        (2, None, "clash"),
    ]


def test_deduplicate_does_not_shuffle_rows_with_unique_ids(spark, never_broadcast):
    rows = [(i, "a") for i in range(200)]
    result = deduplicate_by_id(
        documents(spark, [*rows, (199, "b")], "hash", "bits"), "doc_id", ["text"]
    )
    assert collect_rows(result, "doc_id", "text") == [*rows[:-1], (199, "b")]
    assert "Exchange hashpartitioning" not in get_physical_plan(result)


@pytest.mark.parametrize("is_large", [False, True])
def test_repeat_documents_preserves_all_columns(spark, request, is_large):
    if is_large:
        request.getfixturevalue("never_broadcast")
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)], "copies", "row")
    result = repeat_documents(
        docs, table(spark, "doc_id long, copies int", [(1, 0), (2, 2)])
    )
    assert result.columns == docs.columns
    assert collect_rows(result, "doc_id", "text", "copies") == [
        (2, "b", "clash"),
        (2, "b", "clash"),
        (3, None, "clash"),
    ]
    assert ("SortMergeJoin" in get_physical_plan(result)) == is_large


def test_exclusive_prefix_sums_span_partitions(spark, never_broadcast):
    result = with_prefix_sums(spark.range(300), [desc("id")], before=col("id"))
    assert collect_as_dict(result, "id", "before") == {
        n: sum(range(n + 1, 300)) for n in range(300)
    }


def test_connected_components_of_random_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (400, 401),
        (401, 400),
    ]
    actual = collect_as_dict(
        connected_components(table(spark, "node long, root long", edges)),
        "node",
        "root",
    )
    assert actual == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys(range(101, 200), 100),
        401: 400,
    }


def test_size_estimates_stay_bounded_across_iterations(spark):
    roots = connected_components(
        spark.range(1, 100).select(
            col("id").alias("node"), (col("id") - 1).alias("root")
        )
    )
    assert estimate_size_bytes(roots) <= MAX_ESTIMATED_BYTES
    assert collect_as_dict(roots, "node", "root") == dict.fromkeys(range(1, 100), 0)
