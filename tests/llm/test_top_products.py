from operator import mul

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import table
from tests.support.results import assert_same_rows, collect_rows, settings
from tillhouse.definitions import sql_definition
from tillhouse.llm.queries import top_inner_products
from tillhouse.llm.top_products import quantize, top_k_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        products = [
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        scores = [
            (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
            for product, vec_id in products
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(900, 8))
    return {
        "lengths differ": lambda: noise * rng.lognormal(3, 1.5, (900, 1)),
        "tight clusters": lambda: 1000
        * np.sign(rng.normal(size=(30, 8)))[rng.integers(0, 30, 900)]
        + 5 * noise,
        "mostly ties": lambda: np.where(np.arange(900)[:, None] % 3, noise.round(), 2)[
            :, :3
        ],
        "beyond doubles": lambda: 2**29 + 3 * noise,
        "beyond longs": lambda: noise * 2.0 ** rng.integers(1, 45, (900, 1)),
    }[kind]().astype(np.int64)


@pytest.mark.parametrize(
    "kind",
    [
        "lengths differ",
        "tight clusters",
        "mostly ties",
        "beyond doubles",
        "beyond longs",
    ],
)
def test_pruned_search_matches_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    vectors = table(spark, SCHEMA, rows)
    result = top_k_inner_products(
        vectors,
        vectors.filter("vec_id % 10 = 0"),
        3,
        bucket_rows=64,
        slice_rows=300,
        block_rows=40,
    )
    assert collect_rows(result) == list(brute_force_top_k(rows, rows[::10], 3))


def test_enlarged_cells_with_small_arrow_batches_and_lower_dimensional_queries(spark):
    rows = list(enumerate(generate_vectors("tight clusters").tolist()))
    queries = [(vec_id, vector[:5]) for vec_id, vector in rows[::10]]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        input_dfs = table(spark, SCHEMA, rows), table(spark, SCHEMA, queries)
        actual = collect_rows(
            top_k_inner_products(
                *input_dfs, 3, bucket_rows=16, slice_rows=2, block_rows=1
            )
        )
    assert actual == list(brute_force_top_k(rows, queries, 3))


def test_handles_edge_case_rows(spark, never_broadcast):
    valid_rows = [
        (1, [3, 4]),
        (2, [-3, -4]),
        (3, [0, 0]),
        (4, []),
        (5, [1]),
        (6, [1, 1, 7]),
        (7, [-1, -1]),
    ]
    valid_rows += [(10, [2**40]), (11, [-(2**63)]), (12, [-(2**50), 2**63 - 1])]
    invalid_rows = [(1, [3, 4]), (5, [0]), (None, [9, 9]), (8, None), (9, [1, None])]
    conflicting_cols = {name: lit(0) for name in ("score", "floor", "slice")}
    vectors = table(spark, SCHEMA, valid_rows + invalid_rows).withColumns(
        conflicting_cols
    )
    for k in (2, 10):
        result = top_k_inner_products(vectors, vectors, k, bucket_rows=2, slice_rows=3)
        assert collect_rows(result) == list(
            brute_force_top_k(valid_rows, valid_rows, k)
        )
    with_self_match = top_k_inner_products(
        vectors, vectors.filter("vec_id = 1"), 3, skip_own_id=False
    )
    assert collect_rows(with_self_match) == [
        (1, 1, 12, 2**63 - 1),
        (1, 2, 10, 3 * 2**40),
        (1, 3, 1, 25),
    ]


def test_empty_vectors_or_queries(spark):
    non_empty_df = table(spark, SCHEMA, [(1, [1])])
    empty_df = table(spark, SCHEMA, [])
    assert (
        top_k_inner_products(non_empty_df, empty_df).isEmpty()
        and top_k_inner_products(empty_df, non_empty_df).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    result = table(spark, "id int, v array<float>", enumerate(values)).select(
        "id", quantize("v", 1024)
    )
    assert [vector for _, vector in collect_rows(result)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_sample_embeddings_match_sql_definition(spark, sample_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(sql_definition("top_inner_products")).fetchall()
    assert_same_rows(top_inner_products(spark, sample_folder).collect(), expected)
