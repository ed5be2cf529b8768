import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, table
from tests.support.results import get_physical_plan, collect_rows, settings
from tillhouse.llm.key_filter import FILTER_WORDS_SETTING, split_by_keys


@pytest.mark.parametrize(
    "words, least, most", [(1000, 0, 0.02), (64, 0.1, 0.2), (30, 1, 1)]
)
def test_no_false_negatives_and_false_positive_rate_depends_on_filter_size(
    spark, words, least, most
):
    df = spark.range(20_000).select(col("id").cast("int"))
    with settings(spark, {FILTER_WORDS_SETTING: str(words)}):
        candidates_df, unmatched_df = split_by_keys(
            df, spark.range(0, 20_000, 20), "id"
        )
    candidate_keys = [key for (key,) in collect_rows(candidates_df)]
    assert sorted(
        [*candidate_keys, *(key for (key,) in collect_rows(unmatched_df))]
    ) == list(range(20_000))
    assert set(range(0, 20_000, 20)) <= set(candidate_keys)
    assert least <= (len(candidate_keys) - 1000) / 19_000 <= most
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)


def test_handles_null_keys_column_collisions_and_empty_key_set(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (None, "b"), (2, None)],
        "hash",
        "row",
        "word",
        "bits",
    )
    candidates_df, unmatched_df = split_by_keys(
        docs, table(spark, "doc_id long", [(1,)]), "doc_id"
    )
    assert candidates_df.columns == unmatched_df.columns == docs.columns
    assert (
        collect_rows(candidates_df, "doc_id"),
        collect_rows(unmatched_df, "doc_id"),
    ) == ([(1,), (1,)], [(2,), (None,)])
    candidates_df, unmatched_df = split_by_keys(
        docs, table(spark, "doc_id long", []), "doc_id"
    )
    assert candidates_df.isEmpty() and collect_rows(unmatched_df) == collect_rows(docs)
