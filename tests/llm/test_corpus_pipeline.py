from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_zipf_text, table
from tests.support.results import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, labels):
    colliding_cols = {
        name: lit("clash")
        for name in ("score", "class_id", "copies", "row", "size", "ids")
    }
    table(spark, SCHEMA, rows).withColumns(colliding_cols).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, target):
    # "blorg" is an insult made up for the test.
    texts = [
        generate_zipf_text(i, 60) + (". You blorg!" if i % 10 == 0 else "")
        for i in range(300)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        *EDGE_CASE_TEXTS,
        generate_zipf_text(999, 20_000),
    ]
    rows = [
        (i, text, None, ("a", "b", None)[i % 3], None) for i, text in enumerate(texts)
    ]
    labels = [(i, int(i % 10 == 0)) for i in range(200)]
    input_dir = write_corpus(
        spark, tmp_path, [*rows, rows[3], (None, "no id", None, None, None)], labels
    )

    result = corpus_pipeline.run_pipeline(spark, input_dir, target)
    non_toxic_df, deduped_df, mixed_df = (
        spark.read.parquet(f"{target}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        non_toxic_df.dtypes
        == deduped_df.dtypes
        == mixed_df.dtypes
        == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    )

    def count_by_id(docs):
        return Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))

    non_toxic_ids = set(range(len(texts))) - set(range(0, 300, 10))
    assert count_by_id(non_toxic_df) == Counter([*non_toxic_ids, 3, None])
    assert count_by_id(deduped_df) == Counter(non_toxic_ids - {300, 301, 303, 304})
    assert (
        count_by_id(mixed_df).keys() <= count_by_id(deduped_df).keys()
        and max(count_by_id(mixed_df).values()) == 2
    )
    assert (
        count_by_id(result) == count_by_id(mixed_df)
        and result.filter("NOT round_trip").isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_or_all_null_corpus_returns_no_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, rows, [])
    ).isEmpty()
