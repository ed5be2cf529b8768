from pathlib import Path

import pytest
from pyspark.sql.functions import upper, xxhash64

from tests.support.results import frame, collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tillhouse.sources.schemas import conform_to_schema
from tillhouse.sources.stored import FOLD_AT, StoredTable

SCHEMA = "month int, value string"
ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def table(spark, target):
    return StoredTable(spark, target, "month").replace(frame(spark, SCHEMA, ROWS))


def test_table_can_be_overwritten_from_own_snapshot_with_new_columns(spark, table):
    original_df = table.read()
    table.replace(original_df.withColumn("loud", upper("value")))
    assert collect_rows(StoredTable(spark, table.path).read()) == [
        (1, "a", "A"),
        (2, "b", "B"),
    ]
    assert collect_rows(original_df) == ROWS


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    files = table.read([1]).inputFiles()
    table.replace_partitions(frame(spark, SCHEMA, [(3, "c")]), [2, 3])
    assert collect_rows(table.read()) == [(1, "a"), (3, "c")]
    assert table.read([1]).inputFiles() == files


def test_append_commits_progress_metadata_with_rows(spark, table):
    table.append(frame(spark, SCHEMA, [(1, "late")]), delivery=7)
    reopened_table = StoredTable(spark, table.path)
    assert reopened_table.progress == {"delivery": 7}
    assert collect_rows(reopened_table.read(after_version=1)) == [(1, "late")]
    assert (reopened_table.partitions(), reopened_table.partitions(min_writes=2)) == (
        {1, 2},
        {1},
    )


def test_missing_columns_are_read_as_null(spark, table):
    table.append(frame(spark, "count int, month int", [(7, 1)]))
    assert collect_rows(table.read([1])) == [(1, "a", None), (1, None, 7)]


def test_failure_before_commit_preserves_previous_version(spark, table):
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        table.replace(frame(spark, SCHEMA, [(1, "half done")]))
    assert collect_rows(StoredTable(spark, table.path).read()) == ROWS
    assert len(table.unused_folders()) == 1


def test_second_concurrent_writer_fails(spark, table):
    StoredTable(spark, table.path).append(frame(spark, SCHEMA, [(3, "first")]))
    with pytest.raises(FileExistsError):
        table.append(frame(spark, SCHEMA, [(3, "second")]))
    assert collect_rows(StoredTable(spark, table.path).read([3])) == [(3, "first")]


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, table):
    table.replace_partitions(frame(spark, SCHEMA, [(2, "new")]), [2])
    (unused_folder,) = map(Path, table.unused_folders())
    assert unused_folder.name == "month=2" and unused_folder.is_dir()
    assert not any(str(unused_folder) in file for file in table.read().inputFiles())


def test_compaction_merges_small_appends_and_skips_large_folder(spark, target):
    table = StoredTable(spark, target).replace(
        spark.range(100_000).select(xxhash64("id").alias("id"))
    )
    large_files = set(table.read().inputFiles())
    for _ in range(FOLD_AT):
        table.append(spark.range(1, numPartitions=1))
        table.fold(lambda df: df.distinct())
    files = set(table.read().inputFiles())
    assert (
        large_files < files
        and len(files - large_files) == 1
        and table.read().count() == 100_001
    )
    assert table.read(after_version=1 + FOLD_AT).isEmpty()


def test_empty_table_preserves_schema(spark, target):
    df = StoredTable(spark, target, "month").replace(frame(spark, SCHEMA, [])).read()
    assert (df.dtypes, df.count()) == ([("month", "int"), ("value", "string")], 0)


def test_raises_on_type_mismatch_wrong_partition_column_or_missing_table(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="value is int, but string"):
        table.append(frame(spark, "month int, value int", [(1, 1)]))
    with pytest.raises(ValueError, match="partitioned by month"):
        StoredTable(spark, table.path, "year")
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "nothing").read()


def test_conform_to_schema_enforces_declared_columns_and_types(spark):
    df = frame(spark, "extra int, value string, month int", [])
    assert conform_to_schema(df, SCHEMA).columns == ["month", "value"]
    with pytest.raises(ValueError, match="month is int, declared date; day is missing"):
        conform_to_schema(df, "month date, day date")
