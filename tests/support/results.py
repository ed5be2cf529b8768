"""Helpers for collecting and comparing job results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tillhouse.operators.hot_keys import MIN_ROWS_SETTING
from tillhouse.sources.schemas import ALL_SCHEMAS
from tillhouse.sources.warehouse import Warehouse

# Force the large-data code paths on small tables: products are not broadcast, and hot keys are split.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_ROWS_SETTING: "0",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a single-partition DataFrame from literal rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 1), schema)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table in ALL_SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def copy_with_sales(folder: str, target_folder: Path, sales_sql: str) -> str:
    """Copy an input folder, replacing ``factsales`` with the result of ``sales_sql`` on the original tables."""
    connection = connect_duckdb(folder)
    for table in ALL_SCHEMAS:
        relation = connection.sql(
            sales_sql if table == "factsales" else f"FROM {table}"
        )
        relation.write_parquet(f"{target_folder}/{table}.parquet")
    return str(target_folder)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, other types exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            are_doubles = isinstance(left, float) and isinstance(right, float)
            is_close = are_doubles and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            )
            assert left == right or is_close, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(folder).sql(sql)
    duckdb_to_spark_types = {"varchar": "string", "integer": "int"}
    dtypes = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, dtypes)
    ), f"{df.dtypes} != {expected.columns} {dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_read(spark: SparkSession, table: str):
    """Yield an accumulator that counts the rows read from a raw table by jobs run within the context."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = Warehouse.table
    count_udf = udf(lambda: row_count.add(1) is None, "boolean").asNondeterministic()

    def read_and_count(wh: Warehouse, name: str) -> DataFrame:
        return (
            original_read(wh, name).filter(count_udf())
            if name == table
            else original_read(wh, name)
        )

    with mock.patch.object(Warehouse, "table", read_and_count):
        yield row_count
