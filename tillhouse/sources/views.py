"""Publish results as temporary views for SQL users, and optionally persist them for downstream jobs."""

from pyspark.sql import DataFrame

from tillhouse.sources.stored import StoredTable


def publish_view(df: DataFrame, view_name: str, target: str | None = None) -> DataFrame:
    """Register the DataFrame as a temporary view, replacing any existing view of that name, and return it.

    The view is session-scoped. If ``target`` is given, the data is also written to the table ``TARGET/VIEW_NAME``.
    """
    if target is not None:
        df = StoredTable(df.sparkSession, f"{target}/{view_name}").replace(df).read()
    df.createOrReplaceTempView(view_name)
    return df
