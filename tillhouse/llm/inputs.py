"""Locate input tables and tokenizer vocabularies for corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import Warehouse


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` from ``input_dir`` without enforcing a schema."""
    return spark.read.parquet(Warehouse(spark, input_dir).path(name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)
