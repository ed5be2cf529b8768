"""Executor-side I/O for file formats that Spark has no writer for.

Each task attempt writes a uniquely named file and returns a manifest row for it. Spark commits one attempt's row
per task to ``TARGET/manifest``, and readers only open the files listed there, so a lost executor at worst leaves
an orphaned file. The target can be on any file system supported by both Spark and PyArrow.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit


def write_files(
    df: DataFrame,
    target: str,
    suffix: str,
    write_fn: Callable[[Iterator[pa.RecordBatch], pa.NativeFile], int],
) -> None:
    """Write each non-empty partition to a file in the new directory ``target``.

    The manifest records each file's ``name``, partition ID (``part``) and the ``items`` count returned by ``write_fn``.
    """
    target_uri = _qualify_path(df.sparkSession, target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}{suffix}"
        fs, path = FileSystem.from_uri(target_uri)
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as file:
            num_items = write_fn(chain([first_batch], batches), file)
        yield pa.record_batch(
            {"name": [name], "part": [partition_id], "items": [num_items]}
        )

    df.mapInArrow(write_partition, "name string, part long, items long").write.parquet(
        f"{target}/manifest"
    )


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Read the manifest in ``target`` and add each file's fully qualified ``path``."""
    manifest = spark.read.schema("name string, part long, items long").parquet(
        f"{target}/manifest"
    )
    return manifest.withColumn(
        "path", concat(lit(f"{_qualify_path(spark, target)}/"), "name")
    )


def read_files(
    files_df: DataFrame,
    read_fn: Callable[[dict, pa.NativeFile], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read the file at each row's ``path`` with ``read_fn(row, file)``, using roughly one task per file."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(row["path"])
            with fs.open_input_file(path) as file:
                yield from read_fn(row, file)

    # Round-trip through an RDD to drop size statistics. Otherwise Spark would estimate the size of the file
    # contents from the file list and broadcast them.
    no_stats_df = files_df.sparkSession.createDataFrame(files_df.rdd, files_df.schema)
    return no_stats_df.repartitionByRange(max(files_df.count(), 1), "path").mapInArrow(
        read_partition, schema
    )


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Resolve a path to a fully qualified URI using Spark's default file system, which may not be local."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(directory))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
