"""Scratch paths and checkpoints on cluster-wide shared storage, so that data survives executor loss."""

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A checkpoint whose size estimate exceeds this threshold is treated as having unknown size.
MAX_ESTIMATED_BYTES = 10**60


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs that run without a target."""
    return f"{get_shared_folder(spark)}/tillhouse/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the shared folder for reuse by downstream steps.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that estimate. In
    iterative joins the estimate would compound until planning fails, so one above ``MAX_ESTIMATED_BYTES`` is discarded.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed = df.checkpoint()
    if estimate_size_bytes(checkpointed) <= MAX_ESTIMATED_BYTES:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed._jdf.rdd(), checkpointed._jdf.schema()
        ),
        spark,
    )


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the size estimate in bytes that the optimiser uses to plan joins."""
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes()
    except ValueError:
        # An estimate with thousands of digits exceeds Python's integer string conversion limit.
        return math.inf
