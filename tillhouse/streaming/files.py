"""Stream incoming files and run a callback on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Landing:
    """A folder that receives Parquet files for one raw table.

    With a trigger ``interval`` such as ``'1 minute'``, a job keeps polling the folder. Without one it processes the
    available files and stops, which suits scheduled runs.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a streaming DataFrame, using the declared schema of the raw table."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path)

    def start(
        self,
        stream_df: DataFrame,
        target: str,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. A restart resumes from the checkpoint in ``TARGET/stream``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch, _: process_batch(batch)
        ).trigger(**trigger)
        return writer.option("checkpointLocation", f"{target}/stream").start()
