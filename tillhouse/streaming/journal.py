"""Exactly-once updates to aggregate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.fiscal import MONTH_KEY, month_key
from tillhouse.operators.merge import get_new_records
from tillhouse.sources.stored import StoredTable, gathered


class JournalledTable:
    """A derived table at ``target``, with a journal of its input records in ``TARGET/journal``.

    The journal is used to deduplicate incoming records. Each table commit records the last applied journal version,
    so if a job fails between the two writes, whichever batch runs next applies the pending records.
    """

    def __init__(
        self, spark: SparkSession, target: str, partition_by: str | None = None
    ):
        self.table = StoredTable(spark, target, partition_by)
        self.journal = StoredTable(spark, f"{target}/journal", MONTH_KEY)

    def admit(self, records: DataFrame) -> DataFrame:
        """Append new records to the journal, and return all journal records not yet applied to the table."""
        new_df = get_new_records(
            records.withColumn(MONTH_KEY, month_key("trans_day")), self.journal
        )
        self.journal.append(
            gathered(new_df, MONTH_KEY).withColumn(
                "admitted_in", lit(self.journal.version + 1)
            )
        )
        applied_version = self.table.progress.get("journal_version", 0)
        return self.journal.read(after_version=applied_version).filter(
            col("admitted_in") > applied_version
        )

    def apply(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit the changes derived from pending records, then compact. ``combine`` reduces rows to one per key."""
        self.table.append(
            gathered(combine(changes), self.table.partition_by),
            journal_version=self.journal.version,
        )
        self.table.fold(combine)
        self.journal.fold()
