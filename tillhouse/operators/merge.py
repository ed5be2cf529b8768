"""Merge new rows into a stored table, processing only the affected partitions."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillhouse.operators.grouping import latest, find_duplicate_keys
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.stored import StoredTable

# Maximum number of record IDs to broadcast for a batch. This many take about 32 MB in memory.
MAX_BROADCAST_IDS = 1_000_000

_KNOWN_ID = "_known_id"


def get_affected_partitions(rows: DataFrame, table: StoredTable) -> set[int]:
    """Return the distinct values of the table's partition column in ``rows``."""
    return {value for (value,) in rows.select(table.partition_by).distinct().collect()}


def get_new_records(
    rows: DataFrame, table: StoredTable, ids: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows by ``recid`` and exclude records already in the table.

    If rows with the same ``recid`` differ, the greatest is kept, comparing columns from left to right.

    By default the input is read once and shuffled. To avoid shuffling wide rows, pass ``ids``, a cheap DataFrame with
    the ``recid`` and partition of every row. Only duplicated records are then shuffled, at the cost of a second scan,
    provided the duplicated and already stored IDs are few enough to broadcast.
    """
    if ids is not None:
        duplicate_ids = checkpoint(_find_duplicate_ids(ids, table))
        counts = dict(duplicate_ids.groupBy("is_stored").count().collect())
        if sum(counts.values()) <= MAX_BROADCAST_IDS:
            id_matches = col("recid").eqNullSafe(col(_KNOWN_ID))
            unique_rows = rows.join(broadcast(duplicate_ids), id_matches, "left_anti")
            duplicate_rows = rows.join(
                broadcast(duplicate_ids.filter(~col("is_stored"))),
                id_matches,
                "left_semi",
            )
            return (
                unique_rows.union(_deduplicate_by_recid(duplicate_rows))
                if False in counts
                else unique_rows
            )
    records = _deduplicate_by_recid(rows)
    if not table.exists:
        return records
    records = checkpoint(records)
    stored_ids, should_broadcast = _get_stored_ids(records, table)
    return records.join(
        broadcast(stored_ids) if should_broadcast else stored_ids, "recid", "left_anti"
    )


def _deduplicate_by_recid(rows: DataFrame) -> DataFrame:
    return latest(rows, ["recid"], rows.columns).select(*rows.columns)


def _get_stored_ids(rows: DataFrame, table: StoredTable) -> tuple[DataFrame, bool]:
    """Return the stored IDs that may match the incoming batch, and whether they are few enough to broadcast.

    Duplicates of a record land in the same partition however late they arrive, so the scan is pruned to the
    affected partitions, and within those to files whose ID range overlaps the batch's. For a small batch, the
    incoming IDs are broadcast to avoid shuffling the stored IDs.
    """
    id_ranges = (
        rows.groupBy(table.partition_by)
        .agg(F.min("recid"), F.max("recid"), F.count("*"))
        .collect()
    )
    in_range = reduce(
        or_,
        (col("recid").between(min_id, max_id) for _, min_id, max_id, _ in id_ranges),
        lit(False),
    )
    stored_ids = (
        table.read({partition for partition, *_ in id_ranges})
        .select("recid")
        .filter(in_range)
    )
    if sum(count for *_, count in id_ranges) > MAX_BROADCAST_IDS:
        return stored_ids, False
    return (
        stored_ids.join(
            broadcast(rows.select("recid")), "recid", "left_semi"
        ).distinct(),
        True,
    )


def _find_duplicate_ids(ids: DataFrame, table: StoredTable) -> DataFrame:
    """Return incoming IDs that are duplicated in the batch or already in the table. ``is_stored`` flags the latter."""
    all_ids = ids.select("recid", lit(False).alias("is_stored"))
    if table.exists:
        stored_ids, _ = _get_stored_ids(ids, table)
        all_ids = all_ids.union(stored_ids.withColumn("is_stored", lit(True)))
    flags = F.max("is_stored").alias("is_stored"), (~F.min("is_stored")).alias(
        "is_delivered"
    )
    duplicate_ids = find_duplicate_keys(all_ids, ["recid"], *flags).filter(
        "is_delivered"
    )
    return duplicate_ids.select(col("recid").alias(_KNOWN_ID), "is_stored")
