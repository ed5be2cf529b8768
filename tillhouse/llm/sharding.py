"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Best fit is sequential, so it runs in two stages. Groups are hash-partitioned into lanes (partitions with a bounded
number of items), and each lane packs its groups into parcels (intermediate bins that are a small fraction of a shard).
An oversized group gets its own parcel. The parcels are then packed into shards in the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.best_fit import best_fit, fit_into
from tillhouse.llm.rows import map_groups, with_prefix_sums
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import checkpoint

PARCELS_PER_SHARD = 2048
LANE_ITEMS = 100_000


def pack_shards(
    rows: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    lane_items: int = LANE_ITEMS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to narrow rows of ``doc_id``, ``group`` and ``size``, without splitting any group.

    Pass either ``capacity``, to pack into few shards of at most that size, or ``shards``, to balance the rows across
    that many. Shards are numbered consecutively from 0, and an oversized group gets its own shard. ``slot`` is the
    0-based row number within a shard, ordered by ``doc_id``. The result is deterministic for any input partitioning.

    With ``shards``, a single task packs at most ``2 * PARCELS_PER_SHARD`` parcels per shard plus one per lane. With
    ``capacity``, the parcels are also partitioned into lanes, each of which may leave one shard partially filled.

    All rows are kept, including duplicates and rows with a null id. Null is a valid group, and a null or negative size
    is treated as 0. Groups of equal size are ordered by hash. Existing ``shard`` and ``slot`` columns are replaced, and
    other columns pass through. Empty input gives empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    size_col = greatest(col("size").cast("long"), lit(0)).alias("size")
    row_col = struct("*").alias("row")
    keyed_df = checkpoint(
        rows.drop("shard", "slot").select(
            "doc_id", xxhash64("group").alias("item"), size_col, row_col
        )
    )
    group_sizes = checkpoint(keyed_df.groupBy("item").agg(F.sum("size").alias("size")))
    num_groups, total_size = group_sizes.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    parcel_capacity = max((capacity or total_size // shards) // PARCELS_PER_SHARD, 1)
    group_to_parcel = _pack_lanes(
        group_sizes,
        -(-num_groups // lane_items),
        partial(best_fit, capacity=parcel_capacity),
    )
    parcel_sizes = checkpoint(
        group_to_parcel.groupBy(col("bin").alias("item")).agg(
            F.sum("size").alias("size")
        )
    )
    if capacity:
        parcel_to_bin = _pack_lanes(
            parcel_sizes,
            -(-parcel_sizes.count() // lane_items),
            partial(best_fit, capacity=capacity),
        )
    else:
        parcel_to_bin = _pack_lanes(parcel_sizes, 1, partial(fit_into, count=shards))

    bin_to_shard = with_prefix_sums(
        parcel_to_bin.filter(col("item") == col("bin")).select("bin"),
        ["bin"],
        shard=lit(1),
    )
    parcel_to_shard = parcel_to_bin.join(bin_to_shard, "bin").select(
        col("item").alias("bin"), col("shard").cast("int")
    )
    group_to_shard = group_to_parcel.join(parcel_to_shard, "bin").select(
        "item", "shard"
    )
    assigned_df = checkpoint(lookup(keyed_df, group_to_shard, ["item"], max_bytes=-1))
    return with_prefix_sums(
        assigned_df, ["doc_id", "item"], ["shard"], slot=lit(1)
    ).select("row.*", "shard", "slot")


def _pack_lanes(
    items_df: DataFrame, num_lanes: int, pack_func: Callable[[Sequence[int]], list[int]]
) -> DataFrame:
    """Bin-pack each lane and add a ``bin`` column. A bin is identified by its first item."""

    def pack_lane(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items = pa.concat_batches(list(batches)).select(["item", "size"])
        bins = np.array(pack_func(items["size"].to_numpy().tolist()))
        yield items.append_column(
            "bin", items["item"].take(np.unique(bins, return_index=True)[1][bins])
        )

    bucketed_df = items_df.withColumn(
        "lane", pmod(xxhash64("item", lit(num_lanes)), lit(max(num_lanes, 1)))
    )
    return checkpoint(
        map_groups(
            bucketed_df,
            "lane",
            pack_lane,
            "item long, size long, bin long",
            [desc("size"), "item"],
        )
    )
