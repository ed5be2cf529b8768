"""Shuffle small numeric entries as compressed packets, avoiding the 10x cost of one Spark row per entry.

Each task sorts a block of entries by destination shard and emits one row per shard. With a very large number of shards
a packet would hold only one entry, so packets are routed through relay stages that each split them ``fan_out`` ways.

Routing depends only on the entry and the task that holds it, never on the packet that contains it. A retried task can
therefore pack its entries differently without causing duplicate or missing entries downstream.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import to_byte_planes, from_byte_planes, find_runs
from tillhouse.llm.rows import map_groups
from tillhouse.operators.hot_keys import get_shuffle_partitions

PACKET_SCHEMA = "address long, sender long, packet array<binary>"
FAN_OUT = 1024

# Approximate number of entries that a task unpacks at a time.
_BLOCK_ENTRIES = 500_000

Entries = Sequence[np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions entries, given as columns of ``dtypes``, into shards by applying ``hash_of`` to the columns.

    The first column is run-length encoded. Packets with a negative address are passed through without being
    unpacked.
    """

    dtypes: Sequence[type]
    shards: int
    hash_of: Callable[..., np.ndarray]
    fan_out: int = FAN_OUT

    def send(self, entries: Entries, hops: int | None = None) -> pa.RecordBatch:
        """Pack entries into ``PACKET_SCHEMA`` rows with ``hops`` relay stages remaining (all stages by default)."""
        stride = self.fan_out ** (self._relays if hops is None else hops)
        addresses = (self.hash_of(*entries) % self.shards // stride).astype(np.int64)
        order = np.argsort(entries[0])
        order = order[
            np.argsort(
                (addresses % self.fan_out).astype(np.uint16)[order], kind="stable"
            )
        ]
        starts, lengths = find_runs(addresses[order])
        groups = (
            order[start : start + length] for start, length in zip(starts, lengths)
        )
        packets = [
            self.pack([column[indices] for column in entries]) for indices in groups
        ]
        return make_packet_batch(addresses[order[starts]], packets)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Route packets through any relay stages until each is addressed to its destination shard."""
        for hops in reversed(range(self._relays)):
            num_addresses = -(-self.shards // self.fan_out ** (hops + 1))
            salt = pmod(
                "sender", lit(-(-get_shuffle_partitions(packets) // num_addresses))
            )
            salted = packets.withColumn("relay", xxhash64("address", salt))
            packets = map_groups(
                salted, "relay", partial(self._relay, hops), PACKET_SCHEMA
            )
        return packets

    def at_shards(
        self,
        delivered: DataFrame,
        func: Callable,
        schema: str = PACKET_SCHEMA,
        order: Sequence[Column] = (),
    ) -> DataFrame:
        """Group packets by address, call ``func(address, batches)`` on each group and return the combined output."""
        return map_groups(
            delivered, "address", func, schema, order, numbered=self.shards
        )

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
        """Unpack packets and yield their entries in blocks of bounded size."""
        pending, num_entries = [], 0
        for batch in batches:
            for packet in batch["packet"]:
                pending.append(self._unpack(packet.as_py()))
                num_entries += len(pending[-1][0])
                if num_entries >= _BLOCK_ENTRIES:
                    yield _concat_blocks(pending)
                    pending, num_entries = [], 0
        if pending:
            yield _concat_blocks(pending)

    def pack(self, entries: Entries) -> list[bytes]:
        """Serialize entries into a single compressed packet."""
        first_col, *other_cols = (
            np.asarray(column, dtype)
            for column, dtype in zip(entries, self.dtypes, strict=True)
        )
        starts, lengths = find_runs(first_col)
        columns = lengths.astype(np.int32), first_col[starts], *other_cols
        return [_compress_planes(to_byte_planes(column)) for column in columns]

    def _unpack(self, packet: list[bytes]) -> Entries:
        run_lengths, run_values, *other_cols = (
            from_byte_planes(
                np.frombuffer(zstandard.decompress(column), np.uint8), dtype
            )
            for column, dtype in zip(packet, (np.int32, *self.dtypes), strict=True)
        )
        return np.repeat(run_values, run_lengths), *other_cols

    @property
    def _relays(self) -> int:
        return next(
            hops for hops in range(64) if self.fan_out ** (hops + 1) >= self.shards
        )

    def _relay(
        self, hops: int, _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["address"][0].as_py() < 0:
                yield batch.drop_columns("relay")
            else:
                yield from (
                    self.send(entries, hops) for entries in self.receive([batch])
                )


def make_packet_batch(
    addresses: Sequence[int], packets: Sequence[list[bytes]]
) -> pa.RecordBatch:
    """Build a ``PACKET_SCHEMA`` batch with the current partition id as the sender."""
    senders = np.full(len(packets), TaskContext.get().partitionId())
    columns = [
        pa.array(addresses, pa.int64()),
        senders,
        pa.array(packets, pa.list_(pa.binary())),
    ]
    return pa.record_batch(columns, ["address", "sender", "packet"])


def make_passthrough_row(packet: list[bytes]) -> pa.RecordBatch:
    """Build a ``PACKET_SCHEMA`` row that an exchange forwards without unpacking."""
    return make_packet_batch([-1 - TaskContext.get().partitionId()], [packet])


def sum_by_key(
    blocks: Iterable[Entries], key_func: Callable[..., np.ndarray], num_key_cols: int
) -> Entries:
    """Group entries by the first ``num_key_cols`` columns and sum the rest, sorted by ``key_func`` of the keys."""
    totals = []
    for block in blocks:
        entries = _concat_blocks([*totals, block])
        keys = key_func(*entries[:num_key_cols])
        order = np.argsort(keys)
        starts, _ = find_runs(keys[order])
        sums = [
            np.add.reduceat(column[order], starts) for column in entries[num_key_cols:]
        ]
        totals = [
            [*(column[order[starts]] for column in entries[:num_key_cols]), *sums]
        ]
    return totals[0]


def _concat_blocks(blocks: Sequence[Entries]) -> Entries:
    return [np.concatenate(column) for column in zip(*blocks)]


def _compress_planes(planes: np.ndarray) -> bytes:
    """Compress into one zstd frame, flushing after each plane as high and low bytes need different entropy codes."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])
