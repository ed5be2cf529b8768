"""File format that stores token ids as compressed bit or byte planes, with an index for random access.

A file's ids are split into fixed-size chunks. Each chunk is transposed so that the same bit or byte of every id forms
a plane. Planes are compressed separately because the high-order planes of token ids have low entropy. All numbers
are little-endian::

    planes           one zstandard frame per plane, in chunk order, least significant plane first
    chunk index      int64 offset of each frame, followed by the end offset of the last frame
    document index   int64 doc_id of each document, followed by the int64 token count of each document
    footer           int64 ids, int64 documents, uint32 ids per chunk, uint8 bytes per id, uint8 bits per plane, magic
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    to_byte_planes,
    from_byte_planes,
    lengths_to_offsets,
    find_runs,
)
from tillhouse.llm.files import read_manifest, read_files, write_files
from tillhouse.llm.rows import with_prefix_sums
from tillhouse.llm.texts import iter_text_blocks
from tillhouse.llm.token_ids import IdEncoder
from tillhouse.sources.scratch import checkpoint

_MAGIC = b"PLANES01"
_FOOTER_FORMAT = "<qqIBB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)

_BLOCK_BYTES = 8 << 20
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PlaneLayout:
    """Chunking and transposition settings for token ids. ``plane_bits`` is 1 for bit planes and 8 for byte planes."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.chunk_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Unsupported {self}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> Iterable[np.ndarray]:
        """Split a chunk of token ids into planes."""
        planes = to_byte_planes(ids.astype(f"<u{self.id_bytes}"))
        if self.plane_bits == 8:
            return planes
        return np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
        )

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a chunk of ``count`` token ids from its planes."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return from_byte_planes(planes, f"<u{self.id_bytes}")


def write_plane_file(
    file: BinaryIO,
    documents: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    layout: PlaneLayout,
    level: int = 3,
) -> int:
    """Write blocks of (document ids, token ids, document lengths) and return the number of token ids written."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frame_sizes, doc_ids, lengths = [], [], []

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            for plane in layout.split(ids[start : start + layout.chunk_ids]):
                frame_sizes.append(file.write(compressor.compress(plane)))

    pending = np.empty(0, np.uint32)
    for block_doc_ids, ids, block_lengths in documents:
        doc_ids.append(block_doc_ids.astype("<i8"))
        lengths.append(block_lengths.astype("<i8"))
        pending = np.append(pending, ids)
        full_chunks, pending = np.split(
            pending, [len(pending) - len(pending) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
    write_chunks(pending)

    for index_part in (
        lengths_to_offsets(frame_sizes).astype("<i8"),
        *doc_ids,
        *lengths,
    ):
        file.write(index_part.tobytes())
    num_tokens = sum(int(part.sum()) for part in lengths)
    file.write(
        struct.pack(
            _FOOTER_FORMAT, num_tokens, sum(map(len, doc_ids)), *astuple(layout), _MAGIC
        )
    )
    return num_tokens


class PlaneFileReader:
    """Random-access reader over an open plane file, for data loaders. ``offsets`` holds each document's start."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        footer = (
            self._bytes(footer_offset, _FOOTER_BYTES) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a complete plane file")
        self.size, num_docs, *layout_fields, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.layout = PlaneLayout(*layout_fields)
        num_frames = -(-self.size // self.layout.chunk_ids) * self.layout.planes
        index_bytes = 8 * (num_frames + 1 + 2 * num_docs)
        index = np.frombuffer(
            self._bytes(footer_offset - index_bytes, index_bytes), "<i8"
        )
        self._frames, self.doc_ids, lengths = np.split(
            index, [num_frames + 1, num_frames + 1 + num_docs]
        )
        self.offsets = lengths_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"{start}:{stop} is not within the file's {self.size} ids")
        chunk_size = self.layout.chunk_ids
        chunks = map(self._chunk, range(start // chunk_size, -(-stop // chunk_size)))
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % chunk_size :][
            : stop - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._frames[chunk_index * layout.planes :][
            : layout.planes + 1
        ].tolist()
        frames = [
            zstandard.decompress(self._bytes(start, stop - start))
            for start, stop in zip(offsets, offsets[1:])
        ]
        planes = np.frombuffer(b"".join(frames), np.uint8).reshape(layout.planes, -1)
        return layout.join(
            planes, min(layout.chunk_ids, self.size - chunk_index * layout.chunk_ids)
        )

    def _bytes(self, start: int, count: int) -> bytes:
        self._file.seek(start)
        return self._file.read(count)


def write_token_planes(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    Documents are range-partitioned in a single shuffle, then each task encodes its partition directly into one file.

    Null or empty text produces only ``end_id``. Duplicate rows are kept, and rows with the same id are sorted by text.
    Rows with a null ``doc_id`` cannot be ordered and are dropped. Other columns are ignored. Empty input produces a
    directory with no plane files.
    """
    encoder = IdEncoder(tokenizer_path)
    layout = PlaneLayout(
        chunk_ids, 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4, plane_bits
    )
    # Broadcast values persist in each Python worker, so the encoder and its word cache are reused across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, lengths = worker_cache.value.setdefault("encoder", encoder).encode(
            batch["text"]
        )
        return (
            batch["doc_id"].to_numpy(),
            np.insert(ids, np.cumsum(lengths), end_id),
            lengths + 1,
        )

    def write(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> int:
        return write_plane_file(
            file,
            map(encode_batch, iter_text_blocks(batches, _BLOCK_BYTES)),
            layout,
            level,
        )

    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    write_files(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"),
        output_dir,
        ".planes",
        write,
    )


def read_token_planes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plane files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` packed as
    little-endian unsigned 32-bit integers.
    """

    def read(manifest_entry: dict, file: BinaryIO) -> Iterator[pa.RecordBatch]:
        reader = PlaneFileReader(file)
        for first_doc, count in zip(*find_runs(reader.offsets[:-1] // _IDS_PER_BATCH)):
            offsets = reader.offsets[first_doc : first_doc + count + 1]
            ids = np.split(
                reader.read(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[first_doc : first_doc + count],
                    "start": manifest_entry["ids_before"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [doc_tokens.tobytes() for doc_tokens in ids],
                }
            )

    manifest = checkpoint(
        with_prefix_sums(
            read_manifest(spark, input_dir), ["part"], ids_before=col("items")
        )
    )
    return read_files(
        manifest, read, "doc_id long, start long, n_tokens long, ids binary"
    )
