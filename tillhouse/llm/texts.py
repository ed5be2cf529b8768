"""Task-level text utilities: batch rows into size-bounded blocks and dictionary-encode the words in each block."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, find_runs

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 128

# The bytes that separate words: tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with about ``block_bytes`` of ``text``, preserving order. A text is never split."""
    pending, pending_block_id, total_bytes = [], 0, 0
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        block_ids = offsets[:-1] // block_bytes
        total_bytes = offsets[-1]
        for start, length in zip(*find_runs(block_ids)):
            if pending and block_ids[start] != pending_block_id:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, length))
            pending_block_id = block_ids[start]
    if pending:
        yield pa.concat_batches(pending)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows within its partition, without a shuffle."""
    return df.mapInArrow(
        lambda batches: map(func, iter_text_blocks(batches, block_bytes)), schema
    )


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. A null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(texts),
    )


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts. Per-word computations only need to run once, on ``distinct``."""

    distinct: pa.LargeStringArray
    # For each word occurrence, in order: its index into ``distinct`` and its start offset in the concatenated bytes.
    which: np.ndarray
    starts: np.ndarray
    # The number of words in each text.
    counts: np.ndarray


def split_words(texts: pa.Array, is_separator: np.ndarray = IS_SPACE) -> Words:
    """Split texts into words, defined as runs of non-separator bytes."""
    data, offsets = to_utf8(texts)
    in_word = ~is_separator[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _dictionary_encode_words(
        from_utf8(data[in_word], lengths_to_offsets(ends - starts)), starts, offsets
    )


def cut_words(data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray) -> Words:
    """Split texts into words between each pair of adjacent bytes flagged in ``split_table``, keeping all bytes."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        from_utf8(data, boundaries), boundaries[:-1], offsets
    )


def _dictionary_encode_words(
    words: pa.Array, starts: np.ndarray, offsets: np.ndarray
) -> Words:
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.diff(np.searchsorted(starts, offsets)),
    )
