"""NumPy building blocks for tasks. Many short sequences are held as one flat array and their lengths."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each sequence starts, and last where they all end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_sequences(
    values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """The elements of the chosen sequences, one sequence after another."""
    return values[ranges(lengths_to_offsets(lengths)[chosen], lengths[chosen])]


def sequence_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each sequence of whole numbers; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """A row with the lowest byte of every value, a row with the second lowest, and so on."""
    return np.ascontiguousarray(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )


def from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Undo :func:`byte_planes`."""
    return (
        np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T)
        .view(dtype)
        .ravel()
    )
