"""Weighted MinHash signatures of word shingles using DartMinHash (Christiani, 2020).

Each element seeds a unit-density Poisson process of points ("darts") on a height-by-rank plane. A dart hits a
weighted set if its height is below the element's weight. Darts are hashed into buckets, one per signature
coordinate, and each bucket keeps its minimum-rank dart. The probability that two signatures match at a coordinate
equals the weighted Jaccard similarity of their sets.

Only about the first ``k log k`` darts are generated, so a set of ``n`` elements costs roughly ``k log k + n``,
compared with ``n * k`` for standard MinHash.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    mix,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    sequence_sums,
)
from tillhouse.llm.texts import hashes, split_words

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint64)

# Compute signatures in small batches so that the darts fit in the CPU cache.
_SETS_PER_BATCH = 48


class WeightedSets(NamedTuple):
    """Sets of 64-bit elements with positive integer weights, stored contiguously in flat arrays."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "WeightedSets":
        """Return the sets at the given indices."""
        positions = ranges(lengths_to_offsets(self.sizes)[indices], self.sizes[indices])
        return WeightedSets(
            self.elements[positions], self.weights[positions], self.sizes[indices]
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return sequence_sums(self.weights, self.sizes)


def build_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` lowercase words, weighted by frequency.

    A shorter text, including an empty or null one, produces a single shingle containing all its words.
    """
    words = split_words(texts)
    padded_lengths = np.maximum(words.counts, shingle_size)
    offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[ranges(offsets[:-1], words.counts)] = hashes(
        pc.utf8_lower(words.distinct)
    )[words.which]
    window_hashes = np.zeros(max(len(padded_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        window_hashes = mix(window_hashes + padded_hashes[i : i + len(window_hashes)])

    shingle_counts = padded_lengths - shingle_size + 1
    shingles = window_hashes[ranges(offsets[:-1], shingle_counts)]
    text_ids = parent_indices(shingle_counts)
    dedup_keys = shingles + text_ids.astype(np.uint64)
    order = np.argsort(dedup_keys)
    run_starts, run_lengths = find_runs(dedup_keys[order])
    weights = np.zeros(len(shingles), np.int64)
    weights[order[run_starts]] = run_lengths
    keep_mask = weights > 0
    return WeightedSets(
        shingles[keep_mask],
        weights[keep_mask],
        np.bincount(text_ids[keep_mask], minlength=len(texts)),
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature row of ``num_hashes`` 16-bit values per set. All sets must be non-empty."""
    signatures = np.empty((len(sets.sizes), num_hashes), np.uint16)
    pending = np.arange(len(sets.sizes))
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        incomplete = []
        for batch_indices in np.split(
            pending, range(_SETS_PER_BATCH, len(pending), _SETS_PER_BATCH)
        ):
            batch = sets.take(batch_indices)
            set_ids, ranks, fingerprints = _generate_darts(
                batch, num_darts / batch.totals()
            )
            buckets = set_ids * num_hashes + (
                (fingerprints >> 32) * np.uint64(num_hashes) >> 32
            ).astype(np.int64)
            min_ranks = np.full(len(batch_indices) * num_hashes, np.inf)
            np.minimum.at(min_ranks, buckets, ranks)
            is_min_rank = ranks == min_ranks[buckets]
            min_hashes = np.zeros(len(min_ranks), np.uint16)
            min_hashes[buckets[is_min_rank]] = fingerprints[is_min_rank].astype(
                np.uint16
            )
            signatures[batch_indices] = min_hashes.reshape(-1, num_hashes)
            incomplete.append(
                batch_indices[np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)]
            )
        pending = np.concatenate(incomplete)
        num_darts = 2 * num_darts
    return signatures


def _generate_darts(
    sets: WeightedSets, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, rank and 64-bit fingerprint of each dart that hits a set below its maximum rank.

    Region (h, r) covers heights ``[2**h - 1, 2**(h + 1) - 1)`` and ranks ``[2**r - 1, 2**(r + 1) - 1)``. It is
    divided into unit areas spanning ``2**(h - r)`` in height and ``2**(r - h)`` in rank, so that high-weight elements
    with low rank limits overlap as few areas as low-weight elements with high rank limits.
    """
    set_ids = parent_indices(sets.sizes)
    rank_levels = np.frexp(1 + max_ranks)[1][set_ids]
    darts = []
    for h in range(int(sets.weights.max()).bit_length()):
        for r in range(rank_levels.max()):
            indices = np.flatnonzero((sets.weights >= 2**h) & (rank_levels > r))
            height_spans = sets.weights[indices] - (2**h - 1)
            rank_spans = max_ranks[set_ids[indices]] - (2**r - 1)
            # Number of areas each element covers along the height (y) and rank (x) axes; the last may be partial.
            max_y = np.minimum(height_spans * 2.0 ** (r - h), 2**r)
            max_x = np.minimum(rank_spans * 2.0 ** (h - r), 2**h)
            num_cols = np.ceil(max_x).astype(np.int64)
            num_areas = np.ceil(max_y).astype(np.int64) * num_cols
            elem_ids = parent_indices(num_areas)
            row, col = np.divmod(ranges(0, num_areas), num_cols[elem_ids])
            seeds = mix(
                mix(sets.elements[indices] + np.uint64(h << 8 | r))[elem_ids]
                + (row << 32 | col).view(np.uint64)
            )

            dart_counts = np.searchsorted(_POISSON_CDF, seeds >> 32, "right")
            area_ids = parent_indices(dart_counts)
            dart_hashes = mix(seeds[area_ids] + ranges(1, dart_counts).view(np.uint64))
            y = row[area_ids] + (dart_hashes >> 32) * 2.0**-32
            x = col[area_ids] + (dart_hashes & 0xFFFFFFFF) * 2.0**-32
            elem_ids = elem_ids[area_ids]
            hits = (y < max_y[elem_ids]) & (x < max_x[elem_ids])
            darts.append(
                (
                    set_ids[indices[elem_ids[hits]]],
                    2**r - 1 + x[hits] * 2.0 ** (r - h),
                    mix(dart_hashes[hits]),
                )
            )
    return tuple(np.concatenate(chunks) for chunks in zip(*darts))
