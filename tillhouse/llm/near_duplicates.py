"""Near-duplicate clustering using LSH over DartMinHash signatures, followed by exact verification.

Two documents share an edge if the weighted Jaccard similarity of their shingle counts meets the threshold, and
clusters are the connected components of that graph. Documents share a bucket if their signatures match in a band.
No step materializes all pairs in a bucket, and bucket sizes are not capped:

1. Deduplicate documents with identical shingles before bucketing.
2. Compare each document with the first document in each of its buckets. This resolves a group of near-identical
   documents in linear time.
3. In buckets that still span multiple clusters, compare the documents outside the largest cluster with all others.
4. If too many documents are outside the largest cluster (e.g. because of shared boilerplate), re-bucket that bucket's
   documents with an exact prefix filter instead, and apply steps 2 and 3 to the new buckets.

Comparisons run in tiles of bounded size. Each tile is first filtered on signatures alone, and text is joined in only
for members with a candidate match in the tile. A tile emits only the edges needed to connect its similar members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import mix, sequence_sums
from tillhouse.llm.components import connected_components
from tillhouse.llm.dart_minhash import build_shingles, compute_signatures
from tillhouse.llm.prefix_filter import prefix_buckets
from tillhouse.llm.rows import (
    left_join_lookup,
    map_groups,
    deduplicate_by_id,
    repeat_documents,
)
from tillhouse.llm.texts import map_blocks
from tillhouse.sources.scratch import checkpoint

# Skip a pair if its signature match count is this many standard deviations below the count expected at the threshold.
_SLACK = 5.0

# A document occupies one tile slot (the "seats" column), plus one for every this many bytes of text.
_SLOT_BYTES = 8192

# A bucket is oversized if the documents outside its largest cluster need more than this many rows of tiles.
_MAX_TILE_ROWS = 2

_ANY_BAND = -1
_FIRST_TEXT_LABEL = -(2**63)
_LARGEST_CLUSTER_LABEL = 2**63 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_size) ** bands``. With the defaults that
    is 1 in 20,000 at the threshold and 1 in 5 billion at 0.9. A tile has about ``tile_seats`` slots per side.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_seats: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.tile_seats) < 1
        ):
            raise ValueError(f"Unsupported {self}")

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        expected = self.threshold * self.coordinates
        return expected - _SLACK * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by their full ``text`` and map each ``doc_id`` to a ``class_id``, the lowest id in its cluster.

    Matching ignores case and the type of whitespace. Texts shorter than one shingle match only their exact duplicates;
    null, empty and blank texts form one cluster. The threshold is inclusive. Rows with a null ``doc_id`` are dropped,
    and for duplicate ids the text that sorts last is used. Other columns are ignored. Empty input produces empty
    output.
    """
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", ["text"]
    )
    signatures = checkpoint(_compute_doc_signatures(docs, similarity))
    first_doc = F.min(struct("doc_id", "seats", "signature")).alias("first")
    unique_docs = checkpoint(
        signatures.groupBy("content").agg(first_doc).select("content", "first.*")
    )

    members = _bucket_members(unique_docs, similarity)
    member_ids = members.select("doc_id").distinct().withColumn("is_member", lit(True))
    texts = checkpoint(
        left_join_lookup(docs, member_ids, "doc_id")
        .filter("is_member")
        .drop("is_member")
    )
    components = _find_components(members, unique_docs, texts, similarity)

    clusters = _with_class_id(unique_docs.select("doc_id", "content"), components).drop(
        "doc_id"
    )
    return (
        signatures.select("doc_id", "content")
        .join(clusters, "content")
        .select("doc_id", "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    copies = (col("doc_id") == col("class_id")).cast("int").alias("copies")
    return repeat_documents(
        docs, cluster_near_duplicates(docs, similarity).select("doc_id", copies)
    )


def _compute_doc_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's signature, slot count and ``content``, a 128-bit hash of its weighted shingles."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_shingles(batch["text"], similarity.shingle_words)
        hashes = mix(shingles.elements + shingles.weights.view(np.uint64))
        hash_halves = [
            sequence_sums(half.view(np.int64), shingles.sizes)
            for half in (hashes, mix(hashes))
        ]
        matrices = np.column_stack(hash_halves), compute_signatures(
            shingles, similarity.coordinates
        )
        cols = [[row.tobytes() for row in matrix] for matrix in matrices]
        return pa.record_batch(
            [batch["doc_id"], batch["seats"], *cols],
            ["doc_id", "seats", "content", "signature"],
        )

    num_slots = 1 + floor(coalesce(octet_length("text"), lit(0)) / _SLOT_BYTES)
    schema = "doc_id long, seats long, content binary, signature binary"
    return map_blocks(docs.withColumn("seats", num_slots), hash_batch, schema)


def _bucket_members(unique_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and non-singleton ``bucket``, with the ``band`` and the lowest id as ``first``."""
    width = 2 * similarity.band_size
    keys = [
        xxhash64(lit(i), substring("signature", 1 + i * width, width))
        for i in range(similarity.bands)
    ]
    banded = unique_docs.select(
        "doc_id", "seats", posexplode(array(*keys)).alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    return checkpoint(
        banded.join(
            checkpoint(buckets.filter(col("count") > 1).drop("count")), "bucket"
        )
    )


def _find_components(
    members: DataFrame,
    signed: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute connected components over the similarity edges between documents that share a bucket."""
    find_edges = partial(
        _find_similarity_edges, signed=signed, texts=texts, similarity=similarity
    )
    components = connected_components(
        find_edges(_build_star_tiles(members, similarity))
    )
    unresolved = _unresolved_bucket_members(members, components, similarity)

    oversized = col("rows") > _MAX_TILE_ROWS
    if not unresolved.filter(oversized).isEmpty():
        texts_to_rebucket = texts.join(
            unresolved.filter(oversized), "doc_id", "left_semi"
        )
        exact = prefix_buckets(
            texts_to_rebucket, similarity.shingle_words, similarity.threshold
        )
        exact = checkpoint(
            exact.join(signed.select("doc_id", "seats"), "doc_id").withColumn(
                "band", lit(_ANY_BAND)
            )
        )
        components = connected_components(
            components.unionByName(find_edges(_build_star_tiles(exact, similarity)))
        )
        unresolved = unresolved.filter(~oversized).unionByName(
            _unresolved_bucket_members(exact, components, similarity)
        )

    new_edges = checkpoint(find_edges(_build_grid_tiles(unresolved)))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges))
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.select(col("node").alias("doc_id"), "root"), "doc_id", "left"
    )
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")


def _num_tile_parts(num_slots: Column, similarity: SimilarityConfig) -> Column:
    return ceil(num_slots / similarity.tile_seats)


def _assign_tile_side(
    df: DataFrame, tile: Column, label: Column, band: Column, *, is_left: bool
) -> DataFrame:
    """Assign rows to one side of a tile. Each left row is compared with the right rows that have a higher label."""
    return df.select(
        tile.alias("tile"),
        "doc_id",
        label.alias("label"),
        band.alias("band"),
        lit(is_left).alias("is_left"),
    )


def _build_star_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair a ``first`` document (left) with a subset of the other members of its buckets (right)."""
    others = checkpoint(
        members.filter(col("doc_id") != col("first"))
        .select("first", "doc_id", "seats")
        .distinct()
    )
    parts = checkpoint(
        others.groupBy("first").agg(
            _num_tile_parts(F.sum("seats"), similarity).alias("parts")
        )
    )
    others = others.join(parts, "first").withColumn(
        "tile", xxhash64("first", pmod(xxhash64("doc_id"), "parts"))
    )
    first_docs = others.select("tile", col("first").alias("doc_id")).distinct()
    left = _assign_tile_side(
        first_docs, col("tile"), lit(_FIRST_TEXT_LABEL), lit(_ANY_BAND), is_left=True
    )
    return left.union(
        _assign_tile_side(
            others, col("tile"), col("doc_id"), lit(_ANY_BAND), is_left=False
        )
    )


def _unresolved_bucket_members(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-cluster buckets, with each bucket's ``largest`` cluster and tile grid dimensions."""
    members = checkpoint(_with_class_id(members.drop("first"), components))
    cluster_sizes = members.groupBy("bucket", "class_id").agg(
        F.sum("seats").alias("seats")
    )
    grids = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("seats", "class_id")).class_id.alias("largest"),
        _num_tile_parts(F.sum("seats") - F.max("seats"), similarity).alias("rows"),
        _num_tile_parts(F.sum("seats"), similarity).alias("columns"),
    )
    return checkpoint(members.join(checkpoint(grids.filter(col("rows") > 0)), "bucket"))


def _build_grid_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per bucket, pairing members outside its largest cluster (left) with all members (right)."""

    def replicate(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        df = df.withColumn(hash_axis, pmod(xxhash64("doc_id"), f"{hash_axis}s"))
        return df.withColumn(
            explode_axis, explode(sequence(lit(0), col(f"{explode_axis}s") - 1))
        )

    not_in_largest = col("class_id") != col("largest")
    label = when(not_in_largest, col("class_id")).otherwise(_LARGEST_CLUSTER_LABEL)
    tile_cols = xxhash64("bucket", "row", "column"), label, col("band")
    left = _assign_tile_side(
        replicate(members.filter(not_in_largest), "row", "column"),
        *tile_cols,
        is_left=True,
    )
    return left.union(
        _assign_tile_side(
            replicate(members, "column", "row"), *tile_cols, is_left=False
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, signed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect the similar documents within each tile."""

    def filter_candidates(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        has_candidate = np.zeros(len(tile), bool)
        for left, candidates in _find_candidates(tile, similarity):
            has_candidate[left] = has_candidate[candidates] = True
        if has_candidate.any():
            yield tile.filter(has_candidate)

    def verify_candidates(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        if edges := list(_find_spanning_edges(tile, similarity)):
            yield pa.record_batch(
                [tile["doc_id"].take(np.array(indices)) for indices in zip(*edges)],
                ["node", "root"],
            )

    schema = "doc_id long, tile long, label long, band int, is_left boolean, signature binary"
    filtered = map_groups(
        tiles.join(signed.select("doc_id", "signature"), "doc_id"),
        "tile",
        filter_candidates,
        schema,
    )
    # Sort each tile so that task retries select the same edges.
    with_texts = filtered.join(texts.hint("merge"), "doc_id")
    return map_groups(
        with_texts,
        "tile",
        verify_candidates,
        "node long, root long",
        order=["is_left", "doc_id"],
    )


def _find_candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (left index, right indices) for each left row with candidates that pass the signature filter.

    A pair that matches in multiple bands is handled by the tile for the first matching band.
    """
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    labels = tile["label"].to_numpy()
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    band = tile["band"][0].as_py()
    right = np.flatnonzero(~is_left)
    for left in np.flatnonzero(is_left):
        candidates = right[labels[right] > labels[left]]
        matches = signatures[candidates] == signatures[left]
        selected = np.flatnonzero(
            np.count_nonzero(matches, axis=1) >= similarity.least_agreement
        )
        if band != _ANY_BAND and len(selected):
            shared_bands = (
                matches[selected]
                .reshape(-1, similarity.bands, similarity.band_size)
                .all(axis=2)
            )
            selected = selected[shared_bands.argmax(axis=1) == band]
        if len(selected):
            yield left, candidates[selected]


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges verified by exact weighted Jaccard similarity, skipping pairs that are already connected."""
    shingles = build_shingles(tile["text"], similarity.shingle_words)
    unique_shingles, shingle_ids = np.unique(shingles.elements, return_inverse=True)
    shingles = shingles._replace(elements=shingle_ids)
    totals = shingles.totals()
    clusters = tile["label"].to_numpy().copy()
    left_weights = np.zeros(len(unique_shingles), np.int64)
    for left, candidates in _find_candidates(tile, similarity):
        candidates = candidates[clusters[candidates] != clusters[left]]
        left_set = shingles.take(np.array([left]))
        right_sets = shingles.take(candidates)
        left_weights[left_set.elements] = left_set.weights
        overlap = sequence_sums(
            np.minimum(left_weights[right_sets.elements], right_sets.weights),
            right_sets.sizes,
        )
        left_weights[left_set.elements] = 0
        matches = candidates[
            overlap / (totals[left] + totals[candidates] - overlap)
            >= similarity.threshold
        ]
        matched_clusters, first_indices = np.unique(
            clusters[matches], return_index=True
        )
        clusters[np.isin(clusters, matched_clusters)] = clusters[left]
        yield from ((right, left) for right in matches[first_indices])
