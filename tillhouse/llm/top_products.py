"""The exact top inner products of many queries, by retrieval from norm buckets (Teflioudi et al., 2015).

Vectors are ordered by length and cut into buckets. A query that already has ``k`` scores of at least ``floor`` needs a
cosine of ``floor / (query length * longest length in the bucket)`` to gain anything from a bucket. Above 1, the bucket
and all shorter ones are skipped. Otherwise the query prunes by length or by coordinates, whichever leaves less to do,
and the products of what is left are computed exactly.

Consecutive buckets form slices, and a task takes one slice and one block of queries. The slice of the longest vectors
goes first; the floors that it yields decide which other slices a block is sent to at all. A task holds its block and
one bucket at a time, so the other slices can grow with the input, and each row is copied to fewer tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import parent_indices, ranges, find_runs
from tillhouse.llm.rows import map_groups, deduplicate_by_id, with_prefix_sums
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.hot_keys import get_shuffle_partitions
from tillhouse.sources.scratch import checkpoint

_LOWEST_SCORE = -(2**63)
_HIGHEST_SCORE = 2**63 - 1

# Bounds are computed in floating point and widened by this much, so that rounding never prunes a tie.
_MARGIN = 1e-6

# A query prunes on its largest so many coordinates.
_FOCUS = 4

# Looking at single pairs costs about this many times as much as a matrix product does for each of its pairs.
_PAIR_COST = 8

_QUERIES_PER_BATCH = 1024

# Blocks and slices grow until there are this many pairs of them to a task, but a block only to this many components.
_CELLS_PER_TASK = 4
_BLOCK_COMPONENTS = 1 << 23


def quantize(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if any is null, not finite or beyond a 64-bit integer."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**63),
        transform(scaled, lambda x: floor(x)),
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    bucket_rows: int = 1024,
    slice_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Each query's ``k`` highest inner products, or all if there are fewer; ties go to the smaller ``vec_id``.

    Both inputs have ``vec_id`` and a ``vector`` of whole numbers, as :func:`quantized` makes it. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. With ``skip_own_id``, a query never finds the vector of its own id.
    ``slice_rows`` and ``block_rows`` are the least sizes of slices and blocks. No size changes the result.

    Rows with a null id, vector or component take no part. A product beyond a 64-bit integer counts as the nearest
    one. Of rows that share an id the greatest vector counts. Missing trailing components are 0. Other columns are
    ignored, and an empty side gives no rows.
    """
    if min(k, bucket_rows, slice_rows, block_rows) < 1:
        raise ValueError("k and the numbers of rows must be positive")
    vectors = checkpoint(_prepare_vectors(vectors))
    queries = checkpoint(_prepare_vectors(queries))
    n_queries, width = queries.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    # For a given number of cells, square ones need the fewest copies.
    side = math.isqrt(
        n_queries
        * vectors.count()
        // (_CELLS_PER_TASK * get_shuffle_partitions(vectors))
    )
    blocks = max(
        -(-n_queries // max(block_rows, min(side, _BLOCK_COMPONENTS // width))), 1
    )
    ranked = with_prefix_sums(vectors, [desc("length"), "vec_id"], place=lit(1))
    in_slice = floor((col("place") - slice_rows) / max(slice_rows, side)) + 1
    vectors = checkpoint(ranked.withColumn("slice", in_slice).drop("place"))
    block = pmod(xxhash64("vec_id"), lit(blocks))
    queries = queries.withColumns({"block": block, "floor": lit(_LOWEST_SCORE)})

    def search_cell(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _search_cell(batches, width, k, bucket_rows, skip_own_id)

    def search(asking: DataFrame, candidates: DataFrame, cell: str) -> DataFrame:
        schema = "query_id long, vec_id long, score long"
        order = [col("floor").isNull(), desc("length")]
        return map_groups(
            union_by_name(asking, candidates), cell, search_cell, schema, order
        )

    def best(found: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    every_block = explode(sequence(lit(0), lit(blocks - 1)))
    longest = (
        vectors.filter(col("slice") == 0)
        .repartition("vec_id")
        .withColumn("block", every_block)
    )
    leading = checkpoint(best(search(queries, longest, "block")))
    shorter = vectors.filter(col("slice") > 0)
    if shorter.isEmpty():
        return leading

    floors = leading.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    informed = (
        queries.join(floors, "vec_id", "left")
        .withColumn("floor", coalesce("score", "floor"))
        .drop("score")
    )
    cells = _candidate_cells(informed, shorter)
    further = search(
        informed.join(cells, "block"), shorter.join(cells, "slice"), "cell"
    )
    return best(leading.drop("rank").unionByName(further))


def _candidate_cells(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """A ``cell`` for each block and each slice after the first that is long enough for one of the block's queries."""
    slices = checkpoint(vectors.groupBy("slice").agg(F.max("length").alias("longest")))
    needed = F.min(when(col("floor") > 0, col("floor") / col("length")).otherwise(0))
    return checkpoint(
        queries.groupBy("block")
        .agg(needed.alias("needed"))
        .withColumn("slice", explode(sequence(lit(1), lit(slices.count()))))
        .join(slices, "slice")
        .filter(col("longest") >= col("needed") * (1 - _MARGIN))
        .select("block", "slice", xxhash64("block", "slice").alias("cell"))
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    length = sqrt(
        aggregate("vector", lit(0.0), lambda total, x: total + x.cast("double") * x)
    )
    return (
        deduplicate_by_id(rows, "vec_id", ["vector"])
        .withColumn("length", length)
        .filter(col("length").isNotNull())
    )


class _Vectors:
    """Some rows of a task as a matrix, without the components beyond ``width``, which no query has."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.ids = rows["vec_id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        values = np.zeros((len(rows), sizes.max(initial=width)), np.int64)
        values[parent_indices(sizes), ranges(0, sizes)] = (
            rows["vector"].flatten().to_numpy()
        )
        self.values = values[:, :width]

    @cached_property
    def angles(self) -> np.ndarray:
        """The angle between each vector and each axis."""
        return np.arccos(
            np.clip(self.values / np.maximum(self.lengths, 1)[:, None], -1, 1)
        )

    @cached_property
    def focus(self) -> np.ndarray:
        """The axes of each vector's largest coordinates."""
        return np.argsort(-np.abs(self.values), axis=1)[:, :_FOCUS]

    @cached_property
    def _by_angle(self) -> tuple[np.ndarray, np.ndarray]:
        """A sorted list of angles for each axis, laid end to end with room between them, and the rows they are of."""
        rows = np.argsort(self.angles, axis=0)
        angles = np.take_along_axis(self.angles, rows, axis=0) + 16 * np.arange(
            self.values.shape[1]
        )
        return angles.T.ravel(), rows.T.ravel()

    def near(
        self, axes: np.ndarray, angles: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Start and length, in the sorted lists, of the vectors whose angle to an axis is within reach of one."""
        starts = np.searchsorted(self._by_angle[0], 16 * axes + angles - reach)
        return (
            starts,
            np.searchsorted(self._by_angle[0], 16 * axes + angles + reach, "right")
            - starts,
        )

    def rows_at(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The rows in some stretches of the sorted lists."""
        return self._by_angle[1][ranges(starts, counts)]


class _Queries(_Vectors):
    """Queries with their best scores so far."""

    def __init__(self, rows: pa.RecordBatch, width: int, k: int, skip_own_id: bool):
        super().__init__(rows, width)
        self.k, self.skip_own_id = k, skip_own_id
        self.floors = rows["floor"].to_numpy().copy()
        self.best = [np.empty(0, np.int64)] * 3

    def visit(self, bucket: _Vectors) -> None:
        """Take in the scores of a bucket, whose vectors come longest first."""
        least = np.where(self.floors == _LOWEST_SCORE, -np.inf, self.floors)
        cosines = least / np.maximum(self.lengths * bucket.lengths[0], 1)
        active = np.flatnonzero(cosines <= 1 + _MARGIN)
        if not len(active):
            return
        # A vector within some angle of the query is within that angle of it as seen from every axis too.
        reach = np.arccos(np.clip(cosines[active] - _MARGIN, -1, 1))[:, None] + _MARGIN
        axes = self.focus[active]
        angles = self.angles[active[:, None], axes]
        starts, counts = bucket.near(axes, angles, reach)
        needed = least[active] / np.maximum(self.lengths[active], 1) * (1 - _MARGIN)
        long_enough = np.searchsorted(-bucket.lengths, -needed, "right")
        by_coordinate = counts.min(axis=1) * _PAIR_COST < long_enough

        some = np.flatnonzero(by_coordinate)
        narrowest = counts[some].argmin(axis=1)
        rows = bucket.rows_at(starts[some, narrowest], counts[some, narrowest])
        some = np.repeat(some, counts[some, narrowest])
        feasible = (
            np.abs(bucket.angles[rows[:, None], axes[some]] - angles[some])
            <= reach[some]
        ).all(axis=1)
        asking = active[some[feasible]]
        rows = rows[feasible]
        self._keep(
            asking,
            bucket.ids[rows],
            self._products(np.vecdot, asking, bucket, rows).astype(np.int64),
        )

        asking = active[~by_coordinate]
        scores = self._products(
            np.inner,
            asking,
            bucket,
            np.arange(long_enough[~by_coordinate].max(initial=0)),
        )
        gains = (scores >= self.floors[asking, None]).any(axis=1)
        asking = asking[gains]
        scores = scores[gains].astype(np.int64)
        floors = self.floors[asking]
        if scores.shape[1] > self.k:
            floors = np.maximum(
                floors, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
            )
        some, rows = np.nonzero(scores >= floors[:, None])
        self._keep(asking[some], bucket.ids[rows], scores[some, rows])

    def _products(
        self, multiply: Callable, asking: np.ndarray, bucket: _Vectors, rows: np.ndarray
    ) -> np.ndarray:
        """Exact products, in the fastest type that holds every partial sum: doubles, 64-bit or unbounded integers."""
        bound = self.lengths[asking].max(initial=0) * bucket.lengths[0]
        kind = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
        products = multiply(
            self.values[asking].astype(kind), bucket.values[rows].astype(kind)
        )
        return (
            products.clip(_LOWEST_SCORE, _HIGHEST_SCORE).astype(np.int64)
            if kind is object
            else products
        )

    def _keep(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        wanted = (scores >= self.floors[asking]) & (
            (ids != self.ids[asking]) | (not self.skip_own_id)
        )
        if not wanted.any():
            return
        asking, ids, scores = (
            np.append(old, new[wanted])
            for old, new in zip(self.best, (asking, ids, scores))
        )
        # Unlike negation, the complement reverses the order of all 64-bit integers, the lowest too.
        order = np.lexsort((ids, ~scores, asking))
        ranks = ranges(1, find_runs(asking[order])[1])
        last = order[ranks == self.k]
        self.floors[asking[last]] = scores[last]
        self.best = [column[order[ranks <= self.k]] for column in (asking, ids, scores)]


def _rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of so many, and a last one with the rest."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        while len(rest) >= rows:
            yield rest[:rows]
            rest = rest[rows:]
    if rest:
        yield rest


def _search_cell(
    cell: Iterator[pa.RecordBatch],
    width: int,
    k: int,
    bucket_rows: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """The best scores of a cell's queries, which come first and have a floor, among the vectors that follow."""
    queries, vectors = [], []
    for batch in cell:
        count = len(batch) - batch["floor"].null_count
        queries.append(batch[:count])
        if count < len(batch):
            vectors = chain([batch[count:]], cell)
            break
    groups = [
        _Queries(rows, width, k, skip_own_id)
        for rows in _rebatch(queries, _QUERIES_PER_BATCH)
    ]
    for rows in _rebatch(vectors, bucket_rows):
        bucket = _Vectors(rows, width)
        for group in groups:
            group.visit(bucket)
    for group in groups:
        asking, ids, scores = group.best
        yield pa.record_batch(
            {"query_id": group.ids[asking], "vec_id": ids, "score": scores}
        )
