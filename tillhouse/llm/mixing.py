"""Mix sources to target weights with a low-discrepancy schedule, using only built-in expressions.

Each source's documents are shuffled once per epoch and split into blocks of equal word count. The unit interval is
divided among the sources by their cumulative share of blocks and sampled with the van der Corput sequence: the source
whose interval contains a point fills the next slot with its next block. Every window of the schedule, however short,
then matches each source's share to within a few blocks, whereas random sampling only converges in the long run.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.rows import left_join_lookup, deduplicate_by_id, with_prefix_sums
from tillhouse.llm.texts import WORD_PATTERN
from tillhouse.sources.scratch import checkpoint

# Minimum number of cells used to turn the range join between points and source intervals into an equi-join.
_MIN_CELLS = 1 << 16


@dataclass(frozen=True)
class Mix:
    """The sampling plan and training order of a data mix.

    * ``sources``: ``source``, ``source_rank``, ``source_size``, ``weight``, ``target`` and ``words``. ``words`` is the
      target as an integer: the exact number of words sampled.
    * ``documents``: ``doc_id`` and ``size``, plus the source's rank, size, target and words.
    * ``spans``: the training order. Each row places ``words`` words of ``doc_id``, starting at ``first_word``, at
      ``position`` in block ``slot``. All three indices are zero-based. Only a source's last block can be partial.
    * ``seed``: determines the document order within each epoch.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting the words sampled from each, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            0, ["taken"]
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each full row of ``docs`` once per epoch in which at least half of its words are sampled.

        A source contributes full epochs followed by a partial one. Only the partial epoch's cutoff, one row per source,
        is joined to the documents, so the text is not shuffled regardless of corpus size.
        """
        size = col("size")
        epoch = col("epoch")
        sort_key = struct(_shuffle_key(self.seed), "doc_id")
        doc_stats = (
            self.taken()
            .filter(size > 0)
            .withColumn("epoch", _integer_divide(col("words"), col("source_size")))
        )
        is_in_last_epoch = 2 * (col("taken") - epoch * size) >= size
        cutoffs = doc_stats.groupBy("source_rank", "epoch").agg(
            F.max(when(is_in_last_epoch, sort_key)).alias("end")
        )
        cutoffs = cutoffs.join(self.sources, "source_rank").select(
            _source_key(), "epoch", "end"
        )

        docs = deduplicate_by_id(docs, "doc_id", ["text", "source"]).filter(
            col("text").rlike(WORD_PATTERN)
        )
        joined = left_join_lookup(
            docs.select("doc_id", _source_key(), struct("*").alias("row")),
            cutoffs,
            "key",
        )
        num_copies = epoch + when(sort_key <= col("end"), 1).otherwise(0)
        return joined.select(inline(array_repeat("row", num_copies.cast("int"))))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``), allocating a word budget across sources by weight.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, the source's zero-based index in
    code point order, nulls last. The budget is ``budget_share`` times the total word count. Each source is capped at
    ``max_epochs`` times its word count, and any shortfall is redistributed to the others by weight. Results are
    deterministic for a given ``seed``. Neither the number of sources nor their size is limited by a single machine.

    A null source is treated as its own source, and null text as zero words. Documents without words and sources with a
    null or non-positive weight are not sampled. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated
    by ``doc_id``, keeping the text that sorts last. Other columns are ignored. Empty input produces an empty mix.
    """
    if block_words < 1 or budget_share < 0 or max_epochs < 0:
        raise ValueError(
            "block_words must be positive, and budget_share and max_epochs not negative"
        )
    docs = deduplicate_by_id(
        docs.select("doc_id", "source", "text"), "doc_id", ["text", "source"]
    )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = checkpoint(docs.select("doc_id", "source", word_count.alias("size")))

    sources = checkpoint(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_prefix_sums(sources, [asc_nulls_last("source")], source_rank=lit(1))
    sources = checkpoint(
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    sources = _with_targets(sources, budget_share, max_epochs)

    source_stats = sources.select(
        _source_key(), "source_rank", "source_size", "target", "words"
    )
    documents = left_join_lookup(
        doc_sizes.select("doc_id", "size", _source_key()), source_stats, "key"
    ).drop("key")
    spans = _build_blocks(documents, block_words, seed).join(
        schedule_blocks(sources, block_words), ["source_rank", "block"]
    )
    spans = spans.select(
        "slot", "position", "source_rank", "doc_id", "first_word", "words"
    )
    return Mix(sources, documents, spans, seed)


def _source_key() -> Column:
    """Return a null-safe, fixed-width join key for ``source``."""
    return coalesce(md5(col("source").cast("string")), lit("")).alias("key")


def _shuffle_key(seed: int) -> Column:
    """Return the pseudorandom sort key that orders documents within an ``epoch``."""
    return xxhash64(lit(seed), "epoch", "doc_id").alias("draw")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same words per unit weight, up to its limit.

    Sources saturate in order of ``limit / weight``. Assuming that only the preceding sources are saturated gives, for
    each source, a lower bound on the fill level. One of these bounds is tight, so their maximum is the true level.
    """
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    weighted = sources.filter(weight > 0).withColumn("full_at", limit / weight)
    prefix_sums = with_prefix_sums(
        weighted, ["full_at", "source_rank"], given=limit, spent_weight=weight
    )
    remaining_weight = greatest((total_weight or 0) - col("spent_weight"), weight)
    level = prefix_sums.agg(
        F.max((budget_share * (total_words or 0) - col("given")) / remaining_weight)
    ).first()[0]
    target = least(limit, (level or 0.0) * weight)
    return sources.withColumns(
        {"target": target, "words": least(F.round(target).cast("long"), floor(limit))}
    )


def _build_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its word budget and split them into numbered blocks."""
    epochs = sequence(lit(0), _integer_divide(col("words") - 1, col("source_size")))
    doc_epochs = documents.filter((col("size") > 0) & (col("words") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.select(
        "source_rank", "epoch", _shuffle_key(seed), "doc_id", "size", "words"
    )
    doc_offsets = with_prefix_sums(
        doc_epochs, ["epoch", "draw", "doc_id"], ["source_rank"], start=col("size")
    )

    start = col("start")
    end = least(col("start") + col("size"), "words")
    block_ids = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        doc_offsets.filter(start < end)
        .withColumn("block", explode(block_ids))
        .select(
            "source_rank",
            "block",
            "doc_id",
            (span_start - block_start).alias("position"),
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("words"),
        )
    )


def schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``source_rank`` and ``block`` to each zero-based ``slot``, given each source's ``words``.

    Scaled by ``2**num_bits``, the first ``2**num_bits`` points of the sequence are a permutation of the integers below
    that number. Each source's interval is as wide as its block count, so it gets exactly one slot per block. Points
    beyond the last interval are skipped.
    """
    num_blocks = _integer_divide(col("words") + (block_words - 1), block_words)
    intervals = with_prefix_sums(
        sources.filter(num_blocks > 0), ["source_rank"], low=num_blocks
    )
    intervals = checkpoint(
        intervals.select("source_rank", "low", (col("low") + num_blocks).alias("high"))
    )
    num_sources, num_slots = intervals.agg(
        count("*"), coalesce(F.max("high"), lit(0))
    ).first()
    num_bits = max(num_slots - 1, 1).bit_length()
    cell_width = num_slots // max(num_sources, _MIN_CELLS) + 1

    point = col("point")
    low = col("low")
    high = col("high")
    bit_reversed = reduce(
        add,
        (
            shiftleft(_get_bit(col("id"), bit), num_bits - 1 - bit)
            for bit in range(num_bits)
        ),
    )
    points = (
        sources.sparkSession.range(1 << num_bits)
        .select(bit_reversed.alias("point"))
        .filter(point < num_slots)
    )
    cells = intervals.withColumn(
        "cell",
        explode(
            sequence(
                _integer_divide(low, cell_width), _integer_divide(high - 1, cell_width)
            )
        ),
    )
    candidates = points.withColumn("cell", _integer_divide(point, cell_width)).join(
        cells.hint("shuffle_hash"), "cell"
    )
    return candidates.filter((low <= point) & (point < high)).select(
        _count_earlier_below(point, lit(num_slots), num_bits).alias("slot"),
        "source_rank",
        (
            _count_earlier_below(point, high, num_bits)
            - _count_earlier_below(point, low, num_bits)
        ).alias("block"),
    )


def _get_bit(value: Column, bit: int) -> Column:
    return shiftright(value, bit).bitwiseAND(1)


def _count_earlier_below(point: Column, bound: Column, num_bits: int) -> Column:
    """Count the points below ``bound`` that precede ``point`` in the sequence, giving a rank without a sort.

    At the lowest bit where they differ, an earlier point has a 0 and ``point`` has a 1. For each such bit, the earlier
    points are evenly spaced, so they can be counted in closed form.
    """

    def count_first_differing_at(bit: int) -> Column:
        return _get_bit(point, bit) * shiftright(
            bound - point.bitwiseAND((1 << bit) - 1) + ((2 << bit) - 1), bit + 1
        )

    return reduce(add, map(count_first_differing_at, range(num_bits)))
