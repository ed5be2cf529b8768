"""A bounded-size Bloom filter, implemented with built-in expressions, to avoid shuffling text unnecessarily.

Each key sets a few bits in one 64-bit word. The filter is stored as a table with one row per word, so the number of
words bounds the broadcast size regardless of the number or length of the keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.sources.scratch import checkpoint

# Maximum number of words in a filter. The default takes about 40 MB as a broadcast table.
FILTER_WORDS_SETTING = "spark.tillhouse.keyFilterWords"
DEFAULT_FILTER_WORDS = 1_000_000

_BITS_PER_KEY = 3

# The false positive rate is 1% at the target load and 50% at the maximum, where filtering is no longer worthwhile.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches with ``keys_df`` on ``key``.

    Each row appears in exactly one output, with all of its columns. If there are too many keys for a filter, all rows
    are returned as possible matches. ``keys_df`` is read twice, so it should be checkpointed.
    """
    num_keys = keys_df.count()
    max_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    num_words = max(min(num_keys // _KEYS_PER_WORD, max_words), 1)
    if num_keys > _MAX_KEYS_PER_WORD * num_words:
        return df, df.filter(lit(False))

    # Cast to a common key type, because equal numbers of different types hash differently.
    key_hash = xxhash64(col(key).try_cast(keys_df.schema[key].dataType)).alias("hash")
    word_idx = pmod(shiftright("hash", 6 * _BITS_PER_KEY), lit(num_words))
    bit_positions = (
        shiftright("hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    bloom_df = checkpoint(
        keys_df.select(key_hash)
        .groupBy(word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )

    probed_df = df.select(key_hash, struct("*").alias("row")).join(
        broadcast(bloom_df), word_idx == col("word"), "left"
    )
    might_contain = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
        ~might_contain
    ).select("row.*")
