"""Synthetic test documents."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  Two  spaces\n\nand\ttabs \n ",
    "Ünï çödé ΑΒΓ 漢字かな 🙂🙂 é nbsp  em　 wide\u0085 next",
    "nul\x00 and � and ▁ and <s> <|endoftext|>  <|endoftext|> it's",
    "a" * 700,
    "la " * 900,
]


def generate_zipf_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu we".split()
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a checkpointed DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    ).checkpoint()


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, adding ``extra_cols`` to test for column name collisions."""
    docs = table(spark, "doc_id long, text string", rows, partitions)
    return docs.select("*", *(lit("clash").alias(name) for name in extra_cols))
