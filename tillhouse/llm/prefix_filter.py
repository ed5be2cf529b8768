"""Exact prefix filtering for documents that overlap too much for signatures to separate, e.g. due to boilerplate.

Shingles are sorted by ascending document frequency. In both documents of a pair, the entire overlap lies at or after
their rarest shared shingle. A similar pair therefore shares that shingle's bucket, and a document only needs to be in
a bucket if its suffix weight from that shingle onward is large enough (Bayardo et al., 2007). Boilerplate shingles
sort last, so a document with enough unique content is not assigned to any of their buckets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tillhouse.llm.arrays import parent_indices
from tillhouse.llm.dart_minhash import build_shingles
from tillhouse.llm.texts import map_blocks
from tillhouse.sources.scratch import checkpoint

# Relative tolerance on the bounds, so that rounding errors never drop a pair that is exactly at the threshold.
_MARGIN = 1e-9


def prefix_buckets(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return (``doc_id``, ``bucket``) rows such that any two documents that meet the threshold share a bucket.

    ``first`` is the member with the lowest total weight. Documents similar only through a shared passage also match it.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingles(batch["text"], shingle_words)
        doc_idx = parent_indices(sets.sizes)
        columns = [
            batch["doc_id"].take(doc_idx),
            sets.totals()[doc_idx],
            sets.elements.view(np.int64),
            sets.weights,
        ]
        return pa.record_batch(columns, ["doc_id", "total", "bucket", "weight"])

    df = map_blocks(
        texts.select("doc_id", "text"),
        explode_shingles,
        "doc_id long, total long, bucket long, weight long",
    )
    shared = df.join(
        checkpoint(df.groupBy("bucket").count().filter(col("count") > 1)).hint("merge"),
        "bucket",
    )
    suffix_sum = F.sum("weight").over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    )
    suffix_weight = col("rest")
    total_weight = col("total")
    min_similarity = threshold * (1 - _MARGIN)
    members = checkpoint(
        shared.withColumn("rest", suffix_sum).filter(
            suffix_weight >= min_similarity * total_weight
        )
    )

    min_weight_docs = checkpoint(
        members.groupBy("bucket").agg(
            F.min(struct("total", "doc_id")).alias("lightest")
        )
    )
    return (
        members.join(min_weight_docs, "bucket")
        .filter(
            suffix_weight
            >= min_similarity * (total_weight + col("lightest.total") - suffix_weight)
        )
        .select("doc_id", "bucket", col("lightest.doc_id").alias("first"))
    )
