"""Queries that run the corpus operators with production parameters on the tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, lit, octet_length, xxhash64

from tillhouse.llm.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.mixing import Mix, mix_sources
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.piece_lattice import Vocabulary
from tillhouse.llm.plane_files import read_token_planes, write_token_planes
from tillhouse.llm.sentence_pieces import encode_n_best
from tillhouse.llm.sharding import pack_shards
from tillhouse.llm.suffix_tree import score_documents, train_suffix_tree
from tillhouse.llm.top_products import quantize, top_k_inner_products
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.sources.scratch import make_scratch_path


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``num_folds`` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a suffix tree trained on 6/7 of the corpus, and with a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    model = train_suffix_tree(docs.filter(~is_held_out(7)))
    held_out = is_held_out(7).alias("held_out")
    train_tokens = lit(model.train_tokens).cast("long")
    return score_documents(model, docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )


def token_plane_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all token ids to plane files, then read them back and return each document's offset and checksum."""
    target = target or make_scratch_path(spark, "token-planes")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_planes(
        read_table(spark, folder, "documents"), target, tokenizer_path, end_id=0
    )
    return read_token_planes(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def best_fit_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Pack documents into shards of similar byte size, co-locating identical texts. Null text is treated as empty."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("group"),
    )
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return pack_shards(docs, shards=shards).select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out a quarter of the labeled documents."""
    return train_toxicity(docs, labels.filter(~is_held_out(4)))


def noisy_or_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(
        toxicity_model(docs, read_table(spark, folder, "labels")), docs
    )
    return scores.select(
        "doc_id", is_held_out(4).alias("held_out"), "score", "predicted", "offending"
    )


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    weight = get(lit([5, 2, 1]), (col("source_rank") % 3).cast("int"))
    return mix_sources(docs, weight, budget_share=1.5, max_epochs=2)


def low_discrepancy_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    sampled = training_mix(read_table(spark, folder, "documents")).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken")


def dart_minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 other embeddings by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def piece_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary used to encode the corpus."""
    return Vocabulary.load(resolve_tokenizer_path("piece_bpe_32k.model", tokenizers))


def n_best_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode every document into its four best segmentations and verify that decoding round-trips."""
    return encode_n_best(
        read_table(spark, folder, "documents"), piece_vocabulary(tokenizers)
    )
