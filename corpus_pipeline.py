"""Convert raw documents to training token IDs: filter toxic text, remove near duplicates, mix sources, and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory. Each stage's output is written
to Parquet and read back by the next, so executor loss requires recomputing at most part of one stage.

All stages treat null text as empty, process text of any length without truncation, and return empty output for empty
input. All but the last return the retained rows unchanged, including any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.inputs import read_table
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import piece_vocabulary, toxicity_model, training_mix
from tillhouse.llm.sentence_pieces import encode_n_best
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.scratch import make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents by text, regardless of ID, using a model trained on the labelled data in ``sf_dir``."""
    model = toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(model, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Drop null IDs and deduplicate by ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the training mix. Drop documents with no words or a null ID."""
    return training_mix(docs).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the best SentencePiece IDs and n-best alternatives for every row, including duplicates and null IDs."""
    return encode_n_best(docs, piece_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name in a new ``output_dir``."""
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.folder, arguments.target)
