"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py IN OUT``.

``IN`` is a directory containing the Parquet tables ``documents`` and ``benchmark``. Each stage
consumes the previous stage's output and is checkpointed to shared storage before the next starts.

All stages tolerate edge-case input. The first stage drops null and empty texts. The second drops
rows with a null id, keeps one row per duplicate id, and breaks ties by smallest id. Long texts are
not truncated. Other nulls and extra columns, regardless of name, are preserved until the last
stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_phase
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.languages import (
    keep_known_languages,
    learn_min_score,
    learn_profiles,
)
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.pii import redact, train_detector
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.queries import read_table
from tillhouse.llm.tokenizing import tokenizer_file
from tillhouse.session import start_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile learned from the corpus labels."""
    profiles = learn_profiles(docs)
    return keep_known_languages(docs, profiles, learn_min_score(docs, profiles))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 80%)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    redacted = redact(
        docs, train_detector(generate_synthetic_examples(spark)), spans=None
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack_sequences(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_phase(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("source", help="folder of the documents and the benchmark")
    parser.add_argument("output", help="Parquet folder to create")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline", {}), arguments.source).write.parquet(
        arguments.output
    )
