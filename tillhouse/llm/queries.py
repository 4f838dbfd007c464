"""Queries that run each operator on a full table and return a compact, comparable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_phase
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import SimilarityConfig, find_similarity_components
from tillhouse.llm.languages import identify_languages, learn_profiles
from tillhouse.llm.maximal_repeats import remove_repeats
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.pii import redact, train_detector
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.recompression import remove_repeated_passages
from tillhouse.llm.records import read_records, with_stream_start, write_records
from tillhouse.llm.tokenizing import tokenizer_file
from tillhouse.llm.top_k import quantize, top_k
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tillhouse.storage.scratch import make_scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), scale=64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token id records, then read back and summarize each record."""
    path = f"{make_scratch_folder(spark)}/records"
    docs = read_table(spark, folder, "documents")
    write_records(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    digests = read_records(spark, path).selectExpr(
        "doc_id",
        "shard",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    return with_stream_start(checkpoint_phase(digests)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word passages and summarize each document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for verbatim or re-parameterised benchmark items."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each document piece."""
    docs = read_table(spark, folder, "documents")
    sequences = pack_sequences(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count in the similarity graph.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85%.
    """
    docs = read_table(spark, folder, "documents")
    return find_similarity_components(docs, SimilarityConfig(words=4, percent=85))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts of ``certain`` spans by kind, and all redacted spans."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    detector = train_detector(generate_synthetic_examples(spark))
    return redact(read_table(spark, folder, "documents"), detector).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on rule matches."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def later_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 100 bytes or more that occurred earlier and summarize each document."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using profiles learned from a two-thirds training split."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
