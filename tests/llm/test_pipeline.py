"""The pipeline as a whole, and each stage on odd rows. All texts are made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    EDGE_CASE_ROWS,
    PASSAGE,
    replace_random_words,
    create_edge_case_docs,
)
from tests.llm.test_packing import unpack_sequences
from tests.support import records, values

SYLLABLES = "ka lo mi tu re san vel dor".split()
ALL_IDS = sorted(
    (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=lambda doc_id: doc_id or -99
)
EXPECTED_IDS_BY_STAGE = {
    "language_id": [doc_id for doc_id in ALL_IDS if doc_id not in (1, 2, 3)],
    "jaccard_join": [-7, 1, 2, 3, 4, 5, 9, 2**62],
    "decontamination": [1, 2, 3, 4, 6, 9, 10, 2**62],
    "pii": ALL_IDS,
}


def generate_words(seed: int, num_words: int = 200) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words)]


@pytest.fixture
def folder(tmp_path):
    items = {"item_id": [1, 2], "text": [PASSAGE, " ".join(generate_words(9, 20))]}
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    metadata_cols = {"lang": F.lit("en"), "n_chars": F.lit(None).cast("long")}
    return create_edge_case_docs(
        spark, "score", "spans", "component_id", "text_hash"
    ).withColumns(metadata_cols)


def test_packs_only_filtered_and_redacted_documents(spark, folder):
    texts = {
        1: generate_words(1),
        2: generate_words(1),
        3: replace_random_words(random.Random(0), generate_words(1), 2),
        4: [*generate_words(4), "someone@example.com"],
        5: generate_words(5) + generate_words(9, 20),
        6: ["жук", "ползёт"] * 50,
        7: [],
        8: generate_words(8, 900),
    }
    table = {
        "doc_id": list(texts),
        "text": [" ".join(words) for words in texts.values()],
        "lang": ["xx" if doc_id < 6 else None for doc_id in texts],
    }
    pq.write_table(pa.table(table), f"{folder}/documents.parquet")
    expected_words = {
        1: generate_words(1),
        4: [*generate_words(4), "<EMAIL>"],
        8: generate_words(8, 900),
    }
    expected = {doc_id: " ".join(words) for doc_id, words in expected_words.items()}
    actual = unpack_sequences(records(corpus_pipeline.run(spark, folder)), 1024, pad=0)
    assert actual == brute_force.tokenize_corpus(expected, "byte_bpe_50k.json", 0)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_keeps_expected_edge_case_rows_and_preserves_schema(
    spark, folder, docs, name, stage
):
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert values(result, "doc_id", "spans") == [
        (doc_id, "extra") for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]


def test_drops_unknown_languages_in_known_script(spark, data_dir):
    # Synthetic sentences in Dutch, Italian and Indonesian.
    unknown_texts = [
        "Gisteren zijn wij met de fiets naar het dorp gereden om brood en kaas te kopen.",
        "Ieri siamo andati in bicicletta al paese per comprare il pane e il formaggio.",
        "Kemarin kami pergi ke desa dengan sepeda untuk membeli roti dan keju.",
    ]
    sf_dir = str(data_dir / "sf0.01")
    known_docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_docs = spark.createDataFrame(
        [(-1, text, None) for text in unknown_texts], known_docs.schema
    )
    filtered = corpus_pipeline.filter_languages(
        spark, known_docs.union(unknown_docs), sf_dir
    )
    assert values(filtered, "doc_id") == values(known_docs, "doc_id")


def test_packing_stage_includes_every_edge_case_document(spark, folder, docs):
    pieces = corpus_pipeline.pack(spark, docs, folder).selectExpr("inline(pieces)")
    assert set(values(pieces, "doc_id")) == set(EDGE_CASE_CORPUS)


def test_empty_input_returns_no_rows(spark, folder, docs):
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
