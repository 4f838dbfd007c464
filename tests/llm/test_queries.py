"""Test the LLM queries on the smallest sample tables, with null rows added."""

import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, connect_duckdb, records, values
from tillhouse.llm import queries, query_sql
from tillhouse.llm.pii_candidates import find_strict_spans

ADDED_ROWS = {
    "documents": [{"doc_id": 9001}, {"doc_id": 9002, "text": ""}],
    "embeddings": [
        {"vec_id": 9000},
        {"vec_id": 9020, "embedding": [float("nan")] * 64},
    ],
    "pages": [{"page_id": 9001}],
    "benchmark": [{"item_id": 9001}],
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in ADDED_ROWS.items():
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        extra_rows = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_rows]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def corpus(folder):
    return read_column_by_id(folder, "documents", "text")


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, query_sql.NEAREST_EMBEDDINGS_SQL),
        (queries.repeated_passages, query_sql.REPEATED_PASSAGES_SQL),
        (queries.similar_documents, query_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["nearest embeddings", "repeated passages", "similar documents"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with connect_duckdb(folder) as connection:
        assert_same_rows(query(spark, folder), connection.sql(sql))


def test_token_records_match_reference_tokenizer(spark, folder, corpus):
    tokens = brute_force.tokenize_corpus(corpus, "word_bpe_49k.json", 1)
    starts = accumulate(map(len, tokens.values()), initial=0)
    result = queries.token_records(spark, folder)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert values(result) == [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(tokens.items(), starts)
    ]


def test_packed_pieces_cover_all_reference_tokens(spark, folder, corpus):
    result = queries.packed_pieces(spark, folder)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert values(result, "doc_id", "start", "length", "ids_crc32", "doc_tokens") == [
        (doc_id, start, len(chunk := ids[start : start + 1024]), crc32(chunk), len(ids))
        for doc_id, ids in brute_force.tokenize_corpus(
            corpus, "byte_bpe_50k.json", 0
        ).items()
        for start in range(0, len(ids), 1024)
    ]


def test_later_repeats_match_brute_force(spark, folder, corpus):
    assert values(queries.later_repeats(spark, folder)) == [
        (doc_id, size, size - len(deduplicated), runs, sha256(deduplicated).hexdigest())
        for doc_id, size, runs, deduplicated in brute_force.remove_repeated_substrings(
            corpus, 100
        )
    ]


def test_only_documents_containing_benchmark_items_are_contaminated(
    spark, folder, corpus
):
    items = list(filter(None, read_column_by_id(folder, "benchmark", "text").values()))
    expected_ids = [
        i for i, text in corpus.items() if any(item in (text or "") for item in items)
    ]
    contaminated_df = queries.benchmark_contamination(spark, folder).filter(
        "contaminated"
    )
    assert expected_ids and values(contaminated_df, "doc_id") == expected_ids


def test_personal_data_includes_all_strict_spans(spark, folder, corpus):
    rows = records(queries.personal_data(spark, folder))
    assert sorted(row["doc_id"] for row in rows) == list(corpus)
    for row in rows:
        strict_spans = list(find_strict_spans(corpus[row["doc_id"]] or ""))
        labels = [":".join(map(str, span)) for span in strict_spans]
        assert row["base_sha256"] == sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row["spans"].split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(
                span[0] == pii_type for span in strict_spans
            )


def test_url_verdicts_cover_all_pages_and_model_mostly_agrees_with_rules(spark, folder):
    rows = records(queries.url_verdicts(spark, folder))
    assert sorted(row["page_id"] for row in rows) == list(
        read_column_by_id(folder, "pages", "url")
    )
    assert {row["verdict"] for row in rows} == {"allow", "block"}
    rule_matches = [row for row in rows if row["rule"]]
    agreement_count = sum(
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in rule_matches
    )
    assert agreement_count >= 0.9 * len(rule_matches)


def test_language_detection_is_accurate_on_held_out_documents(spark, folder):
    labels = read_column_by_id(folder, "documents", "lang")
    rows = values(queries.document_languages(spark, folder))
    assert [row[:2] for row in rows] == [
        (i, zlib.crc32(b"%d" % i) % 3 == 1) for i in labels
    ]
    correct = [
        lang == (labels[doc_id] or "und")
        for doc_id, held_out, lang, _ in rows
        if held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)
    assert all(0 <= score <= 1 for *_, score in rows)
