"""Test binary token ID records and their index."""

import random
import struct
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_CORPUS, create_docs_df, create_edge_case_docs
from tests.support import values
from tillhouse.llm.checksums import crc32c
from tillhouse.llm.records import read_records, with_stream_start, write_records
from tillhouse.llm.tokenizing import tokenizer_file

TOKENIZER = "word_bpe_49k.json"
CORPUS = {
    doc_id: f"Text number {doc_id}. " * (doc_id % 7) for doc_id in range(200, 0, -1)
}


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def reference_masked_crc32c(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def write_test_records(docs_df, output_dir, end_id=1) -> str:
    write_records(
        docs_df, str(output_dir / "set one"), tokenizer_file(TOKENIZER), end_id
    )
    return str(output_dir / "set one")


def collect_token_ids(records_df) -> list[tuple[int, list[int]]]:
    return [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in records_df.collect()
    ]


def test_crc32c_matches_reference_implementation():
    messages = [
        random.Random(size).randbytes(size) for size in (*range(40), 1000, 4097)
    ]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    path = write_test_records(
        create_edge_case_docs(spark, "shard", "ids", "offset"), tmp_path, end_id
    )
    expected = sorted(
        brute_force.tokenize_corpus(EDGE_CASE_CORPUS, TOKENIZER, end_id).items()
    )
    assert collect_token_ids(read_records(spark, path)) == expected


def test_shards_are_readable_without_index(spark, tmp_path):
    write_test_records(create_docs_df(spark, CORPUS), tmp_path)
    actual = []
    for shard in sorted(tmp_path.glob("*/shards/*")):
        with shard.open("rb") as stream:
            while length_bytes := stream.read(8):
                assert stream.read(4) == reference_masked_crc32c(length_bytes)
                payload = stream.read(int.from_bytes(length_bytes, "little"))
                assert stream.read(4) == reference_masked_crc32c(payload)
                doc_id, _, *ids = struct.unpack(f"<qI{len(payload) // 2 - 6}H", payload)
                actual.append((doc_id, ids))
    assert actual == sorted(brute_force.tokenize_corpus(CORPUS, TOKENIZER, 1).items())


def test_seeded_shuffle_is_deterministic_and_preserves_records(spark, tmp_path):
    path = write_test_records(create_docs_df(spark, CORPUS), tmp_path)
    unshuffled, seed_1_rows, seed_1_rerun, seed_2_rows = (
        collect_token_ids(read_records(spark, path, seed)) for seed in (None, 1, 1, 2)
    )
    assert unshuffled != seed_1_rows == seed_1_rerun != seed_2_rows
    assert sorted(seed_1_rows) == sorted(seed_2_rows) == unshuffled


def test_stream_offsets_are_contiguous_across_shards(spark, tmp_path):
    records_df = read_records(
        spark, write_test_records(create_docs_df(spark, CORPUS), tmp_path)
    )
    offsets_df = with_stream_start(
        records_df.withColumn("n_tokens", F.expr("length(ids) DIV 4"))
    )
    _, starts, counts = zip(*values(offsets_df, "doc_id", "start", "n_tokens"))
    assert list(starts) == [0, *accumulate(counts)][:-1]


def test_read_fails_on_flipped_bit(spark, tmp_path):
    path = write_test_records(create_docs_df(spark, {1: "Some text"}), tmp_path)
    (shard,) = tmp_path.glob("*/shards/*")
    # Simulate corruption by flipping one payload bit.
    data = bytearray(shard.read_bytes())
    data[-6] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="corrupt"):
        read_records(spark, path).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        read_records(
            spark, write_test_records(create_docs_df(spark, []), tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_test_records(create_docs_df(spark, CORPUS), tmp_path)
