"""Test that word-by-word encoding matches full-text encoding by the ``tokenizers`` library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillhouse.llm.tokenizing import Encoder, encodes_word_by_word, tokenizer_file

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x0b\x1c\x00'.,1aZséÿ×÷ßǅ日😀Σİ\u0301\u0338=\u00a0\u0085\u2028\u3000\u1680"
    ]
    + ["  ", "'ll", "the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    tokenizer.encode_special_tokens = True
    actual = [
        ids.tolist() for (ids,) in encoder.documents([pa.record_batch({"text": texts})])
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(name):
    definition = read_tokenizer_definition(name)
    encoder = Encoder(definition, end_id=1)
    tokenizer = Tokenizer.from_str(definition)
    assert encodes_word_by_word(definition)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(config)
    assert not encodes_word_by_word(definition)
    assert_same_ids(
        Encoder(definition, 1), Tokenizer.from_str(definition), ["one,two", "", "a b"]
    )
