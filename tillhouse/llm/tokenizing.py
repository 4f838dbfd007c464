"""Tokenize text using a ``tokenizers`` JSON file, encoding each distinct word only once."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from tillhouse.llm.arrays import Texts, lengths_to_offsets, iter_text_chunks

CHUNK_BYTES = 1 << 20
# Words are deduplicated across this many chunks and then encoded together.
CHUNKS_PER_GROUP = 28
WORDS_PER_CALL = 2048
WORDS_PER_LINE = 32
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Normalizer and pre-tokenizer steps that never merge or modify text across the boundaries
# returned by ``find_word_boundaries``.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    *WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_file(filename: str) -> str:
    """Return the path of ``filename`` in the folder set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, which is a few megabytes for any corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    Boundaries fall at the ends of texts, between a Latin letter and a non-letter ASCII character,
    at the start of whitespace, and between a single line break and a letter.
    """
    data = texts.data
    is_letter = (data | 32) - ord("a") < 26
    # À to ÿ share a UTF-8 lead byte, and all are letters except × and ÷.
    ends_letter = is_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    is_space_lead_byte = np.isin(data, MULTIBYTE_SPACE_LEAD_BYTES, kind="sort")
    maybe_whitespace = data <= ord(" ")
    maybe_whitespace[1:] |= is_space_lead_byte[:-1]
    maybe_whitespace[2:] |= is_space_lead_byte[:-2]
    starts_whitespace = ~maybe_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] - ord("\t") < 5)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts_whitespace | ends_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 128
    )
    is_boundary[2:-1] |= (
        starts_whitespace[:-1] & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def encodes_word_by_word(tokenizer_json: str) -> bool:
    """Return whether this is a byte-level BPE known to give the same ids when run word by word."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    steps = [
        step
        for stage in filter(None, (config["normalizer"], config["pre_tokenizer"]))
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]

    def match_steps(specs: Iterable[dict]) -> list[bool]:
        return [any(spec.items() <= step.items() for spec in specs) for step in steps]

    return (
        all(match_steps(WORD_LOCAL_STEPS))
        and any(match_steps(WORD_SPLITTERS))
        and any(match_steps([{"type": "ByteLevel"}]))
        and model["type"] == "BPE"
        and not model["continuing_subword_prefix"]
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )


class LatinWordEncoder:
    """Fast byte-level encoder for words of Latin letters with an optional leading space.

    In the library, normalizing and pre-tokenizing a word costs more than encoding it. For these
    words both steps work per character, so they are replaced by a translation table and the words
    are passed to the model in batches.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        pieces_by_codepoint = {
            ord(letter): pre_tokenize(f"{letter}a") for letter in f" {LATIN_LETTERS}"
        }
        self._spelling = {
            code: pieces[0][:-1]
            for code, pieces in pieces_by_codepoint.items()
            if len(pieces) == 1
        }
        self.pattern = f"^ ?[{''.join(map(chr, self._spelling)).strip()}]+$"
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit("\n")
        suffix = tokenizer.model.end_of_word_suffix or ""
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_lengths = np.array(
            [len(token.removesuffix(suffix)) for token in tokens]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, using cumulative token lengths to find where words end."""
        line_offsets = np.append(np.arange(0, len(words), WORDS_PER_LINE), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words), "\n"
        ).to_pylist()
        lines = [f"{line}\n".translate(self._spelling) for line in lines]
        encodings = self._model.encode_batch_fast(lines, add_special_tokens=False)
        token_ids = _id_lists(encodings).values.to_numpy()
        newline_positions = np.flatnonzero(
            np.frombuffer("".join(lines).encode("utf-32-le"), "<u4") == 10
        )
        word_ends = np.searchsorted(
            lengths_to_offsets(self._token_lengths[token_ids]),
            newline_positions - np.arange(len(words)),
        )
        return pa.ListArray.from_arrays(np.append(0, word_ends), token_ids)


class Encoder:
    """Per-task tokenizer that matches the library's ids for whole texts, without special tokens.

    Special token strings in the input are encoded as ordinary text, so a document cannot inject
    an end-of-document token.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        word_by_word = encodes_word_by_word(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._latin = LatinWordEncoder(self._tokenizer) if word_by_word else None
        self._end_id = end_id

    def documents(
        self, batches: Iterable[pa.RecordBatch], *columns: str
    ) -> Iterator[tuple]:
        """Yield each row's values for ``columns`` and its token ids, terminated by the end id."""
        chunks = (
            ([texts.rows[name].to_pylist() for name in columns], *self._split(texts))
            for texts in iter_text_chunks(batches, CHUNK_BYTES)
        )
        for first_chunk in chunks:
            next_chunks = islice(chunks, CHUNKS_PER_GROUP - 1 if self._latin else 0)
            yield from self._encode_together(chain([first_chunk], next_chunks))
            pa.default_memory_pool().release_unused()

    def _split(self, texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded pieces.

        Returns the distinct pieces, their indices in text order, and each text's end offset into
        those indices.
        """
        boundaries = (
            find_word_boundaries(texts) if self._latin else np.unique(texts.offsets)
        )
        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(texts.data),
        ).dictionary_encode()
        indices = pieces.indices.to_numpy().astype(
            np.min_scalar_type(len(pieces.dictionary))
        )
        return (
            pieces.dictionary,
            indices,
            np.searchsorted(boundaries, texts.offsets[1:]),
        )

    def _encode_together(self, chunks: Iterable[tuple]) -> Iterator[tuple]:
        column_values, pieces, piece_indices, text_ends = zip(*chunks)
        chunk_ranges = pairwise(
            lengths_to_offsets([len(chunk_pieces) for chunk_pieces in pieces])
        )
        pieces = pa.concat_arrays(pieces).dictionary_encode()
        pa.default_memory_pool().release_unused()
        encoded = self._encode(pieces.dictionary)
        for values, (start, stop), indices, ends in zip(
            column_values, chunk_ranges, piece_indices, text_ends
        ):
            ids_per_piece = encoded.take(pieces.indices[start:stop]).take(indices)
            ends = ids_per_piece.offsets.to_numpy()[ends]
            token_ids = np.insert(ids_per_piece.values.to_numpy(), ends, self._end_id)
            yield from zip(
                *values, np.split(token_ids, ends[:-1] + np.arange(1, len(ends)))
            )

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        if not self._latin or not len(pieces):
            return self._encode_any(pieces)
        is_latin = np.asarray(pc.match_substring_regex(pieces, self._latin.pattern))
        other_pieces = pieces.filter(~is_latin)
        latin_pieces = pieces.filter(is_latin)
        encoded_batches = [
            encode(subset.slice(start, WORDS_PER_CALL))
            for encode, subset in (
                (self._encode_any, other_pieces),
                (self._latin.encode, latin_pieces),
            )
            for start in range(0, len(subset), WORDS_PER_CALL)
        ]
        positions = np.where(
            is_latin, np.cumsum(is_latin) + np.sum(~is_latin), np.cumsum(~is_latin)
        )
        return pa.concat_arrays(encoded_batches).take(positions - 1)

    def _encode_any(self, pieces: pa.Array) -> pa.ListArray:
        texts = pieces.to_pylist()
        return _id_lists(
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )


def _id_lists(encodings: list[Encoding]) -> pa.ListArray:
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
