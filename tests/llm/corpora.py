"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_frame

PASSAGE = " ".join(f"word{number}" for number in range(60))
LONG_TEXT = " ".join(
    f"w{number * number % 100_003}x{number}" for number in range(60_000)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "short"),
    (5, PASSAGE),
    (5, PASSAGE),
    (6, "An older text of the same id"),
    (6, f"Ünïcödé 😀\u00a0日本語\x00 {PASSAGE}\r\nend"),
    (None, f"no id {PASSAGE}"),
    (-7, f"{LONG_TEXT} {PASSAGE}"),
    (2**62, "la " * 300),
    (9, "x" * 3000),
    (10, "short"),
]
# Expected documents after deduplication: the lexicographically greatest text per non-null id.
EDGE_CASE_CORPUS = {
    doc_id: max(text or "" for other_id, text in EDGE_CASE_ROWS if other_id == doc_id)
    for doc_id, _ in EDGE_CASE_ROWS
    if doc_id is not None
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "start count salt key words codes group anchor region rank row best".split()
)


def create_docs_df(spark: SparkSession, rows: dict | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    data = list(rows.items() if isinstance(rows, dict) else rows)
    return literal_frame(spark, data, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_cols``."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )


def create_edge_case_docs(spark: SparkSession, *extra_cols: str) -> DataFrame:
    """Create null, empty, long, periodic and duplicate documents with conflicting column names."""
    return with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), *extra_cols)


def generate_overlapping_sequences(
    seed: int, count: int, vocab_size: int, max_segment_length: int
) -> dict[int, list[int]]:
    """Generate token sequences from random segments, periodic runs and slices of earlier ones."""
    rng = random.Random(seed)
    sequences = {}
    seen = [0]
    for doc_id in rng.sample(range(10 * count), count):
        tokens = []
        for _ in range(rng.randrange(4)):
            size, start = rng.randint(1, max_segment_length), rng.randrange(len(seen))
            sampled = [rng.randrange(vocab_size) for _ in range(size)]
            periodic = (sampled[: rng.randint(1, 5)] * size)[:size]
            tokens += rng.choice(
                [sampled, periodic, seen[start : start + size], seen[-size:]]
            )
        sequences[doc_id] = tokens
        seen += tokens
    return sequences


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions applied."""
    result = list(words)
    for _ in range(num_edits):
        result[rng.randrange(len(result))] = f"new{rng.randrange(10**6)}"
    return result
