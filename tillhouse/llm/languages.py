"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

An n-gram is one to three characters of a lowercased word padded with a space on each side. It is
packed into a single integer, using 21 bits per character.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets, iter_text_chunks
from tillhouse.llm.corpus import (
    repartition_small_input,
    text_or_empty,
    limit_arrow_batch_size,
)

UNDETERMINED = "und"
DOCUMENT_PROFILE_SIZE = 300
# Unseen scripts and random letters score below this threshold.
DEFAULT_MIN_SCORE = 0.33
SPACE = ord(" ")
CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language.

    ``ranks`` has a row for each of the sorted ``grams`` and a column for each of the sorted
    ``languages``. An n-gram missing from a language's profile has rank -1.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, ranked_grams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance, and 1 - its normalised distance."""
        if not len(ranked_grams) or not self.languages:
            return UNDETERMINED, 0.0
        row_indices = np.minimum(
            np.searchsorted(self.grams, ranked_grams), len(self.grams) - 1
        )
        matched_ranks = np.flatnonzero(self.grams[row_indices] == ranked_grams)
        profile_ranks = self.ranks[row_indices[matched_ranks]]
        out_of_place = np.minimum(
            np.abs(profile_ranks - matched_ranks[:, None]), self.size
        )
        out_of_place[profile_ranks < 0] = self.size
        distances = out_of_place.sum(axis=0) + self.size * (
            len(ranked_grams) - len(matched_ranks)
        )
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(ranked_grams)
        )


class NgramCounter:
    """Counts character n-grams, treating every non-letter as a word separator."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype="<u4")
        self._letter_or_space = np.where(
            np.strings.isalpha(code_points.view("<U1")), code_points, SPACE
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of the full text in ascending order, and their counts."""
        code_points = self._letter_or_space.take(
            np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), "<u4")
        )
        chunk_counts = [
            self._count_part(
                code_points[start : start + CHARS_PER_CHUNK + 2].astype(np.int64)
            )
            for start in range(0, len(code_points) - 2, CHARS_PER_CHUNK)
        ]
        if len(chunk_counts) == 1:
            return chunk_counts[0]
        grams, counts = map(np.concatenate, zip(*chunk_counts))
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        return unique_grams, np.bincount(inverse, counts).astype(np.int64)

    def ranked(self, text: str, size: int) -> np.ndarray:
        """Return the text's ``size`` most frequent n-grams, breaking ties alphabetically."""
        grams, counts = self.count(text)
        return grams[np.argsort(-counts, kind="stable")[:size]]

    @staticmethod
    def _count_part(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_letter = code_points != SPACE
        unigrams = code_points[:-2] << 42
        bigrams = unigrams | code_points[1:-1] << 21
        trigrams = bigrams | code_points[2:]
        grams = np.concatenate(
            (
                unigrams[is_letter[:-2]],
                bigrams[is_letter[:-2] | is_letter[1:-1]],
                trigrams[is_letter[1:-1]],
            )
        )
        grams.sort()
        offsets = run_offsets(grams)
        return grams[offsets[:-1]], offsets[1:] - offsets[:-1]


def learn_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_languages: int = 300
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang`` from each full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Frequency ties are broken alphabetically. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, which bounds the data collected to the driver and sent to tasks.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    entries = (
        repartition_small_input(texts, "text")
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("rank"))
        .filter(F.col("rank") <= size)
        .take(size * max_languages + 1)
    )
    languages, column_indices = np.unique(
        [entry.lang for entry in entries], return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    grams, row_indices = np.unique(
        [entry.gram for entry in entries], return_inverse=True
    )
    ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[row_indices, column_indices] = [entry.rank - 1 for entry in entries]
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``.

    The text's ``size`` most frequent n-grams are compared with each profile. The score is 1 for
    identical ranks and 0 for no overlap; ties go to the language that sorts first. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.

    Rows are scored independently, so duplicates are kept and empty input returns no rows. Other
    columns pass through unchanged, including nulls. Existing ``lang_pred`` and ``score`` columns
    are overwritten.
    """
    prediction = _nearest_language(profiles, size)
    return repartition_small_input(docs, "text").withColumns(
        {"lang_pred": prediction.lang, "score": prediction.score}
    )


def learn_min_score(
    labelled_docs: DataFrame, profiles: LanguageProfiles, margin: float = 0.05
) -> float:
    """Return a ``keep_known_languages`` cutoff: the lowest labelled score minus a relative ``margin``.

    Every row with a ``lang`` and at least one letter is included, so the cutoff accounts for short
    texts, which score lower. A single junk or mislabelled row could make the filter accept
    everything, so the cutoff is never below half the median score or ``DEFAULT_MIN_SCORE``.
    """
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    )
    scored = identify_languages(texts.select("text"), profiles)
    # The median stores a count per distinct value, so rounding bounds its memory usage.
    cutoff = F.greatest(
        (1 - margin) * F.min("score"),
        F.median(F.round("score", 3)) / 2,
        F.lit(DEFAULT_MIN_SCORE),
    )
    return scored.agg(cutoff).first()[0]


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores above ``min_score`` for a learned language.

    Texts that are null or have no letters are always dropped. If ``profiles`` is empty, all other
    rows are kept. The default threshold also rejects unseen scripts and random letters, but not
    other languages in a learned script; ``learn_min_score`` gives a stricter cutoff for those.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        _nearest_language(profiles, DOCUMENT_PROFILE_SIZE).score > min_score
    )


def _nearest_language(profiles: LanguageProfiles, size: int) -> Column:
    @F.arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = NgramCounter()
        for texts in batches:
            predictions = [
                profiles.nearest(counter.ranked(text.as_py(), size)) for text in texts
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    return predict_language(text_or_empty())


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter()
    for texts in iter_text_chunks(batches, 8 << 20):
        for lang in texts.rows["lang"].unique():
            lang_texts = texts.rows["text"].filter(pc.equal(texts.rows["lang"], lang))
            grams, counts = counter.count(" ".join(lang_texts.to_pylist()))
            langs = pa.repeat(lang, len(grams))
            yield pa.record_batch({"lang": langs, "gram": grams, "count": counts})
