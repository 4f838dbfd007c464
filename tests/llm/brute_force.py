"""Brute-force reference implementations of the operators, over texts keyed by document id."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from tillhouse.llm.tokenizing import tokenizer_file

Corpus = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_corpus(
    corpus: Corpus, tokenizer_name: str, end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    texts = [text or "" for text in corpus.values()]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, end_id] for doc_id, encoding in zip(corpus, encodings)
    }


def without_repeated_passages(corpus: Corpus, window: int) -> list[tuple]:
    """Return (id, remaining text, word count, removed word count) for each document."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in corpus.items()}

    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in build_ngrams(words)
    )
    result = []
    for doc_id, words in sorted(words_by_doc.items()):
        starts = [
            start
            for start, ngram in enumerate(build_ngrams(words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, remaining, len(words), len(removed_positions)))
    return result


def remove_repeated_substrings(corpus: Corpus, min_length: int) -> list[tuple]:
    """Return (id, size in bytes, removed span count, remaining bytes) for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result.append(
            (doc_id, len(data), len(re.findall(b"\1+", removal_mask)), remaining)
        )
    return result


def find_maximal_repeats(corpus: Corpus, min_length: int) -> list[tuple]:
    """Return (id, start, length, count, earliest id, earliest start) per repeat occurrence."""
    bytes_by_doc = {
        doc_id: (text or "").encode() for doc_id, text in sorted(corpus.items())
    }
    substring_index = defaultdict(list)
    for doc_id, data in bytes_by_doc.items():
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= min_length:
                left_context = data[start - 1] if start else ("start", doc_id)
                right_context = data[end] if end < len(data) else ("end", doc_id)
                substring_index[data[start:end]].append(
                    (doc_id, start, left_context, right_context)
                )
    return sorted(
        (doc_id, start, len(repeat), len(occurrences), *occurrences[0][:2])
        for repeat, occurrences in substring_index.items()
        if len({occ[2] for occ in occurrences}) > 1
        and len({occ[3] for occ in occurrences}) > 1
        for doc_id, start, _, _ in occurrences
    )


def find_similarity_clusters(
    corpus: Corpus, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, shingle count, component id, degree) for each document."""
    shingles = {}
    for doc_id, text in sorted(corpus.items()):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    degrees, components = Counter(), {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees.update((left_id, right_id))
            if components[left_id] is not components[right_id]:
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def top_k(queries: dict[int, list], vectors: dict[int, list], k: int) -> list[tuple]:
    """Return (query id, rank, vector id, score) for each query's top-k dot-product neighbours."""
    result = []
    for query_id, query in sorted(queries.items()):
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        result += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return result
