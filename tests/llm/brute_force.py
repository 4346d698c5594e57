"""Brute-force reference implementations of the operators."""

import base64
import heapq
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from gleanery.llm.bpe import SPLIT_PATTERN

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Each rule is (kind, pattern, capture group to check, minimum length of that group).
_SECRET_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. Non-empty input with fewer than ``n`` words yields a single tuple of all its words."""
    return (
        [tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))]
        if words
        else []
    )


def near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingles = {
        doc_id: set(build_ngrams(tokenize_words(text), shingle_size))
        for doc_id, text in texts.items()
    }
    parents = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
                parents[max_root] = min_root
    return [
        {
            "doc_id": d,
            "n_shingles": len(shingles[d]),
            "component_id": find_root(d),
            "kept": find_root(d) == d,
        }
        for d in shingles
    ]


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(_SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def load_tiktoken_encoding(rank_file: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[dict]:
    counts = Counter(
        token for text in training_texts for token in (*tokenize_words(text), None)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for tokens in ([*tokenize_words(text), None] for text in texts)
    ]


def compute_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[dict]:
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in build_ngrams(tokenize_words(text, word_pattern), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)

    def compute_overlap(words: list[str]) -> dict:
        matched_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        return {
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "item_ids": sorted(map(str, item_ids - {None})),
        }

    return [compute_overlap(tokenize_words(text, word_pattern)) for text in texts]


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> dict[int, list[tuple[int, float]]]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))

    def find_top_k(query_index: int) -> list[tuple[int, float]]:
        scores = (matrix * matrix[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        return [
            (ids[i], scores[i])
            for i in np.lexsort((ids, -scores))[: k + 1]
            if i != query_index
        ][:k]

    return {query_id: find_top_k(ids.index(query_id)) for query_id in query_ids}


def compute_shard_loads(group_sizes: list[int], num_shards: int) -> list[int]:
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(group_sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]
