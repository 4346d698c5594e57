"""Executor-side near-duplicate detection: MinHash signatures, candidate pair filtering and exact verification.

Tensored banding (Andoni and Indyk, 2006; Christiani, 2019) builds a left and a right collection of half keys,
each made of a few minhashes. LSH table ``(i, j)`` is keyed by left half ``i`` and right half ``j``, so the number of
minhashes grows with the square root of the number of tables: 400 tables of 8 need 160 minhashes instead of 3200.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash

from gleanery.llm.ragged import flat_bytes, list_array, run_bounds, struct_array
from gleanery.llm.words import longer_grams, split_words

SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, left array<bigint>, right array<int>, parity binary"

_SHINGLE_BATCH_SIZE = 1024
_MIN_PARITY_BITS = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. A pair exactly at the threshold collides in no LSH table with probability at most ``miss_rate``, and
    more similar pairs are missed far less often. Each half key combines ``half_size`` minhashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_size: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def halves(self) -> int:
        """Number of half keys per side. A pair is missed only if all half keys on one side differ."""
        mismatch_prob = 1 - self.threshold**self.half_size
        return (
            ceil(log(self.miss_rate / 2) / log(mismatch_prob)) if mismatch_prob else 1
        )

    def is_reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's full shingle set as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, text_a: bytes, text_b: bytes) -> bool:
        """Check whether two texts are near-duplicates by exact Jaccard similarity."""
        shingles_a = self.shingles(text_a)
        shingles_b = self.shingles(text_b)
        overlap = len(shingles_a & shingles_b)
        return overlap > 0 and self.is_reached(
            overlap, len(shingles_a) + len(shingles_b) - overlap
        )


def compute_signatures(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Return a ``SIGNATURE_SCHEMA`` struct for each text's shingle set: size, 128-bit digest, half keys and parity bitmap."""
    words = split_words(texts)
    ngram_hashes = word_hashes = words.hashes()
    for _ in range(similarity.shingle_words - 1):
        ngram_hashes = longer_grams(ngram_hashes, word_hashes, words.bounds)
    # A text shorter than one shingle keeps only its last n-gram, which covers all its words.
    spans = (
        (max(start, min(start + similarity.shingle_words, end) - 1), end)
        for start, end in pairwise(words.bounds)
    )
    sorted_shingles = (np.sort(ngram_hashes[start:end]) for start, end in spans)
    shingle_sets = [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_shingles]

    n_halves = similarity.halves
    half_size = similarity.half_size
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=2 * n_halves * half_size, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [_minhashes(shingles, multipliers) for shingles in shingle_sets], np.uint64
    ).reshape(-1, half_size)
    weights = np.random.default_rng(1).integers(2**64, size=half_size, dtype=np.uint64)
    left_keys, right_keys = (
        (minhashes @ weights)
        .view(np.int64)
        .reshape(len(shingle_sets), 2, n_halves)
        .swapaxes(0, 1)
    )
    bounds = np.arange(len(shingle_sets) + 1) * n_halves
    return struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        left=list_array(left_keys.ravel(), bounds),
        right=list_array((right_keys >> 32).astype(np.int32).ravel(), bounds),
        parity=pa.array(map(_parity_map, shingle_sets), pa.binary()),
    )


def generate_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilaritySettings, first_only: bool
) -> Iterator[np.ndarray]:
    """Yield the row indices of candidate near-duplicate pairs from rows sorted by ``tile`` and ``run``.

    Rows in a tile share a left half key. Each row is compared with the later runs in its tile, stopping at the first
    candidate if ``first_only`` is set. A pair is a candidate if its rows differ in ``component``, also share a right
    half key (and so collide in an LSH table), and are not ruled out by their parity bitmaps.
    """
    tile, run, component, sizes = (
        tiles[name].to_numpy() for name in ("tile", "run", "component", "n_shingles")
    )
    right_keys = tiles["right"].flatten().to_numpy().reshape(len(tiles), -1)
    data, byte_bounds = flat_bytes(tiles["parity"])
    bitmaps = data.view(np.uint64)
    bitmap_bounds = byte_bounds // 8

    def get_segment_ends(bounds: np.ndarray) -> np.ndarray:
        return np.repeat(bounds[1:], np.diff(bounds))

    cursors = np.stack(
        [
            np.arange(len(tiles)),
            get_segment_ends(run_bounds(tile, run)),
            get_segment_ends(run_bounds(tile)),
        ]
    )
    while (cursors := cursors[:, cursors[1] < cursors[2]]).size:
        rows_a, rows_b, tile_ends = cursors
        candidates = np.flatnonzero(
            (component[rows_a] != component[rows_b])
            & (right_keys[rows_a] == right_keys[rows_b]).any(axis=1)
        )
        sizes_a = sizes[rows_a[candidates]]
        sizes_b = sizes[rows_b[candidates]]
        min_diff = np.maximum(
            abs(sizes_a - sizes_b),
            _parity_distances(
                bitmaps, bitmap_bounds, rows_a[candidates], rows_b[candidates]
            ),
        )
        candidates = candidates[
            similarity.is_reached(
                sizes_a + sizes_b - min_diff, sizes_a + sizes_b + min_diff
            )
        ]
        yield cursors[:2, candidates]
        rows_b += 1
        if first_only:
            rows_b[candidates] = tile_ends[candidates]


def _minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    seeds = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(seeds), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            np.outer(seeds[start : start + _SHINGLE_BATCH_SIZE], multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes


def _parity_map(shingles: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap with at least one bit per shingle. Each shingle toggles the bit it hashes to."""
    n_bits = max(_MIN_PARITY_BITS, 1 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _parity_distances(
    bitmaps: np.ndarray, bounds: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Return bitmap Hamming distances, a lower bound on symmetric difference size since each shingle flips at most one bit."""

    def fold_bitmaps(
        rows: np.ndarray, source_width: int, target_width: int
    ) -> np.ndarray:
        row_bitmaps = bitmaps[bounds[rows, None] + np.arange(source_width)]
        return np.bitwise_xor.reduce(
            row_bitmaps.reshape(len(rows), -1, target_width), axis=1
        )

    distances = np.zeros(len(rows_a), np.int64)
    width_keys = (bounds[rows_a + 1] - bounds[rows_a]) << 32 | (
        bounds[rows_b + 1] - bounds[rows_b]
    )
    for width_key in np.unique(width_keys):
        mask = width_keys == width_key
        widths = divmod(width_key, 2**32)
        diff_bits = fold_bitmaps(rows_a[mask], widths[0], min(widths)) ^ fold_bitmaps(
            rows_b[mask], widths[1], min(widths)
        )
        distances[mask] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
