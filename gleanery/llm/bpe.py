"""Byte-level BPE as a monoid: the encodings of adjacent spans merge into the encoding of their concatenation.

Each text is recursively split in two, possibly mid-character, and the leaves are encoded independently. Siblings
are merged by re-encoding a window around their split point, doubling the window until its first and last tokens
are unchanged. This guarantees that tokens outside the window are stable: a token sequence is the encoding of its
bytes if and only if each adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023), and every pair then lies within the left half, the window or the right half. Tokens never
cross a pre-token boundary (the end of a split pattern match), so windows also stop growing there.

Each task processes one tree level at a time, vectorized across its texts. An encoding is stored as a per-byte
``marks`` array: the token ID at each token's first byte and ``_INSIDE_TOKEN`` at its remaining bytes.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import with_struct_fields
from gleanery.llm.ragged import (
    binary_array,
    bounds_from_lengths,
    flat_bytes,
    list_array,
    segment_ids,
    concat_ranges,
    struct_array,
)
from gleanery.llm.tasks import map_chunks, share, to_utf8

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The letters and digits assigned after Unicode 16.0. Tokenizers built on that version split them like punctuation.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

LEAF_BYTES = 128

_INSIDE_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max
_LEAF_TOKENS = 64
_SHORT_FRAGMENT_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens by ID, the ID of each single byte, and the merged ID for each mergeable pair.

    ``merges`` is for single-pair lookups. ``pairs`` and ``merged_ids`` hold the same mapping for vectorized lookups.
    """

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    merges: dict[int, int]
    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file. Each line holds a base64-encoded token and its rank, which is also its ID."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    @classmethod
    def of_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build from ranks, which must be BPE-trained on all 256 bytes. The pattern's matches must cover any text."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = {
            _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merged_ids = np.array([*merges.values(), _NO_MERGE], np.int32)
        return cls(
            pattern,
            tokens,
            byte_ids,
            merges,
            pd.Index(list(merges), dtype=np.int64),
            merged_ids,
        )

    def marks_of(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode each fragment independently by merging the leftmost lowest-rank pair until no merges remain.

        Duplicate fragments are encoded once. Merges are vectorized across short fragments with the same token count.
        """
        fragments = binary_array(data, bounds).dictionary_encode()
        data, bounds = flat_bytes(fragments.dictionary)
        marks = self.byte_ids[data]
        lengths = np.diff(bounds)
        for fragment_idx in np.flatnonzero(lengths > _SHORT_FRAGMENT_BYTES):
            fragment_marks = marks[bounds[fragment_idx] : bounds[fragment_idx + 1]]
            fragment_marks[:] = self._merged_through_heap(fragment_marks.tolist())
        positions = np.empty(0, np.int64)
        for width in range(min(lengths.max(initial=0), _SHORT_FRAGMENT_BYTES), 1, -1):
            new_positions = bounds[:-1][lengths == width, None] + np.arange(width)
            positions = np.concatenate([positions.reshape(-1, width), new_positions])
            if not len(positions):
                continue
            ids = marks[positions].astype(np.int64)
            pair_indices = self.pairs.get_indexer(
                _pack_pair(ids[:, :-1], ids[:, 1:]).ravel()
            )
            ranks = self.merged_ids[pair_indices].reshape(-1, width - 1)
            best_idx = ranks.argmin(axis=1)
            rows = np.flatnonzero(
                ranks[np.arange(len(best_idx)), best_idx] != _NO_MERGE
            )
            best_idx = best_idx[rows]
            marks[positions[rows, best_idx]], marks[positions[rows, best_idx + 1]] = (
                ranks[rows, best_idx],
                _INSIDE_TOKEN,
            )
            positions = positions[rows][np.arange(width) != best_idx[:, None] + 1]
        return flat_bytes(binary_array(marks, bounds).take(fragments.indices))[0].view(
            np.int32
        )

    def _merged_through_heap(self, marks: list[int]) -> list[int]:
        """Apply BPE merges to one long fragment, using a min-heap to avoid rescanning all pairs for each merge."""
        prev_pos = list(range(-1, len(marks)))
        next_pos = list(range(1, len(marks) + 1))
        heap = []

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and next_pos[pos] < len(marks)
            return (
                self.merges.get(_pack_pair(marks[pos], marks[next_pos[pos]]))
                if has_pair
                else None
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(marks)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                marks[pos], marks[next_pos[pos]] = rank, _INSIDE_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return marks


def encode(
    documents: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text`` without special tokens.

    The result does not depend on ``leaf_bytes``, the maximum leaf size. Null and empty texts produce no tokens.
    Rows are encoded independently, including duplicates, and empty input yields no rows. Other columns are
    preserved; an existing ``token_ids`` is replaced. A task's memory use grows only with its longest text.
    """
    if leaf_bytes < 1:
        raise ValueError("a leaf must hold at least one byte")
    shared_vocabulary = share(documents.sparkSession, vocabulary)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, shared_vocabulary.value, leaf_bytes)

    return documents.withColumn(
        "token_ids", map_chunks(encode_chunk, to_utf8(), "array<int>")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown ID. Other columns are preserved.
    """
    shared_tokens = share(encoded.sparkSession, vocabulary.tokens)

    def decode_chunk(token_ids: pa.Array) -> pa.Array:
        return decode_ids(token_ids, shared_tokens.value)

    return encoded.withColumn(
        "decoded", map_chunks(decode_chunk, F.col("token_ids"), "binary", size=2**19)
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run the equivalent of ``encode`` then ``decode``, using one Python worker per task instead of two.

    With ``packed``, ``token_ids`` is a single binary value of little-endian uint32s, the format trainers read.
    """
    shared_vocabulary = share(documents.sparkSession, vocabulary)

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        token_ids = encode_texts(texts, shared_vocabulary.value, LEAF_BYTES)
        decoded = decode_ids(token_ids, shared_vocabulary.value.tokens)
        if packed:
            little_endian_ids = token_ids.values.to_numpy().astype("<u4")
            token_ids = binary_array(
                little_endian_ids, token_ids.offsets.to_numpy()
            ).cast(pa.binary())
        return struct_array(token_ids=token_ids, decoded=decoded)

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_struct_fields(
        documents, map_chunks(round_trip_chunk, to_utf8(), output_schema)
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, leaf_bytes: int) -> pa.Array:
    """Encode each UTF-8 text in a chunk into token IDs. Invalid UTF-8 is replaced with U+FFFD."""
    matches = [
        pa.array(text_matches, pa.large_string())
        for text_matches in split_texts(texts, vocabulary.pattern)
    ]
    data, match_bounds = flat_bytes(pa.concat_arrays(matches))
    text_bounds = match_bounds[
        bounds_from_lengths([len(text_matches) for text_matches in matches])
    ]

    levels = _build_tree_levels(text_bounds[:-1], text_bounds[1:], leaf_bytes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate([match_bounds, *(splits for _, splits, _ in levels)])
    ] = True
    # Append a sentinel that acts as a token start just past the last byte.
    marks = np.append(
        vocabulary.marks_of(data, np.flatnonzero(is_boundary)), np.int32(0)
    )
    for starts, splits, ends in reversed(levels):
        min_starts = np.maximum(
            starts, match_bounds[np.searchsorted(match_bounds, splits, "right") - 1]
        )
        max_ends = np.minimum(ends, match_bounds[np.searchsorted(match_bounds, splits)])
        _merge_at_boundaries(
            marks,
            data,
            vocabulary,
            np.stack([min_starts, splits, max_ends])[:, min_starts < splits],
        )

    token_starts = np.flatnonzero(marks[:-1] != _INSIDE_TOKEN)
    return list_array(marks[token_starts], np.searchsorted(token_starts, text_bounds))


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Pre-tokenize each UTF-8 text with the split pattern, using Unicode 16.0's letter and digit classes."""
    splitter = regex.compile(pattern)
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    newer_char_flags = pc.match_substring_regex(
        pa.array(decoded, pa.large_string()), _NEWER_CHARACTERS
    ).to_pylist()
    for text, has_newer_chars in zip(decoded, newer_char_flags):
        if has_newer_chars:
            masked = regex.sub(_NEWER_CHARACTERS, "\ufffd", text)
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


def decode_ids(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each ID list to bytes by tree reduction: join tokens into leaves, then concatenate nodes pairwise."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    nodes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    bounds = bounds_from_lengths(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    fan_in = _LEAF_TOKENS
    while (np.diff(bounds) != 1).any():
        parent_bounds = bounds_from_lengths(
            np.maximum(1, -(-np.diff(bounds) // fan_in))
        )
        rows = segment_ids(parent_bounds)
        child_starts = bounds[rows] + fan_in * (
            np.arange(len(rows)) - parent_bounds[rows]
        )
        nodes = pc.binary_join(
            list_array(nodes, np.append(child_starts, len(nodes))),
            pa.scalar(b"", nodes.type),
        )
        bounds, fan_in = parent_bounds, 2
    return pc.if_else(token_ids.is_valid(), nodes, None).cast(pa.binary())


def _pack_pair(left, right):
    """Pack two token IDs into one 64-bit key. Works element-wise on arrays."""
    return left << 32 | right


def _build_tree_levels(
    starts: np.ndarray, ends: np.ndarray, leaf_bytes: int
) -> list[tuple[np.ndarray, ...]]:
    """Return the start, split and end offsets of the trees' internal nodes, level by level from the roots.

    Left halves are rounded up to a power of two to align with how BPE merges runs of a repeated character.
    """
    is_internal = ends - starts > leaf_bytes
    if not is_internal.any():
        return []
    starts = starts[is_internal]
    ends = ends[is_internal]
    splits = starts + 2 ** np.log2(ends - starts - 1).astype(np.int64)
    return [
        (starts, splits, ends),
        *_build_tree_levels(
            np.append(starts, splits), np.append(splits, ends), leaf_bytes
        ),
    ]


def _merge_at_boundaries(
    marks: np.ndarray, data: np.ndarray, vocabulary: Vocabulary, nodes: np.ndarray
) -> None:
    """Re-encode windows around split points in place. ``nodes`` stacks their minimum starts, splits and maximum ends."""
    radius = 8
    while nodes.size:
        min_starts, splits, max_ends = nodes
        starts = _token_start(marks, np.maximum(min_starts, splits - radius), step=-1)
        ends = _token_start(marks, np.minimum(max_ends, splits + radius), step=1)
        last_token_starts = _token_start(marks, ends - 1, step=-1)
        positions = concat_ranges(starts, ends)
        bounds = bounds_from_lengths(ends - starts)
        new_marks = vocabulary.marks_of(data[positions], bounds)
        is_start_stable = (starts == min_starts) | (
            new_marks[bounds[:-1]] == marks[starts]
        )
        is_end_stable = (ends == max_ends) | (
            new_marks[bounds[:-1] + last_token_starts - starts]
            == marks[last_token_starts]
        )
        is_stable = is_start_stable & is_end_stable
        stable_mask = np.repeat(is_stable, ends - starts)
        marks[positions[stable_mask]] = new_marks[stable_mask]
        nodes, radius = nodes[:, ~is_stable], 2 * radius


def _token_start(marks: np.ndarray, positions: np.ndarray, step: int) -> np.ndarray:
    """Find the nearest token start from each position, scanning backward (``step=-1``) or forward (``step=1``)."""
    while (is_inside := marks[positions] == _INSIDE_TOKEN).any():
        positions = positions + step * is_inside
    return positions
