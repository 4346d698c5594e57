"""Vectorized word tokenization for a chunk of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleanery.llm.ragged import binary_array, bounds_from_lengths, flat_bytes, previous

WHITESPACE = b" \t\n\x0b\x0c\r"

# An odd 64-bit multiplier, derived from the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order.

    ``codes`` index into ``vocabulary``, the distinct words. ``bounds`` delimit the words of each text.
    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def places_in(self, known_words: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary word in ``known_words``, or -1 if absent."""
        return (
            pc.index_in(self.vocabulary, known_words.cast(self.vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``, first lowercasing A-Z if ``lower`` is set."""
    data, text_bounds = flat_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = binary_array(
        word_bytes, bounds_from_lengths(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
    )


def longer_grams(
    ngram_hashes: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Extend the 64-bit hash of the n-gram ending at each symbol to the hash of the (n + 1)-gram ending there.

    Near the start of a sequence, the hash covers only the available symbols.
    """
    extended_hashes = previous(ngram_hashes, bounds)
    extended_hashes *= _MULTIPLIER
    extended_hashes ^= extended_hashes >> np.uint64(29)
    extended_hashes += symbols
    return extended_hashes
