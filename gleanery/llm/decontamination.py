"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word n-grams (windows) are broadcast. Each task hashes every n-gram in its documents,
looks it up and verifies matches word by word. This avoids shuffling documents and rules out hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import with_struct_fields
from gleanery.llm.ragged import (
    bounds_from_lengths,
    flat_bytes,
    list_array,
    segment_ids,
    concat_ranges,
    run_bounds,
    struct_array,
)
from gleanery.llm.spans import merge_spans, replace_spans
from gleanery.llm.tasks import map_chunks, share, to_utf8
from gleanery.llm.words import Words, longer_grams, split_words
from gleanery.operators.joins import unique_column_name
from gleanery.storage.scratch import RollingStage

# Word delimiters: all non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS = "array<struct<start: int, end: int>>"
_FOUND = f"n_words bigint, item_ids array<string>, word_spans {_SPANS}, spans {_SPANS}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    bytes_per_pass: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each document with the overlap between its full text and a benchmark's ``(item_id, text)`` rows.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each item contributes its n-grams
    of ``window`` words, or one n-gram of all its words if it is shorter. Every word in a matching n-gram is a hit.
    Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings) and the spans of consecutive
    matched words, as ``word_spans`` (word offsets) and ``spans`` (code point offsets).

    A benchmark larger than ``bytes_per_pass`` is broadcast in shards, with one pass over the documents per shard.

    Null and empty texts have no words, in either input. Duplicate items are listed once. Items with a null id still
    match but are omitted from ``item_ids``. Document rows are scanned independently. An empty benchmark matches nothing,
    and empty ``documents`` give an empty result. Existing columns are preserved unless an output column has the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.length(to_utf8("item_id")))
    ).first()[0]
    n_passes = ceil((total_bytes or 1) / bytes_per_pass)
    hits_col = unique_column_name("_found", documents)
    pass_hits_col = unique_column_name("_more", documents)

    def scan_shard(shard_id: int) -> Column:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == shard_id
        )
        broadcast_index = share(
            documents.sparkSession, _Benchmark.of(shard.toArrow(), window)
        )

        def find_benchmark_hits(texts: pa.Array) -> pa.Array:
            return broadcast_index.value.scan(texts)

        return map_chunks(find_benchmark_hits, to_utf8(), _FOUND)

    scanned_df = documents.withColumn(hits_col, scan_shard(0))
    restage = RollingStage()
    for shard_id in range(1, n_passes):
        pass_df = restage(scanned_df).withColumn(pass_hits_col, scan_shard(shard_id))
        scanned_df = pass_df.withColumn(
            hits_col, _merge_contamination(F.col(hits_col), F.col(pass_hits_col))
        ).drop(pass_hits_col)

    n_hit = F.aggregate(
        "word_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    summary_cols = {
        "item_ids": F.sort_array("item_ids"),
        "n_hit": n_hit,
        "contaminated": F.size("word_spans") > 0,
    }
    return (
        with_struct_fields(scanned_df, F.col(hits_col))
        .drop(hits_col)
        .withColumns(summary_cols)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    flagged_df = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched spans from ``text``, keeping every row. Clean texts and other columns are unchanged."""
    flagged_df = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, window
    )
    cleaned_row = F.col("row").withField(
        "text", replace_spans(F.col("text"), F.col("spans"), "")
    )
    return flagged_df.select(cleaned_row.alias("row")).select("row.*")


def _merge_contamination(left: Column, right: Column) -> Column:
    spans = (
        merge_spans(F.concat(left[name], right[name])).alias(name)
        for name in ("word_spans", "spans")
    )
    item_ids = F.array_union(left["item_ids"], right["item_ids"])
    return F.struct(
        left["n_words"].alias("n_words"), item_ids.alias("item_ids"), *spans
    )


@dataclass(frozen=True)
class _Windows:
    """Index of the distinct n-grams of one length, sorted by hash, with their words and the items containing them.

    ``sieve`` is a bitmap prefilter on the low bits of the hash that avoids most binary searches.
    """

    hashes: np.ndarray
    sieve: np.ndarray
    words: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, words: np.ndarray, items: np.ndarray) -> "_Windows":
        order = np.argsort(hashes)
        bounds = run_bounds(*words[order].T)
        unique_idx = order[bounds[:-1]]
        prefilter = np.zeros(8 << len(unique_idx).bit_length(), bool)
        prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
        return cls(
            hashes[unique_idx], prefilter, words[unique_idx], items[order], bounds
        )

    def occurrences(
        self, hashes: np.ndarray, codes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each verified match's last word index and n-gram id. ``positions`` are word offsets within each text."""
        length = self.words.shape[1]
        last_idx = np.flatnonzero(
            self.sieve[hashes.view(np.int64) & (len(self.sieve) - 1)]
            & (positions >= length - 1)
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[last_idx], side)
            for side in ("left", "right")
        )
        last_idx, ngram_ids = np.repeat(last_idx, high - low), concat_ranges(low, high)
        is_equal = (
            _windows_ending_at(last_idx, codes, length) == self.words[ngram_ids]
        ).all(axis=1)
        return last_idx[is_equal], ngram_ids[is_equal]

    def items_of(self, texts: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Expand (text, n-gram) matches into a two-row array of text indices and matched item codes."""
        texts, ngram_ids = np.unique([texts, ngram_ids], axis=1)
        low = self.item_bounds[ngram_ids]
        high = self.item_bounds[ngram_ids + 1]
        return np.stack(
            [np.repeat(texts, high - low), self.items[concat_ranges(low, high)]]
        )


@dataclass(frozen=True)
class _Benchmark:
    """A benchmark's vocabulary, distinct item ids and n-gram indexes keyed by length."""

    vocabulary: pa.Array
    item_ids: pa.Array
    windows: dict[int, _Windows]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Benchmark":
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        ids = items["item_id"].combine_chunks().dictionary_encode()
        rows = segment_ids(words.bounds)
        item_codes = ids.indices.fill_null(-1).to_numpy()[rows]
        ngram_lengths = np.minimum(np.diff(words.bounds), window)[rows]
        positions = np.arange(len(rows)) - words.bounds[rows]
        windows = {}
        for length, hashes in _window_hashes(words.codes, words.bounds, window):
            last_idx = np.flatnonzero(
                (ngram_lengths == length) & (positions >= length - 1)
            )
            if len(last_idx):
                ngram_codes = _windows_ending_at(last_idx, words.codes, length)
                windows[length] = _Windows.of(
                    hashes[last_idx], ngram_codes, item_codes[last_idx]
                )
        return cls(words.vocabulary, ids.dictionary, windows)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        codes = words.places_in(self.vocabulary)[words.codes]
        rows = segment_ids(words.bounds)
        positions = np.arange(len(rows)) - words.bounds[rows]
        is_hit = np.zeros(len(codes), bool)
        hit_items = [np.empty((2, 0), np.int64)]
        for length, hashes in _window_hashes(
            codes, words.bounds, max(self.windows, default=0)
        ):
            if length in self.windows:
                last_idx, ngram_ids = self.windows[length].occurrences(
                    hashes, codes, positions
                )
                is_hit[last_idx[:, None] - np.arange(length)] = True
                hit_items.append(
                    self.windows[length].items_of(rows[last_idx], ngram_ids)
                )

        pairs = np.hstack(hit_items)
        item_rows, items = np.unique(pairs[:, pairs[1] >= 0], axis=1)
        item_ids = list_array(
            self.item_ids.take(items),
            np.searchsorted(item_rows, np.arange(len(texts) + 1)),
        )
        return struct_array(
            n_words=np.diff(words.bounds),
            item_ids=item_ids,
            **_hit_spans(texts, words, is_hit, rows),
        )


def _window_hashes(
    codes: np.ndarray, bounds: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to ``max_length`` with the hashes of the n-grams ending at each word."""
    symbols = codes.astype(np.uint64)
    hashes = np.zeros(len(codes), np.uint64)
    for length in range(1, max_length + 1):
        hashes = longer_grams(hashes, symbols, bounds)
        yield length, hashes


def _windows_ending_at(
    last_idx: np.ndarray, codes: np.ndarray, length: int
) -> np.ndarray:
    return codes[last_idx[:, None] + np.arange(1 - length, 1)]


def _hit_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray, rows: np.ndarray
) -> dict[str, pa.Array]:
    """Return each text's spans of consecutive matched words, as word offsets and as code point offsets."""
    hits = np.flatnonzero(is_hit)
    runs = run_bounds(hits - np.arange(len(hits)), rows[hits])
    first_idx = hits[runs[:-1]]
    last_idx = hits[runs[1:] - 1]
    data, text_bounds = flat_bytes(texts)
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
    ) -> pa.Array:
        starts, ends = (np.stack([starts, ends]) - text_starts[rows[first_idx]]).astype(
            np.int32
        )
        bounds = bounds_from_lengths(np.bincount(rows[first_idx], minlength=len(texts)))
        return list_array(struct_array(start=starts, end=ends), bounds)

    return {
        "word_spans": build_spans(first_idx, last_idx + 1, words.bounds),
        "spans": build_spans(
            to_char_offsets(words.starts[first_idx]),
            to_char_offsets(words.ends[last_idx]),
            to_char_offsets(text_bounds),
        ),
    }
