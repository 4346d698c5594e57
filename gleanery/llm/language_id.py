"""Compression-based language identification: a text compresses best with its own language's dictionary.

Each dictionary is raw text in one language that Zstandard can back-reference. Texts are compressed block by block,
since a long text would otherwise soon act as its own dictionary and all languages would score about the same.
"""

from collections.abc import Mapping
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import top_n_per_key, with_struct_fields
from gleanery.llm.ragged import struct_array
from gleanery.llm.tasks import map_chunks, share, to_utf8

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_BLOCK_BYTES = 1024
_PASSAGE_BYTES = 256
_EXCERPT_CHARACTERS = 16_384
_MAX_MODEL_BYTES = 64 * 2**20
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    labelled_df: DataFrame, sample_rows: int = 500, dictionary_bytes: int = 2**16
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from passages of up to ``sample_rows`` of its documents.

    Documents are sampled by a hash of ``doc_id``. Rows with a null ``lang`` or no letters are ignored, and
    passages are deduplicated. Raises ``ValueError`` if there are too many languages to broadcast the model.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    max_languages = _MAX_MODEL_BYTES // dictionary_bytes
    counts = dict(valid_df.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; choose smaller dictionaries"
        )
    if not counts:
        return {}

    def build_dictionary(sample: pa.Table) -> pa.Table:
        texts = (
            _split_bytes(_normalize_text(text), _PASSAGE_BYTES)
            for text in sample.sort_by("rank")["text"].to_pylist()
        )
        passages = dict.fromkeys(
            chain.from_iterable(zip_longest(*texts, fillvalue=b""))
        )
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "content": [b"".join(passages)[:dictionary_bytes]],
            }
        )

    # Downsample each language to about twice the sample size during the scan to avoid sorting all texts.
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in counts.items()
            for x in (lang, 2 * sample_rows / count)
        )
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(2**32)) / 2**32
    )
    start = (
        F.pmod(
            F.hash("doc_id"),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    excerpt = to_utf8(F.substring("text", start, _EXCERPT_CHARACTERS)).alias("text")
    downsampled_df = valid_df.filter(sample_key < fractions[F.col("lang")]).select(
        "lang", sample_key.alias("draw"), excerpt
    )
    samples = top_n_per_key(
        downsampled_df, "lang", ["draw", "text"], sample_rows
    ).groupBy("lang")
    dictionary_rows = samples.applyInArrow(
        build_dictionary, "lang string, content binary"
    ).collect()
    return {lang: bytes(content) for lang, content in sorted(dictionary_rows)}


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``margin`` and ``rejected`` to each document, based only on its full ``text``.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name. ``margin``, from 0 to 1,
    is the relative size reduction over the best alternative, including a no-dictionary baseline. A document is
    ``rejected`` if its margin is below ``min_margin``.

    Null texts and texts without letters are labelled ``und`` with margin 0 and rejected, as are all texts if
    ``dictionaries`` is empty. Rows are classified independently, and empty input gives an empty result. Existing
    columns are preserved unless an output column has the same name.
    """
    broadcast_dicts = share(documents.sparkSession, dict(sorted(dictionaries.items())))

    def predict_language(texts: pa.Array) -> pa.Array:
        labels = np.array([*broadcast_dicts.value, UNDETERMINED])
        has_letter = regex.compile(_LETTER).search
        compressors = [
            _compressor(content) for content in (*broadcast_dicts.value.values(), None)
        ]
        label_ids = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        for row, text in enumerate(texts.to_pylist()):
            if broadcast_dicts.value and has_letter(text.decode(errors="replace")):
                blocks = _split_bytes(_normalize_text(text), _BLOCK_BYTES)
                sizes = [
                    sum(map(len, map(compressor.compress, blocks)))
                    for compressor in compressors
                ]
                label_ids[row] = sizes.index(min(sizes[:-1]))
                best_size = sizes.pop(label_ids[row])
                margins[row] = max(0, 1 - best_size / min(sizes))
        return struct_array(
            lang_pred=labels[label_ids],
            margin=margins,
            rejected=(label_ids < 0) | (margins < min_margin),
        )

    return with_struct_fields(
        documents,
        map_chunks(
            predict_language,
            to_utf8(),
            "lang_pred string, margin double, rejected boolean",
        ),
    )


def _compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed short-match search parameters, which Zstandard would otherwise vary by dictionary size."""
    search_params = {
        "strategy": zstandard.STRATEGY_LAZY,
        "min_match": 4,
        "search_log": 3,
        "hash_log": 16,
        "chain_log": 16,
    }
    frame_params = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
        "window_log": 17,
    }
    parameters = zstandard.ZstdCompressionParameters(**search_params, **frame_params)
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase and delimit words with single spaces, dropping ASCII digits and punctuation as weak language signals."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_ASCII_NON_LETTERS_TO_SPACES)
        .split()
    )
    return b" ".join([b"", *words, b""])


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
