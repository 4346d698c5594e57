"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.get(F.transform(F.array(value), func), 0)


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an int array. They are computed in blocks because each append copies the array."""

    def compute_prefix_sums(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def compute_block_sums(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts,
            lambda start: compute_prefix_sums(F.slice(values, start, _BLOCK_SIZE)),
        )

    def add_offset(sums: Column, offset: Column) -> Column:
        return F.transform(F.slice(sums, 2, _BLOCK_SIZE), lambda total: offset + total)

    def combine_blocks(blocks: Column) -> Column:
        offsets = compute_prefix_sums(
            F.transform(blocks, lambda sums: F.element_at(sums, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return let(let(numbers, compute_block_sums), combine_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def split_at_gaps(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, split_at_gaps)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span in the text with ``replacement``. Offsets are in code points. Null text stays null."""

    def extract_gaps(merged: Column) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], F.length(text))
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
        return let(
            F.encode(text, "UTF-32"),
            lambda utf32: F.zip_with(
                starts, ends, lambda a, b: _utf32_substring(utf32, a, b)
            ),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(let(merge_spans(spans), extract_gaps), replacement),
    ).otherwise(text)


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    return F.decode(
        F.concat(
            F.lit(_UTF32_BYTE_ORDER_MARK),
            utf32.substr(4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )
