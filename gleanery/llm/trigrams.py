"""A trigram inverted index, with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII, so one
index serves patterns of either case. Posting lists are stored as one 64-bit bitmap per block of 64 document ids,
so a trigram found in every document is not a hot key, and lists can be intersected with bitwise operators.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern is expanded into the exact strings it matches as long as their count stays within this limit.
_MAX_EXACT_STRINGS = 64
_MAX_CLASS_SIZE = 8
_PIECE_BYTES = 1024

# Nested or intersected character classes and \v, which Java parses differently from Python.
_JAVA_ONLY = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR over ``terms``, which are trigrams or nested queries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching the pattern satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigram_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build ``(trigram, block, members)`` postings for all ASCII trigrams in the texts, or only for ``trigrams``."""
    lowercased = documents.select(
        block().alias("block"), member().alias("member"), F.lower("text").alias("text")
    )
    encoded = lowercased.withColumn("text", F.col("text").cast("binary"))
    # Split the text into chunks so the position array stays small regardless of text length.
    chunk_starts = encoded.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("text") + 1, F.lit(_PIECE_BYTES)))
    )
    chunks = chunk_starts.withColumn(
        "text", F.substring("text", "at", _PIECE_BYTES + 2)
    )
    positions = chunks.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("text") - 2, F.lit(1)))),
    )
    trigram = F.substring("text", "at", 3).cast("string")
    should_index = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    postings = positions.filter(should_index).groupBy(trigram.alias("trigram"), "block")
    return postings.agg(F.bit_or("member").alias("members"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a match, where ``members_N`` is the bitmap of documents that satisfy query N."""

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.bit_or(
                F.when(F.col("trigram") == term, F.col("members")).otherwise(0)
            )
        return reduce(
            Column.bitwiseAND if term.needs_all else Column.bitwiseOR,
            map(build_bitmap, term.terms),
        )

    bitmaps = {f"members_{i}": build_bitmap(query) for i, query in enumerate(queries)}
    postings = index.filter(
        F.col("trigram").isin(sorted(Query(False, tuple(queries)).trigrams()))
    )
    blocks = postings.groupBy("block").agg(
        *(bitmap.alias(name) for name, bitmap in bitmaps.items())
    )
    return blocks.filter(reduce(operator.or_, (F.col(name) != 0 for name in bitmaps)))


def block() -> Column:
    """Return the document's block number. A null document id is treated as 0."""
    return F.shiftright(_posting_doc_id(), 6)


def member() -> Column:
    """Return the document's bitmask within the ``members`` bitmap of its block."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        _posting_doc_id().bitwiseAND(63).cast("int"),
    )


def _posting_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _any_of(terms: Iterable[Query]) -> Query:
    distinct_terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct_terms else Query(False, distinct_terms)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    minimal_strings = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyze_sequence(nodes) -> set[str] | Query:
    """Return the exact strings a sequence of regex nodes can match, or a query if they can't be enumerated."""
    required, exact_strings = [], {""}
    for opcode, argument in nodes:
        match_info = _analyze_node(opcode.name, argument)
        if isinstance(match_info, Query):
            required, exact_strings = [*required, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode: str, argument) -> set[str] | Query:
    match opcode:
        case "LITERAL" if argument < 128:
            return {chr(argument).lower()}
        case "RANGE" if argument[1] < 128:
            return {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
        case "IN":
            match_info = _analyze_alternation(
                [
                    _analyze_node(item_opcode.name, value)
                    for item_opcode, value in argument
                ]
            )
            return (
                match_info
                if isinstance(match_info, set) and len(match_info) <= _MAX_CLASS_SIZE
                else MATCH_ALL
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, nodes = argument
            if max_count == 1:
                return (
                    _analyze_sequence(nodes)
                    if min_count
                    else _analyze_alternation([_analyze_sequence(nodes), {""}])
                )
            return _as_query(_analyze_sequence(list(nodes) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))
