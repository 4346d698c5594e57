"""Credential detection and redaction using only built-in Spark functions.

Each rule's regex is converted to a Boolean query on a trigram index. The regex itself runs only on the documents
that pass this prefilter. A rule with no required trigram runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import trigrams
from gleanery.llm.frames import join_lookup
from gleanery.llm.spans import let, replace_spans, running_sums
from gleanery.operators.joins import unique_column_name
from gleanery.storage.scratch import stage


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of the Java regex ``pattern``.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The pattern must not match
    the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(start, end, kind)`` spans sorted by start, then by rule order.

    Each span covers a full match, using zero-based code point offsets with an exclusive end. ``index`` may be a
    precomputed ``trigram_index`` of these documents. If omitted, one is built for the trigrams the rules need.

    Null and empty texts have no secrets, and long texts are scanned in full. Every row gets its own result, even if
    its ``doc_id`` is null or duplicated. Empty input gives an empty result. Other columns are preserved; an existing
    ``secrets`` column is overwritten.
    """
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    block_col = unique_column_name("_block", documents)
    candidate_cols = {
        rule: unique_column_name(f"_candidates_{i}", documents)
        for i, rule in enumerate(queries)
    }
    if queries:
        if index is None:
            index = trigrams.trigram_index(
                documents,
                set().union(*(query.trigrams() for query in queries.values())),
            )
        candidate_masks = stage(
            trigrams.search_index(index, list(queries.values()))
        ).toDF(block_col, *candidate_cols.values())
        documents = join_lookup(
            documents.withColumn(block_col, trigrams.block()),
            candidate_masks,
            [block_col],
            "left",
        )

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        has_match = F.col("text").rlike(rule.pattern)
        if rule in candidate_cols:
            is_candidate = (
                F.coalesce(candidate_cols[rule], F.lit(0)).bitwiseAND(trigrams.member())
                != 0
            )
            has_match = is_candidate & has_match
        return F.when(has_match, _match_spans(rule, rule_index)).otherwise(F.array())

    sorted_spans = F.sort_array(
        F.concat(
            *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    secrets = F.transform(sorted_spans, lambda span: span.dropFields("place"))
    return documents.withColumn("secrets", secrets).drop(
        block_col, *candidate_cols.values()
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with ``marker``. Overlapping secrets share a marker.

    Texts without secrets, including nulls, are unchanged. Offsets in ``secrets`` refer to the original text.
    """
    return find_secrets(documents, rules).withColumn(
        "text", replace_spans(F.col("text"), F.col("secrets"), marker)
    )


def _match_spans(rule: Rule, rule_index: int) -> Column:
    """Return a rule's match spans. Spark does not expose match offsets, so they are derived from cumulative lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), group))

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "place": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(lengths: Column) -> Column:
        gaps = F.slice(get_lengths(F.split("text", rule.pattern)), 1, F.size(lengths))
        return F.zip_with(
            running_sums(F.zip_with(gaps, lengths, lambda gap, length: gap + length)),
            lengths,
            build_span,
        )

    spans = let(get_match_lengths(0), locate_matches)
    return F.array_compact(
        F.zip_with(
            spans,
            get_match_lengths(rule.group),
            lambda span, length: F.when(length >= rule.min_length, span),
        )
    )
