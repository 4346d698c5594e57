"""Strict parsing of JSON and XML bodies.

Spark's parsers stop after the first value or root element and ignore trailing content, so they accept
corrupt bodies such as one with an error page appended. Both parsers here add a sentinel at the end
of the body and accept the body only if that sentinel is parsed.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit"}
_JSON_OPTIONS = {
    **_PERMISSIVE_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    **_PERMISSIVE_OPTIONS,
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# Whitespace, comments and processing instructions, which are allowed before and after the root element.
_XML_IGNORABLE = r"(?:\s++|<!--(?:(?!--).)*+-->|<\?.*?\?>)*+"
_XML_EMPTY_ROOT = rf"(?s)\A(\x{{FEFF}}?{_XML_IGNORABLE}<([^\s/>]++)[^<>]*)/>"
_XML_LAST_TAG = rf"(?s)</[^<>]++>{_XML_IGNORABLE}\z"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session so ``parse_json_document`` accepts duplicate object keys and keeps the last value.

    Spark exposes this only as a session-level setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(body: Column | str, fields_ddl: str) -> Column:
    """Parse the body into a struct whose ``root`` follows ``fields_ddl``; null unless it is one valid JSON value.

    A value that doesn't match the schema, including the root, becomes null without affecting other values.
    ``from_json`` is fast but can't distinguish a schema mismatch from malformed JSON, so the few bodies it
    flags as corrupt are reparsed as a variant.
    """
    wrapped_body = F.concat(F.lit('{"roots":[['), body, F.lit(']],"end_marker":true}'))
    wrapper_ddl = f"roots: array<array<struct<{fields_ddl}>>>, end_marker: boolean"
    schema_parsed = F.from_json(
        wrapped_body, f"struct<{wrapper_ddl}, misfit: string>", _JSON_OPTIONS
    )
    variant_parsed = F.try_variant_get(
        F.try_parse_json(wrapped_body), "$", f"struct<{wrapper_ddl}>"
    )

    def apply_variant_fallback(parsed: Column) -> Column:
        return F.when(parsed["misfit"].isNull(), parsed.dropFields("misfit")).otherwise(
            variant_parsed
        )

    def extract_single_root(parsed: Column) -> Column:
        roots = F.get(parsed["roots"], 0)
        is_single_value = (
            parsed["end_marker"] & (F.size(parsed["roots"]) == 1) & (F.size(roots) == 1)
        )
        return F.when(is_single_value, F.struct(F.get(roots, 0).alias("root")))

    return _evaluate_once(
        _evaluate_once(schema_parsed, apply_variant_fallback), extract_single_root
    )


def json_links_ddl(*relations: str) -> str:
    """Build the DDL for a ``_links`` field with an href for each relation."""
    return (
        "_links: struct<"
        + ", ".join(f"`{relation}`: struct<href: string>" for relation in relations)
        + ">"
    )


def href(resource: Column, relation: str) -> Column:
    """Return the href for a relation in the resource's ``_links`` field (see ``json_links_ddl``)."""
    return resource["_links"][relation]["href"]


def parse_xml_document(body: Column, fields_ddl: str) -> Column:
    """Parse the root's children into a struct of ``fields_ddl``, matching by local name; null if malformed."""
    parsed = F.from_xml(
        _insert_xml_marker(body),
        f"{fields_ddl}, end_marker boolean, misfit string",
        _XML_OPTIONS,
    )
    return _evaluate_once(
        parsed,
        lambda document: F.when(
            document["end_marker"] & document["misfit"].isNull(), document
        ),
    )


def _insert_xml_marker(body: Column) -> Column:
    """Insert the sentinel before the last closing tag, searching the whole body only if it doesn't end with one."""
    marker = "<end_marker>true</end_marker>"
    tail = F.substring_index(body, "</", -1)
    last_tag_pos = F.octet_length(body) - F.octet_length(tail) - 1
    fast_path = F.overlay(
        body.cast("binary"), F.lit(marker.encode()), last_tag_pos, 0
    ).cast("string")
    regex_fallback = F.regexp_replace(
        F.regexp_replace(body, _XML_EMPTY_ROOT, "$1></$2>"),
        _XML_LAST_TAG,
        f"{marker}$0",
    )
    return F.when(tail.rlike(r"\A[\w:-]*\w>\s*\z"), fast_path).otherwise(regex_fallback)
