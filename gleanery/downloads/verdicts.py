"""Classify individual download attempts using ordered rule lists for GET and POST."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.content import is_bad_zip, is_web_page
from gleanery.functions.links import is_sign_in_url
from gleanery.functions.statuses import request_succeeded
from gleanery.functions.text import case_when, integer, or_empty
from gleanery.settings import DEFAULTS, Settings
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, FAILED_SERVER, SUCCEEDED

RETRY = "RETRY"

Rules = list[tuple[Column, str]]


def is_post() -> Column:
    """Check whether the attempt was a form POST. Any other method is treated as a GET."""
    return F.col("method") == "POST"


def declared_too_large(settings: Settings = DEFAULTS) -> Column:
    """Check whether the Content-Length header is an integer (of any length) above the size limit."""
    return integer("content_length", "double") > settings.downloads.max_bytes


def _rules(settings: Settings) -> tuple[Rules, Rules]:
    """Build the (condition, verdict) rules for GET and POST. Rules are numbered by their 1-based position."""
    file_name = F.col("file_name")
    http_status = F.col("http_status")
    is_from_feed = F.col("source") == settings.feed.repository.source
    has_html_content_type = F.col("content_type").rlike("(?i)text/html")
    expects_html = ~is_from_feed & file_name.rlike(r"\.html?\z")
    web_page = is_web_page("head", file_name)
    bad_zip = is_bad_zip("head", file_name)

    no_response_rules = [
        (or_empty("file_url") == "", FAILED_SERVER),
        (F.col("net_error"), RETRY),
    ]
    http_error_rules = [
        (http_status.isin(401, 403), FAILED_LOGIN),
        (http_status == 404, FAILED_SERVER),
        (~request_succeeded(), RETRY),
    ]
    declared_size_rule = declared_too_large(settings), FAILED_LARGE
    streamed_size_rule = (
        F.col("bytes_read") > settings.downloads.max_bytes,
        FAILED_LARGE,
    )
    success_rule = F.lit(True), SUCCEEDED

    get_rules = [
        *no_response_rules,
        (is_sign_in_url(F.col("final_url")), FAILED_LOGIN),
        *http_error_rules,
        (has_html_content_type & ~expects_html, FAILED_LOGIN),
        (is_from_feed & is_web_page("probe_head", file_name), FAILED_LOGIN),
        declared_size_rule,
        (web_page, FAILED_LOGIN),
        streamed_size_rule,
        (bad_zip, FAILED_LOGIN),
        success_rule,
    ]
    post_rules = [
        *no_response_rules,
        *http_error_rules,
        (has_html_content_type, FAILED_LOGIN),
        declared_size_rule,
        streamed_size_rule,
        (web_page | bad_zip, FAILED_LOGIN),
        success_rule,
    ]
    return get_rules, post_rules


def with_verdict(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each attempt's first matching ``rule`` number and its ``verdict``: a download status or RETRY."""
    get_rules, post_rules = _rules(settings)

    def match_first_rule(rules: Rules) -> Column:
        return case_when(
            (condition, rule_number)
            for rule_number, (condition, _) in enumerate(rules, 1)
        )

    def lookup_verdict(rules: Rules) -> Column:
        return F.element_at(F.lit([verdict for _, verdict in rules]), F.col("rule"))

    with_rule = attempts.withColumn(
        "rule",
        F.when(is_post(), match_first_rule(post_rules)).otherwise(
            match_first_rule(get_rules)
        ),
    )
    return with_rule.withColumn(
        "verdict",
        F.when(is_post(), lookup_verdict(post_rules)).otherwise(
            lookup_verdict(get_rules)
        ),
    )


def attempt_verdicts(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per distinct attempt with its rule and verdict."""
    return (
        with_verdict(attempts, settings)
        .select("download_id", "attempt", "rule", "verdict")
        .distinct()
    )
