"""Classify API responses as valid or failed, and select each endpoint's latest valid document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, regexp_replace

from cohortlens.functions.json_parsing import (
    SAFE_VARIANT_BYTES,
    ProjectionPaths,
    is_object,
)
from cohortlens.operators.documents import profile_json_structure, parse_objects
from cohortlens.operators.lookup import get_latest_valid_records

RECENCY = ("fetched_at", "response_id")

# Failure category for a response that is already known to be invalid.
FAILURE_KIND = "CASE WHEN status IS NULL THEN 'timeout' WHEN status >= 400 THEN 'http_error' ELSE 'bad_json' END"
FAILURE_COLUMNS = (
    "response_id",
    "league",
    "endpoint",
    "fetched_at",
    "status",
    "outcome",
)

# Columns that report a request's outcome, and the error message expression for a classified response.
REQUEST_REPORT = ("response_id", "status", "outcome", "error")
REPLY_ERROR = """coalesce(error, CASE outcome
    WHEN 'bad_json' THEN 'not a JSON object' WHEN 'too_large' THEN 'over 128 MiB to be read' END)"""


def newest_first() -> list[Column]:
    """Return sort expressions that put the latest response first. The log itself is not guaranteed to be sorted."""
    return [desc(name) for name in RECENCY]


def judged(
    responses: DataFrame,
    projection_paths: ProjectionPaths = (),
    parse_condition: str = "true",
) -> DataFrame:
    """Add each response's ``outcome``, and its parsed ``document`` where the SQL ``parse_condition`` is true.

    The outcome is 'ok', 'timeout', 'http_error', 'bad_json', or 'too_large' for a valid body that exceeds the size
    limit even after pruning to ``projection_paths``. Failures are recorded per row and never fail the job. The bodies
    of timeouts and HTTP errors are ignored.
    """
    outcome_expr = f"""CASE WHEN document IS NOT NULL THEN 'ok'
        WHEN {is_object("IF(status < 400, body, NULL)")} THEN IF({parse_condition}, 'too_large', 'ok') ELSE {FAILURE_KIND} END"""
    parsed_df = parse_objects(
        responses, "body", projection_paths, f"status < 400 AND {parse_condition}"
    )
    return parsed_df.selectExpr("*", f"explode(array({outcome_expr})) AS outcome")


def outcomes(responses: DataFrame, projection_paths: ProjectionPaths = ()) -> DataFrame:
    """Apply :func:`judged` and drop ``document``. Bodies are fully parsed only if they may exceed the size limit."""
    return judged(
        responses, projection_paths, f"octet_length(body) > {SAFE_VARIANT_BYTES}"
    ).drop("document")


def failures(responses: DataFrame, projection_paths: ProjectionPaths = ()) -> DataFrame:
    """Return the failed responses with their outcome."""
    return (
        outcomes(responses, projection_paths)
        .filter("outcome != 'ok'")
        .select(*FAILURE_COLUMNS)
    )


def parse_valid_responses(
    responses: DataFrame, projection_paths: ProjectionPaths = ()
) -> DataFrame:
    """Filter out :func:`failures` and replace each remaining ``body`` with its parsed ``document``."""
    return (
        parse_objects(responses.filter("status < 400"), "body", projection_paths)
        .filter("document IS NOT NULL")
        .drop("body")
    )


def get_latest_valid(responses: DataFrame) -> DataFrame:
    """Return the latest successful response with a JSON object body per league and endpoint, ignoring later failures.

    Selection uses the timestamp and status, so superseded bodies are neither shuffled nor parsed.
    """
    return get_latest_valid_records(
        responses.filter("status < 400"),
        ["league", "endpoint"],
        RECENCY,
        "body",
        is_object,
    )


def current(responses: DataFrame, projection_paths: ProjectionPaths = ()) -> DataFrame:
    """Parse each response from :func:`get_latest_valid` into a ``document``.

    The document is null if the body is too large, since falling back to an older response would return stale data.
    """
    return parse_objects(get_latest_valid(responses), "body", projection_paths).drop(
        "body"
    )


def profile_shapes(responses: DataFrame) -> DataFrame:
    """Profile the top-level JSON structure per endpoint kind, grouping endpoints that differ only in numeric ids."""
    parsed_df = parse_valid_responses(responses).withColumn(
        "endpoint_kind", regexp_replace("endpoint", "[0-9]+", "{id}")
    )
    return profile_json_structure(parsed_df, ["endpoint_kind"])
