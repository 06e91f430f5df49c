"""Process landed responses: classification, error parsing, retry outcomes, decoding and cache freshness.

`attempts` has the schema of the `call_attempts` table and may contain exact duplicate rows. Bodies are
reduced to small columns before any shuffle, and duplicates are removed by map-side aggregation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    try_element_at,
    when,
)

from restframe.functions import json_values as J
from restframe.functions import replies, text, times
from restframe.functions.arrays import let, with_pushdown_barrier
from restframe.plans.joins import lookup_join
from restframe.plans.reduce import max_row_per_key
from restframe.protocol import CACHE_MAX_AGE_S

_MAX_MASK_BIT = 30


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Return each attempt's `verdict` (success, retry or dead) and the `reason` from its response or fault."""
    status = col("status")
    verdict = (
        when(replies.is_success(), "success")
        .when(replies.is_retryable(), "retry")
        .otherwise("dead")
    )
    reason = when(status.isNull(), col("fault")).when(
        status >= 300, replies.error_reason()
    )
    return attempts.select(
        "call_id", "attempt", verdict.alias("verdict"), reason.alias("reason")
    ).distinct()


def parse_error_body(body: Column, reason_phrase: Column) -> Column:
    """Normalize an error body of any format to struct(message, details_from, details, details_json).

    `details_from` names the most informative error field, or is 'body' if the body is not JSON.
    `details` holds that value only if it is a string, while `details_json` always holds it as JSON.
    """

    def build_report(value: Column, error: Column) -> Column:
        message = J.string(error, "message")
        is_object = J.is_object(value)
        details_field = (
            when(is_object & J.get(error, "detail").isNotNull(), "detail")
            .when(J.get(error, "details").isNotNull(), "details")
            .when(is_object, "message")
        )
        source = when(message.isNotNull(), details_field).when(
            value.isNull() & (body != ""), "body"
        )
        details = when(source == "body", body.cast("variant")).otherwise(
            try_element_at(J.members(error), source)
        )
        return struct(
            text.strip(coalesce(message, reason_phrase, lit(""))).alias("message"),
            source.alias("details_from"),
            let(details, J.string).alias("details"),
            to_json(details).alias("details_json"),
        )

    return let(
        J.parse(body),
        lambda value: let(
            replies.error_object(value), lambda error: build_report(value, error)
        ),
    )


def get_dead_letters(attempts: DataFrame) -> DataFrame:
    """Return calls whose last attempt failed with an HTTP error, with the parsed error and raw body."""
    failure = when(
        col("status") >= 300, struct("method_id", "status", "phrase", "body")
    )
    last_attempts = max_row_per_key(
        attempts.select("call_id", "attempt", failure.alias("failure")),
        ["call_id"],
        "attempt",
    )
    failed_calls = last_attempts.where("failure IS NOT NULL").select(
        "call_id", "attempt", "failure.*"
    )
    with_errors = failed_calls.withColumn(
        "error", with_pushdown_barrier(parse_error_body(col("body"), col("phrase")))
    )
    return with_errors.select(
        "call_id", "attempt", "method_id", "status", "error.*", "body"
    )


def attempt_bitmask(condition: Column) -> Column:
    """Aggregate a call's attempts that match `condition` into a bitmask, so duplicate rows count once."""
    return bit_or(when(condition, expr("shiftleft(1, attempt)")).otherwise(0))


def filter_within_retry_limit(attempts: DataFrame, retries: int) -> DataFrame:
    """Return the attempts within the retry limit, with a `retryable` column added."""
    if not 0 <= retries < _MAX_MASK_BIT:
        raise ValueError(f"retries must be from 0 to {_MAX_MASK_BIT - 1}")
    return attempts.where(col("attempt").between(0, retries)).withColumn(
        "retryable", replies.is_retryable()
    )


def resolve_attempts(attempts: DataFrame, retries: int = 5) -> DataFrame:
    """Return each call's deciding attempt and outcome, plus the maximum backoff if a retry is pending.

    The deciding attempt is the first non-retryable one, or the last attempt if all are retryable.
    """
    attempt = col("attempt")
    retryable = col("retryable")
    precedence = when(retryable, attempt).otherwise(2 * retries + 1 - attempt)
    calls = (
        filter_within_retry_limit(attempts, retries)
        .groupBy("call_id")
        .agg(
            *(
                max_by(name, precedence).alias(name)
                for name in ("attempt", "status", "retryable")
            ),
            attempt_bitmask(lit(True)).alias("made"),
        )
    )
    outcome = (
        when(replies.is_success(), "success")
        .when(~retryable, "failed")
        .when(attempt == retries, "exhausted")
        .otherwise("pending")
    )
    return calls.select(
        "call_id",
        attempt.alias("deciding_attempt"),
        "status",
        outcome.alias("outcome"),
        when(outcome == "pending", expr("shiftleft(2, attempt)")).alias(
            "next_wait_max_s"
        ),
        expr("bit_count(shiftright(made, attempt + 1))").alias("surplus"),
    )


def with_decoded_body(responses: DataFrame) -> DataFrame:
    """Add each response's `kind` and, for kind 'json', its unwrapped `value` as a variant.

    Requires `status` and `body`, plus the method's `has_response` and `data_wrapper`, which are
    null if the method is unknown. Use `functions.typed.decode` to convert `value` to its declared type.
    """
    non_json_kind = (
        when(~replies.is_success(), "error")
        .when(col("has_response").isNull(), "unknown_method")
        .when(col("status") == 204, "empty")
        .when(~col("has_response"), "raw")
    )
    value = J.unwrap(J.parse("body"), col("data_wrapper"))
    kind = coalesce(
        non_json_kind, when(col("value").isNull(), "invalid").otherwise("json")
    )
    return responses.withColumn(
        "value", with_pushdown_barrier(when(non_json_kind.isNull(), value))
    ).withColumn("kind", kind)


def decode_responses(responses: DataFrame, methods: DataFrame) -> DataFrame:
    """Join responses to their methods on `method_id` and apply `with_decoded_body`."""
    return with_decoded_body(
        lookup_join(
            responses,
            methods.select("method_id", "has_response", "data_wrapper"),
            ["method_id"],
        )
    )


def with_cache_entries(
    reads: DataFrame,
    attempts: DataFrame,
    join_key: str,
    as_of: datetime,
    max_age_s: int = CACHE_MAX_AGE_S,
) -> DataFrame:
    """Join each read to the latest HTTP 200 response for the resource in `join_key`, and add a freshness `verdict`.

    `stored_body` is null unless the verdict is 'fresh', so stale bodies are never shuffled.
    """
    is_fresh = times.freshness("sent_at", as_of, max_age_s) == "fresh"
    cacheable = attempts.where(
        (col("status") == 200)
        & (col("sent_at") <= times.timestamp_literal(as_of))
        & col("resource_id").isNotNull()
    ).select(
        col("resource_id").alias(join_key),
        col("call_id").alias("entry_call_id"),
        col("sent_at").alias("stored_at"),
        "attempt",
        "etag",
        when(is_fresh, col("body")).alias("stored_body"),
    )
    entries = max_row_per_key(
        cacheable, [join_key], "stored_at", "entry_call_id", "attempt"
    ).drop("attempt")
    return lookup_join(reads, entries, [join_key]).withColumn(
        "verdict", times.freshness("stored_at", as_of, max_age_s)
    )
