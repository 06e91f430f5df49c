"""Expressions that classify HTTP responses using the `status`, `fault` and `body` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_variant_get, when

from restframe.functions import json_values as J
from restframe.functions.arrays import let
from restframe.protocol import RATE_LIMIT_REASONS, RETRYABLE_FAULTS


def is_success() -> Column:
    return expr("coalesce(status < 300, false)")


def is_transient() -> Column:
    """Return whether the status alone indicates a transient failure: no response, throttling or a server error."""
    return expr("status IS NULL OR status = 429 OR status >= 500")


def error_object(body: Column) -> Column:
    """Return the `error` member of a parsed body, or of its first element if the body is an array."""
    return coalesce(
        J.get(body, "error"), try_variant_get(body, "$[0].error", "variant")
    )


def error_reason() -> Column:
    """Return the body's `error.status`, falling back to `error.errors[0].reason`."""

    def extract_reason(error: Column) -> Column:
        first_error = try_variant_get(error, "$.errors[0]", "variant")
        has_status = ~J.is_null_or_missing(J.get(error, "status"))
        return when(has_status, J.string(error, "status")).otherwise(
            J.string(first_error, "reason")
        )

    return let(J.get(J.parse_object("body"), "error"), extract_reason)


def is_throttled() -> Column:
    """Return whether the response is a 429, or a 403 with a rate limit reason. Only 403 bodies are parsed."""
    is_rate_limited = when(
        col("status") == 403, error_reason().isin(*RATE_LIMIT_REASONS)
    )
    return coalesce(is_rate_limited, col("status") == 429, lit(False))


def is_retryable() -> Column:
    is_retryable_fault = coalesce(col("fault").isin(*RETRYABLE_FAULTS), lit(False))
    return when(col("status").isNull(), is_retryable_fault).otherwise(
        (col("status") >= 500) | is_throttled()
    )
