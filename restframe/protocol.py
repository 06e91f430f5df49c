"""Wire protocol constants, shared by column expressions and the code that sends requests."""

# Retries: error reasons that mark a 403 as rate limiting, and retryable transport errors.
RATE_LIMIT_REASONS = ("rateLimitExceeded", "userRateLimitExceeded")
RETRYABLE_FAULTS = ("tls", "timeout", "connection", "unknown_host")

# Field or parameter names for the page token, in order of preference.
PAGE_TOKEN_NAMES = ("pageToken", "nextPageToken")

# Query parameters that every method accepts without validation.
UNVALIDATED_PARAMETERS = ("trace", "pp", "userip", "strict")

BODY_VERBS = ("PUT", "POST", "PATCH")
WRITE_VERBS = (*BODY_VERBS, "DELETE")

MAX_BATCH_CALLS = 1000
MAX_GET_URI_LENGTH = 2048
DEFAULT_CHUNK_BYTES = 100 * 1024 * 1024
CACHE_MAX_AGE_S = 86_400

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"
BYTES_TYPE = "application/octet-stream"
