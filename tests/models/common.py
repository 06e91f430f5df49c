import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

AS_OF = datetime(2025, 3, 15)
DAY = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)
NOT_JSON = object()


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NOT_JSON


def parse_json_object(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def get_nested(value, path, *types):
    """Return the value at a path such as 'image/width' if its exact type is in `types`, otherwise None."""
    for name in path.split("/"):
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) in types else None


def count(value):
    return None if value is None else len(value)


def json_type_of(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def canonical(value):
    """Serialize to canonical JSON so that equal JSON values produce the same string."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{canonical(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        str((Decimal(repr(value)) + 0).normalize())
        if json_type_of(value) == "number"
        else json.dumps(value)
    )


def group_rows(rows, key, sort_key=None):
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key) if sort_key else rows:
        groups[key(row)].append(row)
    return dict(groups)


def epoch_ms(timestamp):
    return max((timestamp - datetime(1970, 1, 1)) // MILLISECOND, 0) if timestamp else 0


def cache_state(stored_at):
    return (
        "absent"
        if stored_at is None
        else "fresh" if AS_OF < stored_at + DAY else "stale"
    )


def is_success(status):
    return status is not None and status < 300


def is_transient(status):
    return status is None or status == 429 or status >= 500


def error_reason_of(attempt):
    error = get_nested(parse_json(attempt.body), "error", dict) or {}
    if error.get("status") is not None:
        return get_nested(error, "status", str)
    return get_nested((get_nested(error, "errors", list) or [None])[0], "reason", str)


def is_throttled(attempt):
    rate_limit_reasons = ("rateLimitExceeded", "userRateLimitExceeded")
    return attempt.status == 429 or (
        attempt.status == 403 and error_reason_of(attempt) in rate_limit_reasons
    )


def is_retryable(attempt):
    if attempt.status is None:
        return attempt.fault in ("tls", "timeout", "connection", "unknown_host")
    return attempt.status >= 500 or is_throttled(attempt)


def attempts_by_call(tables):
    return {
        call_id: {a.attempt: a for a in rows}
        for call_id, rows in group_rows(
            tables.call_attempts, lambda a: a.call_id
        ).items()
    }


def replay_attempts(recorded, retries):
    """Return the attempts a call makes within the retry limit, stopping if the next one is not recorded."""
    attempts = []
    while (
        len(attempts) <= retries
        and len(attempts) in recorded
        and (not attempts or is_retryable(attempts[-1]))
    ):
        attempts.append(recorded[len(attempts)])
    return attempts


def methods_of(node, prefix=""):
    methods = {
        prefix + name: method for name, method in node.get("methods", {}).items()
    }
    for name, resource in node.get("resources", {}).items():
        methods |= methods_of(resource, f"{prefix}{name}.")
    return methods


def pinned_methods(tables):
    """Map each method ID in the pinned services to its (description, method) pair."""
    docs = [json.loads(row.description) for row in tables.pinned_services]
    return {
        method["id"]: (doc, method)
        for doc in docs
        for method in methods_of(doc).values()
    }


def parameters_of(doc, method):
    implicit_params = dict.fromkeys(
        ("trace", "pp", "userip", "strict"), {"type": "string", "location": "query"}
    )
    return method.get("parameters", {}) | doc.get("parameters", {}) | implicit_params


def properties_of(doc, schema):
    if "$ref" in schema:
        schema = doc.get("schemas", {}).get(schema["$ref"], {})
    return schema.get("properties", {})


def takes_body(method):
    return method.get("httpMethod") in ("PUT", "POST", "PATCH") and "request" in method


def is_path_parameter(name, method):
    return any(
        f"{{{operator}{name}}}" in method.get("path", "") for operator in ("", "+")
    )


def uses_data_wrapper(doc):
    return "dataWrapper" in doc.get("features", [])


def batch_uri(doc):
    return doc["rootUrl"] + doc.get("batchPath", "batch")


def first_arg_value(call, name):
    return next(
        (arg["vals"][0] for arg in call.args if arg["arg"] == name and arg["vals"]),
        None,
    )


def snapshots_by_file(tables, side):
    return {row.file_id: row for row in tables.file_snapshots if row.side == side}
