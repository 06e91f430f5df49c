import re
from urllib.parse import quote, quote_plus

from tests.models.common import (
    AS_OF,
    NOT_JSON,
    parse_json_object,
    attempts_by_call,
    get_nested,
    first_arg_value,
    cache_state,
    group_rows,
    is_path_parameter,
    is_retryable,
    is_success,
    json_type_of,
    parameters_of,
    parse_json,
    pinned_methods,
    properties_of,
    error_reason_of,
    replay_attempts,
    snapshots_by_file,
    takes_body,
    uses_data_wrapper,
)


def _n_bytes(text):
    return len((text or "").encode())


def _latest_by_resource(attempts):
    groups = group_rows(
        attempts, lambda a: a.resource_id, lambda a: (a.sent_at, a.call_id, a.attempt)
    )
    return {
        resource_id: rows[-1]
        for resource_id, rows in groups.items()
        if resource_id is not None
    }


def resolve_call_methods(tables):
    methods = pinned_methods(tables)
    return [
        (call, *methods[call.method_id])
        for call in tables.api_calls
        if call.method_id in methods
    ]


def validate_requests(tables):
    token_names = {"pageToken", "nextPageToken"}
    methods = pinned_methods(tables)
    yield from (
        (c.call_id, "unknown_method", "", 0, None)
        for c in tables.api_calls
        if c.method_id not in methods
    )
    for call, doc, method in resolve_call_methods(tables):
        param_specs, args = parameters_of(doc, method), {
            arg["arg"]: arg["vals"] for arg in call.args
        }
        yield from (
            (call.call_id, "unknown", name, 1, None)
            for name in args.keys() - param_specs.keys()
        )
        if call.body is not None and not takes_body(method):
            yield call.call_id, "unknown", "body", 1, None
        for name, spec in param_specs.items():
            is_exempt = (
                name in token_names
                and not token_names
                & properties_of(doc, method.get("response", {})).keys()
            )
            if spec.get("required") and args.get(name) is None and not is_exempt:
                yield call.call_id, "missing", name, 2, None
            values = [value for value in args.get(name) or [] if value is not None]
            for value in [
                v for v in values if not re.match(spec.get("pattern", ""), v)
            ][:1]:
                yield call.call_id, "pattern", name, 3, value
            for value in [v for v in values if v not in spec.get("enum", values)][:1]:
                yield call.call_id, "enum", name, 4, value


def _serialize_parameter(value, spec):
    if spec.get("type") == "number" and re.fullmatch(r"[+-]?[0-9]+", value):
        return value + ".0"
    return {"boolean": value.lower(), "integer": value.split(".")[0]}.get(
        spec.get("type"), value
    )


def _expand_path_template(call, method, param_specs):
    def expand_variable(match):
        value = _serialize_parameter(
            first_arg_value(call, match[2]) or "", param_specs.get(match[2], {})
        )
        if not match[1]:
            return quote(value, safe="")
        parts = re.split("(%[0-9A-Fa-f]{2})", value)
        return "".join(
            part if i % 2 else quote(part, safe=":/?#[]@!$&'()*+,;=")
            for i, part in enumerate(parts)
        )

    return re.sub(r"\{(\+?)(.*?)\}", expand_variable, method["path"])


def build_path_and_query(call, doc, method):
    """Return a call's path relative to the root URL and a dict of query parameter names to value lists."""
    param_specs = parameters_of(doc, method)
    query = {}
    for name, values in ((arg["arg"], arg["vals"] or []) for arg in call.args):
        if param_specs.get(name, {}).get(
            "location"
        ) == "query" and not is_path_parameter(name, method):
            for value in (v for v in values if v is not None):
                query.setdefault(name, []).append(
                    _serialize_parameter(value, param_specs[name])
                )
    if "response" in method:
        query["alt"] = ["json"]
    return doc["servicePath"] + _expand_path_template(call, method, param_specs), query


def encode_query(query):
    return "&".join(
        f"{quote_plus(name)}={quote_plus(value)}"
        for name in query
        for value in query[name]
    )


def build_requests(tables):
    for call, doc, method in resolve_call_methods(tables):
        path, query = build_path_and_query(call, doc, method)
        yield call.call_id, method[
            "httpMethod"
        ], f"{doc['rootUrl']}{path}?{encode_query(query)}"


def encode_request_bodies(tables):
    for call, doc, method in resolve_call_methods(tables):
        payload = parse_json(call.body)
        accept = "application/json" if "response" in method else "*/*"
        if call.body is not None and payload is NOT_JSON:
            yield call.call_id, "invalid", None, None, None, accept
        elif call.body is not None:
            needs_wrapper = (
                uses_data_wrapper(doc)
                and isinstance(payload, dict)
                and "data" not in payload
            )
            body = '{"data":' + call.body + "}" if needs_wrapper else call.body
            yield call.call_id, "wrapped" if needs_wrapper else "plain", body, _n_bytes(
                body
            ), "application/json", accept


def rewrite_long_requests(tables):
    for page in tables.page_fetches:
        request = (
            page.verb,
            page.uri,
            page.request_body,
            None,
            None if page.request_body is None else "application/json",
        )
        if page.verb == "GET" and len(page.uri) > 2048:
            base_url, _, query = page.uri.split("#")[0].partition("?")
            request = (
                "POST",
                base_url,
                query,
                "GET",
                "application/x-www-form-urlencoded",
            )
        yield page.scan_id, page.page_token, *request, _n_bytes(request[2])


def _parse_media_range(text):
    media_type, *raw_params = (part.strip() for part in text.split(";"))
    type_parts = [
        part.strip() for part in ("*/*" if media_type == "*" else media_type).split("/")
    ]
    if (
        len(type_parts) != 2
        or not all(type_parts)
        or not all("=" in param for param in raw_params)
    ):
        return None
    params = dict(map(str.strip, param.split("=", 1)) for param in raw_params)
    try:
        quality = float(params.pop("q", "") or 1)
    except ValueError:
        return None
    return type_parts, params, quality if 0 < quality <= 1 else 1.0


def negotiate_formats(tables):
    for call, doc, method in resolve_call_methods(tables):
        supported_types = parameters_of(doc, method).get("format", {}).get("enum")
        if call.accept_header is None or supported_types is None:
            continue
        candidates = [(-1, 0.0, -1, "")]
        for position, media_type in enumerate(supported_types):
            (offered, params, _), matches = _parse_media_range(media_type), []
            for accepted, accept_params, quality in filter(
                None, map(_parse_media_range, call.accept_header.split(","))
            ):
                if all(a == b or "*" in (a, b) for a, b in zip(offered, accepted)):
                    n_shared = len(params.items() & accept_params.items())
                    matches.append(
                        (
                            100 * (offered[0] == accepted[0])
                            + 10 * (offered[1] == accepted[1])
                            + n_shared,
                            quality,
                        )
                    )
            if matches:
                candidates.append(
                    (*max(matches, key=lambda match: match[0]), position, media_type)
                )
        fitness, quality, _, best_type = max(candidates)
        yield call.call_id, best_type, fitness, quality


def execute_requests(tables):
    for call_id, recorded in attempts_by_call(tables).items():
        attempts = replay_attempts(recorded, 2)
        for a in attempts:
            yield call_id, a.attempt, a.status, a.fault, _n_bytes(
                a.body
            ), a is attempts[-1], a.attempt and 2**a.attempt


def run_calls(tables):
    invalid_ids = {row[0] for row in validate_requests(tables)}
    methods = pinned_methods(tables)
    recorded = attempts_by_call(tables)
    for call in (c for c in tables.api_calls if c.batch_id is None):
        attempts = (
            []
            if call.call_id in invalid_ids
            else replay_attempts(recorded.get(call.call_id, {}), 3)
        )
        if call.call_id in invalid_ids:
            outcome = "invalid"
        elif not attempts or (is_retryable(attempts[-1]) and len(attempts) < 4):
            outcome = "pending"
        elif not is_success(attempts[-1].status):
            outcome = "failed"
        else:
            expects_json = (
                "response" in methods[call.method_id][1] and attempts[-1].status != 204
            )
            outcome = (
                "undecodable"
                if expects_json and parse_json(attempts[-1].body) is NOT_JSON
                else "ok"
            )
        yield call.call_id, outcome, len(attempts), (
            attempts[-1].status if attempts else None
        )


def classify_responses(tables):
    for a in tables.call_attempts:
        outcome = (
            "success"
            if is_success(a.status)
            else "retry" if is_retryable(a) else "dead"
        )
        yield a.call_id, a.attempt, outcome, (
            a.fault
            if a.status is None
            else None if a.status < 300 else error_reason_of(a)
        )


def dead_letters(tables):
    for recorded in attempts_by_call(tables).values():
        latest = recorded[max(recorded)]
        if latest.status is None or latest.status < 300:
            continue
        payload = parse_json(latest.body)
        is_array = isinstance(payload, list)
        error = get_nested(
            (payload or [None])[0] if is_array else payload, "error", dict
        )
        message = get_nested(error, "message", str)
        source = None
        details = None
        if message is not None:
            source = next(
                (
                    key
                    for key in (
                        ["details"] if is_array else ["detail", "details", "message"]
                    )
                    if key in error
                ),
                None,
            )
            details = source and get_nested(error, source, str)
        elif latest.body and payload is NOT_JSON:
            source, details = "body", latest.body
        message = (latest.phrase or "" if message is None else message).strip(" \t\r\n")
        yield latest.call_id, latest.attempt, latest.method_id, latest.status, message, source, details


def resolve_attempts(tables):
    for call_id, recorded in attempts_by_call(tables).items():
        if attempts := [recorded[n] for n in range(6) if n in recorded]:
            final = next((a for a in attempts if not is_retryable(a)), attempts[-1])
            if is_retryable(final):
                outcome = "exhausted" if final.attempt == 5 else "pending"
            else:
                outcome = "success" if is_success(final.status) else "failed"
            backoff = 2 ** (final.attempt + 1) if outcome == "pending" else None
            yield call_id, final.attempt, final.status, outcome, backoff, sum(
                a.attempt > final.attempt for a in attempts
            )


def decode_responses(tables):
    methods = pinned_methods(tables)
    for a in tables.call_attempts:
        doc, method = methods.get(a.method_id, (None, None))
        value = parse_json(a.body)
        decoded = [None] * 4
        raw_bytes = None
        if not is_success(a.status):
            outcome = "error"
        elif method is None:
            outcome = "unknown_method"
        elif a.status == 204:
            outcome = "empty"
        elif "response" not in method:
            outcome, raw_bytes = "raw", _n_bytes(a.body)
        elif value is NOT_JSON:
            outcome = "invalid"
        else:
            value = (
                value.get("data", value)
                if uses_data_wrapper(doc) and isinstance(value, dict)
                else value
            )
            outcome = "json"
            reading = get_nested(value, "reading", int, float)
            decoded = (
                json_type_of(value),
                get_nested(value, "id", str),
                get_nested(value, "revision", int),
                reading and float(reading),
            )
        yield a.call_id, a.attempt, outcome, *decoded, raw_bytes


def lookup_join(tables):
    responses = _latest_by_resource(
        a for a in tables.call_attempts if a.method_id == "depot.owners.get"
    )
    for file_id, snapshot in snapshots_by_file(tables, "base").items():
        owner_id = get_nested(parse_json(snapshot.doc), "ownerId", str)
        response, owner = responses.get(owner_id), None
        if response is None:
            state = "no_key" if owner_id is None else "unanswered"
        elif not is_success(response.status):
            state = "error"
        else:
            owner = parse_json_object(response.body)
            state = "undecodable" if owner is None else "found"
        fields = (
            get_nested(owner, "displayName", str),
            get_nested(owner, "plan", str),
            get_nested(owner, "quotaBytes", int),
        )
        yield file_id, owner_id, state, response and response.status, *fields


def split_fresh(tables):
    reads = (
        a
        for a in tables.call_attempts
        if a.method_id == "depot.files.get" and a.status == 200 and a.sent_at <= AS_OF
    )
    cache = _latest_by_resource(reads)
    for call in (c for c in tables.api_calls if c.method_id == "depot.files.get"):
        file_id = first_arg_value(call, "fileId")
        if entry := cache.get(file_id):
            yield call.call_id, file_id, cache_state(
                entry.sent_at
            ), entry.call_id, entry.sent_at, entry.etag
        else:
            yield call.call_id, file_id, "absent", None, None, None
