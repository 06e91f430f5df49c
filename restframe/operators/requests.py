"""Build HTTP requests from queued calls: validation, URIs, body encoding and wire format.

`calls` has the schema of the `api_calls` table, and `methods` comes from `build_method_catalog`, with one row
per `method_id`. After a single join with `methods`, all transformations are row-level.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    get,
    isnotnull,
    length,
    lit,
    lower,
    map_concat,
    map_filter,
    map_values,
    nullif,
    octet_length,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
    zeroifnull,
)

from restframe.functions import json_values as J
from restframe.functions import text, uris
from restframe.functions.arrays import find_first, flat_map, let, with_pushdown_barrier
from restframe.operators.uploads import upload_mode
from restframe.plans.joins import lookup_join
from restframe.protocol import (
    FORM_TYPE,
    JSON_TYPE,
    MAX_GET_URI_LENGTH,
    PAGE_TOKEN_NAMES,
)

# Validation rules in the order they are checked. A rule's position is its rank.
VALIDATION_RULES = ("unknown_method", "unknown", "missing", "pattern", "enum")

_CALL_COLUMNS = (
    "call_id",
    "account_id",
    "queued_at",
    "method_id",
    "batch_id",
    "request_id",
)
# Headers intended for JSON responses. On a download they could trigger re-encoding, which would invalidate byte ranges.
_EXCLUDED_DOWNLOAD_HEADERS = ("accept", "accept-encoding", "user-agent")
_NEVER_MATCH_PATTERN = "(?!)"


def bind_methods(calls: DataFrame, methods: DataFrame, how: str = "inner") -> DataFrame:
    """Join each call to its method definition. With how="left", calls to unknown methods are kept."""
    return lookup_join(calls, methods, ["method_id"], how)


def get_argument_values(name: Column | str) -> Column:
    """Return the values of the named call argument, or null if it is absent or was passed as null."""
    return find_first("args", lambda argument: argument.arg == name).vals


def with_safe_patterns(methods: DataFrame) -> DataFrame:
    """Replace invalid regexes with one that never matches, so they reject their arguments instead of failing the job."""

    def sanitize_pattern(_: Column, rule: Column) -> Column:
        is_valid = rule.pattern.isNull() | text.is_valid_regex(rule.pattern)
        return when(is_valid, rule).otherwise(
            rule.withField("pattern", lit(_NEVER_MATCH_PATTERN))
        )

    return methods.withColumn(
        "parameters", transform_values("parameters", sanitize_pattern)
    )


def find_violations() -> Column:
    """Return a bound call's rule violations as an array of struct(rule, parameter, rule_rank, bad_value)."""

    def build_violation(
        rule: str, parameter: Column, value: Column = lit(None).cast("string")
    ) -> Column:
        rank = lit(VALIDATION_RULES.index(rule))
        return struct(
            lit(rule).alias("rule"),
            parameter.alias("parameter"),
            rank.alias("rule_rank"),
            value.alias("bad_value"),
        )

    def check_argument(argument: Column, rule: Column) -> Column:
        def find_first_violation(
            rule_name: str, is_invalid: Callable[[Column], Column]
        ) -> Column:
            first_invalid = find_first(argument.vals, is_invalid)
            return let(
                first_invalid,
                lambda value: when(
                    value.isNotNull(), build_violation(rule_name, argument.arg, value)
                ),
            )

        return array(
            when(rule.isNull(), build_violation("unknown", argument.arg)),
            find_first_violation(
                "pattern",
                lambda value: ~regexp_like(
                    value, text.to_anchored_java_regex(rule.pattern)
                ),
            ),
            find_first_violation(
                "enum", lambda value: ~array_contains(rule.enum, value)
            ),
        )

    def check_required(name: Column, rule: Column) -> Column:
        is_exempt = name.isin(*PAGE_TOKEN_NAMES) & col("response_token").isNull()
        return when(
            rule.required.eqNullSafe(True)
            & ~is_exempt
            & get_argument_values(name).isNull(),
            build_violation("missing", name),
        )

    violations = concat(
        flat_map(
            "args",
            lambda argument: let(
                _get_parameter_rule(argument.arg),
                lambda rule: check_argument(argument, rule),
            ),
        ),
        array(
            when(
                col("body").isNotNull() & ~col("accepts_body"),
                build_violation("unknown", lit("body")),
            )
        ),
        map_values(transform_values("parameters", check_required)),
    )
    unknown_method = array(build_violation("unknown_method", lit("")))
    return when(col("parameters").isNull(), unknown_method).otherwise(
        array_compact(violations)
    )


def _get_parameter_rule(name: Column) -> Column:
    return try_element_at("parameters", name)


def _format_as_declared_type(value: Column, declared_type: Column) -> Column:
    """Serialize a value according to its parameter's declared type."""
    return (
        when(declared_type == "boolean", lower(value))
        .when(declared_type == "integer", substring_index(value, ".", 1))
        .when(
            (declared_type == "number") & value.rlike(r"\A[+-]?[0-9]+\z"),
            text.join(value, ".0"),
        )
        .otherwise(value)
    )


def _path(template_column: str = "path") -> Column:
    def expand_variable(path: Column, variable: Column) -> Column:
        name = regexp_extract(variable, uris.VARIABLE_PATTERN, 2)
        encoded = let(
            _format_as_declared_type(
                get(get_argument_values(name), 0), _get_parameter_rule(name)["type"]
            ),
            lambda value: when(
                variable.startswith("{+"), uris.reserved_encode(value)
            ).otherwise(uris.path_encode(value)),
        )
        return replace(path, variable, coalesce(encoded, lit("")))

    return aggregate(
        regexp_extract_all(template_column, lit(uris.VARIABLE_PATTERN), 0),
        col(template_column),
        expand_variable,
    )


def _build_query_string(wants_media: bool = False) -> Column:
    alt_override = (
        lit("alt=media") if wants_media else when(col("has_response"), "alt=json")
    )

    def encode_argument(argument: Column) -> Column:
        def encode_pair(value: Column) -> Column:
            formatted = _format_as_declared_type(
                value, _get_parameter_rule(argument.arg)["type"]
            )
            return text.join(
                uris.form_encode(argument.arg), "=", uris.form_encode(formatted)
            )

        encoded_pairs = transform(argument.vals, encode_pair)
        return when(
            alt_override.isNotNull() & (argument.arg == "alt"), array(alt_override)
        ).otherwise(encoded_pairs)

    def join_pairs(query_args: Column) -> Column:
        return concat_ws(
            "&",
            flat_map(query_args, encode_argument),
            when(~array_contains(query_args.arg, "alt"), alt_override),
        )

    def is_query_argument(argument: Column) -> Column:
        return (_get_parameter_rule(argument.arg).location == "query") & exists(
            argument.vals, isnotnull
        )

    return let(F.filter("args", is_query_argument), join_pairs)


def encode_bodies(bound_calls: DataFrame) -> DataFrame:
    """Add `treatment`, `wire_body`, `content_length`, `content_type` and `accept` to bound calls.

    The body is never re-serialized. For a service that uses the data wrapper, it is wrapped in {"data": ...}
    unless it is already wrapped.
    """

    def classify_body(value: Column) -> Column:
        needs_wrapper = (
            col("data_wrapper") & J.is_object(value) & J.get(value, "data").isNull()
        )
        return (
            when(value.isNull(), "invalid")
            .when(needs_wrapper, "wrapped")
            .otherwise("plain")
        )

    body = col("body")
    treatment = col("treatment")
    wire_body = when(treatment == "plain", body).when(
        treatment == "wrapped", text.join('{"data":', body, "}")
    )
    return bound_calls.withColumn(
        "treatment", when(body.isNotNull(), let(J.parse(body), classify_body))
    ).withColumns(
        {
            "wire_body": wire_body,
            "content_length": octet_length(wire_body).cast("bigint"),
            "content_type": when(treatment != "invalid", JSON_TYPE),
            "accept": when(col("has_response"), JSON_TYPE).otherwise("*/*"),
        }
    )


def build_requests(bound_calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert bound calls to storable requests: `verb`, `uri`, `headers`, `body` and response decoding metadata.

    A body that is not valid JSON is sent unchanged for the service to reject. `extra_columns` are passed through.
    """
    headers = create_map(
        lit("accept"),
        coalesce("accept_header", "accept"),
        lit("content-type"),
        when(col("body").isNotNull(), JSON_TYPE),
    )
    return encode_bodies(bound_calls).select(
        *_CALL_COLUMNS,
        *extra_columns,
        "batch_uri",
        "has_response",
        "data_wrapper",
        "verb",
        text.join(col("base_url"), _path(), "?", _build_query_string()).alias("uri"),
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        coalesce("wire_body", "body").alias("body"),
    )


def build_download_requests(
    bound_calls: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Build `download_media` input (download_id, verb, uri, headers) from calls whose method supports downloads.

    `headers` are added to every request, except for accept, accept-encoding and user-agent.
    """
    allowed_headers = {
        name.lower(): value
        for name, value in (headers or {}).items()
        if name.lower() not in _EXCLUDED_DOWNLOAD_HEADERS
    }
    return bound_calls.where("supports_download").select(
        col("call_id").alias("download_id"),
        "verb",
        text.join(
            col("base_url"), _path(), "?", _build_query_string(wants_media=True)
        ).alias("uri"),
        create_map(*(lit(part) for pair in allowed_headers.items() for part in pair))
        .cast("map<string,string>")
        .alias("headers"),
    )


def build_upload_calls(bound_calls: DataFrame, resumable: bool = False) -> DataFrame:
    """Return calls whose method supports uploads, with an `upload_uri` and the body as `metadata`.

    Join the result to the content on `object_id` to build the input for `upload_media`.
    """
    calls = bound_calls.where("supports_upload").withColumns(
        {"resumable": lit(resumable), "metadata": col("body")}
    )
    query = concat_ws(
        "&",
        nullif(_build_query_string(), lit("")),
        text.join("uploadType=", upload_mode()),
    )
    upload_uri = text.join(_path("upload_url"), "?", query).alias("upload_uri")
    return calls.select(
        col("call_id").alias("object_id"),
        "method_id",
        "verb",
        upload_uri,
        "resumable",
        "metadata",
    )


def build_scans(bound_calls: DataFrame) -> DataFrame:
    """Build `read_collection` input (scan_id, method_id, uri, request_body) from calls to paginated methods.

    `token_in`, `request_token` and `data_wrapper` are passed through. An invalid body is set to null, with the
    reason in `body_problem`: 'not_json', or 'not_an_object' if the body has to carry the page token.
    """
    in_body = col("token_in") == "body"
    paginated_calls = bound_calls.where("token_in IS NOT NULL").withColumn(
        "body", coalesce("body", when(in_body, "{}"))
    )
    is_object_body = J.is_object(
        J.unwrap(try_parse_json("wire_body"), col("data_wrapper"))
    )
    body_problem = when(col("treatment") == "invalid", "not_json").when(
        in_body & ~is_object_body, "not_an_object"
    )
    return (
        encode_bodies(paginated_calls)
        .withColumn("body_problem", with_pushdown_barrier(body_problem))
        .select(
            col("call_id").alias("scan_id"),
            "method_id",
            text.join(col("base_url"), _path(), "?", _build_query_string()).alias(
                "uri"
            ),
            when(col("body_problem").isNull(), col("wire_body")).alias("request_body"),
            *("token_in", "request_token", "data_wrapper", "body_problem"),
        )
    )


def with_page_request(scans: DataFrame, token: Column) -> DataFrame:
    """Extend `build_scans` output with the `page_uri` and `page_body` the reader uses to request the page at `token`."""
    in_body = col("token_in") == "body"
    token_name = col("request_token")
    body = col("request_body")
    data_with_token = parse_json(
        J.with_member(to_json(J.get(try_parse_json(body), "data")), token_name, token)
    )
    body_with_token = when(
        col("data_wrapper"), J.with_member(body, lit("data"), data_with_token)
    )
    body_with_token = body_with_token.otherwise(J.with_member(body, token_name, token))
    return scans.withColumns(
        {
            "page_uri": when(in_body, col("uri")).otherwise(
                uris.with_query_values("uri", token_name, array(token))
            ),
            "page_body": when(in_body & body.isNotNull(), body_with_token).otherwise(
                body
            ),
        }
    )


def json_headers(body: Column) -> Column:
    """Return JSON request headers: accept, plus content-type if the request has a body."""
    accept = create_map(lit("accept"), lit(JSON_TYPE))
    content_type = create_map(lit("content-type"), lit(JSON_TYPE))
    return when(body.isNull(), accept).otherwise(map_concat(accept, content_type))


def with_wire_form(requests: DataFrame, body_column: str = "body") -> DataFrame:
    """Add the wire format columns, converting a GET whose URI exceeds the length limit to a form-encoded POST."""
    is_long_get = (col("verb") == "GET") & (length("uri") > MAX_GET_URI_LENGTH)
    wire_body = when(is_long_get, uris.query("uri")).otherwise(col(body_column))
    return requests.withColumns(
        {
            "wire_verb": when(is_long_get, "POST").otherwise(col("verb")),
            "wire_uri": when(is_long_get, uris.strip_query("uri")).otherwise(
                col("uri")
            ),
            "wire_body": wire_body,
            "method_override": when(is_long_get, "GET"),
            "content_type": when(is_long_get, FORM_TYPE).when(
                col(body_column).isNotNull(), JSON_TYPE
            ),
            "content_length": zeroifnull(octet_length(wire_body)).cast("bigint"),
        }
    )
