"""Strictly typed JSON accessors built on Spark's variant type.

Spark's built-in readers are lenient: they ignore trailing text and coerce "12" to 12. Stored responses
are often truncated or wrongly typed, so these accessors return null for a value of the wrong JSON type.

A missing value is SQL null, while JSON null is a distinct variant value. Keep values as variants until
they are extracted, because serializing them loses the distinction between 1.0 and 1.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    concat,
    create_map,
    get_json_object,
    is_variant_null,
    json_array_length,
    least,
    length,
    lit,
    ltrim,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    substring,
    to_json,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from restframe.functions.arrays import ColumnOrName, to_column

# Parser limits on nesting depth and string length.
MAX_NESTING = 1000
MAX_STRING_LENGTH = 20_000_000
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_END_SENTINEL = "end of document"
_PLAIN_NAME = re.compile(r"[\w$@ .:/-]+")
_TOKEN_PATTERN = STRING_PATTERN + r'|[^"\[\]{},:]+|.'
_NON_STRUCTURAL_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\[^\x27])*+"|[^"\x27\[\]{}]++'
_SERIALIZED_DOUBLE_PATTERN = r"[0-9](E|\.0(?![0-9]))"
_KIND_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse(text: ColumnOrName, name: Column | None = None) -> Column:
    """Parse `text` as a variant, or return null if it is not exactly one JSON document.

    A variant cannot represent a document nested MAX_NESTING deep, with a string over MAX_STRING_LENGTH,
    or with duplicate keys in an object. Returning null would treat it as malformed and silently lose
    data, so an error is raised instead, identifying the document by `name` or by its first characters.
    """
    # The sentinel is the second array element only if the document is followed by nothing but whitespace.
    with_sentinel = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    is_single_document = get_json_object(with_sentinel, "$[1]") == _END_SENTINEL
    # The sentinel check is lenient about quotes and control characters. Strict JSON reduces to just brackets here.
    brackets = translate(regexp_replace(text, _NON_STRUCTURAL_PATTERN, ""), "{}", "[]")
    is_balanced = replace(brackets, lit("[")) == repeat(
        lit("]"), regexp_count(brackets, lit(r"\["))
    )
    message = lit("JSON that is too deep, too large or repeats a member name: ")
    error = raise_error(
        concat(message, F.left(text, lit(200)) if name is None else name)
    )
    error_if_balanced = when(is_balanced, error.cast("variant"))
    return when(
        is_single_document, coalesce(try_parse_json(text), error_if_balanced)
    ).when(_is_oversized(text, brackets), error_if_balanced)


def _is_oversized(text: ColumnOrName, brackets: Column) -> Column:
    nested_arrays = concat(lit("["), replace(brackets, lit("]["), lit("],[")), lit("]"))
    is_too_deep = (length(brackets) >= 2 * MAX_NESTING) & json_array_length(
        nested_arrays
    ).isNull()
    is_candidate = (octet_length(text) >= 2 * MAX_NESTING) & to_column(text).rlike(
        r"\A\s*[\[{]"
    )
    return is_candidate & ((octet_length(text) > MAX_STRING_LENGTH) | is_too_deep)


def parse_object(text: ColumnOrName, name: Column | None = None) -> Column:
    """Parse `text` as a variant, or return null if it is not exactly one JSON object."""
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), parse(text, name))


def depth_upper_bound(text: ColumnOrName) -> Column:
    """Return an upper bound on the object nesting depth of a JSON string."""
    brace_count = octet_length(text) - octet_length(replace(text, lit("{")))
    return least(brace_count, lit(MAX_NESTING))


def get(value: ColumnOrName, *path: str, as_type: str = "variant") -> Column:
    """Return the member at `path`, cast leniently to `as_type`."""
    if all(_PLAIN_NAME.fullmatch(name) for name in path):
        return try_variant_get(
            value, "$" + "".join(f'["{name}"]' for name in path), as_type
        )
    return get(try_element_at(members(value), lit(path[0])), *path[1:], as_type=as_type)


def members(value: ColumnOrName, *path: str) -> Column:
    """Return a JSON object as a map sorted by key, or null for any other type."""
    return get(value, *path, as_type="map<string,variant>")


def elements(value: ColumnOrName, *path: str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return get(value, *path, as_type="array<variant>")


def count_members(value: ColumnOrName, *path: str) -> Column:
    """Return the number of members in a JSON object, or null for any other type."""
    return array_size(
        map_keys(get(value, *path, as_type="map<string,struct<_:boolean>>"))
    )


def is_object(value: ColumnOrName, *path: str) -> Column:
    return get(value, *path, as_type="struct<_:boolean>").isNotNull()


def is_null_or_missing(value: ColumnOrName) -> Column:
    """Return whether a value is missing or JSON null."""
    return to_column(value).isNull() | is_variant_null(value)


def string(value: ColumnOrName, *path: str) -> Column:
    return _scalar(value, path, "STRING")


def integer(value: ColumnOrName, *path: str) -> Column:
    """Return the number at `path` if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return _scalar(value, path, "BIGINT")


def boolean(value: ColumnOrName, *path: str) -> Column:
    return _scalar(value, path, "BOOLEAN")


def number(value: ColumnOrName, *path: str) -> Column:
    sql_type = schema_of_variant(get(value, *path))
    return when(
        ~sql_type.isin("STRING", "BOOLEAN"), get(value, *path, as_type="double")
    )


def _scalar(value: ColumnOrName, path: tuple[str, ...], sql_type: str) -> Column:
    return when(
        schema_of_variant(get(value, *path)) == sql_type,
        get(value, *path, as_type=sql_type),
    )


def kind(value: ColumnOrName) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if missing."""
    kind_lookup = create_map(
        *(lit(text) for pair in _KIND_BY_FIRST_CHARACTER.items() for text in pair)
    )
    matched_kind = try_element_at(kind_lookup, substring(to_json(value), 1, 1))
    return when(to_column(value).isNotNull(), coalesce(matched_kind, lit("number")))


def unwrap(value: Column, data_wrapper: Column | bool) -> Column:
    """Return the `data` member if it exists and the service wraps its bodies, otherwise the value itself."""
    if data_wrapper is False:
        return value
    return coalesce(when(lit(data_wrapper), get(value, "data")), value)


def wrap(text: Column) -> Column:
    """Wrap a serialized object in {"data": ...} if it has no `data` member. Return other input unchanged."""
    needs_wrapper = ~map_contains_key(
        get(parse_object(text), as_type="map<string,boolean>"), "data"
    )
    return when(needs_wrapper, concat(lit('{"data":'), text, lit("}"))).otherwise(text)


def dump(value: ColumnOrName) -> Column:
    """Serialize a value to JSON. Unlike with `to_json`, a number such as 1.0 does not become an integer."""
    serialized = to_json(value)
    lost_fraction = serialized.rlike(r"\A-?[0-9]{1,18}\z") & (
        schema_of_variant(value) != "BIGINT"
    )
    return when(lost_fraction, concat(serialized, lit(".0"))).otherwise(serialized)


def quote(text: ColumnOrName) -> Column:
    """Encode a string as a JSON string literal."""
    return to_json(to_column(text).cast("variant"))


def equal(left: Column, right: Column) -> Column:
    """Return whether two values serialized by `to_json` are equal as JSON. Two missing values are equal.

    Serialization sorts keys and normalizes escapes and trailing zeros. Only numbers in exponent notation
    still differ from their decimal equivalents, so inputs containing one are compared token by token.
    """

    def tokens_equal(a: Column, b: Column) -> Column:
        same_number = (a.try_cast("double") == b.try_cast("double")) & (
            a.try_cast("decimal(38,18)").eqNullSafe(b.try_cast("decimal(38,18)"))
        )
        return coalesce((a == b) | same_number, lit(False))

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)

    has_double = concat(left, lit(" "), right).rlike(_SERIALIZED_DOUBLE_PATTERN)
    all_tokens_equal = array_min(
        zip_with(tokenize(left), tokenize(right), tokens_equal)
    )
    return (
        when(left.eqNullSafe(right), True)
        .when(has_double, all_tokens_equal)
        .otherwise(False)
    )


def with_member(text: ColumnOrName, name: Column, value: Column) -> Column:
    """Set a member of a serialized JSON object to a string or variant. Non-object input is treated as {}."""
    other_members = map_filter(members(parse(text)), lambda key, _: key != name)
    new_member = create_map(name, value.cast("variant"))
    return to_json(coalesce(map_concat(other_members, new_member), new_member))
