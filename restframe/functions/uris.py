"""Percent-encoding, URI templates and query strings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_size,
    concat,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from restframe.functions import text
from restframe.functions.arrays import ColumnOrName, to_column, let

# Matches a template variable: {name}, or {+name} to leave reserved characters unencoded (RFC 6570).
VARIABLE_PATTERN = r"\{(\+?)([^{}]+)\}"

_RESERVED_EXPANSION_SAFE_PATTERN = (
    r"[A-Za-z0-9\-._~:/?#\[\]@!$&'()*+,;=]+|%[0-9A-Fa-f]{2}"
)
_URI_COMPONENTS_PATTERN = r"(?s)\A([^?#]*)\??([^#]*)(.*)"


def form_encode(value: ColumnOrName) -> Column:
    """Percent-encode everything except ASCII letters, digits and -._~ as UTF-8, encoding spaces as '+'."""
    encoded = replace(url_encode(value), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def path_encode(value: ColumnOrName) -> Column:
    """Percent-encode like `form_encode`, but encode spaces as '%20'."""
    return replace(form_encode(value), lit("+"), lit("%20"))


def reserved_encode(value: ColumnOrName) -> Column:
    """Percent-encode like `path_encode`, but preserve reserved characters and existing escapes."""
    tokens = regexp_extract_all(
        value, lit(f"(?s){_RESERVED_EXPANSION_SAFE_PATTERN}|."), 0
    )
    encoded = transform(
        tokens,
        lambda token: when(
            token.rlike(_RESERVED_EXPANSION_SAFE_PATTERN), token
        ).otherwise(path_encode(token)),
    )
    return array_join(encoded, "")


def percent_decode(value: ColumnOrName) -> Column:
    """Decode percent escapes as UTF-8, preserving '+' and any '%' that does not start a valid escape."""
    escaped = regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def template_variables(template: str) -> list[str]:
    return [name for _, name in re.findall(VARIABLE_PATTERN, template)]


def expand(template: str, values: Mapping[str, Column]) -> Column:
    """Expand a constant URI template with column values."""
    parts: list[Column | str] = []
    position = 0
    for variable in re.finditer(VARIABLE_PATTERN, template):
        reserved, name = variable.groups()
        if name not in values:
            raise ValueError(f"no value for {{{name}}} in {template}")
        encode = reserved_encode if reserved else path_encode
        parts += [
            template[position : variable.start()],
            encode(values[name].cast("string")),
        ]
        position = variable.end()
    return text.join(*parts, template[position:])


def strip_query(uri: ColumnOrName) -> Column:
    return regexp_extract(uri, _URI_COMPONENTS_PATTERN, 1)


def query(uri: ColumnOrName) -> Column:
    """Return the raw query string without the '?' or fragment, or '' if there is none."""
    return regexp_extract(uri, _URI_COMPONENTS_PATTERN, 2)


def with_query_value(uri: ColumnOrName, name: Column, value: Column) -> Column:
    """Set every query parameter called `name` to `value`, or append it if absent. Other parameters are unchanged."""
    key = form_encode(name)
    new_pair = text.join(key, "=", form_encode(value))

    def matches_key(pair: Column) -> Column:
        return substring_index(pair, "=", 1) == key

    def rebuild_uri(original_uri: Column) -> Column:
        pairs = split(query(original_uri), "&")
        updated_pairs = transform(
            pairs, lambda pair: when(matches_key(pair), new_pair).otherwise(pair)
        )
        new_query = (
            when(query(original_uri) == "", new_pair)
            .when(exists(pairs, matches_key), array_join(updated_pairs, "&"))
            .otherwise(text.join(query(original_uri), "&", new_pair))
        )
        return text.join(
            strip_query(original_uri),
            "?",
            new_query,
            regexp_extract(original_uri, _URI_COMPONENTS_PATTERN, 3),
        )

    return let(to_column(uri), rebuild_uri)


def with_query_values(uri: ColumnOrName, name: Column, values: Column) -> Column:
    """Replace all `name` parameters with one per non-null value, at the first occurrence or, if absent, at the end."""
    key = form_encode(name)
    new_pairs = transform(
        array_compact(values), lambda value: text.join(key, "=", form_encode(value))
    )

    def matches_key(pair: Column) -> Column:
        return substring_index(pair, "=", 1) == key

    def replace_pairs(pairs: Column) -> Column:
        other_pairs = F.filter(pairs, lambda pair: ~matches_key(pair))
        position = array_position(
            array_append(transform(pairs, matches_key), True), True
        ).cast("int")
        return concat(
            F.slice(other_pairs, 1, position - 1),
            new_pairs,
            F.slice(other_pairs, position, array_size(pairs)),
        )

    def rebuild_uri(original_uri: Column) -> Column:
        pairs = let(array_remove(split(query(original_uri), "&"), ""), replace_pairs)
        return text.join(strip_query(original_uri), "?", array_join(pairs, "&"))

    return let(to_column(uri), rebuild_uri)
