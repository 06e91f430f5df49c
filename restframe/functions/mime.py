"""Column expressions for media types, Accept ranges and size limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    array_position,
    array_size,
    coalesce,
    exists,
    forall,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_multiply,
    upper,
    when,
    zip_with,
)

from restframe.functions import text
from restframe.functions.arrays import ColumnOrName, let, or_empty
from restframe.protocol import BYTES_TYPE

# Media types by file extension. Hardcoded so that type inference is consistent across machines.
TYPE_BY_EXTENSION = {
    "csv": "text/csv",
    "gif": "image/gif",
    "html": "text/html",
    "jpeg": "image/jpeg",
    "jpg": "image/jpeg",
    "json": "application/json",
    "mp4": "video/mp4",
    "pdf": "application/pdf",
    "png": "image/png",
    "txt": "text/plain",
    "zip": "application/zip",
}

# Size limit units. Each is 1,024 times the previous one.
SIZE_UNITS = ("KB", "MB", "GB", "TB")

_SIZE = rf"(?i)\A([0-9]+)({'|'.join(SIZE_UNITS)})?\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def extension(file_name: ColumnOrName) -> Column:
    """Return the lowercase file extension (1 to 8 ASCII letters or digits after the last '.'), or '' if none."""
    return lower(regexp_extract(file_name, r"\.([A-Za-z0-9]{1,8})\z", 1))


def guess_type(file_name: ColumnOrName) -> Column:
    type_lookup = map_from_arrays(
        lit(list(TYPE_BY_EXTENSION)), lit(list(TYPE_BY_EXTENSION.values()))
    )
    return coalesce(try_element_at(type_lookup, extension(file_name)), lit(BYTES_TYPE))


def is_unreadable_size(size: Column) -> Column:
    return (length(size) >= 2) & ~size.rlike(_SIZE)


def size_in_bytes(size: Column) -> Column:
    """Convert a limit such as '10MB' to bytes: 0 (unlimited) if under two characters, null if unparseable."""
    exponent = array_position(
        lit(list(SIZE_UNITS)), upper(regexp_extract(size, _SIZE, 2))
    )
    num_bytes = try_multiply(
        text.capture_long(size, _SIZE), F.pow(lit(1024), exponent).cast("bigint")
    )
    return when(length(size) >= 2, num_bytes).otherwise(lit(0).cast("bigint"))


def _split_media_type(media_type: Column) -> Column:
    return transform(
        split(substring_index(media_type, ";", 1), "/"), lambda part: text.strip(part)
    )


def _split_media_range(media_range: Column) -> Column:
    return _split_media_type(regexp_replace(media_range, r"\A\s*\*\s*(?=;|\z)", "*/*"))


def _is_compatible(left: Column, right: Column) -> Column:
    part_matches = zip_with(
        left, right, lambda a, b: (a == b) | (a == "*") | (b == "*")
    )
    return (array_size(left) == 2) & (array_size(right) == 2) & array_min(part_matches)


def matches_any_range(media_type: Column, ranges: Column) -> Column:
    """Return whether a media type matches any of the ranges. Matching is case-sensitive and ignores parameters."""
    return let(
        _split_media_type(media_type),
        lambda parts: exists(
            or_empty(ranges),
            lambda media_range: _is_compatible(parts, _split_media_range(media_range)),
        ),
    )


def parse_range(media_range: Column, allow_zero_quality: bool = False) -> Column:
    """Parse a media range into struct(halves, parameters, quality), or return null if it is malformed.

    `halves` holds the type and subtype. A quality that is missing or outside (0, 1] defaults to 1.
    With `allow_zero_quality`, a quality of 0 is preserved.
    """

    def parse_parameter(parameter: Column) -> Column:
        name = substring_index(parameter, "=", 1)
        value = text.capture(parameter, "(?s)=(.*)")
        return struct(text.strip(name).alias("name"), text.strip(value).alias("value"))

    def build_range(raw: Column) -> Column:
        pairs = F.filter(
            raw.pairs,
            lambda pair, i: array_position(raw.pairs["name"], pair["name"]) == i + 1,
        )
        raw_quality = nullif(try_element_at(map_from_entries(pairs), lit("q")), lit(""))
        quality = raw_quality.try_cast("double")
        is_valid = (
            (array_size(raw.halves) == 2)
            & ~array_contains(raw.halves, "")
            & forall(raw.pairs, lambda pair: pair["value"].isNotNull())
            & coalesce(raw_quality.rlike(_DECIMAL), lit(True))
        )
        quality_in_bounds = (quality <= 1) & (
            (quality >= 0) if allow_zero_quality else (quality > 0)
        )
        parsed = struct(
            raw.halves.alias("halves"),
            F.filter(pairs, lambda pair: pair["name"] != "q").alias("parameters"),
            when(quality_in_bounds, quality).otherwise(1.0).alias("quality"),
        )
        return when(is_valid, parsed)

    # Reverse the parameters so that deduplication keeps the last occurrence of each name.
    pairs = reverse(
        transform(regexp_extract_all(media_range, lit(";([^;]*)")), parse_parameter)
    )
    return let(
        struct(_split_media_range(media_range).alias("halves"), pairs.alias("pairs")),
        build_range,
    )


def fitness(media_type: Column, media_range: Column) -> Column:
    """Score how specifically a parsed range matches a parsed media type, or return null if it does not match."""
    score = (
        (media_type.halves[0] == media_range.halves[0]).cast("int") * 100
        + (media_type.halves[1] == media_range.halves[1]).cast("int") * 10
        + array_size(array_intersect(media_type.parameters, media_range.parameters))
    )
    return when(_is_compatible(media_type.halves, media_range.halves), score)
