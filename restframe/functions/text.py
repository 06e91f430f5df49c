"""Small string helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    to_json,
    try_reflect,
    try_validate_utf8,
)

from restframe.functions.arrays import ColumnOrName, to_column


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def capture(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match. An empty group returns ''."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def capture_long(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    return regexp_extract(text, pattern, group).try_cast("bigint")


def join(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def to_anchored_java_regex(pattern: Column) -> Column:
    """Convert a service description pattern to a start-anchored Java regex with LF as the only line terminator."""
    return join(r"(?d)\A(?:", pattern, ")")


def is_valid_regex(pattern: Column) -> Column:
    """Return whether a service description pattern compiles in Java. Matching an invalid one raises an error."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), to_anchored_java_regex(pattern)
    ).isNotNull()


def from_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return try_validate_utf8(to_column(data).cast("string"))


def stable_uuid(*parts: ColumnOrName) -> Column:
    """Generate a deterministic, name-based UUID so that task retries and reruns produce the same id."""
    digest = sha2(
        to_json(array(*(to_column(part).cast("string") for part in parts))), 256
    )
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-5$3-a$4-$5"
    )
