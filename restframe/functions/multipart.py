"""Build and parse MIME multipart bodies for batch requests and uploads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    map_entries,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
)

from restframe.functions import text, uris
from restframe.functions.arrays import let
from restframe.protocol import JSON_TYPE

CRLF = "\r\n"

_MIXED_BOUNDARY = (
    r'(?is)\A\s*multipart/mixed\s*(?:;.*?)??;\s*boundary\s*=\s*("[^"]*"|[^;\s]+)'
)
_CONTENT_ID = r"(?id)\ncontent-id:[ \t]*(.*?)[ \t\r]*(?=\n|\z)"
_STATUS_LINE = r"\AHTTP/\S+ ([0-9]{3})(?: ([^\r\n]*))?(?=\r?\n|\z)"
_ORIGIN = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def generate_boundary(content: Column) -> Column:
    """Derive a boundary from a hash of `content` so that it does not occur in the content itself."""
    return text.join("part_", substring(sha2(content, 256), 1, 40))


def content_id(base_id: Column, request_id: Column) -> Column:
    return text.join("<", base_id, " + ", uris.path_encode(request_id), ">")


def request_part(
    part_id: Column, verb: Column, uri: Column, headers: Column, body: Column
) -> Column:
    """Serialize a request as an application/http part."""
    header_lines = transform(
        map_entries(headers),
        lambda header: text.join(
            header["key"], ": ", translate(header["value"], CRLF, "  ")
        ),
    )
    return concat_ws(
        CRLF,
        lit("Content-Type: application/http"),
        lit("Content-Transfer-Encoding: binary"),
        text.join("Content-ID: ", part_id),
        lit(""),
        text.join(verb, " ", regexp_replace(uri, _ORIGIN, ""), " HTTP/1.1"),
        text.join("Host: ", regexp_extract(uri, _ORIGIN, 1)),
        header_lines,
        text.join("Content-Length: ", octet_length(body)),
        lit(""),
        coalesce(body, lit("")),
    )


def mixed_body(parts: Column, boundary: Column) -> Column:
    delimited_parts = transform(
        parts, lambda part: text.join("--", boundary, CRLF, part, CRLF)
    )
    return text.join(array_join(delimited_parts, ""), "--", boundary, "--", CRLF)


def related_body(
    metadata: Column, media_type: Column, payload: Column, boundary: Column
) -> Column:
    """JSON metadata followed by untouched bytes, as a binary multipart/related body."""
    metadata_part = text.join(
        "--", boundary, CRLF, f"Content-Type: {JSON_TYPE}", CRLF * 2, metadata, CRLF
    )
    media_header = text.join(
        "--", boundary, CRLF, "Content-Type: ", translate(media_type, CRLF, "  "), CRLF
    )
    prefix = text.join(
        metadata_part, media_header, "Content-Transfer-Encoding: binary", CRLF * 2
    )
    suffix = text.join(CRLF, "--", boundary, "--", CRLF)
    return concat(prefix.cast("binary"), payload, suffix.cast("binary"))


def mixed_boundary(content_type: Column) -> Column:
    """The boundary of a multipart/mixed content type, quoted or not; null for any other type."""
    return nullif(
        btrim(regexp_extract(content_type, _MIXED_BOUNDARY, 1), lit('"')), lit("")
    )


def split_parts(body: Column, boundary: Column) -> Column:
    """Split a multipart body into parts, each starting with the line break that follows its boundary.

    The preamble, the epilogue and any unterminated final part are dropped.
    """
    delimiter = text.join(
        r"(?:\A|\r?\n)--", regexp_replace(boundary, r"\p{Punct}", r"\\$0")
    )
    line_end = r"(?=\r?\n|\z)"
    without_epilogue = regexp_replace(
        body, text.join("(?s)(", delimiter, ")--", line_end, ".*"), lit("$1")
    )
    return let(
        split(without_epilogue, text.join(delimiter, line_end)),
        lambda segments: F.slice(
            segments, 2, greatest(array_size(segments) - 2, lit(0))
        ),
    )


def read_part(part: Column) -> Column:
    """Parse a response part into struct(request_id, status, phrase, part_body). Unparseable fields are null."""

    def parse_sections(sections: Column) -> Column:
        mime_headers = regexp_replace(sections[0], r"\r?\n(?=[ \t])", "")
        encoded_id = text.capture(
            regexp_extract(mime_headers, _CONTENT_ID, 1), r"(?s)\A<.*? \+ (.*)>\z"
        )
        response_head = get(sections, 1)
        return struct(
            uris.percent_decode(encoded_id).alias("request_id"),
            text.capture_long(response_head, _STATUS_LINE).cast("int").alias("status"),
            text.capture(response_head, _STATUS_LINE, 2).alias("phrase"),
            get(sections, 2).alias("part_body"),
        )

    return let(split(part, r"\r?\n\r?\n", 3), parse_sections)
