"""Chunked media uploads and downloads.

`retries` limits consecutive failures, meaning responses that make no progress on an object. With
`math.inf`, a transfer is retried for as long as its connection returns responses. The `may_pass` predicate
distinguishes retryable responses from final ones.
"""

import re
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from restframe.operators.downloads import CONTENT_RANGE_PATTERN, range_id
from restframe.operators.uploads import with_initial_request
from restframe.plans.tasks import Record
from restframe.protocol import DEFAULT_CHUNK_BYTES
from restframe.sources import retrying
from restframe.sources.files import read_range
from restframe.sources.transport import Connection, Reply, Request, Transport

_UPLOAD_FIELDS = """
    object_id bigint, step_no int, sent_at timestamp_ntz, phase string, sent_bytes bigint, status int,
    range_header string, location_header string, reply_body string"""
_CHUNK_FIELDS = """
    download_id bigint, step_no int, fetched_at timestamp_ntz, status int, first_byte bigint, content binary,
    state string, held_bytes bigint, total_bytes bigint, uri string"""
_RANGE_FIELDS = """
    download_id bigint, asked_from bigint, asked_to bigint, attempt int, fetched_at timestamp_ntz, status int,
    first_byte bigint, end bigint, content binary, problem string"""
_SESSION_PHASES = ("chunk", "probe")

RetryPredicate = Callable[[Reply], bool]


def is_transient_or_throttled(reply: Reply) -> bool:
    return retrying.is_transient(reply) or retrying.is_throttled(reply)


class _Upload(NamedTuple):
    """The upload state that determines an object's next request.

    `furthest` is the highest offset acknowledged so far, and `setbacks` counts consecutive failures.
    """

    phase: str
    session: str | None
    offset: int = 0
    furthest: int = 0
    setbacks: int = 0

    def after(self, reply: Reply, may_pass: RetryPredicate) -> "_Upload | None":
        """Return the next state for a response, or None if the upload completed or failed permanently."""
        in_session = self.phase in _SESSION_PHASES
        location = reply.headers.get("location")
        if may_pass(reply):
            return self._replace(
                phase="probe" if in_session else self.phase, setbacks=self.setbacks + 1
            )
        if self.phase == "start" and reply.status == 200 and location is not None:
            return self._replace(phase="chunk", session=location, offset=0)
        if in_session and reply.status == 404:
            return self._replace(phase="start", setbacks=self.setbacks + 1)
        if in_session and reply.status == 308:
            range_match = re.search(r"-([0-9]{1,18})\Z", reply.headers.get("range", ""))
            offset = int(range_match[1]) + 1 if range_match else 0
            chunk_was_lost = self.phase == "chunk" and offset <= self.offset
            failures = 0 if offset > self.furthest else self.setbacks + chunk_was_lost
            return _Upload(
                "chunk",
                location or self.session,
                offset,
                max(self.furthest, offset),
                failures,
            )
        return None


def upload(
    objects: DataFrame,
    transport: Transport,
    retries: float,
    may_pass: RetryPredicate,
    until_session: bool = False,
) -> DataFrame:
    """Upload objects and return log rows like those of `upload_log`.

    Each object includes its method's upload policy, its next `step_no` and any stored `session_uri`. A stored
    session is first probed for its current offset, unless `is_new` is set. With `until_session`, an upload
    stops as soon as its session is open.
    """

    def upload_object(row: Record, connection: Connection) -> Iterator[Record]:
        session_phase = "chunk" if row["is_new"] else "probe"
        initial_phase = (
            "whole"
            if not row["resumable"]
            else "start" if row["session_uri"] is None else session_phase
        )
        state = _Upload(initial_phase, row["session_uri"])
        step = row["step_no"]
        wait_s = 0.0
        while state.setbacks <= retries:
            connection.wait(wait_s)
            request = _build_upload_request(
                row, state.phase, state.session, state.offset
            )._replace(step=step)
            if (reply := connection.send(request)) is None:
                break
            sent_bytes = {
                "whole": row["size_bytes"],
                "chunk": len(request.body or b""),
            }.get(state.phase, 0)
            entry = _build_log_entry(
                row,
                connection,
                reply,
                step=step,
                phase=state.phase,
                sent_bytes=sent_bytes,
            )
            yield entry
            if (next_state := state.after(reply, may_pass)) is None:
                break
            if until_session and next_state.phase in _SESSION_PHASES:
                return
            is_failure = next_state.setbacks > state.setbacks
            wait_s = (
                retrying.backoff_s((row["object_id"], step), next_state.setbacks)
                if is_failure
                else 0.0
            )
            state, step = next_state, entry["step_no"] + 1
        # Log unconsumed responses too: their bytes were transmitted, even if this run would not have sent them.
        for reply in connection.leftover():
            yield _build_log_entry(row, connection, reply)

    uploads = with_initial_request(objects).select(
        *(
            "object_id",
            "resumable",
            "size_known",
            "size_bytes",
            "chunk_size",
            "step_no",
            "session_uri",
            "is_new",
        ),
        *(
            "verb",
            "uri",
            "content_type",
            "boundary",
            "upload_type",
            "upload_length",
            "body",
        ),
        when(col("resumable") & lit(not until_session), col("payload")).alias(
            "payload"
        ),
        *(["path"] if "path" in objects.columns else []),
    )
    return transport.converse(uploads, "object_id", upload_object, _UPLOAD_FIELDS)


def _build_upload_request(
    row: Record, phase: str, session_uri: str | None, offset: int
) -> Request:
    if phase not in _SESSION_PHASES:
        boundary = f'; boundary="{row["boundary"]}"' if row["boundary"] else ""
        headers = {
            "content-type": row["content_type"] and row["content_type"] + boundary,
            "x-upload-content-type": row["upload_type"],
            "x-upload-content-length": row["upload_length"],
        }
        non_null_headers = {
            name: str(value) for name, value in headers.items() if value is not None
        }
        return Request(row["verb"], row["uri"], non_null_headers, row["body"])

    size = row["size_bytes"]
    chunk_size = row["chunk_size"] or DEFAULT_CHUNK_BYTES
    content = (
        b""
        if phase == "probe"
        else _read_payload(row, offset, size if chunk_size == -1 else chunk_size)
    )
    is_last_chunk = phase == "chunk" and len(content) != chunk_size
    byte_range = f"{offset}-{offset + len(content) - 1}" if content else "*"
    total = size if row["size_known"] or is_last_chunk else "*"
    return Request(
        "PUT", session_uri, {"content-range": f"bytes {byte_range}/{total}"}, content
    )


def _read_payload(row: Record, offset: int, length: int) -> bytes:
    length = min(length, row["size_bytes"] - offset)
    if length <= 0:
        return b""
    if row["payload"] is None:
        return read_range(row["path"], offset, length)
    return row["payload"][offset : offset + length]


def _build_log_entry(
    row: Record, connection: Connection, reply: Reply, **request_metadata: object
) -> Record:
    """Build an upload log row. Recorded request metadata takes precedence over that of the current request."""
    metadata = {**request_metadata, **reply.recorded}
    return {
        "object_id": row["object_id"],
        "step_no": metadata["step"],
        "sent_at": retrying.replied_at(connection, reply),
        "phase": metadata["phase"],
        "sent_bytes": metadata["sent_bytes"],
        "status": reply.status,
        "range_header": reply.headers.get("range"),
        "location_header": reply.headers.get("location"),
        "reply_body": retrying.as_text(reply.body),
    }


def download(
    downloads: DataFrame,
    transport: Transport,
    chunk_size: int,
    retries: float,
    may_pass: RetryPredicate,
    until_sized: bool = False,
) -> DataFrame:
    """Download objects in sequential chunks, returning one row per response with its `content` and updated state.

    Each row of `downloads` has `download_id`, `uri`, and the `step_no`, `held_bytes` and `total_bytes` to resume
    from. `verb` and `headers` are optional. With `until_sized`, a download stops as soon as its size is known.
    """

    def download_object(row: Record, connection: Connection) -> Iterator[Record]:
        progress = {**row, "state": "partial"}
        step = row["step_no"]
        failures = 0
        while (
            progress["state"] == "partial"
            and failures <= retries
            and not (until_sized and progress["total_bytes"])
        ):
            offset = progress["held_bytes"]
            connection.wait(retrying.backoff_s((row["download_id"], step), failures))
            request = _build_range_request(
                row, progress["uri"], offset, offset + chunk_size - 1
            )
            if (reply := connection.send(request._replace(step=step))) is None:
                return
            step = reply.recorded.get("step", step)
            fetched_at = retrying.replied_at(connection, reply)
            progress = {**progress, "first_byte": offset, "content": None}
            progress = (
                progress if may_pass(reply) else _update_progress(progress, reply)
            )
            yield {
                **progress,
                "step_no": step,
                "status": reply.status,
                "fetched_at": fetched_at,
            }
            made_progress = (
                offset < progress["held_bytes"] <= (progress["total_bytes"] or 0)
            )
            step = step + 1
            failures = 0 if made_progress else failures + 1

    return transport.converse(downloads, "download_id", download_object, _CHUNK_FIELDS)


def _build_range_request(
    row: Record, uri: str, first_byte: int, last_byte: int
) -> Request:
    headers = {
        **(row.get("headers") or {}),
        "range": f"bytes={first_byte}-{last_byte}",
        "accept-encoding": "identity",
    }
    return Request(row.get("verb") or "GET", uri, headers)


def fetch_ranges(
    ranges: DataFrame,
    transport: Transport,
    retries: float,
    may_pass: RetryPredicate,
    ask_for_rest: bool = False,
) -> DataFrame:
    """Fetch byte ranges independently and return one row per response.

    Each range has `download_id`, `first_byte`, `last_byte`, and the object's `total` size and `fetch_uri`.
    A response is accepted only if it reports that size. Its `content` is clipped to the requested range and
    spans [`first_byte`, `end`). If it does not cover the range, `problem` is 'short', 'size_changed',
    'unauthorized', 'unavailable' or 'refused'. The first 401 refreshes the credentials without counting as a
    retry. With `ask_for_rest`, a short response triggers a request for the remaining bytes.
    """

    def fetch_range(row: Record, connection: Connection) -> Iterator[Record]:
        first_byte = row["first_byte"]
        last_byte = row["last_byte"]
        failures = 0
        can_refresh = True
        for attempt in count():
            request = _build_range_request(row, row["fetch_uri"], first_byte, last_byte)
            if (
                reply := connection.send(
                    request._replace(step=1, attempt=attempt, renews=False)
                )
            ) is None:
                return
            result = (
                {"problem": "unavailable"}
                if may_pass(reply)
                else _extract_range_content(
                    reply, first_byte, last_byte + 1, row["total"]
                )
            )
            yield result | {
                "download_id": row["download_id"],
                "asked_from": row["first_byte"],
                "asked_to": last_byte,
                "attempt": attempt,
                "fetched_at": retrying.replied_at(connection, reply),
                "status": reply.status,
            }
            if result["problem"] == "unauthorized" and can_refresh:
                connection.refresh()
                can_refresh = False
            elif result["problem"] == "unavailable" and failures < retries:
                failures += 1
                connection.wait(retrying.backoff_s(row["range_id"], failures))
            elif (
                result["problem"] == "short"
                and ask_for_rest
                and result.get("first_byte") == first_byte
            ):
                first_byte = result["end"]
                failures = 0
                can_refresh = True
            else:
                return

    return transport.converse(
        ranges.withColumn("range_id", range_id()),
        "range_id",
        fetch_range,
        _RANGE_FIELDS,
    )


def _extract_range_content(reply: Reply, start: int, end: int, total: int) -> Record:
    """Validate a final response and extract the bytes that overlap the range [`start`, `end`)."""
    content_range = reply.headers.get("content-range")
    body = reply.body or b""
    range_match = re.fullmatch(CONTENT_RANGE_PATTERN, content_range or "")
    if reply.status not in (200, 206) or (
        content_range is not None and not range_match
    ):
        return {
            "problem": {401: "unauthorized", 416: "size_changed"}.get(
                reply.status, "refused"
            )
        }
    offset, size = (
        range_match.groups()
        if range_match
        else (0, reply.headers.get("content-length", len(body)))
    )
    if int(size) != total:
        return {"problem": "size_changed"}
    low = max(start, int(offset))
    high = min(end, int(offset) + len(body))
    overlap = {
        "first_byte": low,
        "end": high,
        "content": body[low - int(offset) : high - int(offset)],
    }
    return {
        "problem": None if (low, high) == (start, end) else "short",
        **(overlap if low < high else {}),
    }


def _update_progress(progress: Record, reply: Reply) -> Record:
    """Return the download progress after a response, accepting only bytes contiguous with those already received."""
    content_range = reply.headers.get("content-range")
    if reply.status == 416 and (content_range or "").endswith("/0"):
        return {**progress, "state": "done", "total_bytes": 0}
    if reply.status not in (200, 206):
        return {**progress, "state": "failed"}

    total = reply.headers.get("content-length", progress["total_bytes"])
    if content_range is not None:
        range_match = re.fullmatch(CONTENT_RANGE_PATTERN, content_range)
        if not range_match or int(range_match[1]) != progress["held_bytes"]:
            return progress
        total = range_match[2]
    content = reply.body or b""
    total = None if total is None else int(total)
    received_bytes = progress["held_bytes"] + len(content)
    return {
        **progress,
        "content": content,
        "held_bytes": received_bytes,
        "total_bytes": total,
        "state": "done" if total in (None, received_bytes) else "partial",
        "uri": _resolve_location(
            progress["uri"], reply.headers.get("content-location")
        ),
    }


def _resolve_location(uri: str, location: str | None) -> str:
    """Resolve a possibly relative location against `uri`. Return `uri` if the location is missing or malformed."""
    try:
        return urljoin(uri, location)
    except ValueError:
        return uri
