import hashlib
import re
from itertools import count, pairwise
from types import SimpleNamespace

from tests.models.calls import build_path_and_query, encode_query, resolve_call_methods
from tests.models.catalog import max_upload_bytes
from tests.models.common import group_rows, is_throttled, is_transient, pinned_methods

DEFAULT_CHUNK_SIZE = 104_857_600


def _sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def _guess_media_type(file_name):
    extension = file_name.rpartition(".")[2].lower() if "." in file_name else ""
    subtype = {"jpg": "jpeg", "txt": "plain", "plain": ""}.get(extension, extension)
    subtypes_by_type = {
        "image": "png jpeg gif",
        "text": "plain csv html",
        "application": "json pdf zip",
        "video": "mp4",
    }
    matches = (
        f"{main_type}/{subtype}"
        for main_type, subtypes in subtypes_by_type.items()
        if subtype in subtypes.split()
    )
    return next(matches, "application/octet-stream")


def _is_accepted_media_type(media_type, upload_policy):
    def split_media_type(text):
        return [part.strip() for part in text.split(";")[0].split("/")]

    accepted_ranges = [
        split_media_type("*/*" if media_range == "*" else media_range)
        for media_range in upload_policy.get("accept", [])
    ]
    type_parts = split_media_type(media_type)
    return len(type_parts) == 2 and any(
        all(a == b or "*" in (a, b) for a, b in zip(type_parts, media_range))
        for media_range in accepted_ranges
    )


def _exceeds_max_size(media, upload_policy):
    return media.size_known and len(media.payload) > max_upload_bytes(upload_policy) > 0


def _upload_type(media):
    return (
        "resumable"
        if media.resumable
        else "media" if media.metadata is None else "multipart"
    )


def _has_valid_chunk_size(media):
    return media.chunk_size is None or media.chunk_size > 0 or media.chunk_size == -1


def _objects_with_upload_policies(t):
    methods = pinned_methods(t)
    return [
        (media, methods.get(media.method_id, ({}, {}))[1].get("mediaUpload"))
        for media in t.media_objects
    ]


def _upload_logs_by_object(t):
    return group_rows(
        t.upload_log, lambda step: step.object_id, lambda step: step.step_no
    )


def _resumable_uploads_with_logs(t):
    logs = _upload_logs_by_object(t)
    return [
        (media, logs[media.object_id])
        for media in t.media_objects
        if media.resumable and media.object_id in logs
    ]


def _resume_offset(step):
    range_match = re.search(r"-([0-9]{1,18})\Z", step.range_header or "")
    return int(range_match[1]) + 1 if range_match else 0


def opens_session(step):
    return (
        step.phase == "start"
        and step.status == 200
        and step.location_header is not None
    )


def _completes_upload(step):
    return step.phase != "start" and step.status in (200, 201)


def screen_media(t):
    for media, upload_policy in _objects_with_upload_policies(t):
        media_type = (
            _guess_media_type(media.file_name)
            if media.mime_type is None
            else media.mime_type
        )
        if not upload_policy:
            yield media.object_id, media_type, len(media.payload), None, "no_upload"
            continue
        verdict = (
            "bad_type"
            if not _is_accepted_media_type(media_type, upload_policy)
            else "too_large" if _exceeds_max_size(media, upload_policy) else "admitted"
        )
        yield media.object_id, media_type, len(media.payload), max_upload_bytes(
            upload_policy
        ), verdict


def build_upload_requests(t):
    methods = pinned_methods(t)
    for media in (
        media
        for media, upload_policy in _objects_with_upload_policies(t)
        if upload_policy
    ):
        doc, method = methods[media.method_id]
        uri = f"{doc['rootUrl']}upload/{doc['servicePath']}{method['path']}?alt=json&uploadType={_upload_type(media)}"
        media_type = (
            "application/octet-stream" if media.mime_type is None else media.mime_type
        )
        content_type, digest = (
            (None, None)
            if media.metadata is None
            else ("application/json", _sha256_hex(media.metadata.encode()))
        )
        fields_by_upload_type = {
            "media": (media_type, None, None, _sha256_hex(media.payload)),
            "multipart": ("multipart/related", None, None, None),
            "resumable": (
                content_type,
                media_type,
                len(media.payload) if media.size_known else None,
                digest,
            ),
        }
        yield media.object_id, _upload_type(media), uri, *fields_by_upload_type[
            _upload_type(media)
        ]


def _split_chunks(media, start_offset):
    """Yield (first_byte, content, content_range) chunks from start_offset, plus an empty one if none declares the total size."""
    total_size = len(media.payload)
    chunk_size = media.chunk_size or DEFAULT_CHUNK_SIZE
    size_declared = False
    for first_byte in range(
        start_offset, total_size, total_size + 1 if chunk_size == -1 else chunk_size
    ):
        content = (
            media.payload[first_byte:]
            if chunk_size == -1
            else media.payload[first_byte : first_byte + chunk_size]
        )
        size_declared = media.size_known or len(content) != chunk_size
        yield first_byte, content, f"bytes {first_byte}-{first_byte + len(content) - 1}/{total_size if size_declared else '*'}"
    if not size_declared:
        yield total_size, b"", f"bytes */{total_size}"


def split_media(t):
    for media in (
        media
        for media in t.media_objects
        if media.resumable and _has_valid_chunk_size(media)
    ):
        for chunk_no, (first_byte, content, content_range) in enumerate(
            _split_chunks(media, 0)
        ):
            yield media.object_id, chunk_no, first_byte, len(content), (
                content_range if media.payload else None
            ), _sha256_hex(content)


def upload_media(t):
    logs = _upload_logs_by_object(t)
    for media, upload_policy in _objects_with_upload_policies(t):
        within_limits = (
            upload_policy
            and _has_valid_chunk_size(media)
            and not _exceeds_max_size(media, upload_policy)
        )
        is_valid = within_limits and _is_accepted_media_type(
            (
                _guess_media_type(media.file_name)
                if media.mime_type is None
                else media.mime_type
            ),
            upload_policy,
        )
        log = logs.get(media.object_id, []) if is_valid else []
        if not log:
            outcome = "pending" if is_valid else "rejected"
        elif _completes_upload(last_step := log[-1]):
            outcome = "done"
        else:
            interrupted = last_step.phase in (
                "chunk",
                "probe",
            ) and last_step.status in (308, 404)
            outcome = (
                "unfinished"
                if is_transient(last_step.status)
                or opens_session(last_step)
                or interrupted
                else "failed"
            )
        yield media.object_id, _upload_type(media), len(media.payload), outcome, len(
            log
        ), sum(step.sent_bytes for step in log)


def transfer_progress(t):
    for media, log in _resumable_uploads_with_logs(t):
        offset, session_uri = 0, None
        for step in log:
            if is_transient(step.status):
                state = "retry"
            elif opens_session(step):
                state = "active"
                offset = 0
                session_uri = step.location_header
            elif _completes_upload(step):
                state, offset = "done", len(media.payload)
            elif step.phase != "start" and step.status == 404:
                state, offset, session_uri = "restart", 0, None
            elif step.phase != "start" and step.status == 308:
                state, offset = "active", _resume_offset(step)
                session_uri = (
                    session_uri
                    if step.location_header is None
                    else step.location_header
                )
            else:
                state = "failed"
        progress = (
            1
            if state == "done"
            else (
                offset / len(media.payload) if media.payload and media.size_known else 0
            )
        )
        yield media.object_id, state, offset, session_uri, progress


def resume_uploads(t):
    for media, log in (
        (media, log)
        for media, log in _resumable_uploads_with_logs(t)
        if _has_valid_chunk_size(media)
    ):
        last_step = log[-1]
        in_session = log[-1].phase in ("chunk", "probe")
        session_uri = next(
            (
                step.location_header
                for step in reversed(log)
                if step.location_header is not None
            ),
            None,
        )
        if in_session and is_transient(last_step.status):
            yield media.object_id, 0, "probe", session_uri, f"bytes */{len(media.payload) if media.size_known else '*'}", None
        elif in_session and last_step.status == 404:
            yield media.object_id, 0, "start", None, None, None
        elif opens_session(last_step) or (in_session and last_step.status == 308):
            range_match = (
                re.search(r"-([0-9]+)\Z", last_step.range_header or "")
                if in_session
                else None
            )
            for chunk_no, (_, content, content_range) in enumerate(
                _split_chunks(media, int(range_match[1]) + 1 if range_match else 0)
            ):
                action, digest = (
                    ("chunk", _sha256_hex(content)) if content else ("close", None)
                )
                yield media.object_id, chunk_no, action, session_uri, content_range, digest


def upload_waste(t):
    def compute_metrics(media, log):
        sent_bytes = sum(step.sent_bytes for step in log)
        is_complete = any(map(_completes_upload, log))
        n_rewinds = sum(
            curr < prev
            for prev, curr in pairwise(
                _resume_offset(step) for step in log if step.status == 308
            )
        )
        return (
            1,
            is_complete,
            len(log),
            sent_bytes,
            max(sent_bytes - len(media.payload), 0) * is_complete,
            n_rewinds,
        )

    for chunk_size, uploads in group_rows(
        _resumable_uploads_with_logs(t), lambda upload: upload[0].chunk_size
    ).items():
        yield chunk_size, *map(
            sum, zip(*(compute_metrics(*upload) for upload in uploads))
        )


def _download_logs(t):
    return group_rows(
        t.download_log, lambda row: row.download_id, lambda row: row.step_no
    ).items()


def _match_content_range(row):
    return re.fullmatch(r"(?:bytes )?([0-9]+)-[0-9]+/([0-9]+)", row.content_range or "")


def _is_empty_object(row):
    return row.status == 416 and (row.content_range or "").endswith("/0")


def download_media(t):
    for download_id, rows in _download_logs(t):
        state, content, total_size = "partial", b"", None
        for row in (row for row in rows if not is_transient(row.status)):
            if row.status not in (200, 206):
                state, total_size = (
                    ("done", 0) if _is_empty_object(row) else ("failed", total_size)
                )
            elif row.content_range is None or (
                _match_content_range(row)
                and int(_match_content_range(row)[1]) == len(content)
            ):
                content += row.payload or b""
                total_size = (
                    total_size if row.content_length is None else row.content_length
                )
                total_size = (
                    int(_match_content_range(row)[2])
                    if _match_content_range(row)
                    else total_size
                )
                state = "done" if total_size in (None, len(content)) else state
            if state != "partial":
                break
        digest = _sha256_hex(content) if state == "done" else None
        yield download_id, state, len(content), total_size, (
            len(content) / total_size if total_size else 0
        ), digest


def _downloaded_chunks(rows):
    """Yield (row, first_byte, content, total_size) for each downloaded chunk."""
    for row in rows:
        content = row.payload or b""
        if _is_empty_object(row):
            yield row, 0, b"", 0
        elif row.status in (200, 206) and _match_content_range(row):
            yield row, int(_match_content_range(row)[1]), content, int(
                _match_content_range(row)[2]
            )
        elif row.status in (200, 206) and row.content_range is None:
            yield row, 0, content, (
                len(content) if row.content_length is None else row.content_length
            )


def _assemble_bytes(chunks):
    bytes_by_offset = {
        first_byte + i: byte
        for _, first_byte, content, _ in chunks
        for i, byte in enumerate(content)
    }
    return [bytes_by_offset.get(offset) for offset in range(chunks[-1][3])]


def assemble_media(t):
    for download_id, rows in _download_logs(t):
        if not (chunks := list(_downloaded_chunks(rows))):
            yield download_id, 0, None, 0, False, None
            continue
        content = [byte for byte in _assemble_bytes(chunks) if byte is not None]
        is_complete = len(content) == chunks[-1][3]
        digest = _sha256_hex(bytes(content)) if is_complete else None
        yield download_id, len(chunks), chunks[-1][3], len(content), is_complete, digest


def missing_ranges(t):
    for download_id, rows in _download_logs(t):
        if chunks := list(_downloaded_chunks(rows)):
            last_row = chunks[-1][0]
            uri = (
                last_row.uri
                if last_row.content_location is None
                else last_row.content_location
            )
            for gap in re.finditer(
                "_+",
                "".join(
                    "_" if byte is None else "#" for byte in _assemble_bytes(chunks)
                ),
            ):
                yield download_id, gap.start(), gap.end() - 1, f"bytes={gap.start()}-{gap.end() - 1}", uri


def build_media_requests(t):
    for call, doc, method in (
        resolved for resolved in resolve_call_methods(t) if resolved[0].batch_id is None
    ):
        (path, query), http_method = (
            build_path_and_query(call, doc, method),
            method["httpMethod"],
        )
        if method.get("supportsMediaDownload"):
            yield call.call_id, "download", http_method, f"{doc['rootUrl']}{path}?{encode_query(query | {'alt': ['media']})}"
        if method.get("mediaUpload"):
            query_parts = filter(
                None,
                [
                    encode_query(query),
                    "uploadType=" + ("media" if call.body is None else "multipart"),
                ],
            )
            yield call.call_id, "upload", http_method, f"{doc['rootUrl']}upload/{path}?{'&'.join(query_parts)}"


def _replay_range_request(replies_by_attempt):
    retries_left, token_refreshes_left = 3, 1
    for reply in map(replies_by_attempt.get, count()):
        if reply is None:
            return
        yield reply
        throttled = is_throttled(
            SimpleNamespace(status=reply.status, body=reply.payload)
        )
        if (is_transient(reply.status) or throttled) and retries_left:
            retries_left -= 1
        elif reply.status == 401 and token_refreshes_left:
            token_refreshes_left -= 1
        else:
            return


def fetch_missing_ranges(t):
    replies_by_range = group_rows(t.range_replies, lambda r: r[:3])
    gaps = group_rows(missing_ranges(t), lambda gap: gap[0])
    for download_id, rows in (
        download for download in _download_logs(t) if download[0] in gaps
    ):
        buffer, n_replies = _assemble_bytes(list(_downloaded_chunks(rows))), 0
        for _, gap_start, gap_end, *_ in gaps[download_id]:
            replies = list(
                _replay_range_request(
                    {
                        r.attempt: r
                        for r in replies_by_range.get(
                            (download_id, gap_start, gap_end), []
                        )
                    }
                )
            )
            n_replies += len(replies)
            for _, first_byte, content, _ in (
                chunk
                for chunk in _downloaded_chunks(replies)
                if chunk[3] == len(buffer)
            ):
                for offset in range(
                    max(gap_start, first_byte),
                    min(gap_end + 1, first_byte + len(content)),
                ):
                    buffer[offset] = content[offset - first_byte]
        digest = None if None in buffer else _sha256_hex(bytes(buffer))
        yield download_id, len(buffer), len(gaps[download_id]), n_replies, buffer.count(
            None
        ), digest
