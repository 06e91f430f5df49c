import math
import re
from urllib.parse import unquote

from tests.models.common import (
    parse_json_object,
    batch_uri,
    canonical,
    count,
    get_nested,
    first_arg_value,
    group_rows,
    is_success,
    json_type_of,
    parse_json,
    pinned_methods,
    snapshots_by_file,
)


def _calls_by_batch(t):
    return group_rows(
        (c for c in t.api_calls if c.batch_id is not None),
        lambda c: c.batch_id,
        lambda c: c.call_id,
    )


def pack_batches(t):
    methods = pinned_methods(t)
    unbatched_calls = (
        call
        for call in t.api_calls
        if call.batch_id is None and call.method_id in methods
    )
    calls_by_uri = group_rows(
        unbatched_calls,
        lambda call: batch_uri(methods[call.method_id][0]),
        lambda c: (c.queued_at, c.call_id),
    )
    for uri, calls in calls_by_uri.items():
        yield from (
            (call.call_id, uri, i // 1000, str(i % 1000 + 1))
            for i, call in enumerate(calls)
        )


def assign_batch_ids(t):
    for batch_id, calls in _calls_by_batch(t).items():
        accepted_ids, counter = set(), 0
        for call in calls:
            if len(accepted_ids) == 1000 or call.request_id in accepted_ids:
                yield call.call_id, batch_id, (
                    "batch_full" if len(accepted_ids) == 1000 else "duplicate_id"
                ), None, None
                continue
            request_id = call.request_id
            while request_id is None or request_id in accepted_ids:
                counter += 1
                request_id = str(counter)
            yield call.call_id, batch_id, "accepted", request_id, len(accepted_ids)
            accepted_ids.add(request_id)


def _strip_line_ending(line):
    return re.sub(r"\r?\n\Z", "", line)


def _parse_part(lines):
    lines = re.findall(r".*\n|.+", _strip_line_ending("".join(lines)))
    blank_indices = [
        i for i, line in enumerate(lines) if not _strip_line_ending(line)
    ] + [len(lines)] * 2
    content_ids = [
        line.split(":", 1)[1].strip()
        for line in lines[: blank_indices[0]]
        if line.lower().startswith("content-id:")
    ]
    has_request_id = (
        content_ids
        and content_ids[0].startswith("<")
        and content_ids[0].endswith(">")
        and " + " in content_ids[0]
    )
    status_line = re.fullmatch(
        r"HTTP/\S+ ([0-9]{3})(?: (.*))?",
        _strip_line_ending("".join(lines[blank_indices[0] + 1 : blank_indices[0] + 2])),
    )
    return (
        unquote(content_ids[0][1:-1].split(" + ", 1)[1]) if has_request_id else None,
        int(status_line[1]) if status_line else None,
        status_line[2] or "" if status_line else None,
        (
            "".join(lines[blank_indices[1] + 1 :])
            if blank_indices[1] < len(lines)
            else None
        ),
    )


def parse_batch_parts(reply):
    """Return (request_id, status, reason_phrase, body) per part, or None if the reply failed or has an invalid Content-Type."""
    media_type, *params = (
        token.strip() for token in (reply.content_type or "").split(";")
    )
    boundaries = [
        param.split("=", 1)[1].strip('"')
        for param in params
        if param.lower().startswith("boundary=")
    ]
    if (
        not is_success(reply.status)
        or media_type.lower() != "multipart/mixed"
        or not any(boundaries)
    ):
        return None
    parts, part_lines = [], None
    for line in re.findall(r".*\n|.+", reply.body or ""):
        if _strip_line_ending(line) in (f"--{boundaries[0]}", f"--{boundaries[0]}--"):
            parts = parts if part_lines is None else [*parts, _parse_part(part_lines)]
            part_lines = []
            if _strip_line_ending(line) == f"--{boundaries[0]}--":
                break
        elif part_lines is not None:
            part_lines.append(line)
    return parts


def unpack_batch_replies(t):
    for reply in t.batch_replies:
        yield from (
            (reply.batch_id, reply.round_no, part_no, *part)
            for part_no, part in enumerate(parse_batch_parts(reply) or [])
        )


def responses_by_request_id(reply):
    parts = parse_batch_parts(reply)
    return (
        None
        if parts is None
        else {p[0]: p[1:] for p in parts if p[0] is not None and p[1] is not None}
    )


def _calls_with_responses(t):
    """Yield each batched call, its batch's responses keyed by round number, and the call's responses in rounds 1 and 2."""
    replies_by_batch = group_rows(t.batch_replies, lambda reply: reply.batch_id)
    for batch_id, calls in _calls_by_batch(t).items():
        responses_by_round = {
            reply.round_no: responses_by_request_id(reply)
            for reply in replies_by_batch.get(batch_id, [])
        }
        for call in calls:
            yield call, responses_by_round, *(
                (responses_by_round.get(round_no) or {}).get(call.request_id)
                for round_no in (1, 2)
            )


def correlate_batches(t):
    for (
        call,
        responses_by_round,
        first_response,
        retry_response,
    ) in _calls_with_responses(t):
        key = call.call_id, call.batch_id, call.request_id
        if first_response is None:
            outcome = (
                "unsent"
                if 1 not in responses_by_round
                else "batch_failed" if responses_by_round[1] is None else "missing"
            )
            yield *key, None, None, None, None, outcome
        else:
            round_no, response = (
                (2, retry_response)
                if first_response[0] == 401 and retry_response
                else (1, first_response)
            )
            yield *key, round_no, *response, "ok" if response[0] < 300 else "error"


def write_collection(t):
    for call_id, batch_id, _, round_no, status, _, body, outcome in correlate_batches(
        t
    ):
        yield call_id, batch_id, round_no, status, outcome, (
            get_nested(parse_json(body), "id", str) if outcome == "ok" else None
        )


def redo_unauthorized(t):
    unauthorized_rows = (
        row for row in _calls_with_responses(t) if row[2] and row[2][0] == 401
    )
    for rows in group_rows(unauthorized_rows, lambda row: row[0].batch_id).values():
        for position, (call, responses_by_round, _, retry_response) in enumerate(rows):
            if retry_response is None:
                state = "unanswered" if 2 in responses_by_round else "due"
            else:
                state = "refused_again" if retry_response[0] == 401 else "answered"
            yield call.call_id, call.batch_id, call.request_id, position, state, retry_response and retry_response[
                0
            ]


def export_orders(t):
    def build_order_line(item):
        quantity = (
            item.l_quantity
            if item.l_quantity is not None and math.isfinite(item.l_quantity)
            else None
        )
        return {
            "line": item.l_linenumber,
            "product": item.l_partkey,
            "quantity": quantity,
        }

    items_by_order = group_rows(t.with_copies("lineitem"), lambda item: item.l_orderkey)
    for order in t.orders:
        order_key = order.o_orderkey
        lines = sorted(
            map(build_order_line, items_by_order.get(order_key, [])),
            key=lambda line: [(v is not None, v) for v in line.values()],
        )
        if order.o_custkey is None:
            yield order_key, "missing_customer", None, None, len(lines), None
        else:
            uri = f"https://shop.example/v1/customers/{order.o_custkey}/orders?alt=json"
            body = canonical(
                {"id": order_key, "status": order.o_orderstatus, "lines": lines}
            )
            yield order_key, "ready", uri, str(order_key), len(lines), body


def _parse_snapshot_docs(t, *sides):
    snapshots_per_side = [snapshots_by_file(t, side) for side in sides]
    for file_id in snapshots_per_side[0]:
        docs = [
            parse_json_object(snapshots[file_id].doc) if file_id in snapshots else None
            for snapshots in snapshots_per_side
        ]
        if None not in docs:
            yield file_id, *docs


def _json_pointer_segment(name):
    return "/" + name.replace("~", "~0").replace("/", "~1")


def _changed_fields(base, edited):
    unchanged = {
        name
        for name in base.keys() & edited.keys()
        if canonical(base[name]) == canonical(edited[name])
    }
    return [
        (name, base.get(name), edited.get(name))
        for name in (base.keys() | edited.keys()) - unchanged
    ]


def diff_snapshots(t):
    def diff_objects(base, edited, pointer):
        for name, old, new in _changed_fields(base, edited):
            if json_type_of(old) == json_type_of(new) == "object":
                yield from diff_objects(old, new, pointer + _json_pointer_segment(name))
            else:
                op = (
                    "add" if name not in base else "clear" if new is None else "replace"
                )
                yield pointer + _json_pointer_segment(name), op, json_type_of(new), (
                    new if isinstance(new, str) else None
                ), canonical(new)

    for file_id, base, edited in _parse_snapshot_docs(t, "base", "edited"):
        yield from ((file_id, *row) for row in diff_objects(base, edited, ""))


def patch_conflicts(t):
    def find_conflicts(docs, pointer):
        for name in set().union(*docs):
            base, edited, remote = values = [doc.get(name) for doc in docs]
            if len(set(map(canonical, values))) < 3:
                continue
            if json_type_of(edited) == json_type_of(remote) == "object":
                yield from find_conflicts(
                    [base if json_type_of(base) == "object" else {}, edited, remote],
                    pointer + _json_pointer_segment(name),
                )
            elif edited is None or remote is None:
                yield pointer + _json_pointer_segment(name), (
                    "removed_locally" if edited is None else "removed_remotely"
                )
            else:
                yield pointer + _json_pointer_segment(name), "both_changed"

    for file_id, *docs in _parse_snapshot_docs(t, "base", "edited", "remote"):
        yield from ((file_id, *row) for row in find_conflicts(docs, ""))


def sync_snapshots(t):
    def build_merge_patch(base, edited):
        changes = _changed_fields(base, edited)
        return {
            name: (
                build_merge_patch(old, new)
                if json_type_of(old) == json_type_of(new) == "object"
                else new
            )
            for name, old, new in changes
        }

    base_snapshots = snapshots_by_file(t, "base")
    edited_snapshots = snapshots_by_file(t, "edited")
    writes = []
    for file_id in sorted(base_snapshots.keys() | edited_snapshots.keys()):
        base, edited = base_snapshots.get(file_id), edited_snapshots.get(file_id)
        key = file_id, (edited or base).account_id
        if any(row and parse_json_object(row.doc) is None for row in (base, edited)):
            yield *key, "reject", None, None, None
        elif not base:
            writes.append((*key, "insert", "POST", canonical(parse_json(edited.doc))))
        elif not edited:
            writes.append((*key, "delete", "DELETE", None))
        elif body := build_merge_patch(parse_json(base.doc), parse_json(edited.doc)):
            writes.append((*key, "patch", "PATCH", canonical(body)))
    for rows in group_rows(writes, lambda row: row[1]).values():
        yield from ((*row[:4], i // 1000, row[4]) for i, row in enumerate(rows))


def apply_merge_patch(target, patch):
    """Return the result of applying a JSON Merge Patch to the target value."""
    if not isinstance(patch, dict):
        return patch
    target = target if isinstance(target, dict) else {}
    unchanged = {name: value for name, value in target.items() if name not in patch}
    return unchanged | {
        name: apply_merge_patch(target.get(name), value)
        for name, value in patch.items()
        if value is not None
    }


def apply_patches(t):
    patch_calls = (
        c
        for c in t.api_calls
        if c.method_id == "depot.files.patch" and parse_json_object(c.body) is not None
    )
    patches_by_file = group_rows(
        patch_calls,
        lambda call: first_arg_value(call, "fileId"),
        lambda call: (call.queued_at, call.call_id),
    )
    for file_id, doc in _parse_snapshot_docs(t, "base"):
        for call in patches_by_file.get(file_id, []):
            doc = apply_merge_patch(doc, parse_json(call.body))
        if file_id in patches_by_file:
            field_values = (
                get_nested(doc, "name", str),
                get_nested(doc, "starred", bool),
                get_nested(doc, "image/width", int),
            )
            yield file_id, len(patches_by_file[file_id]), len(
                doc
            ), *field_values, count(get_nested(doc, "labels", dict)), canonical(doc)
