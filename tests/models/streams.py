from bisect import bisect_left
from datetime import timedelta

from tests.models.channels import (
    classify_deliveries,
    notifications_by_message,
    valid_notifications,
)
from tests.models.collections import page_chain_entries, entries, valid_pages
from tests.models.common import (
    MILLISECOND,
    parse_json_object,
    batch_uri,
    get_nested,
    group_rows,
    is_transient,
    pinned_methods,
    snapshots_by_file,
)
from tests.models.media import opens_session
from tests.models.writes import responses_by_request_id


def parse_notifications(t):
    for delivery, verdict, notification in classify_deliveries(t):
        yield delivery.delivery_id, verdict, *(notification or [None] * 5)[:5]


def ingest_notifications(t):
    return (first[:7] for first, *_ in notifications_by_message(t))


def resource_state(t):
    state_notifications = (
        n for n in valid_notifications(t) if n.state in ("exists", "not_exists")
    )
    for key, rows in group_rows(
        state_notifications,
        lambda n: (n.channel_id, n.uri),
        lambda n: (-n.number, n.delivery_id),
    ).items():
        yield *key, rows[0].number, rows[0].resource_id, rows[0].state == "exists"


def debounce_refetches(t):
    debounce_interval = timedelta(seconds=300)
    for uri, rows in group_rows(
        (n for n in valid_notifications(t) if n.state == "exists"), lambda n: n.uri
    ).items():
        sessions = []
        for received_at in (n.received_at for n in rows):
            if not sessions or received_at - sessions[-1][-1] > debounce_interval:
                sessions.append([])
            sessions[-1].append(received_at)
        yield from (
            (
                uri,
                session[0],
                session[-1],
                len(session),
                session[-1] + debounce_interval,
            )
            for session in sessions
        )


def notification_fetch_lag(t):
    reads = (
        a
        for a in t.call_attempts
        if a.method_id == "depot.files.get" and a.status == 200
    )
    fetches_by_resource = group_rows(
        reads, lambda a: a.resource_id, lambda a: (a.sent_at, a.call_id)
    )
    for n in (n for n in valid_notifications(t) if n.state == "exists"):
        deadline = n.received_at + timedelta(seconds=600)
        resource_fetches = fetches_by_resource.get(n.resource_id, [])
        start_index = bisect_left(
            resource_fetches, n.received_at, key=lambda a: a.sent_at
        )
        fetches_in_window = (
            a
            for a in resource_fetches[start_index : start_index + 1]
            if a.sent_at <= deadline
        )
        first_fetch = next(
            (
                (a.call_id, (a.sent_at - n.received_at) // MILLISECOND)
                for a in fetches_in_window
            ),
            (None, None),
        )
        yield n.delivery_id, n.resource_id, *first_fetch


def read_changes(t):
    for key, item, _ in page_chain_entries(t, "changes", "depot.changes.list"):
        removed = get_nested(item, "removed", bool) is True
        yield *key, get_nested(item, "changeId", int), get_nested(
            item, "fileId", str
        ), removed, get_nested(item, "file/revision", int)


def mirror_changes(t):
    mirror = {
        file_id: (None, parse_json_object(snapshot.doc))
        for file_id, snapshot in snapshots_by_file(t, "base").items()
    }
    changes = []
    for page in valid_pages(t, "depot.changes.list"):
        for position, item in enumerate(entries(page, "changes")):
            change_id = get_nested(item, "changeId", int)
            removed = get_nested(item, "removed", bool) is True
            if None not in (
                change_id,
                get_nested(item, "fileId", str),
                removed or get_nested(item, "file", dict),
            ):
                changes.append(
                    (change_id, removed, page.scan_id, page.page_token, position, item)
                )
    for change_id, removed, *_, item in sorted(changes):
        mirror[item["fileId"]] = change_id, None if removed else item["file"]
    for file_id, (change_id, file) in mirror.items():
        if file is not None:
            yield file_id, change_id, get_nested(file, "revision", int), get_nested(
                file, "name", str
            ), get_nested(file, "starred", bool)


def stream_write_queue(t):
    methods = pinned_methods(t)
    for call in (
        c for c in t.api_calls if c.batch_id is None and c.method_id in methods
    ):
        doc, method = methods[call.method_id]
        if method["httpMethod"] in ("POST", "PUT", "PATCH", "DELETE"):
            yield call.call_id, method["httpMethod"], batch_uri(doc), str(call.call_id)


def stream_batch_ledger(t):
    ledger = {}
    for reply in sorted(t.batch_replies, key=lambda reply: reply.round_no):
        for request_id, (status, *_) in (responses_by_request_id(reply) or {}).items():
            outcome = (
                "ok"
                if status < 300
                else "resend" if (status, reply.round_no) == (401, 1) else "error"
            )
            ledger[reply.batch_id, request_id] = (
                reply.round_no,
                reply.received_at,
                status,
                outcome,
            )
    return ((*key, *entry) for key, entry in ledger.items())


def stream_error_rates(t):
    windows = {}
    for a in t.call_attempts:
        latest_window_start = a.sent_at.replace(
            minute=a.sent_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset_minutes in (0, 15, 30, 45):
            windows.setdefault(
                (
                    a.method_id.split(".")[0],
                    latest_window_start - timedelta(minutes=offset_minutes),
                ),
                [],
            ).append(a.status)
    for key, statuses in windows.items():
        error_counts = (
            statuses.count(429),
            sum((status or 0) >= 500 for status in statuses),
            statuses.count(None),
        )
        yield *key, len(statuses), *error_counts, sum(error_counts) / len(statuses)


def stream_stalled_uploads(t):
    max_event_time = max((step.sent_at for step in t.upload_log), default=None)
    for log in group_rows(
        t.upload_log, lambda step: step.object_id, lambda step: step.step_no
    ).values():
        for step, resumed_at in zip(
            log, [next_step.sent_at for next_step in log[1:]] + [None]
        ):
            in_progress = (
                is_transient(step.status) or step.status == 308 or opens_session(step)
            )
            if in_progress and (
                resumed_at or max_event_time
            ) - step.sent_at > timedelta(seconds=900):
                yield step.object_id, step.step_no, step.sent_at, resumed_at


def refetch_on_notification(t):
    account_by_channel = {
        channel.channel_id: channel.account_id for channel in t.watch_channels
    }
    reads = (
        a
        for a in t.call_attempts
        if a.method_id == "depot.files.get" and a.status in (200, 404)
    )
    responses_by_resource = group_rows(
        reads, lambda a: a.resource_id, lambda a: (a.sent_at, a.call_id, a.attempt)
    )
    state_notifications = (
        n for n in valid_notifications(t) if n.state in ("exists", "not_exists")
    )
    for key, file_notifications in group_rows(
        state_notifications, lambda n: (account_by_channel[n.channel_id], n.resource_id)
    ).items():
        latest_per_channel = (
            max(rows, key=lambda n: n.number)
            for rows in group_rows(file_notifications, lambda n: n.channel_id).values()
        )
        latest = max(latest_per_channel, key=lambda n: (n.received_at, n.delivery_id))
        response = next(
            (
                a
                for a in responses_by_resource.get(key[1], [])
                if a.sent_at >= latest.received_at
            ),
            None,
        )
        if latest.state == "not_exists" or (response and response.status == 404):
            yield *key, latest.received_at, "deleted", None, None, None
        elif response is None or (doc := parse_json_object(response.body)) is None:
            yield *key, latest.received_at, (
                "undecodable" if response else "pending"
            ), None, None, None
        else:
            yield *key, latest.received_at, "current", response.etag, get_nested(
                doc, "revision", int
            ), response.body
