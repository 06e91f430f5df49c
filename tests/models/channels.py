import json
import re
from collections import namedtuple
from itertools import accumulate, groupby

from tests.models.common import (
    AS_OF,
    DAY,
    MILLISECOND,
    parse_json_object,
    get_nested,
    epoch_ms,
    group_rows,
    snapshots_by_file,
)

Notification = namedtuple(
    "Notification",
    "channel_id number state uri resource_id received_at delivery_id token",
)


def classify_deliveries(tables):
    """Yield (delivery, validation status, notification or None) for each delivery, in arrival order."""
    channel_ids = {channel.channel_id for channel in tables.watch_channels}
    for delivery in sorted(
        tables.hook_deliveries, key=lambda d: (d.received_at, d.delivery_id)
    ):
        headers = {
            (header["hdr"] or "").lower(): header["val"]
            for header in delivery.headers or []
            if header
        }
        header_names = "channel-id message-number resource-state resource-uri resource-id channel-token".split()
        channel_id, number, *resource_fields, token = (
            headers.get(f"x-hook-{name}") for name in header_names
        )
        if None in (channel_id, number, *resource_fields):
            yield delivery, "missing_header", None
        elif channel_id not in channel_ids:
            yield delivery, "unknown_channel", None
        elif not re.fullmatch(r"[+-]?[0-9]{1,18}", number):
            yield delivery, "bad_number", None
        else:
            arrival_key = delivery.received_at, delivery.delivery_id
            yield delivery, "ok", Notification(
                channel_id, int(number), *resource_fields, *arrival_key, token
            )


def valid_notifications(tables):
    return [
        notification
        for _, _, notification in classify_deliveries(tables)
        if notification
    ]


def notifications_by_message(tables):
    """Group valid notifications by channel ID and message number, preserving arrival order."""
    return list(
        group_rows(
            valid_notifications(tables), lambda n: (n.channel_id, n.number)
        ).values()
    )


def _channels_with_replies(tables):
    """Yield (channel, parsed response or None, expiration_ms) for each stored channel."""
    ok_attempts = group_rows(
        (a for a in tables.call_attempts if a.status == 200),
        lambda a: a.call_id,
        lambda a: a.attempt,
    )
    for channel in tables.watch_channels:
        response = (
            parse_json_object(ok_attempts[channel.call_id][0].body)
            if channel.call_id in ok_attempts
            else None
        )
        raw_expiration = get_nested(response, "expiration", int, str)
        is_integer = isinstance(raw_expiration, int) or re.fullmatch(
            "[0-9]{1,18}", raw_expiration or ""
        )
        yield channel, response, (
            int(raw_expiration) if is_integer else epoch_ms(channel.expires_at)
        )


def new_channels(tables):
    watched_file_ids = {channel.file_id for channel in tables.watch_channels}
    for file_id, snapshot in snapshots_by_file(tables, "base").items():
        if file_id not in watched_file_ids:
            token = f"account={snapshot.account_id}"
            expiration = epoch_ms(snapshot.taken_at + 30 * DAY)
            yield file_id, snapshot.account_id, "web_hook", "https://hooks.example/files", token, expiration


def update_channels(tables):
    for c, response, expiration in _channels_with_replies(tables):
        defaults = {
            "type": "web_hook",
            "address": c.address,
            "token": c.token,
            "resourceId": "",
            "resourceUri": "",
        }
        values = [
            value if get_nested(response, name, str) is None else response[name]
            for name, value in defaults.items()
        ]
        params = (
            c.params
            if get_nested(response, "params", dict) is None
            else _to_compact_json(response["params"])
        )
        yield c.channel_id, c.account_id, c.file_id, *values[
            :3
        ], expiration, params, *values[3:], response is not None


def _to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def subscribe_channels(tables):
    for (
        channel_id,
        _,
        _,
        *settings,
        _,
        resource_id,
        resource_uri,
        subscribed,
    ) in update_channels(tables):
        yield channel_id, subscribed, *settings, resource_id, resource_uri


def renew_channels(tables):
    stoppable = (
        row
        for row in _channels_with_replies(tables)
        if get_nested(row[1], "resourceId", str)
    )
    by_file = group_rows(
        stoppable,
        lambda r: (r[0].account_id, r[0].file_id),
        lambda r: (r[2] == 0, r[2], r[0].channel_id),
    )
    for rows in by_file.values():
        for channel, response, expiration in rows:
            is_expired, expires_soon = (
                expiration != 0 and expiration <= epoch_ms(cutoff)
                for cutoff in (AS_OF, AS_OF + DAY)
            )
            if channel is rows[-1][0]:
                action = (
                    "replace" if is_expired else "renew" if expires_soon else "keep"
                )
            else:
                action = "forget" if is_expired else "stop"
            yield channel.channel_id, response["resourceId"], expiration, action


def resource_state_history(tables):
    state_events = (
        first
        for first, *_ in notifications_by_message(tables)
        if first.state in ("exists", "not_exists")
    )
    for resource_key, rows in group_rows(
        state_events, lambda n: (n.channel_id, n.uri), lambda n: n.number
    ).items():
        runs = [list(run) for _, run in groupby(rows, lambda n: n.state)]
        for run, valid_to in zip(
            runs, [next_run[0].number for next_run in runs[1:]] + [None]
        ):
            yield *resource_key, run[0].number, valid_to, run[0].state, len(run), min(
                n.received_at for n in run
            )


def channel_delivery_quality(tables):
    by_channel = group_rows(
        notifications_by_message(tables), lambda group: group[0].channel_id
    )
    for channel in tables.watch_channels:
        message_groups = by_channel.get(channel.channel_id, [])
        notifications, numbers = [n for group in message_groups for n in group], [
            group[0].number for group in message_groups
        ]
        yield (
            channel.channel_id,
            len(notifications),
            len(message_groups),
            sum(
                number < running_max
                for number, running_max in zip(numbers, accumulate(numbers, max))
            ),
            max(
                (
                    (group[-1].received_at - group[0].received_at) // MILLISECOND
                    for group in message_groups
                ),
                default=None,
            ),
            max((n.received_at for n in notifications), default=None),
            sum((n.token or "") != (channel.token or "") for n in notifications),
        )
