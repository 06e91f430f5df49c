from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.models.common import (
    MILLISECOND,
    attempts_by_call,
    group_rows,
    is_retryable,
    is_success,
    is_throttled,
    replay_attempts,
)

HOUR = timedelta(hours=1)


def service_of(attempt):
    return attempt.method_id.split(".")[0]


def hour_of(attempt):
    return attempt.sent_at.replace(minute=0, second=0, microsecond=0)


def _n_bytes(attempts):
    return sum(len((a.body or "").encode()) for a in attempts)


def traffic_rollup(t):
    groups = {}
    for a in t.call_attempts:
        for level in range(4):
            key = [service_of(a), a.method_id, a.sent_at.date()][:level] + [None] * (
                3 - level
            )
            groups.setdefault((level, *key), []).append(a)
    for key, rows in groups.items():
        latencies_ms = [a.elapsed_ms for a in rows if a.elapsed_ms is not None]
        counts = (
            len(rows),
            len({a.call_id for a in rows}),
            sum(a.attempt > 0 for a in rows),
        )
        n_errors = sum(not is_success(a.status) for a in rows)
        yield *key, *counts, n_errors, _n_bytes(rows), (
            sum(latencies_ms) / len(latencies_ms) if latencies_ms else None
        )


def quota_peaks(t):
    for key, rows in group_rows(
        t.call_attempts, lambda a: (a.account_id, service_of(a))
    ).items():
        timestamps = sorted(a.sent_at for a in rows)
        window_counts = [
            bisect_right(timestamps, sent_at)
            - bisect_right(timestamps, sent_at - timedelta(seconds=100))
            for sent_at in timestamps
        ]
        yield *key, max(window_counts), timestamps[
            window_counts.index(max(window_counts))
        ], len(rows), sum(map(is_throttled, rows))


def backoff_audit(t):
    for attempts in attempts_by_call(t).values():
        for prev, curr in (
            (attempts[n - 1], attempts[n])
            for n in attempts
            if n >= 1 and n - 1 in attempts
        ):
            wait_ms = (curr.sent_at - prev.sent_at) // MILLISECOND - (
                prev.elapsed_ms or 0
            )
            violations = {
                "after_final": not is_retryable(prev),
                "over_limit": curr.attempt > 5,
                "overlap": wait_ms < 0,
                "waited_too_long": wait_ms > 1000 * 2**curr.attempt,
            }
            for violation in [name for name, applies in violations.items() if applies][
                :1
            ]:
                yield curr.call_id, curr.attempt, curr.account_id, wait_ms, violation


def retry_budget_curve(t):
    started_calls = (
        attempts for attempts in attempts_by_call(t).values() if 0 in attempts
    )
    for method_id, calls in group_rows(
        started_calls, lambda attempts: attempts[0].method_id
    ).items():
        for max_retries in range(6):
            replays = [replay_attempts(attempts, max_retries) for attempts in calls]
            outcome_counts = sum(
                is_success(replay[-1].status) for replay in replays
            ), sum(is_retryable(replay[-1]) for replay in replays)
            yield method_id, max_retries, len(replays), sum(
                map(len, replays)
            ), *outcome_counts, len(replays) - sum(outcome_counts)


def outage_episodes(t):
    def get_failed_attempts(rows):
        return [a for a in rows if a.status is None or a.status >= 500]

    hourly_attempts = group_rows(t.call_attempts, lambda a: (service_of(a), hour_of(a)))
    outage_hours = {
        key
        for key, rows in hourly_attempts.items()
        if len(rows) >= 5 and 2 * len(get_failed_attempts(rows)) >= len(rows)
    }
    successful_call_ids = {a.call_id for a in t.call_attempts if is_success(a.status)}
    for service, start in (
        (service, hour)
        for service, hour in outage_hours
        if (service, hour - HOUR) not in outage_hours
    ):
        end, rows = start, []
        while (service, end) in outage_hours:
            end, rows = end + HOUR, rows + hourly_attempts[service, end]
        affected_call_ids = {a.call_id for a in get_failed_attempts(rows)}
        yield service, start, end, len(rows), len(get_failed_attempts(rows)), len(
            affected_call_ids
        ), len(affected_call_ids - successful_call_ids)


def etag_savings(t):
    reads = [
        a
        for a in t.call_attempts
        if a.status == 200
        and a.resource_id is not None
        and a.method_id.endswith(".get")
    ]
    for account_id, account_reads in group_rows(reads, lambda a: a.account_id).items():
        reads_by_resource = group_rows(
            account_reads,
            lambda a: (a.method_id, a.resource_id),
            lambda a: (a.sent_at, a.call_id, a.attempt),
        )
        unchanged_reads = [
            curr
            for rows in reads_by_resource.values()
            for prev, curr in pairwise(rows)
            if curr.etag is not None and prev.etag == curr.etag
        ]
        yield account_id, len(account_reads), len(unchanged_reads), _n_bytes(
            account_reads
        ), _n_bytes(unchanged_reads)


def hot_resources(t):
    counts = Counter(
        a.resource_id for a in t.call_attempts if a.resource_id is not None
    )
    top_resources = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:20]
    return (
        (rank, *entry, counts.total()) for rank, entry in enumerate(top_resources, 1)
    )
