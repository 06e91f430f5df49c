"""DuckDB SQL equivalents of selected queries, run against views named after the source tables.

The tests use these as reference implementations, so they favor clarity over scalability.
"""


def _json_field_sql(json_expr: str, path: str, as_type: str) -> str:
    """Build SQL that extracts a JSON field, yielding null unless its JSON type matches `as_type`."""
    json_types = "'BIGINT', 'UBIGINT'" if as_type == "BIGINT" else f"'{as_type}'"
    text_expr = f"json_extract_string({json_expr}, '$.{path}')"
    return f"CASE WHEN json_type({json_expr}, '$.{path}') IN ({json_types}) THEN CAST({text_expr} AS {as_type}) END"


def _json_object_sql(text_expr: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text_expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({text_expr} AS JSON) END"


def _elapsed_millis_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


_AS_OF = "TIMESTAMP '2025-03-15'"

_ATTEMPTS_CTE = f"""
parsed AS (SELECT *, {_json_object_sql("body")} AS doc FROM (SELECT DISTINCT * FROM call_attempts)),
reasoned AS (
    SELECT *,
           CASE WHEN coalesce(json_type(doc, '$.error.status'), 'NULL') <> 'NULL'
                THEN {_json_field_sql("doc", "error.status", "VARCHAR")}
                ELSE {_json_field_sql("doc", "error.errors[0].reason", "VARCHAR")} END AS reason
    FROM parsed
),
attempts AS (
    SELECT *,
           split_part(method_id, '.', 1) AS service,
           coalesce(strlen(body), 0) AS n_bytes,
           (status = 429 OR status = 403 AND reason IN ('rateLimitExceeded', 'userRateLimitExceeded')) IS TRUE
               AS is_throttled,
           (is_throttled OR status >= 500
               OR status IS NULL AND fault IN ('tls', 'timeout', 'connection', 'unknown_host')) IS TRUE AS retryable
    FROM reasoned
)"""

CLASSIFY_RESPONSES_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT call_id, attempt,
       CASE WHEN status < 300 THEN 'success' WHEN retryable THEN 'retry' ELSE 'dead' END AS verdict,
       CASE WHEN status IS NULL THEN fault WHEN status >= 300 THEN reason END AS reason
FROM attempts"""

RESOLVE_ATTEMPTS_SQL = f"""
WITH {_ATTEMPTS_CTE},
counted AS (SELECT * FROM attempts WHERE attempt BETWEEN 0 AND 5),
deciding AS (
    SELECT call_id, coalesce(min(attempt) FILTER (NOT retryable), max(attempt)) AS attempt FROM counted GROUP BY 1
)
SELECT call_id, attempt AS deciding_attempt, status,
       CASE WHEN status < 300 THEN 'success' WHEN NOT retryable THEN 'failed'
            WHEN attempt = 5 THEN 'exhausted' ELSE 'pending' END AS outcome,
       CASE WHEN outcome = 'pending' THEN CAST(pow(2, attempt + 1) AS INTEGER) END AS next_wait_max_s,
       (SELECT CAST(count(*) AS INTEGER) FROM counted later
        WHERE later.call_id = deciding.call_id AND later.attempt > deciding.attempt) AS surplus
FROM deciding JOIN counted USING (call_id, attempt)"""

SPLIT_FRESH_SQL = f"""
WITH reads AS (
    SELECT call_id, [given.vals[1] FOR given IN args IF given.arg = 'fileId'][1] AS file_id
    FROM api_calls WHERE method_id = 'depot.files.get'
),
entries AS (
    SELECT DISTINCT ON (resource_id) resource_id AS file_id, call_id AS entry_call_id, sent_at AS stored_at, etag
    FROM call_attempts
    WHERE method_id = 'depot.files.get' AND status = 200 AND sent_at <= {_AS_OF}
    ORDER BY sent_at DESC, call_id DESC, attempt DESC
)
SELECT call_id, file_id,
       CASE WHEN stored_at IS NULL THEN 'absent' WHEN {_AS_OF} < stored_at + INTERVAL 1 DAY THEN 'fresh'
            ELSE 'stale' END AS verdict,
       entry_call_id, stored_at, etag
FROM reads LEFT JOIN entries USING (file_id)"""

LOOKUP_JOIN_SQL = f"""
WITH held AS (SELECT file_id, {_json_object_sql("doc")} AS file FROM file_snapshots WHERE side = 'base'),
files AS (SELECT DISTINCT file_id, {_json_field_sql("file", "ownerId", "VARCHAR")} AS owner_id FROM held),
answers AS (
    SELECT DISTINCT ON (resource_id) resource_id, status, CASE WHEN status < 300 THEN {_json_object_sql("body")} END AS doc
    FROM call_attempts WHERE method_id = 'depot.owners.get'
    ORDER BY sent_at DESC, call_id DESC, attempt DESC
)
SELECT file_id, owner_id,
       CASE WHEN owner_id IS NULL THEN 'no_key' WHEN resource_id IS NULL THEN 'unanswered'
            WHEN status IS NULL OR status >= 300 THEN 'error' WHEN doc IS NULL THEN 'undecodable'
            ELSE 'found' END AS lookup,
       status,
       {_json_field_sql("doc", "displayName", "VARCHAR")} AS display_name,
       {_json_field_sql("doc", "plan", "VARCHAR")} AS owner_plan,
       {_json_field_sql("doc", "quotaBytes", "BIGINT")} AS quota_bytes
FROM files LEFT JOIN answers ON owner_id = resource_id"""

TRAFFIC_ROLLUP_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT CAST(3 - grouping(service) - grouping(method_id) - grouping(sent_date) AS INTEGER) AS level,
       service, method_id, sent_date,
       count(*) AS attempts,
       count(DISTINCT call_id) AS calls,
       count(*) FILTER (attempt > 0) AS retries,
       count(*) FILTER (status IS NULL OR status >= 300) AS errors,
       CAST(sum(n_bytes) AS BIGINT) AS body_bytes,
       avg(elapsed_ms) AS mean_ms
FROM (SELECT *, CAST(sent_at AS DATE) AS sent_date FROM attempts)
GROUP BY ROLLUP (service, method_id, sent_date)
HAVING count(*) > 0"""

QUOTA_PEAKS_SQL = f"""
WITH {_ATTEMPTS_CTE},
loaded AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, service ORDER BY epoch_us(sent_at)
                             RANGE BETWEEN 99999999 PRECEDING AND CURRENT ROW) AS n_recent
    FROM attempts
)
SELECT account_id, service, max(n_recent) AS peak_load, first(sent_at ORDER BY n_recent DESC, sent_at) AS peak_at,
       count(*) AS attempts, count(*) FILTER (is_throttled) AS throttled
FROM loaded GROUP BY account_id, service"""

BACKOFF_AUDIT_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT a.call_id, a.attempt, a.account_id,
       {_elapsed_millis_sql("earlier.sent_at", "a.sent_at")} - coalesce(earlier.elapsed_ms, 0) AS wait_ms,
       CASE WHEN NOT earlier.retryable THEN 'after_final' WHEN a.attempt > 5 THEN 'over_limit'
            WHEN wait_ms < 0 THEN 'overlap' WHEN wait_ms > 1000 * pow(2, a.attempt) THEN 'waited_too_long'
       END AS finding
FROM attempts a JOIN attempts earlier ON earlier.call_id = a.call_id AND earlier.attempt = a.attempt - 1
WHERE a.attempt >= 1 AND finding IS NOT NULL"""

RETRY_BUDGET_CURVE_SQL = f"""
WITH RECURSIVE {_ATTEMPTS_CTE},
made AS (
    SELECT call_id, method_id, attempt, status, retryable FROM attempts WHERE attempt = 0
    UNION ALL
    SELECT a.call_id, made.method_id, a.attempt, a.status, a.retryable
    FROM made JOIN attempts a ON a.call_id = made.call_id AND a.attempt = made.attempt + 1
    WHERE made.retryable
),
last_made AS (
    SELECT DISTINCT ON (call_id, max_retries) *
    FROM (SELECT *, CAST(unnest(range(attempt, 6)) AS INTEGER) AS max_retries FROM made)
    ORDER BY attempt DESC
)
SELECT method_id, max_retries, count(*) AS calls, CAST(sum(attempt + 1) AS BIGINT) AS attempts,
       count(*) FILTER (status < 300) AS succeeded, count(*) FILTER (retryable) AS unsettled,
       calls - succeeded - unsettled AS failed
FROM last_made GROUP BY method_id, max_retries"""

OUTAGE_EPISODES_SQL = f"""
WITH {_ATTEMPTS_CTE},
marked AS (
    SELECT service, call_id, date_trunc('hour', sent_at) AS hour_start, status IS NULL OR status >= 500 AS failed,
           bool_or(status < 300) OVER (PARTITION BY call_id) IS TRUE AS saved
    FROM attempts
),
bad_hours AS (
    SELECT service, hour_start,
           hour_start - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY service ORDER BY hour_start) AS episode
    FROM marked GROUP BY service, hour_start
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (failed) >= count(*)
)
SELECT service, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS attempts, count(*) FILTER (failed) AS failures,
       count(DISTINCT call_id) FILTER (failed) AS calls_hit,
       count(DISTINCT call_id) FILTER (failed AND NOT saved) AS calls_lost
FROM marked JOIN bad_hours USING (service, hour_start) GROUP BY service, episode"""

ETAG_SAVINGS_SQL = f"""
WITH {_ATTEMPTS_CTE},
reads AS (
    SELECT account_id, n_bytes,
           etag = lag(etag) OVER (PARTITION BY account_id, method_id, resource_id ORDER BY sent_at, call_id, attempt)
               AS unchanged
    FROM attempts WHERE status = 200 AND resource_id IS NOT NULL AND suffix(method_id, '.get')
)
SELECT account_id, count(*) AS n_reads, count(*) FILTER (unchanged) AS n_unchanged,
       CAST(sum(n_bytes) AS BIGINT) AS read_bytes,
       CAST(coalesce(sum(n_bytes) FILTER (unchanged), 0) AS BIGINT) AS saved_bytes
FROM reads GROUP BY account_id"""

HOT_RESOURCES_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, resource_id) AS INTEGER) AS place, resource_id,
       count(*) AS estimated_attempts, CAST(sum(count(*)) OVER () AS BIGINT) AS total_attempts
FROM attempts WHERE resource_id IS NOT NULL GROUP BY resource_id QUALIFY place <= 20"""

STREAM_ERROR_RATES_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT service, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(age) AS window_start,
       count(*) AS attempts, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 500) AS server_errors, count(*) FILTER (status IS NULL) AS no_reply,
       (throttled + server_errors + no_reply) / count(*) AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS age FROM attempts) GROUP BY service, window_start"""

STREAM_STALLED_UPLOADS_SQL = """
SELECT object_id, step_no, sent_at AS quiet_since,
       lead(sent_at) OVER (PARTITION BY object_id ORDER BY step_no) AS resumed_at
FROM (SELECT DISTINCT * FROM upload_log)
QUALIFY coalesce(resumed_at, max(sent_at) OVER ()) > sent_at + INTERVAL 900 SECOND
    AND (status IS NULL OR status IN (308, 429) OR status >= 500
         OR status = 200 AND phase = 'start' AND location_header IS NOT NULL)"""

UPLOAD_WASTE_SQL = """
WITH steps AS (
    SELECT DISTINCT *, coalesce(TRY_CAST(regexp_extract(range_header, '-([0-9]{1,18})$', 1) AS BIGINT) + 1, 0) AS held
    FROM upload_log
),
compared AS (
    SELECT *, status = 308 AND held < lag(held) OVER (PARTITION BY object_id, status ORDER BY step_no) AS rewound
    FROM steps
),
uploads AS (
    SELECT object_id, count(*) AS n, sum(sent_bytes) AS sent, count(*) FILTER (rewound) AS n_rewinds,
           bool_or(phase <> 'start' AND status IN (200, 201)) AS finished
    FROM compared GROUP BY object_id
)
SELECT chunk_size, count(*) AS n_objects, count(*) FILTER (finished) AS n_finished,
       CAST(sum(n) AS BIGINT) AS requests, CAST(sum(sent) AS BIGINT) AS sent_bytes,
       CAST(coalesce(sum(greatest(sent - octet_length(payload), 0)) FILTER (finished), 0) AS BIGINT) AS resent_bytes,
       CAST(sum(n_rewinds) AS BIGINT) AS rewinds
FROM uploads JOIN media_objects USING (object_id) WHERE resumable GROUP BY chunk_size"""

REFRESH_DESCRIPTION_CACHE_SQL = f"""
WITH entries AS (
    SELECT DISTINCT ON (service, api_version) *
    FROM description_fetches WHERE fetched_at <= {_AS_OF} AND status < 300 AND json_valid(body)
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT service, api_version,
       CASE WHEN fetch_id IS NULL THEN 'absent' WHEN {_AS_OF} < fetched_at + INTERVAL 1 DAY THEN 'fresh'
            ELSE 'stale' END AS state,
       fetch_id, fetched_at AS stored_at, CASE WHEN state = 'fresh' THEN sha256(body) END AS body_sha256
FROM (SELECT DISTINCT service, api_version FROM description_fetches) LEFT JOIN entries USING (service, api_version)"""


def _reachable_entries_cte(items_field: str, *method_ids: str) -> str:
    """Build an `entries` CTE of the items reachable from the first page of each scan of the given methods."""
    return f"""
pages AS (
    SELECT DISTINCT scan_id, page_token, {_json_object_sql("body")} AS page
    FROM page_fetches WHERE status = 200 AND method_id IN {list(method_ids)}
),
links AS (
    SELECT *, nullif({_json_field_sql("page", "nextPageToken", "VARCHAR")}, '') AS next_token FROM pages WHERE page IS NOT NULL
),
reached AS (
    SELECT *, [page_token] AS used FROM links WHERE page_token = ''
    UNION ALL
    SELECT links.*, list_append(used, links.page_token)
    FROM reached JOIN links ON links.scan_id = reached.scan_id AND links.page_token = reached.next_token
    WHERE NOT list_contains(used, links.page_token)
),
listed AS (
    SELECT *, json_extract(page, '$.{items_field}[*]') AS items,
           bool_or(next_token IS NULL) OVER (PARTITION BY scan_id) AS complete
    FROM reached
),
entries AS (
    SELECT scan_id, CAST(len(used) - 1 AS INTEGER) AS page_no, complete, unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
    FROM listed
)"""


READ_COLLECTION_SQL = f"""
WITH RECURSIVE {_reachable_entries_cte("items", "depot.files.list", "depot.files.search")}
SELECT scan_id, page_no, item_pos,
       {_json_field_sql("item", "id", "VARCHAR")} AS file_id,
       {_json_field_sql("item", "name", "VARCHAR")} AS file_name,
       {_json_field_sql("item", "mimeType", "VARCHAR")} AS mime_type,
       {_json_field_sql("item", "revision", "BIGINT")} AS revision,
       {_json_field_sql("item", "size", "BIGINT")} AS size_bytes,
       {_json_field_sql("item", "starred", "BOOLEAN")} AS starred,
       {_json_field_sql("item", "image.width", "BIGINT")} AS image_width,
       CASE WHEN json_type(item, '$.tags') = 'ARRAY' THEN CAST(json_array_length(item, '$.tags') AS INTEGER)
       END AS n_tags,
       complete
FROM entries"""

READ_COLLECTION_WHERE_SQL = f"""
WITH RECURSIVE {_reachable_entries_cte("items", "depot.files.list")}
SELECT scan_id, page_no, item_pos,
       {_json_field_sql("item", "id", "VARCHAR")} AS file_id,
       {_json_field_sql("item", "name", "VARCHAR")} AS file_name,
       {_json_field_sql("item", "size", "BIGINT")} AS size_bytes
FROM entries
WHERE {_json_field_sql("item", "mimeType", "VARCHAR")} = 'image/png' AND {_json_field_sql("item", "starred", "BOOLEAN")}"""

READ_CHANGES_SQL = f"""
WITH RECURSIVE {_reachable_entries_cte("changes", "depot.changes.list")}
SELECT scan_id, page_no, item_pos,
       {_json_field_sql("item", "changeId", "BIGINT")} AS change_id,
       {_json_field_sql("item", "fileId", "VARCHAR")} AS file_id,
       {_json_field_sql("item", "removed", "BOOLEAN")} IS TRUE AS removed,
       {_json_field_sql("item", "file.revision", "BIGINT")} AS revision
FROM entries"""


def _header_value_sql(name: str) -> str:
    return f"[given.val FOR given IN headers IF lower(given.hdr) = 'x-hook-{name}'][-1]"


_NOTIFICATIONS_CTE = f"""
fields AS (
    SELECT delivery_id, received_at,
           {_header_value_sql("channel-id")} AS channel_id,
           {_header_value_sql("message-number")} AS number_text,
           {_header_value_sql("resource-state")} AS state,
           {_header_value_sql("resource-uri")} AS resource_uri,
           {_header_value_sql("resource-id")} AS resource_id,
           {_header_value_sql("channel-token")} AS sent_token
    FROM hook_deliveries
),
assessed AS (
    SELECT *, CASE WHEN channel_id || number_text || state || resource_uri || resource_id IS NULL THEN 'missing_header'
                   WHEN channel_id NOT IN (SELECT channel_id FROM watch_channels) THEN 'unknown_channel'
                   WHEN NOT regexp_full_match(number_text, '[+-]?[0-9]{{1,18}}') THEN 'bad_number'
                   ELSE 'ok' END AS verdict
    FROM fields
),
notifications AS (SELECT *, TRY_CAST(number_text AS BIGINT) AS message_number FROM assessed WHERE verdict = 'ok'),
messages AS (SELECT DISTINCT ON (channel_id, message_number) * FROM notifications ORDER BY received_at, delivery_id)"""

PARSE_NOTIFICATIONS_SQL = f"""
WITH {_NOTIFICATIONS_CTE}
SELECT delivery_id, assessed.verdict, n.channel_id, n.message_number, n.state, n.resource_uri, n.resource_id
FROM assessed LEFT JOIN notifications n USING (delivery_id)"""

INGEST_NOTIFICATIONS_SQL = f"""
WITH {_NOTIFICATIONS_CTE}
SELECT channel_id, message_number, state, resource_uri, resource_id, received_at, delivery_id FROM messages"""

RESOURCE_STATE_SQL = f"""
WITH {_NOTIFICATIONS_CTE}
SELECT DISTINCT ON (channel_id, resource_uri)
       channel_id, resource_uri, message_number, resource_id, state = 'exists' AS is_present
FROM notifications WHERE state IN ('exists', 'not_exists') ORDER BY message_number DESC, delivery_id"""

RESOURCE_STATE_HISTORY_SQL = f"""
WITH {_NOTIFICATIONS_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id, resource_uri ORDER BY message_number)
              - row_number() OVER (PARTITION BY channel_id, resource_uri, state ORDER BY message_number) AS run
    FROM messages WHERE state IN ('exists', 'not_exists')
)
SELECT channel_id, resource_uri, min(message_number) AS from_message,
       lead(from_message) OVER (PARTITION BY channel_id, resource_uri ORDER BY from_message) AS until_message,
       state, count(*) AS n_messages, min(received_at) AS first_heard
FROM runs GROUP BY channel_id, resource_uri, state, run"""

CHANNEL_DELIVERY_QUALITY_SQL = f"""
WITH {_NOTIFICATIONS_CTE},
arrivals AS (
    SELECT channel_id, message_number, received_at AS arrived_at,
           message_number < max(message_number) OVER (PARTITION BY channel_id ORDER BY received_at, delivery_id)
               AS is_late
    FROM messages
),
heard AS (SELECT * FROM notifications JOIN arrivals USING (channel_id, message_number))
SELECT channel_id, count(delivery_id) AS n_notifications, count(DISTINCT message_number) AS n_messages,
       count(DISTINCT message_number) FILTER (is_late) AS n_out_of_order,
       max({_elapsed_millis_sql("arrived_at", "received_at")}) AS max_redelivery_ms, max(received_at) AS last_heard,
       count(delivery_id) FILTER (coalesce(sent_token, '') <> coalesce(token, '')) AS n_wrong_token
FROM watch_channels LEFT JOIN heard USING (channel_id) GROUP BY channel_id"""

DEBOUNCE_REFETCHES_SQL = f"""
WITH {_NOTIFICATIONS_CTE},
gaps AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY resource_uri ORDER BY received_at) AS gap
    FROM notifications WHERE state = 'exists'
),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (PARTITION BY resource_uri ORDER BY received_at) AS burst
    FROM gaps
)
SELECT resource_uri, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_notifications,
       last_at + INTERVAL 300 SECOND AS refetch_at
FROM bursts GROUP BY resource_uri, burst"""

NOTIFICATION_FETCH_LAG_SQL = f"""
WITH {_NOTIFICATIONS_CTE},
fetches AS (SELECT * FROM call_attempts WHERE method_id = 'depot.files.get' AND status = 200)
SELECT DISTINCT ON (delivery_id) delivery_id, n.resource_id, call_id, {_elapsed_millis_sql("received_at", "sent_at")} AS lag_ms
FROM notifications n LEFT JOIN fetches f
  ON f.resource_id = n.resource_id AND sent_at BETWEEN received_at AND received_at + INTERVAL 600 SECOND
WHERE state = 'exists' ORDER BY sent_at, call_id"""
