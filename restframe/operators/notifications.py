"""Parse webhook deliveries into notifications and derive the state of the watched resources.

`deliveries` has the schema of the `hook_deliveries` table. `parse_notification_headers`, `parse_deliveries`,
`get_valid_notifications` and `get_current_states` also support streaming DataFrames. Parsing does not check
tokens or expiry, so it does not authenticate a delivery.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from restframe.functions import text, times
from restframe.plans.joins import lookup_join
from restframe.plans.ordered import highest, lowest, with_preceding_aggregates
from restframe.plans.reduce import MergeSpec

HEADER_PREFIX = "X-Hook-"
MESSAGE_KEYS = ["channel_id", "message_number"]
RESOURCE_KEYS = ["channel_id", "resource_uri"]
FILE_KEYS = ["account_id", "file_id"]
NOTIFICATION_FIELDS = [*MESSAGE_KEYS, "state", "resource_uri", "resource_id"]

# Maps each notification field to its header name, without the prefix. All but the token are required.
_HEADERS = {
    "channel_id": "Channel-ID",
    "message_number": "Message-Number",
    "state": "Resource-State",
    "resource_uri": "Resource-URI",
    "resource_id": "Resource-ID",
    "sent_token": "Channel-Token",
}
_IS_EXISTENCE_STATE = "state IN ('exists', 'not_exists')"
_ACTIVITY_AGGREGATES = {
    "first_at": "min(first_at)",
    "last_at": "max(last_at)",
    "n_notifications": "sum(n_notifications)",
}

FIRST_DELIVERY_MERGE = MergeSpec(MESSAGE_KEYS, lowest=["received_at", "delivery_id"])
LATEST_STATE_MERGE = MergeSpec(RESOURCE_KEYS, lowest=["-message_number", "delivery_id"])
LATEST_MESSAGE_MERGE = MergeSpec(
    [*FILE_KEYS, "channel_id"], lowest=["-message_number", "notified_at", "delivery_id"]
)
BUCKET_ACTIVITY_MERGE = MergeSpec(["resource_uri", "cell"], totals=_ACTIVITY_AGGREGATES)
EARLIEST_FETCH_MERGE = MergeSpec(
    ["delivery_id"], lowest=["call_id IS NULL", "fetched_at", "call_id"]
)


def parse_notification_headers(
    deliveries: DataFrame, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Parse the headers into notification fields and add `has_headers`.

    Header names are case-insensitive, and a repeated header resolves to its last value.
    `message_number` is null if it cannot be parsed.
    """
    reversed_headers = deliveries.selectExpr(
        "*",
        "cast(reverse(headers.hdr) AS array<string COLLATE UTF8_LCASE>) AS _names",
        "reverse(headers.val) AS _values",
    )
    fields = (
        get("_values", array_position("_names", prefix + header).cast("int") - 1).alias(
            field
        )
        for field, header in _HEADERS.items()
    )
    return reversed_headers.select(
        *deliveries.columns, inline(array(struct(*fields)))
    ).withColumns(
        {
            "has_headers": expr(
                " AND ".join(f"{field} IS NOT NULL" for field in NOTIFICATION_FIELDS)
            ),
            "message_number": text.capture_long(
                "message_number", r"\A([+-]?[0-9]{1,18})\z"
            ),
        }
    )


def parse_deliveries(
    deliveries: DataFrame, channels: DataFrame, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Parse each delivery and add a `verdict`: 'missing_header', 'unknown_channel', 'bad_number' or 'ok'.

    The notification fields are null unless the verdict is 'ok'.
    """
    verdict = """
        CASE WHEN NOT has_headers THEN 'missing_header' WHEN is_known IS NULL THEN 'unknown_channel'
             WHEN message_number IS NULL THEN 'bad_number' ELSE 'ok' END"""
    known_channels = channels.select("channel_id", lit(True).alias("is_known"))
    validated = lookup_join(
        parse_notification_headers(deliveries, prefix), known_channels, ["channel_id"]
    ).withColumn("verdict", expr(verdict))
    fields = (
        f"if(verdict = 'ok', {field}, NULL) AS {field}" for field in NOTIFICATION_FIELDS
    )
    return validated.selectExpr(*deliveries.columns, "verdict", *fields)


def filter_well_formed(deliveries: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Return deliveries with all required headers and a valid message number, without checking the channel."""
    well_formed = parse_notification_headers(deliveries, prefix).where(
        "has_headers AND message_number IS NOT NULL"
    )
    return well_formed.select(
        *NOTIFICATION_FIELDS, "received_at", "delivery_id", "sent_token"
    )


def filter_known_channels(df: DataFrame, channels: DataFrame) -> DataFrame:
    return lookup_join(df, channels.select("channel_id"), ["channel_id"], "left_semi")


def get_valid_notifications(
    deliveries: DataFrame, channels: DataFrame, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Return well-formed notifications from known channels, including redeliveries."""
    return filter_known_channels(filter_well_formed(deliveries, prefix), channels).drop(
        "sent_token"
    )


def get_current_states(notifications: DataFrame) -> DataFrame:
    """Return the highest-numbered 'exists' or 'not_exists' notification per channel and resource."""
    return LATEST_STATE_MERGE(
        notifications.where(_IS_EXISTENCE_STATE).select(
            *NOTIFICATION_FIELDS, "delivery_id"
        )
    )


def extract_file_messages(deliveries: DataFrame, channels: DataFrame) -> DataFrame:
    """Extract each account's file state messages, for `LATEST_MESSAGE_MERGE` to reduce to one per file and channel."""
    state_messages = filter_well_formed(deliveries).where(_IS_EXISTENCE_STATE)
    return lookup_join(
        state_messages,
        channels.select("channel_id", "account_id"),
        ["channel_id"],
        "inner",
    ).selectExpr(
        *("account_id", "resource_id AS file_id", *MESSAGE_KEYS),
        *(
            "received_at AS notified_at",
            "delivery_id",
            "state = 'exists' AS is_present",
        ),
    )


def build_state_history(notifications: DataFrame) -> DataFrame:
    """Group each resource's messages, ordered by message number, into runs of the same existence state.

    A run ends at the next message with the opposite state, so that message's number is the run's grouping key.
    """
    messages = (
        FIRST_DELIVERY_MERGE(notifications.drop("resource_id"))
        .where(_IS_EXISTENCE_STATE)
        .drop("delivery_id")
    )
    number = col("message_number")
    exists = col("state") == "exists"
    with_lookahead = with_preceding_aggregates(
        messages,
        RESOURCE_KEYS,
        [number.desc()],
        next_gone=lowest(when(~exists, number)),
        next_back=lowest(when(exists, number)),
    )
    until_message = when(exists, col("next_gone")).otherwise(col("next_back"))
    runs = with_lookahead.groupBy(
        *RESOURCE_KEYS, until_message.alias("until_message"), "state"
    ).agg(
        F.min(number).alias("from_message"),
        count("*").alias("n_messages"),
        F.min("received_at").alias("first_heard"),
    )
    return runs.select(
        *RESOURCE_KEYS,
        "from_message",
        "until_message",
        "state",
        "n_messages",
        "first_heard",
    )


def compute_delivery_quality(
    deliveries: DataFrame, channels: DataFrame, prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Compute redelivery, out-of-order and token mismatch metrics for each stored channel.

    Channels without notifications get zero counts.
    """
    tokens = channels.select("channel_id", "token")
    notifications = lookup_join(
        filter_well_formed(deliveries, prefix), tokens, ["channel_id"], "inner"
    )
    messages = notifications.groupBy(*MESSAGE_KEYS).agg(
        count("*").alias("n"),
        F.min(struct("received_at", "delivery_id")).alias("arrival"),
        F.max("received_at").alias("last_heard"),
        expr("count_if(coalesce(sent_token, '') != coalesce(token, ''))").alias(
            "n_wrong_token"
        ),
    )
    with_running_max = with_preceding_aggregates(
        messages, ["channel_id"], ["arrival"], highest_before=highest("message_number")
    )
    metrics = with_running_max.groupBy("channel_id").agg(
        F.sum("n").alias("n_notifications"),
        count("*").alias("n_messages"),
        expr("count_if(highest_before > message_number)").alias("n_out_of_order"),
        F.max(times.millis_between("arrival.received_at", "last_heard")).alias(
            "max_redelivery_ms"
        ),
        F.max("last_heard").alias("last_heard"),
        F.sum("n_wrong_token").alias("n_wrong_token"),
    )
    count_columns = ["n_notifications", "n_messages", "n_out_of_order", "n_wrong_token"]
    return (
        channels.select("channel_id")
        .join(metrics, "channel_id", "left")
        .fillna(0, count_columns)
    )


def bucket_activity(notifications: DataFrame, session_gap_s: int) -> DataFrame:
    """Assign each 'exists' notification to a time bucket (`cell`) for `BUCKET_ACTIVITY_MERGE` to aggregate.

    Buckets are `session_gap_s` seconds long.
    """
    return notifications.where("state = 'exists'").select(
        "resource_uri",
        times.floor_to_period("received_at", session_gap_s).alias("cell"),
        col("received_at").alias("first_at"),
        col("received_at").alias("last_at"),
        lit(1).cast("bigint").alias("n_notifications"),
    )


def sessionize_activity(intervals: DataFrame, session_gap_s: int) -> DataFrame:
    """Merge activity intervals into sessions that end after `session_gap_s` of inactivity, and add `refetch_at`.

    Each interval is an aggregated bucket or an earlier session, so no gap inside it is long enough to end a session.
    However often a resource is notified, its window partition has no more rows than the time range has buckets.
    """
    window = Window.partitionBy("resource_uri").orderBy("first_at", "last_at")
    gap = times.interval_seconds(session_gap_s)
    is_session_start = (
        col("first_at")
        > F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    with_session_ids = intervals.withColumn("begins", is_session_start).withColumn(
        "burst", count_if("begins").over(window)
    )
    sessions = MergeSpec(["resource_uri", "burst"], totals=_ACTIVITY_AGGREGATES)(
        with_session_ids.drop("begins")
    )
    return sessions.drop("burst").withColumn("refetch_at", col("last_at") + gap)


def match_fetches(timeline: DataFrame, max_lag_s: int) -> DataFrame:
    """Match each change to the first fetch of its resource 0 to `max_lag_s` seconds later, and compute the lag.

    All `timeline` rows have `resource_id` and `at`. Changes have a `delivery_id` and fetches have a `call_id`.
    This forward as-of join scans the timeline in reverse while tracking the earliest fetch, which avoids
    generating every change-fetch pair for a hot key.
    """
    next_fetch = lowest(when(col("call_id").isNotNull(), struct("at", "call_id")))
    reverse_order = [desc("at"), asc_nulls_first("delivery_id"), asc("call_id")]
    matched = with_preceding_aggregates(
        timeline.distinct(), ["resource_id"], reverse_order, fetch=next_fetch
    ).where("call_id IS NULL")
    is_within_max_lag = col("fetch.at") <= col("at") + times.interval_seconds(max_lag_s)
    return matched.select(
        "delivery_id",
        "resource_id",
        when(is_within_max_lag, col("fetch.call_id")).alias("call_id"),
        when(is_within_max_lag, col("fetch.at")).alias("fetched_at"),
        when(is_within_max_lag, times.millis_between("at", "fetch.at")).alias("lag_ms"),
    )
