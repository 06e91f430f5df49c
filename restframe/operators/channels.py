"""Create, confirm and renew subscription channels for change notifications.

A channel table has `channel_id`, `account_id`, `file_id`, `channel_type`, `address`, `token`,
`expiration_ms` (0 if no expiration is known), `params` (JSON text), `resource_id` and `resource_uri`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from restframe.functions import json_values as J
from restframe.functions import text, times
from restframe.functions.arrays import with_pushdown_barrier
from restframe.plans.joins import lookup_join

CHANNEL_TYPE = "web_hook"

# Maps channel columns that a watch reply can overwrite to the corresponding string fields in the reply.
_REPLY_FIELD_MAP = {
    "channel_type": "type",
    "address": "address",
    "token": "token",
    "resource_id": "resourceId",
    "resource_uri": "resourceUri",
}


def _expiration_ms(expires_at: Column) -> Column:
    return greatest(times.epoch_millis(expires_at), lit(0))


def to_channel_table(watch_channels: DataFrame) -> DataFrame:
    """Convert rows with the `watch_channels` schema to a table of unconfirmed channels."""
    return watch_channels.select(
        "channel_id",
        "account_id",
        "file_id",
        lit(CHANNEL_TYPE).alias("channel_type"),
        "address",
        "token",
        _expiration_ms(col("expires_at")).alias("expiration_ms"),
        "params",
        lit("").alias("resource_id"),
        lit("").alias("resource_uri"),
    )


def build_watch_body() -> Column:
    """Build a watch request body. It always includes id, token, type and address, and other fields only if set."""
    required_fields = {
        "id": "channel_id",
        "token": "token",
        "type": "channel_type",
        "address": "address",
    }
    fields = {
        name: coalesce(J.quote(source), lit("null"))
        for name, source in required_fields.items()
    } | {
        "expiration": nullif(col("expiration_ms"), lit(0)),
        "params": nullif(to_json(J.parse_object("params")), lit("{}")),
        "resourceId": J.quote(nullif(col("resource_id"), lit(""))),
        "resourceUri": J.quote(nullif(col("resource_uri"), lit(""))),
    }
    return text.join(
        "{",
        concat_ws(
            ",", *(text.join(f'"{name}":', value) for name, value in fields.items())
        ),
        "}",
    )


def build_stop_body() -> Column:
    return to_json(
        struct(col("channel_id").alias("id"), col("resource_id").alias("resourceId"))
    )


def build_new_channels(
    requested_files: DataFrame, existing_channels: DataFrame
) -> DataFrame:
    """Build a channel for each requested file that has no existing channel.

    `requested_files` has one row per `file_id`, with `account_id`, `address`, `token` and `expires_at`.
    Channel ids are deterministic, so reruns produce the same channels, and do not collide with existing ids.
    """
    unwatched = lookup_join(
        requested_files,
        existing_channels.select("file_id").distinct(),
        ["file_id"],
        "left_anti",
    )
    candidate_id = text.stable_uuid(
        lit("channel"), "account_id", "file_id", "expires_at"
    )
    candidates = unwatched.withColumns(
        {"channel_id": candidate_id, "params": lit(None).cast("string")}
    )
    fallback_ids = existing_channels.select(
        "channel_id", text.stable_uuid("channel_id", "file_id").alias("second_choice")
    )
    resolved_id = coalesce("second_choice", "channel_id")
    return to_channel_table(
        candidates.join(fallback_ids, "channel_id", "left").withColumn(
            "channel_id", resolved_id
        )
    )


def update_channels(channels: DataFrame, replies: DataFrame) -> DataFrame:
    """Update channels from their watch replies (channel_id, body) and add a `subscribed` flag.

    Reply fields that are null, missing, unknown or of the wrong type are ignored.
    """
    joined = channels.join(replies, "channel_id", "left").withColumn(
        "reply", with_pushdown_barrier(J.parse_object("body"))
    )
    expiration = coalesce(
        J.integer("reply", "expiration"),
        text.capture_long(J.string("reply", "expiration"), r"\A([0-9]{1,18})\z"),
    )
    updates = {
        name: J.string("reply", field) for name, field in _REPLY_FIELD_MAP.items()
    } | {
        "expiration_ms": expiration,
        "params": to_json(J.members("reply", "params")),
    }
    merged = joined.withColumns(
        {name: coalesce(update, name) for name, update in updates.items()}
    )
    return merged.withColumn("subscribed", col("reply").isNotNull()).drop(
        "body", "reply"
    )


def with_renewal_actions(
    channels: DataFrame, as_of: datetime, renewal_window_s: int = 86_400
) -> DataFrame:
    """Return the channels that have a `resource_id` (required to stop them), with an `action` column.

    For each account and file, the channel that expires last is the primary. Its action is 'replace' if it has
    expired, 'renew' if it expires within the renewal window, and 'keep' otherwise. The other channels are
    redundant and get 'stop', or 'forget' if already expired.
    """
    watch_keys = ["account_id", "file_id"]
    stoppable = channels.where("resource_id != ''")
    expiration_order = struct(col("expiration_ms") == 0, "expiration_ms", "channel_id")
    primary_channels = stoppable.groupBy(*watch_keys).agg(
        F.max(expiration_order)["channel_id"].alias("keeper")
    )
    expiration_ms = nullif(col("expiration_ms"), lit(0))
    now_ms = times.epoch_millis(times.timestamp_literal(as_of))
    primary_action = (
        when(expiration_ms <= now_ms, "replace")
        .when(expiration_ms <= now_ms + renewal_window_s * 1000, "renew")
        .otherwise("keep")
    )
    cleanup_action = when(expiration_ms <= now_ms, "forget").otherwise("stop")
    action = when(col("channel_id") == col("keeper"), primary_action).otherwise(
        cleanup_action
    )
    return lookup_join(stoppable, primary_channels, watch_keys, "inner").select(
        *channels.columns, action.alias("action")
    )


def successor_channel_id(expires_at: datetime) -> Column:
    return text.stable_uuid(
        lit("successor"), "channel_id", times.timestamp_literal(expires_at)
    )


def build_successor_channels(
    channel_actions: DataFrame, expires_at: datetime
) -> DataFrame:
    """Build an unconfirmed copy of each channel marked 'renew' or 'replace', with a new id and expiration."""
    expiring = channel_actions.where("action IN ('renew', 'replace')").drop(
        "action", "subscribed"
    )
    return expiring.withColumns(
        {
            "channel_id": successor_channel_id(expires_at),
            "expiration_ms": _expiration_ms(times.timestamp_literal(expires_at)),
            "resource_id": lit(""),
            "resource_uri": lit(""),
        }
    )
