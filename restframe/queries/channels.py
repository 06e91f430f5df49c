"""Queries over channel subscriptions and their notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from restframe.functions import text, times
from restframe.jobs import channels as jobs
from restframe.operators import channels, notifications
from restframe.operators.snapshots import side_of
from restframe.plans.lineage import new_scratch_dir
from restframe.queries.common import AS_OF, DEPOT_URL
from restframe.sources import recordings
from restframe.sources.descriptions import Method
from restframe.sources.tables import load

WATCH_FILE = Method("depot.files.watch", DEPOT_URL + "files/{fileId}/watch", "POST")
HOOK_ADDRESS = "https://hooks.example/files"
CHANNEL_LIFETIME_S = 30 * 86_400


def new_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a channel and watch request body for each file in the base snapshot that has no channel."""
    base_snapshots = side_of(load(spark, data_dir, "file_snapshots"), "base")
    requested_channels = (
        base_snapshots.select("file_id", "account_id", "taken_at")
        .distinct()
        .withColumns(
            {
                "address": lit(HOOK_ADDRESS),
                "token": text.join("account=", col("account_id")),
                "expires_at": col("taken_at")
                + times.interval_seconds(CHANNEL_LIFETIME_S),
            }
        )
    )
    stored_channels = load(spark, data_dir, "watch_channels")
    return jobs.create_channels(
        requested_channels,
        stored_channels,
        WATCH_FILE,
        new_scratch_dir(spark, "channels"),
    ).select(
        *(
            "file_id",
            "account_id",
            "channel_id",
            "channel_type",
            "address",
            "token",
            "expiration_ms",
        ),
        channels.build_watch_body().alias("watch_body"),
    )


def subscribe_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe each stored channel and merge in the service's reply."""
    stored_channels = load(spark, data_dir, "watch_channels")
    transport = recordings.replay_watch_calls(
        stored_channels, load(spark, data_dir, "call_attempts")
    )
    output_dir = new_scratch_dir(spark, "channels")
    subscriptions = jobs.subscribe_channels(
        channels.to_channel_table(stored_channels), WATCH_FILE, transport, output_dir
    )
    return subscriptions.select(
        "channel_id",
        "subscribed",
        "channel_type",
        "address",
        "token",
        "expiration_ms",
        "resource_id",
        "resource_uri",
    )


def update_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full channel table, updated from previously ingested watch replies."""
    stored_channels = load(spark, data_dir, "watch_channels")
    replies = recordings.get_watch_replies(
        stored_channels, load(spark, data_dir, "call_attempts").where("status = 200")
    )
    return channels.update_channels(
        channels.to_channel_table(stored_channels), replies.select("channel_id", "body")
    )


def renew_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether to keep, renew, replace, stop or forget each subscription."""
    subscriptions = update_channels(spark, data_dir)
    renewal_plan = jobs.renew_channels(
        subscriptions, WATCH_FILE, new_scratch_dir(spark, "renewals"), AS_OF
    )
    return renewal_plan.select("channel_id", "resource_id", "expiration_ms", "action")


def resource_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each watched resource did or did not exist."""
    deliveries = load(spark, data_dir, "hook_deliveries")
    stored_channels = load(spark, data_dir, "watch_channels")
    return notifications.build_state_history(
        notifications.get_valid_notifications(deliveries, stored_channels)
    )


def channel_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, out-of-order messages and token mismatches per channel."""
    deliveries = load(spark, data_dir, "hook_deliveries")
    stored_channels = load(spark, data_dir, "watch_channels")
    return notifications.compute_delivery_quality(deliveries, stored_channels)
