"""Manage the subscription lifecycle: create, subscribe and renew channels.

A channel is always persisted before its watch request is published, because its first notification can
arrive before the watch response.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from restframe.functions import uris
from restframe.jobs.calls import execute_requests, last_responses
from restframe.operators import channels as rules
from restframe.operators.requests import json_headers
from restframe.operators.responses import parse_error_body
from restframe.plans.lineage import materialize
from restframe.sources.descriptions import Method
from restframe.sources.store import KeyedTable, publish
from restframe.sources.transport import Transport


def channel_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/channels", ["channel_id"])


def _insert_new_channels(channels: DataFrame, output: str) -> DataFrame:
    """Insert channels that are not yet in the table, marked as unsubscribed, and return the full table."""
    table = channel_table(channels.sparkSession, output)
    new_channels = (
        channels.join(table.read(), "channel_id", "left_anti")
        if table.exists()
        else channels
    )
    table.upsert(new_channels.withColumn("subscribed", lit(False)))
    return table.read()


def _build_watch_requests(channels: DataFrame, watch_method: Method) -> DataFrame:
    """Build a subscription request per channel, setting every path variable of `watch_method` to the file id."""
    arguments = dict.fromkeys(
        uris.template_variables(watch_method.url_template), col("file_id")
    )
    return channels.withColumn("body", rules.build_watch_body()).select(
        "channel_id",
        lit(watch_method.verb).alias("verb"),
        watch_method.address(arguments).alias("uri"),
        json_headers(col("body")).alias("headers"),
        "body",
    )


def create_channels(
    files_to_watch: DataFrame,
    existing_channels: DataFrame,
    watch_method: Method,
    output: str,
) -> DataFrame:
    """Add a channel to `channels` for each requested file that has none, then write their `watch_requests`."""
    new_channels = materialize(
        rules.build_new_channels(files_to_watch, existing_channels)
    )
    _insert_new_channels(new_channels, output)
    publish(output, watch_requests=_build_watch_requests(new_channels, watch_method))
    return new_channels


def subscribe_channels(
    channels: DataFrame,
    watch_method: Method,
    transport: Transport,
    output: str,
    retries: int = 0,
) -> DataFrame:
    """Persist channels, subscribe any that are not yet subscribed, and merge the responses into `channels`.

    Responses are written to `responses` first, so a rerun never subscribes a channel twice. Channels that
    remain unsubscribed are listed in `failed_subscriptions`. Returns the channel table.
    """
    pending = _insert_new_channels(channels, output).where("NOT subscribed")
    (requests,) = publish(
        output, watch_requests=_build_watch_requests(pending, watch_method)
    )
    responses = last_responses(
        execute_requests(requests, "channel_id", transport, output, retries),
        "channel_id",
    )

    table = channel_table(channels.sparkSession, output)
    merged = table.upsert(
        rules.update_channels(
            pending, responses.where("status = 200").select("channel_id", "body")
        )
    )
    reason = "CASE WHEN attempt IS NULL THEN 'unsent' WHEN status = 200 THEN 'undecodable' ELSE 'refused' END"
    message = parse_error_body(col("body"), coalesce("phrase", "fault"))[
        "message"
    ].alias("message")
    failed = merged.where("NOT subscribed").join(responses, "channel_id", "left")
    report = failed.select(
        "channel_id", "file_id", expr(reason).alias("reason"), "status", message
    )
    publish(output, failed_subscriptions=report)
    return table.read()


def renew_channels(
    channels: DataFrame,
    watch_method: Method,
    output: str,
    as_of: datetime,
    lifetime: timedelta = timedelta(days=30),
) -> DataFrame:
    """Determine the renewal `action` for each subscribed channel and build the corresponding requests.

    Channels to renew or replace get a successor in `channels` and `watch_requests`. `stop_requests` covers
    redundant channels, plus renewed channels, which should only be stopped `after` their successor is subscribed.
    """
    channel_actions = materialize(rules.with_renewal_actions(channels, as_of))
    successors = rules.build_successor_channels(channel_actions, as_of + lifetime)
    _insert_new_channels(successors, output)
    successor_id = when(
        col("action") == "renew", rules.successor_channel_id(as_of + lifetime)
    )
    channels_to_stop = channel_actions.where("action IN ('stop', 'renew')")
    stop_requests = channels_to_stop.select(
        "channel_id", rules.build_stop_body().alias("body"), successor_id.alias("after")
    )
    publish(
        output,
        watch_requests=_build_watch_requests(successors, watch_method),
        stop_requests=stop_requests,
    )
    return channel_actions
