"""Streaming jobs for webhook deliveries.

Deliveries can arrive days late and must still be processed, which rules out watermarks. Without one, Spark's
state store would grow without bound, so these jobs aggregate each micro-batch and merge it into a table.
The merges are associative, so results are independent of arrival order and micro-batch boundaries.

`channels` is called for every micro-batch, so a running stream picks up channels added after it started.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from restframe.functions import times
from restframe.operators import notifications as rules
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.sources.store import KeyedTable, MergedTable, Table, run_concurrently
from restframe.streaming.runner import (
    Run,
    StreamJob,
    max_timestamp_literal,
    build_time_range_filter,
    start,
)

ChannelLoader = Callable[[], DataFrame]


def parse_notifications(
    deliveries: DataFrame, channels: ChannelLoader, run: Run
) -> StreamJob:
    """Append every delivery to `deliveries` with its validation result and, if valid, its parsed notification."""
    deliveries_table = Table(deliveries.sparkSession, f"{run.output}/deliveries")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        deliveries_table.append(
            rules.parse_deliveries(batch_df, channels()).drop("headers"), label
        )

    return start(deliveries, run, deliveries_table, write_batch)


def ingest_notifications(
    deliveries: DataFrame, channels: ChannelLoader, run: Run
) -> StreamJob:
    """Upsert one row per message into `notifications` and append rejected deliveries to `quarantine`."""
    spark = deliveries.sparkSession
    notifications_table = MergedTable(
        spark, f"{run.output}/notifications", rules.FIRST_DELIVERY_MERGE
    )
    quarantine_table = Table(spark, f"{run.output}/quarantine")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = rules.parse_deliveries(batch_df, channels())
        valid_df = parsed_df.where("verdict = 'ok'").select(
            *rules.NOTIFICATION_FIELDS, "received_at", "delivery_id"
        )
        rejected_df = parsed_df.where("verdict != 'ok'").select(
            *batch_df.columns, col("verdict").alias("reason")
        )
        run_concurrently(
            spark,
            lambda: notifications_table.upsert(valid_df, label),
            lambda: quarantine_table.append(rejected_df, label),
        )

    return start(deliveries, run, notifications_table, write_batch)


def deduplicate_notifications(
    deliveries: DataFrame, channels: ChannelLoader, run: Run, memory_s: int = 3600
) -> StreamJob:
    """Append each notification to `passed` immediately and drop its duplicates for `memory_s` seconds.

    `memory_s` is a TTL in event time (the maximum `received_at`), measured from when a message is emitted.
    Expired keys are evicted from `remembered` to keep the state bounded. A message whose key is not in the
    state is emitted however late it arrives.
    """
    spark = deliveries.sparkSession
    output_table = Table(spark, f"{run.output}/passed")
    state_table = KeyedTable(spark, f"{run.output}/remembered", rules.MESSAGE_KEYS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        first_deliveries = rules.FIRST_DELIVERY_MERGE(
            rules.get_valid_notifications(batch_df, channels())
        )
        empty_state = first_deliveries.selectExpr(
            *rules.MESSAGE_KEYS, "received_at AS passed_at"
        ).limit(0)
        previous_state = (
            materialize(state_table.read()) if state_table.exists() else empty_state
        )
        max_event_time = max_timestamp_literal(
            batch_df.select("received_at").union(previous_state.select("passed_at")),
            "received_at",
        )
        new_messages = first_deliveries.join(
            previous_state, rules.MESSAGE_KEYS, "left_anti"
        )
        expired_state = previous_state.where(
            col("passed_at") < max_event_time - times.interval_seconds(memory_s)
        )
        written_df = output_table.append(
            new_messages.withColumn("passed_at", max_event_time), label
        )
        state_table.upsert(
            written_df.select(*rules.MESSAGE_KEYS, "passed_at"),
            label,
            remove=expired_state,
        )

    return start(deliveries, run, output_table, write_batch)


def track_resource_states(
    deliveries: DataFrame, channels: ChannelLoader, run: Run
) -> StreamJob:
    """Maintain the latest state notification for each watched resource in `states`."""
    states_table = MergedTable(
        deliveries.sparkSession, f"{run.output}/states", rules.LATEST_STATE_MERGE
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        states_table.append(
            rules.get_current_states(
                rules.get_valid_notifications(batch_df, channels())
            ),
            label,
        )

    return start(deliveries, run, states_table, write_batch)


def debounce_refetches(
    deliveries: DataFrame, channels: ChannelLoader, run: Run, quiet_s: int = 300
) -> StreamJob:
    """Sessionize notifications by resource and schedule one GET in `refetches` `quiet_s` after each session.

    A late notification can extend a session or merge two. Each micro-batch is therefore merged with the stored
    sessions of its resources that are due at or after its earliest event. Older ones are not read or rewritten.
    """
    keys = ["resource_uri", "first_at"]
    refetches_table = KeyedTable(
        deliveries.sparkSession,
        f"{run.output}/refetches",
        keys,
        clustered_by="refetch_micros",
    )
    request_cols = {
        "verb": lit("GET"),
        "uri": col("resource_uri"),
        "refetch_micros": times.epoch_micros("refetch_at"),
    }

    def write_batch(batch_df: DataFrame, label: str) -> None:
        buckets = rules.bucket_activity(
            rules.get_valid_notifications(batch_df, channels()), quiet_s
        )
        intervals = materialize(rules.BUCKET_ACTIVITY_MERGE(buckets).drop("cell"))
        range_filter = None
        affected_keys = intervals.select("resource_uri").distinct()
        if refetches_table.exists():
            range_filter = (
                col("refetch_micros")
                >= intervals.agg(F.min(times.epoch_micros("first_at"))).first()[0]
            )
            intervals = intervals.union(
                refetches_table.read(affected_keys, range_filter).select(
                    *intervals.columns
                )
            )
        refetches_table.replace_groups(
            affected_keys,
            rules.sessionize_activity(intervals, quiet_s).withColumns(request_cols),
            label,
            range_filter,
        )

    return start(deliveries, run, refetches_table, write_batch)


def track_fetch_lag(
    deliveries: DataFrame,
    fetches: DataFrame,
    channels: ChannelLoader,
    run: Run,
    within_s: int = 600,
) -> StreamJob:
    """Maintain one row per 'exists' notification in `lags`, matched to the next fetch within `within_s`.

    `fetches` is a stream of successful reads with `call_id`, `resource_id` and `sent_at`. Either side of the
    join may arrive first, so both are stored in `timeline`. Each micro-batch is matched against only the
    time range and resources it can affect.
    """
    spark = deliveries.sparkSession
    timeline_table = Table(spark, f"{run.output}/timeline", clustered_by="micros")
    lags_table = MergedTable(spark, f"{run.output}/lags", rules.EARLIEST_FETCH_MERGE)
    notifications = rules.filter_well_formed(deliveries).where("state = 'exists'")
    change_events = notifications.selectExpr(
        "channel_id", "delivery_id", "resource_id", "received_at AS at"
    )
    fetch_events = fetches.where("resource_id IS NOT NULL").selectExpr(
        "call_id", "resource_id", "sent_at AS at"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        known_channels = channels().select("channel_id", lit(True).alias("is_known"))
        valid_df = lookup_join(batch_df, known_channels, ["channel_id"]).where(
            "is_known OR call_id IS NOT NULL"
        )
        has_history = timeline_table.exists()
        candidate_events = new_events = timeline_table.append(
            valid_df.drop("channel_id", "is_known"), label
        )
        if has_history:
            events_in_range = timeline_table.read().where(
                build_time_range_filter(new_events, "micros", margin_s=within_s)
            )
            candidate_events = lookup_join(
                events_in_range,
                new_events.select("resource_id").distinct(),
                ["resource_id"],
                "left_semi",
            )
        lags_table.upsert(rules.match_fetches(candidate_events, within_s), label)

    events = change_events.unionByName(fetch_events, allowMissingColumns=True)
    return start(
        events.withColumn("micros", times.epoch_micros("at")),
        run,
        lags_table,
        write_batch,
    )
