"""Queries that run each streaming job over a table until all available data is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from restframe.operators.notifications import (
    NOTIFICATION_FIELDS,
    MESSAGE_KEYS,
    RESOURCE_KEYS,
)
from restframe.operators.snapshots import side_of
from restframe.plans.lineage import new_scratch_dir
from restframe.queries.common import (
    DEPOT_URL,
    build_object_schema,
    filter_by_methods,
    load_pinned_methods,
)
from restframe.sources import recordings
from restframe.sources.descriptions import Method, find_methods
from restframe.sources.tables import load, load_stream
from restframe.streaming import batches, changes, monitors, notifications, refetch
from restframe.streaming.runner import Run

LIST_CHANGES = "depot.changes.list"
GET_FILE = Method("depot.files.get", DEPOT_URL + "files/{fileId}")


def _new_run(spark: SparkSession) -> Run:
    scratch_dir = new_scratch_dir(spark, "stream")
    return Run(output=f"{scratch_dir}/output", progress=f"{scratch_dir}/progress")


def _webhook_job_args(spark: SparkSession, data_dir: str) -> dict:
    """Build the keyword arguments shared by all webhook delivery jobs."""
    return {
        "deliveries": load_stream(spark, data_dir, "hook_deliveries"),
        "channels": partial(load, spark, data_dir, "watch_channels"),
        "run": _new_run(spark),
    }


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each webhook delivery into a notification or a rejected record."""
    job = notifications.parse_notifications(**_webhook_job_args(spark, data_dir))
    return job.result().select("delivery_id", "verdict", *NOTIFICATION_FIELDS)


def ingest_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one validated notification per message, regardless of late or duplicate deliveries."""
    return notifications.ingest_notifications(
        **_webhook_job_args(spark, data_dir)
    ).result()


def dedup_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each message is emitted with a one-hour deduplication window."""
    deduplicated = notifications.deduplicate_notifications(
        **_webhook_job_args(spark, data_dir), memory_s=3600
    ).result()
    return deduplicated.groupBy(*MESSAGE_KEYS).agg(count("*").alias("times_passed"))


def resource_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watched resource currently exists."""
    states = notifications.track_resource_states(
        **_webhook_job_args(spark, data_dir)
    ).result()
    return states.selectExpr(
        *RESOURCE_KEYS,
        "message_number",
        "resource_id",
        "state = 'exists' AS is_present",
    )


def debounce_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule one refetch per burst of notifications for a resource."""
    refetches = notifications.debounce_refetches(
        **_webhook_job_args(spark, data_dir), quiet_s=300
    ).result()
    return refetches.select(
        "resource_uri", "first_at", "last_at", "n_notifications", "refetch_at"
    )


def notification_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each change notification to a fetch within ten minutes, if any, and report the lag."""
    fetches = filter_by_methods(
        load_stream(spark, data_dir, "call_attempts"), GET_FILE.method_id
    ).where("status = 200")
    job = notifications.track_fetch_lag(
        **_webhook_job_args(spark, data_dir), fetches=fetches, within_s=600
    )
    return job.result().drop("fetched_at")


def refetch_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's copy of every notified file, refetched after its last notification or marked deleted."""
    transport = recordings.replay_next_reads(
        load(spark, data_dir, "call_attempts"), GET_FILE.method_id
    )
    job = refetch.refetch_on_notification(
        **_webhook_job_args(spark, data_dir), get=GET_FILE, transport=transport
    )
    return job.result().drop("delivery_id")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entries from each change feed."""
    recorded_pages = filter_by_methods(
        load(spark, data_dir, "page_fetches"), LIST_CHANGES
    )
    (method,) = find_methods(load(spark, data_dir, "pinned_services"), LIST_CHANGES)
    feeds = recordings.get_recorded_scans(recorded_pages)
    transport = recordings.replay_scans(recorded_pages)
    job = changes.read_changes(feeds, method, transport, _new_run(spark))
    return job.result().selectExpr(
        "scan_id",
        "page_no",
        "item_pos",
        "item.changeId AS change_id",
        "item.fileId AS file_id",
        "item.removed IS TRUE AS removed",
        "item.file.revision",
    )


def mirror_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feeds into the base snapshots and return the files that are not deleted."""
    job = changes.mirror_changes(
        side_of(load(spark, data_dir, "file_snapshots"), "base"),
        filter_by_methods(load_stream(spark, data_dir, "page_fetches"), LIST_CHANGES),
        build_object_schema(revision="integer", name="string", starred="boolean"),
        _new_run(spark),
    )
    active_files = job.result().where("NOT removed")
    return active_files.selectExpr(
        "file_id",
        "change_id",
        "file.revision",
        "file.name AS file_name",
        "file.starred",
    )


def stream_write_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the write queue and return the batch assigned to each unbatched write."""
    queue = load_stream(spark, data_dir, "api_calls")
    job = batches.drain_write_queue(
        queue, load_pinned_methods(spark, data_dir), _new_run(spark)
    )
    return job.result().select(
        "call_id", "verb", "batch_uri", "request_id", "batch_key", "seq"
    )


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response that determines the outcome of each request in the batch replies."""
    job = batches.track_batch_outcomes(
        load_stream(spark, data_dir, "batch_replies"), _new_run(spark)
    )
    return job.result().select(
        "batch_id", "request_id", "round_no", "received_at", "status", "outcome"
    )


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error rate over one-hour windows sliding every 15 minutes."""
    return monitors.track_error_rates(
        load_stream(spark, data_dir, "call_attempts"), _new_run(spark)
    ).result()


def stream_stalled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an incomplete upload is idle for 15 minutes."""
    return monitors.alert_stalled_uploads(
        load_stream(spark, data_dir, "upload_log"), _new_run(spark)
    ).result()
