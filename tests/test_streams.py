"""Streaming jobs match their reference models despite out-of-order input, micro-batch splits and crashes."""

from datetime import timedelta
from functools import partial
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from restframe.operators import notifications as rules
from restframe.queries import streams as queries
from restframe.sources.store import Table
from restframe.sources.tables import load, load_stream, stream_table
from restframe.streaming import monitors, notifications
from restframe.streaming.runner import Run
from tests.models import streams as models
from tests.support.compare import assert_same_rows
from tests.support.tables import START, collect_sorted, write_table

STREAMED_TABLES = {
    "parse_notifications": ["hook_deliveries"],
    "ingest_notifications": ["hook_deliveries"],
    "resource_state": ["hook_deliveries"],
    "debounce_refetches": ["hook_deliveries"],
    "notification_fetch_lag": ["hook_deliveries", "call_attempts"],
    "refetch_on_notification": ["hook_deliveries"],
    "mirror_changes": ["page_fetches"],
    "stream_write_queue": ["api_calls"],
    "stream_batch_ledger": ["batch_replies"],
    "stream_error_rates": ["call_attempts"],
    "stream_stalled_uploads": ["upload_log"],
}


@pytest.fixture
def run(tmp_path, output):
    return Run(output, str(tmp_path / "progress"))


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure right after a micro-batch writes its first table."""

    def run_with_failure(job):
        def append_then_fail(table, rows, label=None, original_append=Table.append):
            result = original_append(table, rows, label)
            assert label == "snapshot", "crashed on purpose"
            return result

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patched.setattr(Table, "append", append_then_fail)
            job()

    return run_with_failure


def test_current_states_match_model_using_spark_state_store(spark, datasets, run):
    data_dir, emitted = datasets["awkward"].folder, []
    notifications_df = rules.get_valid_notifications(
        load_stream(spark, data_dir, "hook_deliveries"),
        load(spark, data_dir, "watch_channels"),
    )
    states_df = rules.get_current_states(notifications_df).select(
        *rules.RESOURCE_KEYS, "message_number"
    )
    writer = states_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: emitted.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=run.progress
    ).awaitTermination()
    assert_same_rows(
        emitted, (row[:3] for row in models.resource_state(datasets["awkward"]))
    )


def test_stalled_upload_is_detected_when_other_uploads_advance_event_time(
    spark, run, tmp_path, monkeypatch
):
    def process_step(object_id, step_no, seconds):
        row = {
            "object_id": object_id,
            "step_no": step_no,
            "sent_at": START + timedelta(seconds=seconds),
            "status": 308,
        }
        write_table(
            tmp_path / "upload_log.parquet" / f"{seconds}.parquet", "upload_log", [row]
        )
        return collect_sorted(
            queries.stream_stalled_uploads(spark, str(tmp_path)), "object_id", "step_no"
        )

    monkeypatch.setattr(queries, "_new_run", lambda _: run)
    assert process_step(1, 0, seconds=0) == process_step(2, 0, seconds=900) == []
    assert process_step(2, 1, seconds=901) == [(1, 0)]
    assert process_step(1, 1, seconds=500) == []


def make_delivery(delivery_id, minutes, message_number, resource="r", state="exists"):
    fields = {
        "Channel-ID": "channel-0",
        "Message-Number": str(message_number),
        "Resource-State": state,
    }
    all_fields = fields | {"Resource-URI": resource, "Resource-ID": resource}
    headers = [
        {"hdr": f"X-Hook-{name}", "val": value} for name, value in all_fields.items()
    ]
    return {
        "delivery_id": delivery_id,
        "received_at": START + timedelta(minutes=minutes),
        "headers": headers,
    }


@pytest.fixture
def hooks(spark, datasets, tmp_path):
    """Write a new file of deliveries and return the stream of all deliveries and a channel loader."""

    def append_deliveries(*deliveries):
        write_table(
            tmp_path / "landed" / f"{deliveries[0]['delivery_id']}.parquet",
            "hook_deliveries",
            deliveries,
        )
        load_channels = partial(
            load, spark, datasets["awkward"].folder, "watch_channels"
        )
        return (
            stream_table(spark, "hook_deliveries", str(tmp_path / "landed")),
            load_channels,
        )

    return append_deliveries


def test_deduplicates_redeliveries_across_restarts_until_state_expires(
    hooks, run, crash, stored
):
    def process_messages(minutes, *message_numbers):
        sources = hooks(
            *(
                make_delivery(minutes * 10 + n, minutes, number)
                for n, number in enumerate(message_numbers)
            )
        )
        deduplicated_df = notifications.deduplicate_notifications(
            *sources, run
        ).result()
        return (
            collect_sorted(deduplicated_df, "message_number"),
            stored("remembered").count(),
        )

    crash(partial(process_messages, 0, 1, 1, 2))
    assert process_messages(59, 1, 3) == ([1, 2, 3], 3)
    assert process_messages(300, 4) == ([1, 2, 3, 4], 1)
    assert process_messages(301, 1) == ([1, 1, 2, 3, 4], 2)
    # A first delivery is emitted even if it arrives hours late; its redelivery is still dropped.
    assert process_messages(10, 5) == process_messages(11, 5) == ([1, 1, 2, 3, 4, 5], 3)


@pytest.fixture
def rows_read_by(spark):
    """Run an action and count the input records its tasks read from files."""

    def iter_stages():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iter = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    def count_input_records(action):
        last_stage_id = next(iter_stages()).stageId()
        action()
        return sum(
            stage.inputRecords()
            for stage in takewhile(
                lambda stage: stage.stageId() > last_stage_id, iter_stages()
            )
        )

    return count_input_records


def test_debouncing_does_not_rescan_old_bursts(hooks, run, rows_read_by):
    notifications.debounce_refetches(
        *hooks(*(make_delivery(n, 10 * n, n) for n in range(5000))), run
    ).result()
    job = partial(
        notifications.debounce_refetches, *hooks(make_delivery(5000, 60_000, 5000)), run
    )
    assert 0 < rows_read_by(lambda: job().result()) < 1000


def test_stalled_upload_monitor_does_not_rescan_old_uploads(
    spark, run, rows_read_by, tmp_path
):
    def process_uploads(object_ids):
        rows = [
            {
                "object_id": n,
                "step_no": 0,
                "sent_at": START + timedelta(minutes=n),
                "status": 308,
            }
            for n in object_ids
        ]
        write_table(tmp_path / "log" / f"{object_ids[0]}.parquet", "upload_log", rows)
        return monitors.alert_stalled_uploads(
            stream_table(spark, "upload_log", str(tmp_path / "log")), run
        ).result()

    assert process_uploads(range(5000)).count() == 4984
    assert 0 < rows_read_by(lambda: process_uploads([5000])) < 1000
    assert process_uploads([5001]).count() == 4986
