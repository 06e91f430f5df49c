"""Streaming monitors for request and upload logs. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, struct

from restframe.functions import times
from restframe.operators import traffic, uploads
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import lowest, with_preceding_aggregates
from restframe.sources.store import KeyedTable, MergedTable, Table
from restframe.streaming.runner import (
    Run,
    StreamJob,
    build_value_range_filter,
    max_timestamp_literal,
    build_time_range_filter,
    start,
)


def track_error_rates(
    attempts: DataFrame, run: Run, window_s: int = 3600, slide_s: int = 900
) -> StreamJob:
    """Maintain sliding-window attempt counts, failure counts and error rates per service in `windows`.

    Duplicates are dropped however late they arrive, so deduplication state is stored in a table, not in memory.
    A duplicate has the same timestamp as its original, so only the micro-batch's time range is scanned.
    """
    spark = attempts.sparkSession
    seen_table = Table(spark, f"{run.output}/seen_attempts", clustered_by="micros")
    windows_table = MergedTable(
        spark, f"{run.output}/windows", traffic.WINDOW_TOTALS_MERGE
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_attempts = batch_df.distinct()
        if seen_table.exists():
            new_attempts = new_attempts.join(
                seen_table.read().where(build_time_range_filter(batch_df, "micros")),
                ["call_id", "attempt"],
                "left_anti",
            )
        windows_table.append(
            traffic.compute_error_rates(
                seen_table.append(new_attempts, label), window_s, slide_s
            ),
            label,
        )

    micros = times.epoch_micros("sent_at").alias("micros")
    return start(
        attempts.select("call_id", "attempt", "method_id", "sent_at", "status", micros),
        run,
        windows_table,
        write_batch,
    )


def alert_stalled_uploads(
    upload_log: DataFrame, run: Run, timeout_s: int = 900
) -> StreamJob:
    """Maintain a row in `alerts` for each step after which an open upload was idle for more than `timeout_s`.

    Timeouts use event time (the maximum `sent_at`). `resumed_at` is set when the upload resumes, and an alert
    is retracted if a late row fills the gap. Each micro-batch reads `steps` only for the objects it contains.
    The `waiting` table stores the maximum event time and the open uploads that have not yet timed out.
    """
    spark = upload_log.sparkSession
    timeout = times.interval_seconds(timeout_s)
    steps_table = Table(spark, f"{run.output}/steps", clustered_by="object_id")
    alerts_table = KeyedTable(
        spark,
        f"{run.output}/alerts",
        ["object_id", "step_no"],
        clustered_by="object_id",
    )
    state_table = Table(spark, f"{run.output}/waiting")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        history = new_steps = steps_table.append(batch_df.distinct(), label)
        affected_keys = new_steps.select("object_id").distinct()
        range_filter = None
        previous_state = new_steps.limit(0)
        if state_table.exists():
            range_filter = build_value_range_filter(new_steps, "object_id")
            previous_state = state_table.read()
            history = lookup_join(
                steps_table.read().where(range_filter),
                affected_keys,
                ["object_id"],
                "left_semi",
            ).distinct()
        max_event_time = max_timestamp_literal(
            new_steps.unionByName(previous_state), "sent_at"
        )

        next_step = lowest(struct("step_no", "sent_at"))
        steps_with_next = with_preceding_aggregates(
            history, ["object_id"], [desc("step_no")], next=next_step
        )
        unaffected_state = previous_state.join(affected_keys, "object_id", "left_anti")
        is_stalled = col("sent_at") < coalesce("next.sent_at", max_event_time) - timeout
        open_steps = steps_with_next.unionByName(
            unaffected_state, allowMissingColumns=True
        ).where("is_open")
        alert_candidates = materialize(
            open_steps.where(is_stalled | col("next").isNull())
        )
        alerts = alert_candidates.where(is_stalled).selectExpr(
            "object_id",
            "step_no",
            "sent_at AS quiet_since",
            "next.sent_at AS resumed_at",
        )
        alerts_table.replace_groups(affected_keys, alerts, label, range_filter)
        # Event time is stored in a row with a null object_id. Write it last so a replay sees the previous state.
        event_time_df = alert_candidates.sparkSession.range(1).select(
            max_event_time.alias("sent_at")
        )
        state_table.replace(
            alert_candidates.where(~is_stalled)
            .drop("next")
            .unionByName(event_time_df, allowMissingColumns=True)
        )

    upload_steps = upload_log.select(
        "object_id",
        "step_no",
        "sent_at",
        uploads.is_upload_in_progress().alias("is_open"),
    )
    return start(upload_steps, run, alerts_table, write_batch)
