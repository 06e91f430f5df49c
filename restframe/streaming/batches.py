"""Streaming jobs that batch queued write calls into an outbox and record the responses in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from restframe.operators import batching
from restframe.operators import requests as building
from restframe.plans.reduce import MergeSpec
from restframe.protocol import WRITE_VERBS
from restframe.sources.store import MergedTable, Table, run_concurrently
from restframe.streaming.runner import Run, StreamJob, start


def drain_write_queue(calls: DataFrame, methods: DataFrame, run: Run) -> StreamJob:
    """Group unbatched write calls into batches, appending each call once to `members` and each batch to `outbox`."""
    spark = calls.sparkSession
    members_table = Table(spark, f"{run.output}/members")
    outbox_table = Table(spark, f"{run.output}/outbox")
    write_methods = methods.where(col("verb").isin(*WRITE_VERBS))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        requests = building.build_requests(
            building.bind_methods(batch_df, write_methods)
        )
        members = members_table.append(
            batching.pack_requests(requests, run=label), label
        )
        outbox_table.append(batching.build_batch_requests(members), label)

    unbatched_calls = calls.where("batch_id IS NULL").withColumn(
        "request_id", col("call_id").cast("string")
    )
    return start(unbatched_calls, run, members_table, write_batch)


def track_batch_outcomes(replies: DataFrame, run: Run) -> StreamJob:
    """Upsert the latest response for each request into `ledger` from a stream of batch replies.

    A retry's response takes precedence regardless of arrival order. `outcome` is 'ok', 'error', or 'resend'
    for a 401 that has not been retried. Replies that cannot be split into parts go to `quarantine`.
    """
    spark = replies.sparkSession
    ledger_table = MergedTable(
        spark,
        f"{run.output}/ledger",
        MergeSpec(batching.ANSWER_KEYS, highest=["round_no", "part_no"]),
    )
    quarantine_table = MergedTable(
        spark,
        f"{run.output}/quarantine",
        MergeSpec(batching.REPLY_KEYS, lowest=["received_at"]),
    )
    outcome_sql = "CASE WHEN status < 300 THEN 'ok' WHEN status = 401 AND round_no = 1 THEN 'resend' ELSE 'error' END"

    def write_batch(batch_df: DataFrame, label: str) -> None:
        responses = (
            batching.well_formed_parts(batch_df)
            .drop("phrase", "part_body")
            .withColumn("outcome", expr(outcome_sql))
        )
        rejected_df = batch_df.withColumn(
            "reason", batching.reply_failure_reason()
        ).where("reason IS NOT NULL")
        run_concurrently(
            spark,
            lambda: ledger_table.upsert(responses, label),
            lambda: quarantine_table.upsert(rejected_df, label),
        )

    return start(replies, run, ledger_table, write_batch)
