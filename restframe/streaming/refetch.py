"""Streaming job that keeps copies of watched resources in sync by refetching them on notification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from restframe.functions import json_values as J
from restframe.functions import text, uris
from restframe.functions.arrays import with_pushdown_barrier
from restframe.operators import notifications as rules
from restframe.operators.notifications import FILE_KEYS
from restframe.operators.requests import json_headers
from restframe.plans.lineage import materialize
from restframe.plans.reduce import max_row_per_key
from restframe.sources.calls import send_requests
from restframe.sources.descriptions import Method
from restframe.sources.store import KeyedTable, MergedTable, Table
from restframe.sources.transport import Transport
from restframe.streaming.notifications import ChannelLoader
from restframe.streaming.runner import Run, StreamJob, build_value_range_filter, start

_IS_FINAL_STATE = "state IN ('current', 'deleted')"
# Context passed to the transport with each request. Needed to replay the response recorded at that time.
_CONTEXT_COLUMNS = ("file_id", "notified_at")


def refetch_on_notification(
    deliveries: DataFrame,
    channels: ChannelLoader,
    get: Method,
    transport: Transport,
    run: Run,
    retries: int = 0,
) -> StreamJob:
    """Fetch notified files with the API method `get` and upsert one row per account and file into `documents`.

    A file's latest notification is chosen by message number within a channel and by arrival time across channels,
    so late or duplicate deliveries trigger no fetch. Each file is fetched at most once per micro-batch.
    `state` is 'current' (with `doc`, `etag` and `revision`), 'deleted' (after a deletion notification or a 404),
    'undecodable' or 'pending'. Files in the last two states stay in `due` and are retried every micro-batch.
    """
    spark = deliveries.sparkSession
    messages_table = MergedTable(
        spark,
        f"{run.output}/messages",
        rules.LATEST_MESSAGE_MERGE,
        clustered_by="file_id",
    )
    documents_table = KeyedTable(
        spark, f"{run.output}/documents", FILE_KEYS, clustered_by="file_id"
    )
    responses_table = Table(spark, f"{run.output}/responses")
    retry_table = Table(spark, f"{run.output}/due")

    def find_stale_files(new_messages: DataFrame) -> DataFrame:
        """Return the latest notification per notified or retried file, unless it already led to a final state."""
        if not retry_table.exists():
            return _get_latest_file_messages(new_messages)
        file_keys = materialize(
            new_messages.select(*FILE_KEYS).union(retry_table.read()).distinct()
        )
        range_filter = build_value_range_filter(file_keys, "file_id")
        finalized_docs = documents_table.read(file_keys, range_filter).where(
            _IS_FINAL_STATE
        )
        return _get_latest_file_messages(
            messages_table.read(file_keys, range_filter)
        ).join(finalized_docs, [*FILE_KEYS, "delivery_id"], "left_anti")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        stale_files = materialize(
            find_stale_files(
                messages_table.upsert(
                    rules.extract_file_messages(batch_df, channels()), label
                )
            )
        )
        if (responses := responses_table.written_under(label)) is None:
            requests = _build_read_requests(stale_files.where("is_present"), get)
            responses = responses_table.append(
                send_requests(
                    requests, "delivery_id", transport, retries, _CONTEXT_COLUMNS
                ),
                label,
            )
        written_df = documents_table.upsert(
            _build_documents(stale_files, responses), label
        )
        retry_table.replace(
            written_df.where(f"NOT {_IS_FINAL_STATE}").select(*FILE_KEYS)
        )

    return start(deliveries, run, documents_table, write_batch)


def _get_latest_file_messages(messages: DataFrame) -> DataFrame:
    return max_row_per_key(
        messages.drop(*rules.MESSAGE_KEYS), FILE_KEYS, "notified_at", "delivery_id"
    )


def _build_read_requests(files: DataFrame, get: Method) -> DataFrame:
    """Build a request per file, substituting `file_id` for every variable in the method's URL template."""
    null_body = lit(None).cast("string")
    uri = get.address(
        dict.fromkeys(uris.template_variables(get.url_template), col("file_id"))
    )
    request_cols = {
        "verb": lit(get.verb),
        "uri": uri,
        "headers": json_headers(null_body),
        "body": null_body,
    }
    return files.withColumns(request_cols | {"first_attempt": lit(0)})


def _build_documents(stale_files: DataFrame, responses: DataFrame) -> DataFrame:
    etag = col("headers")["etag"].alias("etag")
    doc = text.from_utf8("body").alias("doc")
    latest_responses = max_row_per_key(
        responses.select("delivery_id", "attempt", "status", etag, doc),
        ["delivery_id"],
        "attempt",
    )
    parsed_doc = with_pushdown_barrier(
        when(col("status") == 200, J.parse_object("doc", col("file_id")))
    )
    state_sql = """
        CASE WHEN NOT is_present OR status = 404 THEN 'deleted' WHEN value IS NOT NULL THEN 'current'
             WHEN status = 200 THEN 'undecodable' ELSE 'pending' END"""
    is_current = col("value").isNotNull()
    return (
        stale_files.join(latest_responses, "delivery_id", "left")
        .withColumn("value", parsed_doc)
        .select(
            *FILE_KEYS,
            "notified_at",
            expr(state_sql).alias("state"),
            when(is_current, col("etag")).alias("etag"),
            J.integer("value", "revision").alias("revision"),
            when(is_current, col("doc")).alias("doc"),
            "delivery_id",
        )
    )
