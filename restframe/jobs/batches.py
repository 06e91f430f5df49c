"""Bulk writes: build batches, send them and record each call's outcome in a ledger."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    left,
    lit,
    sha2,
    when,
    xxhash64,
)

from restframe.functions import json_values as J
from restframe.functions import text, uris
from restframe.functions.arrays import let
from restframe.operators import batching, snapshots
from restframe.operators import requests as building
from restframe.operators.responses import parse_error_body
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import with_row_index
from restframe.plans.reduce import max_row_per_key
from restframe.plans.waves import in_waves
from restframe.protocol import MAX_BATCH_CALLS
from restframe.sources.calls import send_batches
from restframe.sources.descriptions import Method
from restframe.sources.store import KeyedTable, Table, publish, run_concurrently
from restframe.sources.transport import Transport


def pack_calls(
    calls: DataFrame, methods: DataFrame, output: str, size: int = MAX_BATCH_CALLS
) -> DataFrame:
    """Pack calls to known methods into the `batches` table and return each call's batch assignment."""
    requests = building.build_requests(building.bind_methods(calls, methods))
    # Sort only the keys. The full requests are built once, when the batches are assembled.
    packed = batching.pack_requests(
        requests.select("call_id", "queued_at", "batch_uri"), size=size
    )
    assignments = packed.withColumn("request_id", (col("seq") + 1).cast("string"))
    members = requests.select("call_id", "verb", "uri", "headers", "body").join(
        assignments, "call_id"
    )
    manifest = assignments.select(
        "call_id",
        "batch_uri",
        "batch_no",
        "request_id",
        batching.content_id().alias("content_id"),
    )
    stored_manifest, _ = publish(
        output,
        members=manifest,
        batches=batching.build_batch_requests(members, "batch_no"),
    )
    return stored_manifest


def _split_into_batches(
    calls: DataFrame, methods: DataFrame, by_endpoint: bool = True
) -> DataFrame:
    """Build requests for batched calls, adding `batch_key` and `seq`. Calls to unknown methods get a null `uri`.

    An input batch is split if it exceeds the size limit or, with `by_endpoint`, spans multiple services.
    """
    endpoint_hash = left(sha2("batch_uri", 256), lit(16)) if by_endpoint else lit(None)
    bound = building.bind_methods(calls, methods, "left").withColumn(
        "group", concat_ws(".", "batch_id", endpoint_hash)
    )
    oversized = materialize(
        bound.groupBy("group").count().where(col("count") > MAX_BATCH_CALLS)
    )
    batch_key = col("group")
    if not oversized.isEmpty():
        # Sort only the call ids in the few oversized batches.
        oversized_calls = lookup_join(
            bound.select("group", "call_id"), oversized, ["group"], "left_semi"
        )
        overflow = batching.assign_batches(
            oversized_calls, ["group"], ["call_id"]
        ).where("batch_no > 0")
        bound = bound.join(overflow.select("call_id", "batch_no"), "call_id", "left")
        batch_key = concat_ws(".", "group", "batch_no")
    return building.build_requests(
        bound.withColumns({"batch_key": batch_key, "seq": col("call_id")}),
        "batch_key",
        "seq",
    )


def write_collection(
    calls: DataFrame,
    methods: DataFrame,
    transport: Transport,
    output: str,
    retries: int = 0,
    waves: int = 1,
) -> DataFrame:
    """Send the calls that have a `batch_id` as batch requests and return the `ledger` of their outcomes.

    See `deliver_batches` for delivery semantics. Each service receives only its own calls from a batch.
    Batches over the size limit are split and listed in `oversized_batches`. Calls to unknown methods are
    skipped and listed in `unbuildable_calls`. A missing `request_id` is derived from `call_id`. Calls with
    duplicate ids share a response, so use `assign_request_ids` to reject them first.
    """
    batched, methods = calls.where("batch_id IS NOT NULL"), materialize(methods)
    calls_with_ids = batched.withColumn(
        "request_id", coalesce("request_id", text.join("call-", col("call_id")))
    )
    oversized = (
        batched.groupBy("batch_id")
        .agg(count("*").alias("n_calls"))
        .where(f"n_calls > {MAX_BATCH_CALLS}")
    )
    unmatched_calls = building.bind_methods(batched, methods, "left_anti")
    unbuildable = unmatched_calls.selectExpr(
        "call_id", "batch_id", "method_id", "'unknown_method' AS reason"
    )
    members, _ = run_concurrently(
        calls.sparkSession,
        lambda: materialize(
            _split_into_batches(calls_with_ids, methods, by_endpoint=transport.is_live)
        ),
        lambda: publish(
            output, oversized_batches=oversized, unbuildable_calls=unbuildable
        ),
    )
    return deliver_batches(members, "call_id", transport, output, retries, waves)


def deliver_batches(
    members: DataFrame,
    key: str,
    transport: Transport,
    output: str,
    retries: int = 0,
    waves: int = 1,
) -> DataFrame:
    """Send requests that have a `batch_key` and `seq`, and upsert their outcomes into `ledger` on `key`.

    The input can be the `requests` from `sync_snapshots` or the `members` of a drained write queue. Raw
    replies are appended to `replies` in `waves`, and a batch with a usable reply is never resent. Requests that
    return 401 are retried once with refreshed credentials. Failed requests are written to `failures` with their errors.

    With a live transport, each `batch_key` gets its own reply and requests without a `uri` remain 'unsent'.
    A recording has one reply per `batch_id`, which applies to all of that batch's calls.
    """
    spark = members.sparkSession
    replies = Table(spark, f"{output}/replies")
    ledger = KeyedTable(spark, f"{output}/ledger", [key])
    if "batch_id" not in members.columns:
        members = members.withColumn("batch_id", col("batch_key"))
    join_key = "batch_key" if transport.is_live else "batch_id"

    def send_round(calls: DataFrame, round_no: int) -> DataFrame:
        """Send the batches that have no usable reply in this round and return each call's outcome for the round."""

        def read_replies() -> DataFrame:
            return replies.read().where(col("round_no") == round_no)

        pending = calls.where("uri IS NOT NULL") if transport.is_live else calls
        if replies.exists():
            pending = lookup_join(
                pending,
                read_replies()
                .where(batching.reply_failure_reason().isNull())
                .select(join_key),
                [join_key],
                "left_anti",
            )
        for wave in in_waves(
            batching.build_batch_requests(pending, "batch_id"), join_key, waves
        ):
            replies.append(send_batches(wave, round_no, transport, retries))
        return batching.correlate_round(
            calls.select(key, "batch_key", *batching.ANSWER_KEYS),
            read_replies(),
            join_key,
        )

    outcomes = materialize(send_round(members, 1))
    if not (unauthorized := outcomes.where("status = 401")).isEmpty():
        retry_outcomes = send_round(
            members.join(unauthorized.select(key), key, "left_semi"), 2
        ).where("status IS NOT NULL")
        # Only unauthorized calls can have two responses. Deduplicate just those to avoid reshuffling the other bodies.
        latest_outcomes = max_row_per_key(
            unauthorized.unionByName(retry_outcomes), [key], "round_no"
        )
        outcomes = outcomes.where("status IS DISTINCT FROM 401").unionByName(
            latest_outcomes
        )

    body = col("part_body")
    outcome = col("outcome")
    result_id = when(
        outcome == "ok",
        let(J.parse_object(body), lambda result: J.string(result, "id")),
    )
    error = when(outcome == "error", parse_error_body(body, col("phrase")))
    ledger.upsert(
        outcomes.drop("batch_key").withColumns({"result_id": result_id, "error": error})
    )
    publish(output, failures=ledger.read().where("outcome NOT IN ('ok', 'unsent')"))
    return ledger.read()


def retry_unauthorized(
    calls: DataFrame, replies: DataFrame, methods: DataFrame, output: str
) -> DataFrame:
    """Write pending retries of unauthorized (401) calls to `batches` and return all unauthorized calls.

    Each row has `redo_pos` (its position among its batch's unauthorized calls), `state` and `second_status`.
    """
    unauthorized = batching.unauthorized_calls(
        calls.where("batch_id IS NOT NULL"), replies
    )
    indexed = with_row_index(unauthorized, ["batch_id"], ["call_id"])
    pending = (
        _split_into_batches(indexed.where("state = 'due'"), methods)
        .where("uri IS NOT NULL")
        .withColumn("round_no", lit(2))
    )
    publish(
        output, batches=batching.build_batch_requests(pending, "batch_id", "round_no")
    )
    return indexed.selectExpr(
        "call_id",
        "batch_id",
        "request_id",
        "int(position) AS redo_pos",
        "state",
        "second_status",
    )


def sync_snapshots(
    file_snapshots: DataFrame, collection_url: str, batch_uri: str, output: str
) -> DataFrame:
    """Build the minimal set of writes that turns the `base` snapshots into the `edited` ones.

    The writes are stored in `requests`, assigned to batches per account, and in `batches` in wire format.
    Request and batch ids are derived from content, so they are stable across reruns and change with new edits.
    Files with an unparseable snapshot are skipped and written to `quarantine`. Returns the requests together
    with the rejected files.
    """
    writes = materialize(snapshots.plan_writes(file_snapshots))
    action = col("action")
    url = concat_ws(
        "/", lit(collection_url), when(action != "insert", uris.path_encode("file_id"))
    )
    request_id = text.stable_uuid("file_id", "action", "body")
    batch_hash = bit_xor(xxhash64(request_id)).over(
        Window.partitionBy("account_id", "batch_no")
    )
    requests = batching.assign_batches(
        writes.where(action != "reject"), ["account_id"], ["file_id"]
    ).withColumns(
        {
            "request_id": request_id,
            "batch_key": text.stable_uuid(
                lit(batch_uri), "account_id", "batch_no", batch_hash
            ),
            "batch_uri": lit(batch_uri),
            "uri": when(action == "delete", url).otherwise(text.join(url, "?alt=json")),
            "headers": building.json_headers(col("body")),
        }
    )
    rejected = writes.where(action == "reject")
    quarantined = lookup_join(
        file_snapshots.where("side IN ('base', 'edited')"),
        rejected,
        ["file_id"],
        "left_semi",
    ).distinct()
    stored_requests, _, _ = publish(
        output,
        requests=requests,
        batches=batching.build_batch_requests(requests, "account_id", "batch_no"),
        quarantine=quarantined.withColumn(
            "is_readable", J.parse_object("doc").isNotNull()
        ),
    )
    return stored_requests.unionByName(rejected, allowMissingColumns=True)


def export_rows(
    df: DataFrame,
    key: str,
    method: Method,
    arguments: Mapping[str, Column],
    batch_uri: str,
    output: str,
) -> DataFrame:
    """Convert rows with a unique `key` and a JSON `body` into `batches` of calls to a single method.

    `arguments` supplies the method's path parameters. Rows missing one are written to `quarantine`. Returns all
    rows with `uri`, `request_id` and `batch_key`, which are null for quarantined rows. Batching is deterministic.
    """
    rows_with_uri = materialize(df.withColumn("uri", method.address(arguments)))
    assignments = batching.assign_batches(
        rows_with_uri.where("uri IS NOT NULL").select(key), [], [key]
    ).withColumns(
        {
            "request_id": col(key).cast("string"),
            "batch_key": text.join(f"{method.method_id}-", col("batch_no")),
        }
    )
    assigned_rows = rows_with_uri.join(assignments, key, "left")
    members = assigned_rows.where("batch_key IS NOT NULL").withColumns(
        {
            "batch_uri": lit(batch_uri),
            "verb": lit(method.verb),
            "headers": building.json_headers(col("body")),
        }
    )
    publish(
        output,
        batches=batching.build_batch_requests(members, "batch_no"),
        quarantine=rows_with_uri.where("uri IS NULL"),
    )
    return assigned_rows.drop("batch_no", "seq")
