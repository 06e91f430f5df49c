"""Pack requests into multipart batches and correlate reply parts with their calls.

`replies` has the columns of the `batch_replies` table and may contain exact duplicate rows.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    bool_or,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from restframe.functions import multipart, text
from restframe.functions.arrays import with_pushdown_barrier
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import with_row_index
from restframe.plans.reduce import top_n_per_key
from restframe.plans.tasks import Record, map_groups
from restframe.protocol import MAX_BATCH_CALLS

REPLY_KEYS = ["batch_id", "round_no"]
ANSWER_KEYS = ["batch_id", "request_id"]

_OUTCOME = """
    CASE WHEN first_usable IS NULL THEN 'unsent' WHEN NOT first_usable THEN 'batch_failed'
         WHEN answer IS NULL THEN 'missing' WHEN answer.status < 300 THEN 'ok' ELSE 'error' END"""


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int = MAX_BATCH_CALLS,
) -> DataFrame:
    """Split each key's ordered rows into batches of up to `size`. Adds zero-based `batch_no` and `seq`."""
    if not 0 < size <= MAX_BATCH_CALLS:
        raise ValueError(f"a batch holds 1 to {MAX_BATCH_CALLS} calls")
    indexed = with_row_index(df, keys, order_by, "_position")
    return indexed.selectExpr(
        *df.columns,
        f"_position div {size} AS batch_no",
        f"int(_position % {size}) AS seq",
    )


def pack_requests(
    requests: DataFrame, run: str = "", size: int = MAX_BATCH_CALLS
) -> DataFrame:
    """Batch requests by endpoint, in queue order. Adds `batch_no`, `seq` and a deterministic `batch_key`.

    Use different `run` values to avoid key collisions between runs.
    """
    batched = assign_batches(requests, ["batch_uri"], ["queued_at", "call_id"], size)
    return batched.withColumn(
        "batch_key", text.stable_uuid(lit(run), "batch_uri", "batch_no")
    )


def content_id() -> Column:
    return multipart.content_id(col("batch_key"), col("request_id"))


def build_batch_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """One multipart/mixed POST per `batch_key`, with its members as parts in `seq` order.

    Members have `batch_uri`, `request_id`, `verb`, `uri`, `headers` and `body`; one without a `uri` gets
    no part. Columns named in `kept` must be the same throughout a batch.
    """
    part = multipart.request_part(
        content_id(), *map(col, ("verb", "uri", "headers", "body"))
    )
    indexed_part = when(col("uri").isNotNull(), struct("seq", part.alias("text")))
    batches = (
        requests.withColumn("part", indexed_part)
        .groupBy("batch_key", *passthrough_cols)
        .agg(
            F.min("batch_uri").alias("uri"),
            sort_array(collect_list("part"))["text"].alias("parts"),
        )
    )
    boundary = col("boundary")
    content_type = text.join('multipart/mixed; boundary="', boundary, '"')
    return batches.withColumn(
        "boundary",
        with_pushdown_barrier(multipart.generate_boundary(array_join("parts", ""))),
    ).select(
        "batch_key",
        *passthrough_cols,
        array_size("parts").alias("n_calls"),
        lit("POST").alias("verb"),
        "uri",
        create_map(lit("content-type"), content_type).alias("headers"),
        multipart.mixed_body(col("parts"), boundary).alias("body"),
    )


def assign_request_ids(calls: DataFrame, size: int = MAX_BATCH_CALLS) -> DataFrame:
    """Admit calls into their caller-defined batches in `call_id` order and assign request ids.

    A call without a `request_id` gets the next unused number. The `verdict` is 'accepted',
    'duplicate_id' or 'batch_full'.

    Admission is sequential, but only a few calls can affect it. A batch is full by its `size`-th call
    without an id, and also by its `size`-th distinct explicit id. So at most 2 * `size` calls per batch
    are replayed, and all other verdicts are derived from the `call_id` that filled the batch.
    """

    def admit_calls(candidates: Iterator[Record]) -> Iterator[Record]:
        used_ids, counter = set(), 0
        for call in candidates:
            assigned_id = call["request_id"]
            if assigned_id is None:
                counter += 1
                while str(counter) in used_ids:
                    counter += 1
                assigned_id = str(counter)
            if assigned_id not in used_ids and len(used_ids) < size:
                yield {**call, "assigned_id": assigned_id, "seq": len(used_ids)}
                used_ids.add(assigned_id)

    batched = calls.where("batch_id IS NOT NULL").select(
        "call_id", "batch_id", "request_id"
    )
    first_occurrences = (
        batched.where("request_id IS NOT NULL")
        .groupBy(*ANSWER_KEYS)
        .agg(F.min("call_id").alias("call_id"))
    )
    deduplicated = first_occurrences.unionByName(batched.where("request_id IS NULL"))
    candidates = top_n_per_key(
        deduplicated, ["batch_id", col("request_id").isNull()], [asc("call_id")], size
    )
    schema = "call_id bigint, batch_id bigint, assigned_id string, seq int"
    accepted = materialize(
        map_groups(candidates, ["batch_id"], ["call_id"], admit_calls, schema)
    )
    full_batches = accepted.where(col("seq") == size - 1).select(
        "batch_id", col("call_id").alias("filled_by")
    )
    verdict = """
        CASE WHEN seq IS NOT NULL THEN 'accepted' WHEN call_id > filled_by THEN 'batch_full' ELSE 'duplicate_id' END"""
    return (
        lookup_join(batched, full_batches, ["batch_id"])
        .join(accepted.drop("batch_id"), "call_id", "left")
        .select(
            "call_id", "batch_id", expr(verdict).alias("verdict"), "assigned_id", "seq"
        )
    )


def reply_failure_reason() -> Column:
    """Return why a reply cannot be split into parts ('no_reply', 'http_error' or 'not_multipart'), or null."""
    return (
        when(col("status").isNull(), "no_reply")
        .when(col("status") >= 300, "http_error")
        .when(multipart.mixed_boundary(col("content_type")).isNull(), "not_multipart")
    )


def explode_reply_parts(replies: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Explode usable replies into one row per part: `part_no`, `request_id`, `status`, `phrase`, `part_body`."""
    passthrough_cols = batch_col, "round_no", "received_at"
    parts = multipart.split_parts(
        col("body"), multipart.mixed_boundary(col("content_type"))
    )
    exploded = replies.where(reply_failure_reason().isNull()).select(
        *passthrough_cols,
        posexplode(transform(parts, multipart.read_part)).alias("part_no", "part"),
    )
    return exploded.select(*passthrough_cols, "part_no", "part.*")


def well_formed_parts(replies: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    return explode_reply_parts(replies, batch_col).where(
        "request_id IS NOT NULL AND status IS NOT NULL"
    )


def correlate_round(
    calls: DataFrame, replies: DataFrame, batch_col: str = "batch_id"
) -> DataFrame:
    """Like `correlate_batches`, but for a single round of replies, matched to their calls on `batch_col`."""
    last_response = F.max(
        struct("part_no", "round_no", "status", "phrase", "part_body")
    ).alias("answer")
    responses = (
        well_formed_parts(replies, batch_col)
        .groupBy(batch_col, "request_id")
        .agg(last_response)
    )
    usable_flags = replies.groupBy(batch_col).agg(
        bool_or(reply_failure_reason().isNull()).alias("first_usable")
    )
    joined = lookup_join(
        lookup_join(calls, usable_flags, [batch_col]),
        responses,
        [batch_col, "request_id"],
    )
    return joined.select(
        *calls.columns, "answer.*", expr(_OUTCOME).alias("outcome")
    ).drop("part_no")


def join_reply_parts(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Join calls to their reply parts on `batch_id` and `request_id`, never by position.

    Adds `first` and `second`: the responses to the initial attempt and the retry, as struct(part_no,
    status, phrase, part_body). `first_usable` and `second_usable` indicate whether the batch received a usable
    reply in that round, and are null if no reply was recorded.
    """
    attempts = {"first": col("round_no") == 1, "second": col("round_no") == 2}
    response = struct("part_no", "status", "phrase", "part_body")
    responses = (
        well_formed_parts(replies)
        .groupBy(*ANSWER_KEYS)
        .agg(
            *(
                F.max(when(in_round, response)).alias(name)
                for name, in_round in attempts.items()
            )
        )
    )
    is_usable = reply_failure_reason().isNull()
    usable_flags = replies.groupBy("batch_id").agg(
        *(
            bool_or(when(in_round, is_usable)).alias(f"{name}_usable")
            for name, in_round in attempts.items()
        )
    )
    return lookup_join(
        lookup_join(calls, usable_flags, ["batch_id"]), responses, ANSWER_KEYS
    )


def unauthorized_calls(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Return calls whose first response was a 401, with their retry state. Only these calls are retried.

    Adds `state` ('due', 'unanswered', 'refused_again' or 'answered') and `second_status`.
    """
    state = """
        CASE WHEN second_usable IS NULL THEN 'due' WHEN second IS NULL THEN 'unanswered'
             WHEN second.status = 401 THEN 'refused_again' ELSE 'answered' END"""
    unauthorized = join_reply_parts(calls, replies).where("first.status = 401")
    return unauthorized.select(
        *calls.columns,
        expr(state).alias("state"),
        col("second.status").alias("second_status"),
    )


def correlate_batches(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each call's `outcome` and the `round_no`, `status`, `phrase` and `part_body` of its final response.

    A retry's response supersedes an initial 401. The outcome is 'ok' or 'error' if there is a response, and
    otherwise 'unsent', 'batch_failed' or 'missing'.
    """
    with_final_round = join_reply_parts(calls, replies).selectExpr(
        "*",
        "CASE WHEN first.status = 401 AND second IS NOT NULL THEN 2 WHEN first IS NOT NULL THEN 1 END AS round_no",
    )
    return with_final_round.withColumn(
        "answer", expr("if(round_no = 2, second, first)")
    ).select(
        *calls.columns,
        "round_no",
        "answer.status",
        "answer.phrase",
        "answer.part_body",
        expr(_OUTCOME).alias("outcome"),
    )
