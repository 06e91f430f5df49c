"""Upload, download and reassemble media objects in bulk."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from restframe.functions import mime, replies, text, uris
from restframe.operators import downloads, requests, uploads
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.reduce import max_row_per_key
from restframe.plans.waves import in_waves
from restframe.protocol import DEFAULT_CHUNK_BYTES
from restframe.sources import media, retrying
from restframe.sources.files import write_files
from restframe.sources.store import Table, publish, run_concurrently
from restframe.sources.transport import Transport


def build_media_requests(
    calls: DataFrame,
    methods: DataFrame,
    output: str,
    headers: Mapping[str, str] | None = None,
    resumable: bool = False,
) -> list[DataFrame]:
    """Write and return `downloads` and `uploads`, with all arguments, for queued calls whose methods support them.

    `headers` are added to the download requests. With `resumable`, the upload requests open resumable sessions.
    """
    bound = requests.bind_methods(calls, methods)
    download_requests = requests.build_download_requests(bound, headers)
    upload_calls = requests.build_upload_calls(bound, resumable)
    return publish(output, downloads=download_requests, uploads=upload_calls)


def _build_retry_predicate(
    transport: Transport, retry_rate_limits: bool
) -> media.RetryPredicate:
    """Select the retry predicate. Transfer logs omit error reasons, so a replayed 403 is never retried."""
    return (
        media.is_transient_or_throttled
        if retry_rate_limits and transport.is_live
        else retrying.is_transient
    )


def upload_media(
    objects: DataFrame,
    methods: DataFrame,
    transport: Transport,
    output: str,
    retries: float = 3,
    waves: int = 1,
    retry_rate_limits: bool = True,
) -> DataFrame:
    """Validate objects, upload the valid ones, and return each object's `outcome`, `requests` and `sent_bytes`.

    A missing MIME type is inferred from the file name. Rejected objects are written to `quarantine` with a reason,
    as are objects whose URI is missing an argument. Every exchange is appended to `transfer_log` in `waves`, and
    each session is persisted before any data is sent to it. A rerun resumes unfinished uploads from their
    sessions, including those interrupted by expired credentials or rate limiting, and skips the rest.
    The outcome is 'rejected', 'pending', 'unfinished', 'failed' or 'done'.
    """
    spark = objects.sparkSession
    log = Table(spark, f"{output}/transfer_log")
    with_mime_type = objects.withColumn(
        "mime_type", coalesce("mime_type", mime.guess_type("file_name"))
    )
    with_policy = uploads.with_upload_policy(with_mime_type, methods)
    is_missing_argument = uploads.initial_upload_uri(with_policy).rlike(
        uris.VARIABLE_PATTERN
    ) & lit(transport.is_live)
    request_error = when(~uploads.has_valid_chunk_size(), "bad_chunk_size").when(
        is_missing_argument, "missing_argument"
    )
    reason = coalesce(uploads.policy_violation(col("mime_type")), request_error)
    validated = with_policy.withColumns(
        {"reason": reason, "upload_mode": uploads.upload_mode()}
    )
    is_retryable = _build_retry_predicate(transport, retry_rate_limits)

    def run_validation() -> DataFrame:
        results = materialize(
            validated.select(
                "object_id",
                "method_id",
                "file_name",
                "upload_mode",
                "size_bytes",
                "reason",
            )
        )
        publish(output, quarantine=results.where("reason IS NOT NULL"))
        return results

    def run_uploads() -> None:
        upload = partial(
            media.upload, transport=transport, retries=retries, may_pass=is_retryable
        )
        for pending in in_waves(
            _get_pending_uploads(
                validated.where("reason IS NULL"), log, transport.is_live
            ),
            "object_id",
            waves,
        ):
            if transport.is_live:
                session_log = log.append(
                    upload(
                        pending.where("resumable AND session_uri IS NULL"),
                        until_session=True,
                    )
                )
                pending = _attach_new_sessions(pending, session_log)
            log.append(upload(pending))

    validation_results, _ = run_concurrently(spark, run_validation, run_uploads)
    return validation_results.join(
        uploads.get_upload_outcomes(log.read()), "object_id", "left"
    ).selectExpr(
        "object_id",
        "upload_mode",
        "size_bytes",
        "coalesce(outcome, if(reason IS NULL, 'pending', 'rejected')) AS outcome",
        "zeroifnull(requests) AS requests",
        "zeroifnull(sent_bytes) AS sent_bytes",
    )


def _get_pending_uploads(
    valid_objects: DataFrame, log: Table, resume_blocked: bool
) -> DataFrame:
    """Return the objects still to be uploaded, with their next `step_no` and any stored `session_uri`."""
    valid_objects = valid_objects.withColumn("is_new", lit(False))
    if not log.exists():
        return valid_objects.withColumns(
            {"step_no": lit(0), "session_uri": lit(None).cast("string")}
        )
    # Authentication and rate limit errors are unrelated to the object, so treat them as missing responses.
    is_blocked = ((col("status") == 401) | replies.is_throttled()) & lit(resume_blocked)
    log_entries = log.read().withColumnRenamed("reply_body", "body")
    steps = log_entries.withColumn("status", when(~is_blocked, col("status")))
    history = uploads.get_upload_states(steps).join(
        uploads.get_upload_outcomes(steps), "object_id"
    )
    pending = valid_objects.join(history, "object_id", "left").where(
        "outcome IS NULL OR outcome = 'unfinished'"
    )
    return pending.select(
        *valid_objects.columns,
        zeroifnull(col("last_step") + 1).alias("step_no"),
        "session_uri",
    )


def _attach_new_sessions(pending: DataFrame, session_log: DataFrame) -> DataFrame:
    """Join newly opened sessions to pending uploads, dropping resumable uploads that still have no session."""
    active = uploads.get_upload_states(session_log).where("state = 'active'")
    joined = pending.join(
        active.selectExpr("object_id", "session_uri AS new_session", "last_step"),
        "object_id",
        "left",
    )
    updates = {
        "is_new": col("new_session").isNotNull(),
        "session_uri": coalesce("new_session", "session_uri"),
        "step_no": coalesce(col("last_step") + 1, "step_no"),
    }
    return joined.withColumns(updates).where("NOT resumable OR session_uri IS NOT NULL")


def download_media(
    download_requests: DataFrame,
    transport: Transport,
    output: str,
    chunk_size: int = DEFAULT_CHUNK_BYTES,
    retries: float = 3,
    waves: int = 1,
    retry_rate_limits: bool = True,
    subfolders: int = 256,
) -> DataFrame:
    """Download objects (download_id, uri, and optionally verb and headers) to files under `objects`.

    Responses are appended to `chunks` in `waves`. Once a service reports an object's size, the remaining bytes
    are fetched in parallel and appended to `ranges`. Files are named by id and sharded across `subfolders`.
    A rerun requests only the missing bytes. Returns each download's `state` ('done', 'partial' or 'failed'),
    `held_bytes`, `total_bytes`, `fraction`, and its `path` and `sha256` if done.
    """
    spark = download_requests.sparkSession
    is_retryable = _build_retry_predicate(transport, retry_rate_limits)
    chunks, ranges, files_table = (
        Table(spark, f"{output}/{name}") for name in ("chunks", "ranges", "files")
    )
    initial = download_requests.selectExpr(
        *(
            "download_id",
            "uri",
            "-1 AS step_no",
            "int(NULL) AS status",
            "'partial' AS state",
        ),
        *("0L AS held_bytes", "bigint(NULL) AS total_bytes"),
    )
    optional_cols = [
        name for name in ("verb", "headers") if name in download_requests.columns
    ]

    def get_chunk_progress() -> DataFrame:
        """Return each download's latest progress according to the `chunks` table."""
        latest = initial
        if chunks.exists():
            latest = max_row_per_key(
                initial.union(chunks.read().select(*initial.columns)),
                ["download_id"],
                "step_no",
            )
        return (
            latest.join(
                download_requests.select("download_id", *optional_cols),
                "download_id",
                "left",
            )
            if optional_cols
            else latest
        )

    is_pending = (col("state") == "partial") | (
        (col("status") == 401) & lit(transport.is_live)
    )
    for wave in in_waves(
        get_chunk_progress()
        .where(is_pending)
        .withColumn("step_no", col("step_no") + 1),
        "download_id",
        waves,
    ):
        chunks.append(
            media.download(
                wave,
                transport,
                chunk_size,
                retries,
                is_retryable,
                until_sized=transport.is_live,
            )
        )

    # Keep the row that completes a download even if it has no content, so empty objects still produce a file.
    content_chunks = chunks.read().where("content IS NOT NULL OR state = 'done'")
    progress = get_chunk_progress()
    blocks = content_chunks.selectExpr(
        "download_id", "first_byte", "coalesce(content, X'') AS content"
    )
    if transport.is_live:
        incomplete = progress.where("state = 'partial' AND held_bytes < total_bytes")
        sizes = incomplete.selectExpr(
            "download_id", "total_bytes AS total", "uri AS fetch_uri", *optional_cols
        )
        pending_ranges = _get_pending_ranges(
            incomplete.selectExpr("download_id", "0L", "held_bytes"),
            sizes,
            ranges,
            chunk_size,
        )
        for wave in in_waves(pending_ranges, "range_id", waves):
            ranges.append(
                media.fetch_ranges(
                    wave, transport, retries, is_retryable, ask_for_rest=True
                )
            )
        progress = _update_download_progress(progress, ranges.read())
        blocks = blocks.union(
            ranges.read().where("content IS NOT NULL").select(*blocks.columns)
        )

    file_name = col("download_id").cast("string").alias("name")
    unwritten = progress.where("state = 'done'").select(file_name)
    if files_table.exists():
        unwritten = unwritten.join(files_table.read(), "name", "left_anti")
    new_blocks = lookup_join(
        blocks.select(file_name, "first_byte", "content"),
        unwritten,
        ["name"],
        "left_semi",
    )
    files_table.append(write_files(new_blocks, f"{output}/objects", subfolders))

    files = files_table.read().selectExpr(
        "bigint(name) AS download_id", "path", "sha256"
    )
    fraction = zeroifnull(try_divide("held_bytes", "total_bytes")).alias("fraction")
    report = progress.join(files, "download_id", "left")
    return report.select(
        "download_id", "state", "held_bytes", "total_bytes", fraction, "sha256", "path"
    )


def _get_pending_ranges(
    downloaded: DataFrame, sizes: DataFrame, ranges_table: Table, chunk_size: int
) -> DataFrame:
    """Return the byte ranges not covered by `downloaded` (download id, first byte, end) or by `ranges_table`."""
    covered_ranges = downloaded.toDF("download_id", "first_byte", "end")
    if ranges_table.exists():
        covered_ranges = covered_ranges.union(
            ranges_table.read().select(*covered_ranges.columns)
        )
    return downloads.find_range_gaps(covered_ranges, sizes, chunk_size).withColumn(
        "range_id", downloads.range_id()
    )


def _update_download_progress(
    progress: DataFrame, fetched_ranges: DataFrame
) -> DataFrame:
    totals = fetched_ranges.groupBy("download_id").agg(
        F.sum(col("end") - col("first_byte")).alias("added"),
        bool_or(col("problem").isin("refused", "size_changed")).alias("was_refused"),
    )
    downloaded_bytes = col("held_bytes") + zeroifnull("added")
    is_complete = col("added").isNotNull() & (downloaded_bytes == col("total_bytes"))
    state = (
        when(is_complete, "done")
        .when(col("was_refused"), "failed")
        .otherwise(col("state"))
    )
    return progress.join(totals, "download_id", "left").withColumns(
        {"state": state, "held_bytes": downloaded_bytes}
    )


def assemble_media(
    log: DataFrame, output: str, block_bytes: int = downloads.BLOCK_BYTES
) -> DataFrame:
    """Reassemble objects from downloaded chunks and write the complete ones to the `objects` table.

    Each object is stored as consecutive blocks (first_byte, content), so an object of up to `block_bytes` is a
    single row. Returns each download's chunk count, size, coverage, and its checksum if it is `complete`.
    """
    sizes = materialize(downloads.get_download_sizes(log))
    blocks = materialize(downloads.assemble_blocks(log, sizes, block_bytes))
    coverage = blocks.groupBy("download_id").agg(
        F.sum("covered").alias("covered_bytes")
    )
    report = sizes.join(coverage, "download_id", "left").fillna(0, ["covered_bytes"])
    report = report.withColumn("complete", expr("covered_bytes <=> total_bytes"))

    completed = report.where("complete").select("download_id", "total_bytes")
    empty_blocks = completed.where("total_bytes = 0").selectExpr(
        "*", "0L AS first_byte", "X'' AS content"
    )
    content_blocks = lookup_join(
        blocks.drop("covered"), completed, ["download_id"], "inner"
    )
    (objects,) = publish(output, objects=content_blocks.unionByName(empty_blocks))
    return report.join(downloads.compute_checksums(objects), "download_id", "left")


def fetch_missing_ranges(
    log: DataFrame,
    transport: Transport,
    output: str,
    chunk_size: int = DEFAULT_CHUNK_BYTES,
    retries: int = 3,
    waves: int = 1,
) -> DataFrame:
    """Fetch the byte ranges missing from a download log and write newly completed downloads to the `objects` table.

    Each range of up to `chunk_size` is a separate request, so even a single large object is fetched by
    many tasks. Responses are appended to `ranges` in `waves`, and a rerun requests only the remaining gaps,
    which are listed in `missing` with a `reason`. Returns each incomplete download's `total_bytes`,
    `n_ranges` (ranges missing from the log), `n_replies`, `missing_bytes` and, if that is 0, `sha256`.
    """
    ranges_table = Table(log.sparkSession, f"{output}/ranges")
    logged_ranges = materialize(downloads.get_downloaded_ranges(log))
    downloaded = logged_ranges.select("download_id", "first_byte", "end")
    sizes = downloads.get_latest_sizes(logged_ranges)
    pending_ranges = materialize(
        _get_pending_ranges(downloaded, sizes, ranges_table, chunk_size)
    )
    log_gaps = (
        downloads.find_range_gaps(downloaded, sizes, chunk_size)
        if ranges_table.exists()
        else pending_ranges
    )
    responses = [
        ranges_table.append(
            media.fetch_ranges(
                wave, transport, retries, media.is_transient_or_throttled
            )
        )
        for wave in in_waves(pending_ranges, "range_id", waves)
    ]

    gap_totals = log_gaps.groupBy("download_id", col("total").alias("total_bytes")).agg(
        count("*").alias("n_ranges"),
        F.sum(col("last_byte") - col("first_byte") + 1).alias("lacked"),
    )
    fetched_totals = (
        ranges_table.read()
        .groupBy("download_id")
        .agg(
            count("*").alias("n_replies"),
            F.sum(col("end") - col("first_byte")).alias("filled"),
        )
    )
    totals = gap_totals.join(fetched_totals, "download_id", "left").fillna(
        0, ["n_replies", "filled"]
    )
    report = materialize(
        totals.withColumn("missing_bytes", col("lacked") - col("filled")).drop(
            "lacked", "filled"
        )
    )
    assembled, _ = run_concurrently(
        log.sparkSession,
        lambda: assemble_media(
            _build_completed_log(
                log, ranges_table.read(), report.where("missing_bytes = 0")
            ),
            output,
        ),
        lambda: publish(
            output,
            missing=_get_remaining_gaps(
                pending_ranges, reduce(DataFrame.union, responses)
            ),
        ),
    )
    return report.join(assembled.select("download_id", "sha256"), "download_id", "left")


def _build_completed_log(
    log: DataFrame, fetched_ranges: DataFrame, completed: DataFrame
) -> DataFrame:
    """Filter the log to `completed` downloads and append their fetched ranges, which never overlap other chunks."""
    fetched_chunks = lookup_join(
        fetched_ranges.where("content IS NOT NULL"), completed, ["download_id"], "inner"
    ).select(
        "download_id",
        lit(-1).alias("step_no"),
        lit(206).alias("status"),
        text.join(
            col("first_byte"), "-", col("end") - 1, "/", col("total_bytes")
        ).alias("content_range"),
        col("content").alias("payload"),
    )
    return lookup_join(log, completed, ["download_id"], "left_semi").unionByName(
        fetched_chunks, allowMissingColumns=True
    )


def _get_remaining_gaps(requested_ranges: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the gaps before and after the bytes in each range's latest response, with its failure reason."""
    join_keys = ["download_id", "asked_from", "asked_to"]
    latest = max_row_per_key(responses.drop("content"), join_keys, "attempt")
    outcomes = (
        requested_ranges.select("download_id", "first_byte", "last_byte")
        .toDF(*join_keys)
        .join(latest, join_keys, "left")
    )
    gaps_expr = """inline(array(
        named_struct('first_byte', asked_from, 'last_byte', coalesce(first_byte - 1, asked_to)),
        named_struct('first_byte', end, 'last_byte', asked_to)))"""
    gaps = outcomes.selectExpr(
        "download_id", gaps_expr, "coalesce(problem, 'unanswered') AS reason", "status"
    )
    return gaps.where("first_byte <= last_byte")
