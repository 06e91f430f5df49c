"""Transports that replay an application's logs, to rerun jobs offline or rebuild their outputs."""

from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bitwise_not,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    map_from_arrays,
    min_by,
    when,
)

from restframe.functions import times
from restframe.functions.arrays import ColumnOrName, to_column
from restframe.operators.downloads import range_header, range_id
from restframe.operators.paging import PAGE_KEYS, find_reachable_pages
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize
from restframe.plans.ordered import lowest, with_preceding_aggregates
from restframe.plans.reduce import max_row_per_key
from restframe.plans.tasks import Record
from restframe.protocol import PAGE_TOKEN_NAMES
from restframe.sources.retrying import json_object
from restframe.sources.transport import Conversation, Lanes, Replay, Request, Transport

PAGES_PER_SEGMENT = 128


def _build_recording(
    log: DataFrame,
    key: ColumnOrName,
    step: ColumnOrName,
    time_col: str,
    *extra_cols: ColumnOrName,
) -> DataFrame:
    key_cols = to_column(key).alias("key"), to_column(step).alias("step")
    return log.select(
        *key_cols, times.epoch_micros(time_col).alias("at"), "status", *extra_cols
    )


def _body_column(name: str = "body") -> Column:
    return col(name).cast("binary").alias("body")


def _headers_column(columns: dict[str, str]) -> Column:
    values = array(*(col(name).cast("string") for name in columns.values()))
    return map_from_arrays(lit(list(columns)), values).alias("headers")


def replay_attempts(attempts: DataFrame, retries: int) -> Replay:
    """Replay the recorded attempts for each `call_id`, matched by attempt number, up to the retry limit."""
    within_limit = attempts.where(col("attempt") <= retries)
    recording = _build_recording(
        within_limit, "call_id", "attempt", "sent_at", "phrase", "fault", _body_column()
    )
    return Replay(recording.distinct(), match="attempt")


def get_recorded_calls(attempts: DataFrame) -> DataFrame:
    """Return the logged calls as requests. The log has no URIs, so these can only be used for replay."""
    col_types = {
        "verb": "string",
        "uri": "string",
        "headers": "map<string,string>",
        "body": "string",
    }
    return (
        attempts.select("call_id")
        .distinct()
        .withColumns({name: lit(None).cast(t) for name, t in col_types.items()})
    )


def replay_latest_reads(attempts: DataFrame) -> Replay:
    """Replay the latest attempt on each resource, for requests keyed by `resource_id`."""
    resource_attempts = attempts.where("resource_id IS NOT NULL")
    latest = max_row_per_key(
        resource_attempts, ["resource_id"], "sent_at", "call_id", "attempt"
    )
    return Replay(
        _build_recording(
            latest, "resource_id", lit(0), "sent_at", "phrase", "fault", _body_column()
        )
    )


class _NextReadReplay(Transport):
    """Replays the first attempt on each requested `file_id` at or after its `notified_at`."""

    is_live = False

    def __init__(self, attempts: DataFrame):
        self._attempts = attempts

    def converse(
        self,
        df: DataFrame,
        key: str,
        handler: Conversation,
        schema: str,
        lanes: Lanes | None = None,
    ) -> DataFrame:
        # Forward as-of join: a running minimum in reverse time order avoids a many-to-many join on hot resources.
        requests = df.selectExpr(
            f"{key} AS key", "file_id AS resource_id", "notified_at AS sent_at"
        )
        reads = self._attempts.selectExpr(
            "resource_id", "sent_at", "struct(sent_at, call_id, attempt) AS read"
        )
        timeline = requests.unionByName(
            lookup_join(reads, requests, ["resource_id"], "left_semi"),
            allowMissingColumns=True,
        )
        newest_first = [desc("sent_at"), asc_nulls_first("key")]
        matched = with_preceding_aggregates(
            timeline, ["resource_id"], newest_first, first=lowest("read")
        ).where("key IS NOT NULL")
        next_reads = matched.select("key", "first.call_id", "first.attempt")
        join_keys = ["call_id", "attempt"]
        unique_attempts = lookup_join(
            self._attempts, next_reads, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        replies = lookup_join(next_reads, unique_attempts, join_keys, "inner")
        recording = _build_recording(
            replies,
            "key",
            lit(0),
            "sent_at",
            _headers_column({"etag": "etag"}),
            _body_column(),
        )
        return Replay(recording).converse(df, key, handler, schema, lanes)


def replay_next_reads(attempts: DataFrame, method_id: str) -> Transport:
    """Replay the method's first 200 or 404 attempt at or after each read's notification time."""
    return _NextReadReplay(
        attempts.where((col("method_id") == method_id) & col("status").isin(200, 404))
    )


def get_watch_replies(stored_channels: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the first watch attempt with status 200 for each `channel_id`, falling back to the last attempt."""
    calls = stored_channels.select("channel_id", "call_id")
    watch_attempts = lookup_join(
        attempts, calls.select("call_id").distinct(), ["call_id"], "left_semi"
    )
    first_success = when(col("status") == 200, bitwise_not("attempt"))
    return lookup_join(
        calls,
        max_row_per_key(watch_attempts, ["call_id"], first_success, "attempt"),
        ["call_id"],
        "inner",
    )


def replay_watch_calls(stored_channels: DataFrame, attempts: DataFrame) -> Replay:
    replies = get_watch_replies(stored_channels, attempts)
    return Replay(
        _build_recording(
            replies, "channel_id", lit(0), "sent_at", "phrase", "fault", _body_column()
        )
    )


class _BatchReplay(Replay):
    """Replays batches recorded as single requests. If a batch is now split, only one sub-batch gets the response."""

    def converse(
        self,
        df: DataFrame,
        key: str,
        handler: Conversation,
        schema: str,
        lanes: Lanes | None = None,
    ) -> DataFrame:
        keyed_by_batch = df.withColumn("whole", col("batch_id").cast("string"))
        return super().converse(keyed_by_batch, "whole", handler, schema, lanes)


def replay_batches(replies: DataFrame) -> Replay:
    """Replay the recorded outer response for each batch and its retry."""
    deduped = replies.dropDuplicates(["batch_id", "round_no"])
    key = col("batch_id").cast("string")
    headers = _headers_column({"content-type": "content_type"})
    return _BatchReplay(
        _build_recording(
            deduped, key, "round_no", "received_at", headers, _body_column()
        )
    )


class ScanReplay(Transport):
    """Replays scans from recorded pages. `steps` has (key, step, scan_id, page_token) for each page to serve.

    Live scans are sequential, but recorded tokens are known in advance. Each scan is therefore split into
    segments of `leg_pages` pages that run in parallel, distributing even long scans across the cluster. A page
    is served only to a request with the matching token.
    """

    is_live = False

    def __init__(
        self, pages: DataFrame, steps: DataFrame, leg_pages: int = PAGES_PER_SEGMENT
    ):
        self._pages = pages
        self._steps = materialize(steps)
        self._leg_pages = leg_pages

    def converse(
        self,
        df: DataFrame,
        key: str,
        handler: Conversation,
        schema: str,
        lanes: Lanes | None = None,
    ) -> DataFrame:
        def segment_key(scan_col: str, page_no_col: str) -> Column:
            return concat_ws(
                "/", scan_col, expr(f"{page_no_col} div {self._leg_pages}")
            )

        boundaries = self._steps.where(f"step > 0 AND step % {self._leg_pages} = 0")
        starts = lookup_join(
            boundaries.selectExpr(f"key AS {key}", "step", "page_token AS token"),
            df,
            [key],
            "inner",
        )
        later_segments = starts.where("step > page_no").withColumns(
            {"page_no": col("step"), "page_token": col("token")}
        )
        segments = df.union(later_segments.select(*df.columns)).withColumn(
            "leg", segment_key(key, "page_no")
        )
        step_pages = self._pages.dropDuplicates(PAGE_KEYS).join(self._steps, PAGE_KEYS)
        recording = _build_recording(
            step_pages,
            segment_key("key", "step"),
            "step",
            "fetched_at",
            _body_column(),
            "page_token",
        )
        return Replay(recording, fits=_matches_page_token).converse(
            segments, "leg", handler, schema, lanes
        )


def _matches_page_token(request: Request, page: Record) -> bool:
    if not page["page_token"]:
        return True
    body = json_object(request.body) or {}
    sources = dict(parse_qsl(request.uri.partition("?")[2])), body, body.get("data")
    request_tokens = (
        source.get(name)
        for source in sources
        if isinstance(source, dict)
        for name in PAGE_TOKEN_NAMES
    )
    return page["page_token"] in request_tokens


def _build_scan_steps(pages: DataFrame, wrapped: Column | bool) -> DataFrame:
    """Number each scan's tokens in request order: the initial token, then the next token of each reachable page."""
    first_steps = pages.where("page_token = ''").selectExpr(*PAGE_KEYS, "0 AS step")
    pages_with_next = find_reachable_pages(pages, wrapped).where(
        "next_token IS NOT NULL"
    )
    later_steps = pages_with_next.selectExpr("scan_id", "next_token", "page_no + 1")
    return (
        first_steps.union(later_steps)
        .groupBy(*PAGE_KEYS)
        .agg(F.min("step").alias("step"))
    )


def replay_scans(
    pages: DataFrame, wrapped: Column | bool = False, leg_pages: int = PAGES_PER_SEGMENT
) -> ScanReplay:
    """Replay the recorded pages for each `scan_id`."""
    return ScanReplay(
        pages,
        _build_scan_steps(pages, wrapped).withColumn("key", col("scan_id")),
        leg_pages,
    )


def replay_child_scans(pages: DataFrame, wrapped: Column | bool = False) -> ScanReplay:
    """Replay each parent's latest recorded child scan, for scans keyed by `parent_id`."""
    first_pages = pages.where("page_token = '' AND parent_id IS NOT NULL")
    latest = first_pages.groupBy(col("parent_id").alias("key")).agg(
        F.max("scan_id").alias("scan_id")
    )
    return ScanReplay(
        pages,
        lookup_join(_build_scan_steps(pages, wrapped), latest, ["scan_id"], "inner"),
    )


def get_recorded_scans(pages: DataFrame) -> DataFrame:
    """Return the initial request of each recorded scan, in the scan input schema that jobs expect."""
    return (
        pages.where("page_token = ''")
        .select("scan_id", "method_id", "uri", "request_body")
        .distinct()
    )


def replay_uploads(log: DataFrame) -> Replay:
    """Replay the logged steps for each `object_id` in order."""
    headers = _headers_column({"range": "range_header", "location": "location_header"})
    recording = _build_recording(
        log.distinct(),
        "object_id",
        "step_no",
        "sent_at",
        headers,
        "phase",
        "sent_bytes",
    )
    return Replay(recording, match="next")


def get_recorded_downloads(log: DataFrame) -> DataFrame:
    """Return each logged download with its initial `uri`."""
    return log.groupBy("download_id").agg(min_by("uri", "step_no").alias("uri"))


def replay_downloads(log: DataFrame) -> Replay:
    """Replay the logged responses for each `download_id` in order."""
    deduped = log.dropDuplicates(["download_id", "step_no"])
    headers = _headers_column(
        {
            "content-range": "content_range",
            "content-length": "content_length",
            "content-location": "content_location",
        }
    )
    return Replay(
        _build_recording(
            deduped,
            "download_id",
            "step_no",
            "fetched_at",
            headers,
            _body_column("payload"),
        ),
        match="next",
    )


def replay_ranges(replies: DataFrame) -> Replay:
    """Replay the recorded attempts that exactly match each requested download and byte range."""
    deduped = replies.dropDuplicates(
        ["download_id", "first_byte", "last_byte", "attempt"]
    )
    headers = _headers_column(
        {"content-range": "content_range", "content-length": "content_length"}
    )
    requested_range = range_header().alias("asked")
    recording = _build_recording(
        deduped,
        range_id(),
        "attempt",
        "fetched_at",
        headers,
        _body_column("payload"),
        requested_range,
    )
    return Replay(
        recording,
        "attempt",
        fits=lambda request, row: request.headers["range"] == row["asked"],
    )
