"""Upload planning and upload log analysis.

`objects` has the schema of the `media_objects` table. `log` has the schema of `upload_log` and may contain
exact duplicate rows. Logs are reduced with aggregations, so an object may have any number of steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    octet_length,
    posexplode_outer,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from restframe.functions import mime, multipart, replies, text
from restframe.functions.arrays import with_pushdown_barrier
from restframe.plans.joins import lookup_join
from restframe.plans.ordered import highest, with_preceding_aggregates
from restframe.protocol import BYTES_TYPE, DEFAULT_CHUNK_BYTES, JSON_TYPE
from restframe.sources.files import with_content

_SESSION_OPENED = "phase = 'start' AND status = 200 AND location_header IS NOT NULL"
_FINISHED = "phase != 'start' AND status IN (200, 201)"


def with_size(objects: DataFrame) -> DataFrame:
    """Add `size_bytes` if the column is missing. Objects that provide it may have a `path` instead of a payload."""
    if "size_bytes" in objects.columns:
        return objects
    return objects.withColumn("size_bytes", octet_length("payload").cast("bigint"))


def files_to_upload_objects(
    files: DataFrame, method_id: str, chunk_size: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Convert `read_media_files` rows to upload objects. Files larger than one chunk use a resumable upload."""
    return files.select(
        xxhash64("path", "sha256").alias("object_id"),
        lit(method_id).alias("method_id"),
        "file_name",
        "mime_type",
        (col("content").isNull() | (col("size_bytes") > chunk_size)).alias("resumable"),
        lit(True).alias("size_known"),
        lit(chunk_size).cast("bigint").alias("chunk_size"),
        to_json(struct(col("file_name").alias("name"))).alias("metadata"),
        col("content").alias("payload"),
        "path",
        "size_bytes",
    )


def upload_mode() -> Column:
    return expr(
        "CASE WHEN resumable THEN 'resumable' WHEN metadata IS NULL THEN 'media' ELSE 'multipart' END"
    )


def has_valid_chunk_size() -> Column:
    """Check that the chunk size is positive, -1 (a single chunk) or null (the default size)."""
    return expr("chunk_size IS NULL OR chunk_size > 0 OR chunk_size = -1")


def acknowledged_bytes() -> Column:
    """Return the number of bytes acknowledged by a 308 response, or 0 if it has no Range header."""
    return zeroifnull(text.capture_long("range_header", r"-([0-9]{1,18})\z") + 1)


def is_upload_in_progress() -> Column:
    return replies.is_transient() | (col("status") == 308) | expr(_SESSION_OPENED)


def with_upload_policy(objects: DataFrame, methods: DataFrame) -> DataFrame:
    """Add each object's size and, if its method `supports_upload`, that method's upload URL and limits."""
    policies = methods.where("supports_upload").select(
        "method_id",
        "supports_upload",
        "verb",
        "upload_url",
        "upload_accept",
        "max_bytes",
    )
    return lookup_join(with_size(objects).drop("verb"), policies, ["method_id"])


def policy_violation(media_type: Column) -> Column:
    """Return 'no_upload', 'bad_type' or 'too_large', or null for a valid object. A null media type is not checked."""
    too_large = (
        col("size_known")
        & (col("max_bytes") > 0)
        & (col("size_bytes") > col("max_bytes"))
    )
    return (
        when(col("supports_upload").isNull(), "no_upload")
        .when(
            media_type.isNotNull()
            & ~mime.matches_any_range(media_type, col("upload_accept")),
            "bad_type",
        )
        .when(too_large, "too_large")
    )


def validate_media(objects: DataFrame, methods: DataFrame) -> DataFrame:
    """Validate objects before uploading. A missing MIME type is inferred from the file name."""
    typed_objects = objects.withColumn(
        "media_type", coalesce("mime_type", mime.guess_type("file_name"))
    )
    verdict = coalesce(policy_violation(col("media_type")), lit("admitted"))
    return with_upload_policy(typed_objects, methods).select(
        "object_id", "media_type", "size_bytes", "max_bytes", verdict.alias("verdict")
    )


def initial_upload_uri(objects_with_policy: DataFrame) -> Column:
    """Return the `upload_uri` from `build_upload_calls`, falling back to the method's URL without call arguments."""
    default_uri = text.join(col("upload_url"), "?alt=json&uploadType=", upload_mode())
    return (
        coalesce("upload_uri", default_uri)
        if "upload_uri" in objects_with_policy.columns
        else default_uri
    )


def with_initial_request(objects_with_policy: DataFrame) -> DataFrame:
    """Add each upload's initial request: media only, multipart with metadata, or a resumable session start.

    The request targets `initial_upload_uri`, so an object with an `upload_uri` is sent with its caller's arguments.
    """
    mode = col("upload_mode")
    metadata = col("metadata")
    payload = col("payload")
    media_type = coalesce("mime_type", lit(BYTES_TYPE))
    boundary = multipart.generate_boundary(concat(metadata.cast("binary"), payload))
    objects_with_boundary = objects_with_policy.withColumn(
        "upload_mode", upload_mode()
    ).withColumn("boundary", with_pushdown_barrier(when(mode == "multipart", boundary)))
    return objects_with_boundary.withColumns(
        {
            "uri": initial_upload_uri(objects_with_policy),
            "content_type": when(mode == "media", media_type)
            .when(mode == "multipart", "multipart/related")
            .when(metadata.isNotNull(), JSON_TYPE),
            "upload_type": when(col("resumable"), media_type),
            "upload_length": when(
                col("resumable") & col("size_known"), col("size_bytes")
            ),
            "body": when(mode == "media", payload)
            .when(
                mode == "multipart",
                multipart.related_body(metadata, media_type, payload, col("boundary")),
            )
            .otherwise(metadata.cast("binary")),
        }
    )


def _split_into_chunks(
    objects: DataFrame, start_offset: Column, *extra_cols: str
) -> DataFrame:
    """Return one row per chunk request from `start_offset` on. A null offset gives one row with null chunk columns.

    The output has `object_id`, the size columns, `extra_cols`, `chunk_no`, `first_byte`, `n_bytes`, `content_range`
    and `content`. For a source of unknown size, only a short read reveals the total length. If no chunk
    declares the length, an empty final chunk is added to declare it.
    """
    size = col("size_bytes")
    first_byte = col("first_byte")
    length = col("n_bytes")
    chunk_size = coalesce("chunk_size", lit(DEFAULT_CHUNK_BYTES))
    step = least(nullif(chunk_size, lit(-1)), size + 1)
    first_offset = when(start_offset.isNotNull(), least(start_offset, size))
    max_offset = when(col("size_known"), greatest(size - 1, first_offset)).otherwise(
        size
    )
    offsets = posexplode_outer(sequence(first_offset, max_offset, step)).alias(
        "chunk_no", "first_byte"
    )
    exploded = with_size(objects).select("*", offsets)
    chunks = exploded.withColumn(
        "n_bytes", when(first_byte.isNotNull(), least(step, size - first_byte))
    )
    byte_range = when(length == 0, "*").otherwise(
        text.join(first_byte, "-", first_byte + length - 1)
    )
    total_length = when(~col("size_known") & (length == step), "*").otherwise(
        size.cast("string")
    )
    content_range = text.join("bytes ", byte_range, "/", total_length).alias(
        "content_range"
    )
    chunk_cols = (
        "object_id",
        "size_bytes",
        "size_known",
        *extra_cols,
        "chunk_no",
        "first_byte",
        "n_bytes",
        content_range,
    )

    content = substring(
        "payload", (first_byte + 1).cast("int"), length.cast("int")
    ).alias("content")
    if "path" not in objects.columns:
        return chunks.select(*chunk_cols, content)
    is_file_backed = col("payload").isNull() & first_byte.isNotNull()
    file_chunks = with_content(
        chunks.where(is_file_backed).select(*chunk_cols, "path")
    ).drop("path")
    return chunks.where(~is_file_backed).select(*chunk_cols, content).union(file_chunks)


def split_media(objects: DataFrame) -> DataFrame:
    """Split resumable objects into chunks. An empty object produces one empty chunk with no content range."""
    chunks = _split_into_chunks(
        objects.where(col("resumable") & has_valid_chunk_size()), lit(0)
    )
    return chunks.select(
        "object_id",
        "chunk_no",
        "first_byte",
        "n_bytes",
        when(col("size_bytes") > 0, col("content_range")).alias("content_range"),
        sha2("content", 256).alias("sha256"),
        "content",
    )


def _last_value_where(value: Column, condition: Column) -> Column:
    """Build an aggregate that returns `value` from the latest step matching `condition`."""
    return max_by(value, when(condition, col("step_no")))


def get_upload_states(log: DataFrame) -> DataFrame:
    """Return each logged object's `state`, `resume_offset`, `session_uri` and `last_step`.

    A service may roll back acknowledged bytes, so the latest offset is used rather than the largest. The
    offset is null once the service has received all the bytes.
    """
    status = col("status")
    is_start = col("phase") == "start"
    state = col("state")
    steps = log.withColumn(
        "state",
        when(replies.is_transient(), "retry")
        .when(expr(_SESSION_OPENED) | (~is_start & (status == 308)), "active")
        .when(expr(_FINISHED), "done")
        .when(~is_start & (status == 404), "restart")
        .otherwise("failed"),
    )
    offset = when(status == 308, acknowledged_bytes()).when(state != "done", 0)
    updates_offset = state.isin("active", "done", "restart")
    session_uri = when(state == "active", col("location_header"))
    return steps.groupBy("object_id").agg(
        max_by("state", "step_no").alias("state"),
        when(bool_or(updates_offset), _last_value_where(offset, updates_offset))
        .otherwise(0)
        .alias("resume_offset"),
        _last_value_where(
            session_uri, session_uri.isNotNull() | (state == "restart")
        ).alias("session_uri"),
        F.max("step_no").alias("last_step"),
    )


def compute_transfer_progress(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Return each resumable object's state from `get_upload_states`, with the `fraction` completed."""
    sizes = (
        with_size(objects)
        .where("resumable")
        .select("object_id", "size_known", col("size_bytes").alias("size"))
    )
    offset = coalesce("resume_offset", "size")
    states = (
        get_upload_states(log)
        .join(sizes, "object_id")
        .withColumn("resume_offset", offset)
    )
    fraction = "CASE WHEN state = 'done' THEN 1D WHEN size_known AND size > 0 THEN resume_offset / size ELSE 0D END"
    return states.select(
        "object_id",
        "state",
        "resume_offset",
        "session_uri",
        expr(fraction).alias("fraction"),
    )


def get_upload_outcomes(log: DataFrame) -> DataFrame:
    """Return each object's latest `outcome` and total `requests` and `sent_bytes`. `log` must be deduplicated."""
    is_interrupted = expr("phase IN ('chunk', 'probe') AND status IN (308, 404)")
    can_continue = replies.is_transient() | expr(_SESSION_OPENED) | is_interrupted
    outcome = (
        when(expr(_FINISHED), "done")
        .when(can_continue, "unfinished")
        .otherwise("failed")
    )
    return log.groupBy("object_id").agg(
        max_by(outcome, "step_no").alias("outcome"),
        count("*").alias("requests"),
        F.sum("sent_bytes").alias("sent_bytes"),
    )


def plan_resume_actions(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Plan the requests needed to complete interrupted uploads, based on each one's last logged step.

    After a transient error the offset is unknown and must be queried ('probe'). A 404 requires a new session
    ('start'). Otherwise the remaining bytes are sent ('chunk'), and 'close' declares the length if no chunk does.
    """
    status = col("status")
    in_session = col("phase").isin("chunk", "probe")
    recovery = when(in_session & replies.is_transient(), "probe").when(
        in_session & (status == 404), "start"
    )
    # Clamp offsets that could overflow a bigint; they are past the end of any object.
    digits = text.capture("range_header", r"-0*([0-9]+)\z")
    acked_bytes = when(F.length(digits) > 18, 10**18).otherwise(
        zeroifnull(digits.try_cast("bigint") + 1)
    )
    offset = when(in_session & (status == 308), acked_bytes).when(
        expr(_SESSION_OPENED), 0
    )
    interrupted = (
        log.groupBy("object_id")
        .agg(
            max_by(recovery, "step_no").alias("recovery"),
            max_by(offset, "step_no").alias("offset"),
            _last_value_where(
                col("location_header"), col("location_header").isNotNull()
            ).alias("session_uri"),
        )
        .where("recovery IS NOT NULL OR offset IS NOT NULL")
    )

    resumable = objects.where(col("resumable") & has_valid_chunk_size())
    action = coalesce(
        "recovery", when(octet_length("content") > 0, "chunk").otherwise("close")
    )
    probe_range = text.join(
        "bytes */",
        when(col("size_known"), col("size_bytes").cast("string")).otherwise("*"),
    )
    return _split_into_chunks(
        resumable.join(interrupted, "object_id"),
        col("offset"),
        "recovery",
        "session_uri",
    ).select(
        "object_id",
        zeroifnull("chunk_no").alias("seq"),
        action.alias("action"),
        when(action != "start", col("session_uri")).alias("session_uri"),
        when(action == "probe", probe_range)
        .otherwise(col("content_range"))
        .alias("content_range"),
        when(action == "chunk", sha2("content", 256)).alias("sha256"),
    )


def compute_upload_waste(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Count requests, retransmitted bytes and offset rewinds per chunk size."""
    steps = log.select(
        "object_id",
        "step_no",
        "sent_bytes",
        expr(_FINISHED).eqNullSafe(True).alias("finishes"),
        when(col("status") == 308, acknowledged_bytes()).alias("offset"),
    ).distinct()
    acknowledgement = when(col("offset").isNotNull(), struct("step_no", "offset"))
    steps_with_previous = with_preceding_aggregates(
        steps, ["object_id"], ["step_no"], previous=highest(acknowledgement)
    )
    object_stats = steps_with_previous.groupBy("object_id").agg(
        count("*").alias("requests"),
        F.sum("sent_bytes").alias("sent_bytes"),
        bool_or("finishes").alias("finished"),
        count_if(col("offset") < col("previous.offset")).alias("rewinds"),
    )
    sizes = (
        with_size(objects)
        .where("resumable")
        .select("object_id", "chunk_size", col("size_bytes").alias("size"))
    )
    return (
        object_stats.join(sizes, "object_id")
        .groupBy("chunk_size")
        .agg(
            count("*").alias("n_objects"),
            count_if("finished").alias("n_finished"),
            F.sum("requests").alias("requests"),
            F.sum("sent_bytes").alias("sent_bytes"),
            expr("sum(if(finished, greatest(sent_bytes - size, 0), 0))").alias(
                "resent_bytes"
            ),
            F.sum("rewinds").alias("rewinds"),
        )
    )
