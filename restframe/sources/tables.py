"""Schemas and readers for the tables that record an application's REST API activity.

Each table is a Parquet file or directory named NAME.parquet. Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "pinned_services": "service string, api_version string, description string",
    "description_fetches": """
        fetch_id bigint, service string, api_version string, fetched_at timestamp_ntz, status int,
        body string""",
    "api_calls": """
        call_id bigint, account_id bigint, queued_at timestamp_ntz, method_id string,
        args array<struct<arg: string, vals: array<string>>>, body string, accept_header string,
        batch_id bigint, request_id string""",
    "call_attempts": """
        call_id bigint, attempt int, account_id bigint, method_id string, resource_id string,
        sent_at timestamp_ntz, elapsed_ms int, status int, phrase string, fault string, etag string,
        body string""",
    "batch_replies": """
        batch_id bigint, round_no int, received_at timestamp_ntz, status int, content_type string,
        body string""",
    "page_fetches": """
        scan_id bigint, page_token string, account_id bigint, method_id string, parent_id string,
        verb string, uri string, request_body string, fetched_at timestamp_ntz, status int, body string""",
    "file_snapshots": "file_id string, side string, account_id bigint, taken_at timestamp_ntz, doc string",
    "media_objects": """
        object_id bigint, account_id bigint, method_id string, file_name string, mime_type string,
        resumable boolean, size_known boolean, chunk_size bigint, metadata string, payload binary""",
    "upload_log": """
        object_id bigint, step_no int, sent_at timestamp_ntz, phase string, sent_bytes bigint, status int,
        range_header string, location_header string""",
    "download_log": """
        download_id bigint, step_no int, account_id bigint, uri string, fetched_at timestamp_ntz,
        status int, content_range string, content_length bigint, content_location string, payload binary""",
    "range_replies": """
        download_id bigint, first_byte bigint, last_byte bigint, attempt int, fetched_at timestamp_ntz,
        status int, content_range string, content_length bigint, payload binary""",
    "watch_channels": """
        channel_id string, account_id bigint, file_id string, address string, token string,
        created_at timestamp_ntz, expires_at timestamp_ntz, params string, call_id bigint""",
    "hook_deliveries": """
        delivery_id bigint, received_at timestamp_ntz, headers array<struct<hdr: string, val: string>>""",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet at `path` with the declared schema of table `name`, if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` with the declared schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a single-file path but accepts a glob that matches one file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, name, f"{folder}/{name}.parquet")


def load_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_table(spark, name, f"{folder}/{name}.parquet")
