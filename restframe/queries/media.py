"""Queries over media uploads and downloads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when

from restframe.jobs import media as jobs
from restframe.operators import downloads, uploads
from restframe.plans.lineage import new_scratch_dir
from restframe.queries.common import load_pinned_methods
from restframe.sources import recordings
from restframe.sources.store import publish
from restframe.sources.tables import load


def screen_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each object's media type and size against its method's upload policy."""
    return uploads.validate_media(
        load(spark, data_dir, "media_objects"), load_pinned_methods(spark, data_dir)
    )


def build_upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial request for each upload."""
    objects = uploads.with_upload_policy(
        load(spark, data_dir, "media_objects"), load_pinned_methods(spark, data_dir)
    )
    body_sha256 = when(col("boundary").isNull(), sha2("body", 256)).alias("body_sha256")
    return uploads.with_initial_request(objects.where("supports_upload")).select(
        "object_id",
        "upload_mode",
        "uri",
        "content_type",
        "upload_type",
        "upload_length",
        body_sha256,
        "boundary",
        "body",
    )


def build_media_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download and upload URIs, with all arguments, that each unbatched call's method supports."""
    unbatched_calls = load(spark, data_dir, "api_calls").where("batch_id IS NULL")
    download_requests, upload_requests = jobs.build_media_requests(
        unbatched_calls,
        load_pinned_methods(spark, data_dir),
        new_scratch_dir(spark, "media"),
    )
    return download_requests.selectExpr(
        "download_id AS call_id", "'download' AS direction", "verb", "uri"
    ).union(upload_requests.selectExpr("object_id", "'upload'", "verb", "upload_uri"))


def split_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each resumable object into chunks and return their metadata. The stored table includes the content."""
    chunks = uploads.split_media(load(spark, data_dir, "media_objects"))
    (stored_chunks,) = publish(new_scratch_dir(spark, "chunks"), chunks=chunks)
    return stored_chunks.drop("content")


def upload_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each object and return the outcome."""
    return jobs.upload_media(
        load(spark, data_dir, "media_objects"),
        load_pinned_methods(spark, data_dir),
        recordings.replay_uploads(load(spark, data_dir, "upload_log")),
        new_scratch_dir(spark, "uploads"),
        retries=math.inf,
    )


def transfer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resumable upload's state, offset, session and completion ratio."""
    return uploads.compute_transfer_progress(
        load(spark, data_dir, "media_objects"), load(spark, data_dir, "upload_log")
    )


def resume_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests needed to complete interrupted uploads."""
    return uploads.plan_resume_actions(
        load(spark, data_dir, "media_objects"), load(spark, data_dir, "upload_log")
    )


def upload_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, offset rewinds and retransmitted bytes by chunk size."""
    return uploads.compute_upload_waste(
        load(spark, data_dir, "media_objects"), load(spark, data_dir, "upload_log")
    )


def download_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each download using range requests and return its progress and checksum."""
    download_log = load(spark, data_dir, "download_log")
    download_requests = recordings.get_recorded_downloads(download_log)
    transport = recordings.replay_downloads(download_log)
    return jobs.download_media(
        download_requests,
        transport,
        new_scratch_dir(spark, "downloads"),
        retries=math.inf,
    ).drop("path")


def assemble_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble downloaded chunks and return each object's byte coverage, with a checksum if complete."""
    return jobs.assemble_media(
        load(spark, data_dir, "download_log"), new_scratch_dir(spark, "objects")
    )


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the byte ranges that have not been downloaded yet."""
    return downloads.find_missing_ranges(load(spark, data_dir, "download_log"))


def fetch_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each incomplete download's missing ranges and report what is still missing, or its checksum if complete."""
    transport = recordings.replay_ranges(load(spark, data_dir, "range_replies"))
    return jobs.fetch_missing_ranges(
        load(spark, data_dir, "download_log"),
        transport,
        new_scratch_dir(spark, "ranges"),
    )
