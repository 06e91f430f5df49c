"""Write-back queries: batches, patches and bulk loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, parse_json, struct

from restframe.functions import json_values as J
from restframe.functions.arrays import with_pushdown_barrier
from restframe.jobs import batches as jobs
from restframe.operators import batching, requests, snapshots
from restframe.plans.lineage import new_scratch_dir
from restframe.queries import shop
from restframe.queries.common import (
    DEPOT_BATCH_URL,
    DEPOT_URL,
    filter_by_methods,
    load_pinned_methods,
)
from restframe.sources import recordings
from restframe.sources.tables import load


def pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unbatched calls to positions in per-endpoint multipart batches of up to 1,000 calls."""
    unbatched_calls = load(spark, data_dir, "api_calls").where("batch_id IS NULL")
    return jobs.pack_calls(
        unbatched_calls,
        load_pinned_methods(spark, data_dir),
        new_scratch_dir(spark, "batches"),
    )


def assign_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each call is accepted into its requested batch and assign its request ID."""
    return batching.assign_request_ids(load(spark, data_dir, "api_calls"))


def unpack_batch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch replies into one row per embedded HTTP response."""
    replies = load(spark, data_dir, "batch_replies").dropDuplicates(batching.REPLY_KEYS)
    return batching.explode_reply_parts(replies).drop("received_at")


def correlate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each batched call to its response part in the ingested batch replies."""
    calls = (
        load(spark, data_dir, "api_calls")
        .where("batch_id IS NOT NULL")
        .select("call_id", *batching.ANSWER_KEYS)
    )
    return batching.correlate_batches(calls, load(spark, data_dir, "batch_replies"))


def write_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the batched calls and return the outcome of each."""
    outcomes = jobs.write_collection(
        load(spark, data_dir, "api_calls"),
        load_pinned_methods(spark, data_dir),
        recordings.replay_batches(load(spark, data_dir, "batch_replies")),
        new_scratch_dir(spark, "bulk-writes"),
    )
    return outcomes.select(
        "call_id", "batch_id", "round_no", "status", "outcome", "result_id"
    )


def redo_unauthorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batched calls that received HTTP 401, with their retry outcomes."""
    calls = load(spark, data_dir, "api_calls")
    replies = load(spark, data_dir, "batch_replies")
    return jobs.retry_unauthorized(
        calls,
        replies,
        load_pinned_methods(spark, data_dir),
        new_scratch_dir(spark, "resends"),
    )


def export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders with nested line items as batched insert requests."""
    order_documents = shop.build_order_documents(
        load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem")
    )
    arguments = {"customerId": col("o_custkey")}
    output_dir = new_scratch_dir(spark, "orders")
    exported = jobs.export_rows(
        order_documents,
        "o_orderkey",
        shop.INSERT_ORDER,
        arguments,
        shop.BATCH_URL,
        output_dir,
    )
    return exported.selectExpr(
        "o_orderkey",
        "if(uri IS NULL, 'missing_customer', 'ready') AS verdict",
        "uri",
        "request_id",
        "n_lines",
        "if(uri IS NULL, NULL, body) AS body",
        "batch_key",
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the minimal patch between each file's base and edited snapshots."""
    return snapshots.diff_snapshots(load(spark, data_dir, "file_snapshots"))


def patch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields where a local edit would overwrite a remote change."""
    return snapshots.patch_conflicts(load(spark, data_dir, "file_snapshots"))


def sync_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inserts, patches and deletes that write back the edited files, batched per account."""
    file_snapshots = load(spark, data_dir, "file_snapshots")
    writes = jobs.sync_snapshots(
        file_snapshots,
        DEPOT_URL + "files",
        DEPOT_BATCH_URL,
        new_scratch_dir(spark, "write-back"),
    )
    return writes.select(
        "file_id", "account_id", "action", "verb", col("batch_no").cast("int"), "body"
    )


def apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued patches to each file's base snapshot."""
    queued_patches = filter_by_methods(
        load(spark, data_dir, "api_calls"), "depot.files.patch"
    ).select(
        get(requests.get_argument_values("fileId"), 0).alias("file_id"),
        col("body").alias("patch"),
        struct("queued_at", "call_id").alias("sequence"),
    )
    patched = snapshots.apply_patches(
        snapshots.side_of(load(spark, data_dir, "file_snapshots"), "base"),
        queued_patches,
    )
    return patched.withColumn("file", with_pushdown_barrier(parse_json("doc"))).select(
        "file_id",
        "n_patches",
        J.count_members("file").alias("n_members"),
        J.string("file", "name").alias("file_name"),
        J.boolean("file", "starred").alias("starred"),
        J.integer("file", "image", "width").alias("image_width"),
        J.count_members("file", "labels").alias("n_labels"),
        "doc",
    )
