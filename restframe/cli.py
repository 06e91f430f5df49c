"""Run a job from the command line: python -m restframe JOB --help.

Inputs are Parquet files or directories with the schemas defined in `sources.tables`. Rerunning a job with
the same output location resumes it.
"""

import argparse
import inspect
import json
import math
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from typing import Annotated, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession

from restframe.jobs import batches, calls, catalog, channels, collections, media
from restframe.operators import uploads
from restframe.operators.catalog import build_method_catalog
from restframe.operators.channels import to_channel_table
from restframe.protocol import DEFAULT_CHUNK_BYTES
from restframe.queries.index import all_queries
from restframe.session import build_session
from restframe.sources import files, recordings
from restframe.sources.calls import Quota
from restframe.sources.descriptions import find_methods, read_description_files
from restframe.sources.store import open_table
from restframe.sources.tables import read_table, stream_table
from restframe.sources.transport import Live, Transport
from restframe.streaming import changes, notifications, refetch
from restframe.streaming.runner import Run, StreamJob

OutputDir = Annotated[str, "folder for the job's tables"]
OutputTable = Annotated[str, "one of the tables in a job's output folder"]
DescriptionsTable = Annotated[
    str, "table of service descriptions, like pinned_services"
]
MethodId = Annotated[str, "id of a method in the descriptions"]
ScansTable = Annotated[
    str, "table of first requests: scan_id, method_id, uri, request_body"
]
Retries = Annotated[int, "retries after a failure that may pass"]
NumWaves = Annotated[
    int, "number of parts in which replies are landed; a crash repeats one at most"
]
CheckpointDir = Annotated[str, "folder for the stream's position"]
TriggerInterval = Annotated[
    str,
    "keep running with this trigger, such as '30 seconds', instead of stopping when caught up",
]


class Sending(NamedTuple):
    """Options shared by all jobs that send requests."""

    replay: str | None
    connect: str
    concurrency: int | None

    def transport(
        self,
        spark: SparkSession,
        log_name: str,
        replay: Callable[[DataFrame], Transport],
    ) -> Transport:
        if self.replay:
            return replay(read_table(spark, log_name, self.replay))
        return Live(pkgutil.resolve_name(self.connect), self.concurrency)


def _load_method_catalog(spark: SparkSession, descriptions: str) -> DataFrame:
    return build_method_catalog(read_table(spark, "pinned_services", descriptions))


def _count_rows_after_termination(job: StreamJob) -> DataFrame:
    job.query.awaitTermination()
    output_df = job.table.read() if job.table.exists() else job.table.spark.range(0)
    return output_df.groupBy().count()


def read_catalog(
    spark: SparkSession,
    source: Annotated[str, "table like description_fetches, or folder of JSON files"],
    output: OutputDir,
    json_files: Annotated[bool, "the source is a folder of JSON files"] = False,
) -> DataFrame:
    """Build or update the method and parameter tables."""
    fetches_df = (
        read_description_files(spark, source)
        if json_files
        else read_table(spark, "description_fetches", source)
    )
    return catalog.build_catalog(fetches_df, output).methods.groupBy("verb").count()


def run_calls(
    spark: SparkSession,
    sending: Sending,
    queue: Annotated[str, "table like api_calls; its calls without a batch are run"],
    descriptions: DescriptionsTable,
    output: OutputDir,
    retries: Retries = 3,
    waves: NumWaves = 1,
    quota: Annotated[float, "calls per second and account"] = None,
) -> DataFrame:
    """Validate and send queued calls, decode the responses, and record the outcomes in a ledger."""
    unbatched_df = read_table(spark, "api_calls", queue).where("batch_id IS NULL")
    transport = sending.transport(
        spark, "call_attempts", partial(recordings.replay_attempts, retries=retries)
    )
    rate_limit = Quota(quota) if quota else None
    result = calls.run_calls(
        unbatched_df,
        _load_method_catalog(spark, descriptions),
        transport,
        output,
        retries,
        waves,
        rate_limit,
    )
    return result.ledger.groupBy("outcome").count()


def read_collection(
    spark: SparkSession,
    sending: Sending,
    method: MethodId,
    scans: ScansTable,
    descriptions: DescriptionsTable,
    output: OutputDir,
    where: Annotated[str, 'equality filters as JSON, such as {"starred": true}'] = "{}",
    fields: Annotated[str, "field mask, such as items(id,name)"] = None,
    retries: Retries = 3,
    max_pages: Annotated[int, "pages to fetch per scan in this run"] = None,
    waves: NumWaves = 1,
    pages_per_landing: Annotated[
        int, "pages of a scan that are fetched before they are stored"
    ] = None,
) -> DataFrame:
    """Extract a paginated collection into a typed table."""
    (method_spec,) = find_methods(
        read_table(spark, "pinned_services", descriptions), method
    )
    transport = sending.transport(
        spark,
        "page_fetches",
        partial(recordings.replay_scans, wrapped=method_spec.data_wrapper),
    )
    options = json.loads(where), fields, retries, max_pages, waves, pages_per_landing
    extraction = collections.read_collection(
        spark.read.parquet(scans), [method_spec], transport, output, *options
    )
    return extraction.incomplete.groupBy("ending").count()


def write_collection(
    spark: SparkSession,
    sending: Sending,
    queue: Annotated[str, "table like api_calls; its calls with a batch are sent"],
    descriptions: DescriptionsTable,
    output: OutputDir,
    retries: Retries = 0,
    waves: NumWaves = 1,
) -> DataFrame:
    """Send batched calls and record the outcomes in a ledger."""
    transport = sending.transport(spark, "batch_replies", recordings.replay_batches)
    calls_df = read_table(spark, "api_calls", queue)
    methods_df = _load_method_catalog(spark, descriptions)
    return (
        batches.write_collection(
            calls_df, methods_df, transport, output, retries, waves
        )
        .groupBy("outcome")
        .count()
    )


def sync_snapshots(
    spark: SparkSession,
    base: Annotated[str, "resources as they were read: file_id, account_id, doc"],
    edited: Annotated[str, "resources as they should be, with the same columns"],
    collection_url: Annotated[str, "address of the collection"],
    batch_url: Annotated[str, "address that takes batches"],
    output: OutputDir,
) -> DataFrame:
    """Plan the minimal set of writes that turns the base snapshot into the edited one."""
    base_df, edited_df = (
        spark.read.parquet(path).selectExpr(
            "file_id", f"'{side}' AS side", "account_id", "doc"
        )
        for side, path in (("base", base), ("edited", edited))
    )
    return (
        batches.sync_snapshots(
            base_df.union(edited_df), collection_url, batch_url, output
        )
        .groupBy("action")
        .count()
    )


def upload_media(
    spark: SparkSession,
    sending: Sending,
    source: Annotated[
        str, "table like media_objects or, with --method, a folder of files"
    ],
    descriptions: DescriptionsTable,
    output: OutputDir,
    method: MethodId = None,
    retries: Retries = 3,
    waves: NumWaves = 1,
) -> DataFrame:
    """Validate and upload media objects, and write a transfer log."""
    if method:
        objects_df = uploads.files_to_upload_objects(
            files.read_media_files(spark, source), method
        )
    else:
        objects_df = read_table(spark, "media_objects", source)
    transport = sending.transport(spark, "upload_log", recordings.replay_uploads)
    max_retries = math.inf if sending.replay else retries
    outcomes_df = media.upload_media(
        objects_df,
        _load_method_catalog(spark, descriptions),
        transport,
        output,
        max_retries,
        waves,
    )
    return outcomes_df.groupBy("outcome").count()


def download_media(
    spark: SparkSession,
    sending: Sending,
    downloads: Annotated[str, "table of download_id and uri"],
    output: OutputDir,
    retries: Retries = 3,
    waves: NumWaves = 1,
) -> DataFrame:
    """Download media objects to files using range requests."""
    transport = sending.transport(spark, "download_log", recordings.replay_downloads)
    max_retries = math.inf if sending.replay else retries
    progress_df = media.download_media(
        spark.read.parquet(downloads),
        transport,
        output,
        retries=max_retries,
        waves=waves,
    )
    return progress_df.groupBy("state").count()


def fetch_missing_ranges(
    spark: SparkSession,
    sending: Sending,
    log: Annotated[str, "table like download_log"],
    output: OutputDir,
    range_bytes: Annotated[int, "most bytes to ask for at once"] = DEFAULT_CHUNK_BYTES,
    retries: Retries = 3,
    waves: NumWaves = 1,
) -> DataFrame:
    """Fetch the missing byte ranges of incomplete downloads in parallel and reassemble the objects."""
    transport = sending.transport(spark, "range_replies", recordings.replay_ranges)
    chunks_df = read_table(spark, "download_log", log)
    report_df = media.fetch_missing_ranges(
        chunks_df, transport, output, range_bytes, retries, waves
    )
    return (
        report_df.selectExpr("missing_bytes = 0 AS complete")
        .groupBy("complete")
        .count()
    )


def build_media_requests(
    spark: SparkSession,
    queue: Annotated[str, "table like api_calls"],
    descriptions: DescriptionsTable,
    output: OutputDir,
    headers: Annotated[str, "headers for the downloads, as a JSON object"] = "{}",
    resumable: Annotated[bool, "address the uploads as sessions"] = False,
) -> DataFrame:
    """Build download and upload request tables from queued calls."""
    unbatched_df = read_table(spark, "api_calls", queue).where("batch_id IS NULL")
    methods_df = _load_method_catalog(spark, descriptions)
    downloads_df, uploads_df = media.build_media_requests(
        unbatched_df, methods_df, output, json.loads(headers), resumable
    )
    return (
        downloads_df.selectExpr("'downloads' AS table")
        .union(uploads_df.selectExpr("'uploads'"))
        .groupBy("table")
        .count()
    )


def plan_scans(
    spark: SparkSession,
    queue: Annotated[str, "table like api_calls"],
    descriptions: DescriptionsTable,
    output: OutputDir,
) -> DataFrame:
    """Build a table of scans from queued list and search calls."""
    calls_df = read_table(spark, "api_calls", queue)
    methods_df = _load_method_catalog(spark, descriptions)
    return (
        collections.plan_queued_scans(calls_df, methods_df, output)
        .groupBy("method_id", "body_problem")
        .count()
    )


def subscribe_channels(
    spark: SparkSession,
    sending: Sending,
    channel_table: Annotated[str, "table like watch_channels"],
    method: MethodId,
    descriptions: DescriptionsTable,
    output: OutputDir,
    retries: Retries = 3,
) -> DataFrame:
    """Subscribe stored channels and merge the responses into the channel records."""
    channels_df = read_table(spark, "watch_channels", channel_table)
    (watch_method,) = find_methods(
        read_table(spark, "pinned_services", descriptions), method
    )
    transport = sending.transport(
        spark, "call_attempts", partial(recordings.replay_watch_calls, channels_df)
    )
    subscriptions_df = channels.subscribe_channels(
        to_channel_table(channels_df), watch_method, transport, output, retries
    )
    return subscriptions_df.groupBy("subscribed").count()


def ingest_notifications(
    spark: SparkSession,
    deliveries: Annotated[str, "folder where files like hook_deliveries land"],
    channel_table: Annotated[str, "table like watch_channels"],
    output: OutputDir,
    progress: CheckpointDir,
    interval: TriggerInterval = None,
) -> DataFrame:
    """Stream webhook deliveries into a notifications table, deduplicated by message."""
    load_channels = partial(read_table, spark, "watch_channels", channel_table)
    deliveries_df = stream_table(spark, "hook_deliveries", deliveries)
    job = notifications.ingest_notifications(
        deliveries_df, load_channels, Run(output, progress, interval)
    )
    return _count_rows_after_termination(job)


def refetch_on_notification(
    spark: SparkSession,
    sending: Sending,
    deliveries: Annotated[str, "folder where files like hook_deliveries land"],
    channel_table: Annotated[str, "table like watch_channels"],
    method: MethodId,
    descriptions: DescriptionsTable,
    output: OutputDir,
    progress: CheckpointDir,
    interval: TriggerInterval = None,
    retries: Retries = 3,
) -> DataFrame:
    """Maintain a table of watched resources by refetching them as notifications arrive."""
    (get_method,) = find_methods(
        read_table(spark, "pinned_services", descriptions), method
    )
    transport = sending.transport(
        spark, "call_attempts", partial(recordings.replay_next_reads, method_id=method)
    )
    load_channels = partial(read_table, spark, "watch_channels", channel_table)
    deliveries_df = stream_table(spark, "hook_deliveries", deliveries)
    job = refetch.refetch_on_notification(
        deliveries_df,
        load_channels,
        get_method,
        transport,
        Run(output, progress, interval),
        retries,
    )
    return _count_rows_after_termination(job)


def read_changes(
    spark: SparkSession,
    sending: Sending,
    method: MethodId,
    feeds: ScansTable,
    descriptions: DescriptionsTable,
    output: OutputDir,
    progress: CheckpointDir,
    interval: TriggerInterval = None,
    retries: Retries = 3,
) -> DataFrame:
    """Poll change feeds and append their new entries to a table."""
    (method_spec,) = find_methods(
        read_table(spark, "pinned_services", descriptions), method
    )
    transport = sending.transport(
        spark,
        "page_fetches",
        partial(recordings.replay_scans, wrapped=method_spec.data_wrapper),
    )
    job = changes.read_changes(
        spark.read.parquet(feeds),
        method_spec,
        transport,
        Run(output, progress, interval),
        retries,
    )
    return _count_rows_after_termination(job)


def query(
    spark: SparkSession,
    name: Annotated[str, "one of the functions in restframe.queries"],
    data: Annotated[str, "folder that holds the tables"],
    output: Annotated[str, "new Parquet folder for the result"] = None,
) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def export_table(
    spark: SparkSession,
    table: OutputTable,
    output: Annotated[str, "new folder for the table's current rows"],
) -> DataFrame:
    """Export a job's table as plain Parquet for tools that do not use this library."""
    open_table(spark, table).read().write.parquet(output)
    return spark.read.parquet(output).groupBy().count()


def compact_table(spark: SparkSession, table: OutputTable) -> DataFrame:
    """Compact a job's table into a single segment. The job must not be running."""
    stored_table = open_table(spark, table)
    stored_table.compact()
    return stored_table.read().groupBy().count()


COMMANDS = (
    read_catalog,
    run_calls,
    read_collection,
    write_collection,
    sync_snapshots,
    upload_media,
    download_media,
    fetch_missing_ranges,
    build_media_requests,
    plan_scans,
    subscribe_channels,
    ingest_notifications,
    refetch_on_notification,
    read_changes,
    query,
    export_table,
    compact_table,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its function's annotated parameters."""
    parser = argparse.ArgumentParser(prog="restframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.annotation is Sending:
                subparser.add_argument(
                    "--replay", help="answer from this log instead of the network"
                )
                subparser.add_argument(
                    "--connect",
                    default="restframe.sources.http:HttpConnection",
                    help="MODULE:FACTORY",
                )
                subparser.add_argument(
                    "--concurrency", type=int, help="number of tasks that send"
                )
            elif parameter.annotation is not SparkSession:
                value_type, help_text = get_args(parameter.annotation)
                type_kwargs = (
                    {"action": "store_true"}
                    if value_type is bool
                    else {"type": value_type}
                )
                default_kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    help=help_text,
                    **type_kwargs,
                    **default_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a summary of its results."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "replay" in options:
        options["sending"] = Sending(*(options.pop(name) for name in Sending._fields))
    command(build_session(f"restframe {command.__name__}"), **options).show()
