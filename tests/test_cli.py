"""Test every CLI command against recorded traffic."""

import pytest

from restframe import cli
from restframe.sources import recordings
from restframe.sources.store import KeyedTable
from restframe.sources.tables import load
from tests.support.tables import collect_sorted

DESCRIPTIONS_ARG = "--descriptions {data}/pinned_services.parquet"

# Maps each command to its options and an output table it must populate.
COMMANDS = {
    "read-catalog": ("--source {data}/description_fetches.parquet", "parameters"),
    "run-calls": (
        DESCRIPTIONS_ARG
        + " --queue {data}/api_calls.parquet --replay {data}/call_attempts.parquet --quota 5",
        "ledger",
    ),
    "read-collection": (
        DESCRIPTIONS_ARG
        + " --method meter.gauges.list --scans {made}/meter.gauges.list --replay {data}/page_fetches.parquet",
        "items",
    ),
    "write-collection": (
        DESCRIPTIONS_ARG
        + " --queue {data}/api_calls.parquet --replay {data}/batch_replies.parquet",
        "replies",
    ),
    "sync-snapshots": (
        "--base {made}/base --edited {made}/edited --collection-url /f --batch-url /b",
        "batches",
    ),
    "upload-media": (
        DESCRIPTIONS_ARG
        + " --source {data}/media_objects.parquet --replay {data}/upload_log.parquet",
        "transfer_log",
    ),
    "download-media": (
        "--downloads {made}/downloads --replay {data}/download_log.parquet",
        "files",
    ),
    "fetch-missing-ranges": (
        "--log {data}/download_log.parquet --replay {data}/range_replies.parquet",
        "ranges",
    ),
    "build-media-requests": (
        DESCRIPTIONS_ARG + " --queue {data}/api_calls.parquet --resumable",
        "downloads",
    ),
    "plan-scans": (DESCRIPTIONS_ARG + " --queue {data}/api_calls.parquet", "scans"),
    "refetch-on-notification": (
        DESCRIPTIONS_ARG
        + " --deliveries {data}/hook_deliveries.parquet --channel-table {data}/watch_channels.parquet"
        " --method depot.files.get --progress {progress} --replay {data}/call_attempts.parquet",
        "documents",
    ),
    "subscribe-channels": (
        DESCRIPTIONS_ARG
        + " --channel-table {data}/watch_channels.parquet --method depot.files.watch"
        " --replay {data}/call_attempts.parquet",
        "responses",
    ),
    "ingest-notifications": (
        "--deliveries {data}/hook_deliveries.parquet --channel-table {data}/watch_channels.parquet"
        " --progress {progress}",
        "notifications",
    ),
    "read-changes": (
        DESCRIPTIONS_ARG
        + " --method depot.changes.list --feeds {made}/depot.changes.list --progress {progress}"
        " --replay {data}/page_fetches.parquet",
        "changes",
    ),
}


@pytest.fixture(scope="module")
def folders(spark, datasets, tmp_path_factory):
    data_dir = datasets["sf0.001"].folder
    generated_dir = tmp_path_factory.mktemp("inputs")
    for method_id in ("meter.gauges.list", "depot.changes.list"):
        scans_df = recordings.get_recorded_scans(load(spark, data_dir, "page_fetches"))
        scans_df.where(scans_df.method_id == method_id).write.parquet(
            f"{generated_dir}/{method_id}"
        )
    for side in ("base", "edited"):
        load(spark, data_dir, "file_snapshots").where(f"side = '{side}'").drop(
            "side"
        ).write.parquet(f"{generated_dir}/{side}")
    recordings.get_recorded_downloads(
        load(spark, data_dir, "download_log")
    ).write.parquet(f"{generated_dir}/downloads")
    return {"data": data_dir, "made": generated_dir}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_populates_output_table(
    command, folders, output, stored, tmp_path, capsys
):
    options, table = COMMANDS[command]
    cli.main(
        [
            command,
            "--output",
            output,
            *options.format(**folders, progress=tmp_path / "progress").split(),
        ]
    )
    assert "count|" in capsys.readouterr().out
    assert not stored(table).isEmpty()


def test_stream_handles_empty_source(folders, output, tmp_path, capsys):
    (tmp_path / "landed").mkdir()
    options = f"--deliveries {tmp_path}/landed --channel-table {folders['data']}/watch_channels.parquet"
    cli.main(
        [
            "ingest-notifications",
            "--output",
            output,
            "--progress",
            f"{tmp_path}/progress",
            *options.split(),
        ]
    )
    assert "|    0|" in capsys.readouterr().out


def test_runs_builtin_query_by_name(spark, folders, output):
    cli.main(
        [
            "query",
            "--name",
            "hot_resources",
            "--data",
            folders["data"],
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 20
    with pytest.raises(SystemExit, match="hot_resources"):
        cli.main(["query", "--name", "nothing", "--data", folders["data"]])


def test_compacts_table_and_exports_plain_parquet(spark, output, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(spark.range(3))
    table.upsert(spark.range(2, 4), remove=spark.range(1))
    cli.main(["compact-table", "--table", table.path])
    cli.main(["export-table", "--table", table.path, "--output", output])
    assert len(table.segments()) == 1
    assert collect_sorted(spark.read.parquet(output)) == [(1,), (2,), (3,)]
